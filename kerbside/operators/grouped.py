"""Apply a user-defined pandas function to groups of rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.operators.partitioning import repartition_if_small
from kerbside.sources.sinks import FolderSink, Sink

Schema = StructType | str


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable,
    schema: Schema,
    output: Sink | str,
) -> DataFrame:
    """Apply ``func`` once to each complete group and write the results.

    ``func`` can have any signature that ``applyInPandas`` accepts. If annotated to take and
    return an ``Iterator`` of DataFrames, it receives each group in batches, so the group need not
    fit in memory. Each group is still processed by one task: if a key may be hot and the
    computation can be split, use ``apply_to_salted_groups``.

    The results are written to ``output``, a sink or a new Parquet folder, whose rows are returned.
    """
    sink = FolderSink(output) if isinstance(output, str) else output
    return sink(
        repartition_if_small(df, *keys).groupBy(*keys).applyInPandas(func, schema)
    )


def apply_to_salted_groups(
    df: DataFrame,
    keys: Sequence[str],
    partial_agg: Callable,
    partial_schema: Schema,
    parts: int,
) -> DataFrame:
    """Salt each key into up to ``parts`` subgroups and apply ``partial_agg`` to each.

    ``partial_agg`` must keep the key columns. Pass the partial results to ``apply_to_groups``
    with a function that combines them.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return df.groupBy(*keys, salt).applyInPandas(partial_agg, partial_schema)
