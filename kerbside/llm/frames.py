"""DataFrame helpers shared by the corpus jobs."""

import uuid
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import evaluate_once
from kerbside.session import broadcast_limit
from kerbside.sources.scratch import materialize_and_measure

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Estimated size of a row with a few numeric columns in a broadcast hash table.
_ROW_BYTES = 96


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def text_bytes(text_col: str = "text") -> Column:
    """Encode a text column as UTF-8, returning empty bytes for null."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns, replacing existing columns of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, evaluate_once(struct))
    names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def materialize_with_row_ids(df: DataFrame, **columns: Column) -> DataFrame:
    """Materialize a DataFrame with row ids that remain stable if an executor is lost.

    The result has the given ``columns``, a unique ``row_id``, and the input columns nested in a
    ``row`` struct, which avoids name collisions and lets narrow scans prune them.
    """
    return materialize_with_metrics(df, columns)[0]


def materialize_with_metrics(
    df: DataFrame, columns: dict[str, Column], **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_with_row_ids``, but also compute aggregates over the given columns."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    row_id = F.monotonically_increasing_id().alias("row_id")
    return materialize_and_measure(
        df.select(*aliased_cols, row_id, F.struct("*").alias("row")), **metrics
    )


def restore_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Unnest the input columns from ``row`` and add ``results``, replacing any of the same name."""
    names = df.schema["row"].dataType.names
    input_cols = (
        F.col("row")[name].alias(name) for name in names if name.lower() not in results
    )
    return df.select(
        *input_cols, *(column.alias(name) for name, column in results.items())
    )


def build_lookup_table(df: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Materialize the small side of a join and broadcast it if it is within the session's limit.

    ``extra_bytes`` is the size of a row's strings. Larger tables fall back to a shuffle join,
    where adaptive query execution splits skewed keys.
    """
    string_bytes = (
        F.lit(0) if extra_bytes is None else F.coalesce(extra_bytes, F.lit(0))
    )
    lookup, metrics = materialize_and_measure(
        df, bytes=F.sum(string_bytes + _ROW_BYTES)
    )
    can_broadcast = (metrics["bytes"] or 0) <= broadcast_limit(df.sparkSession)
    return F.broadcast(lookup) if can_broadcast else lookup


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing the keys, independently of input order.

    A pre-filter keeps slightly more rows than needed, so few rows end up in a single task.
    """
    key_hash = F.xxhash64(*keys)
    fraction = (1.25 * max_rows + 50) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(key_hash <= int((fraction - 0.5) * 2**64))
    return df.orderBy(key_hash).limit(max_rows)
