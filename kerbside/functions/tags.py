"""Column expressions for normalizing tags and ids and building composite keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnOrName, as_column

# Placeholders that legacy loaders wrote for null in string columns.
NULL_STRINGS = ("None", "nan")

# Suffixes for a stop's inbound, outbound and arrival variants, in removal order.
STOP_TAG_SUFFIXES = ("_IB", "_OB", "_ar")


def is_present(tag: ColumnOrName) -> Column:
    """Return true unless the value is null or in ``NULL_STRINGS``. Never returns null."""
    tag = as_column(tag)
    return tag.isNotNull() & ~tag.isin(*NULL_STRINGS)


def null_if_missing(tag: ColumnOrName) -> Column:
    """Replace ``NULL_STRINGS`` placeholders with null."""
    return F.when(is_present(tag), as_column(tag))


def normalize_stop_tag(stop_tag: ColumnOrName) -> Column:
    """Return the physical stop's tag by removing all occurrences of ``STOP_TAG_SUFFIXES``."""
    normalized = as_column(stop_tag)
    for suffix in STOP_TAG_SUFFIXES:
        normalized = F.replace(normalized, F.lit(suffix))
    return normalized


def compound_key(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Concatenate the columns with underscores. Returns null if any of them is null."""
    return F.concat(first, *(expr for part in others for expr in (F.lit("_"), part)))


def reading_key(
    vehicle_id: ColumnOrName = "id", read_time: ColumnOrName = "read_time"
) -> Column:
    """Build a reading's key from its vehicle and minute, so repeated polls of a report share it."""
    return compound_key(vehicle_id, F.date_format(read_time, "yyyy-MM-dd HH:mm"))
