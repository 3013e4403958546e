"""Select the vehicles to poll."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import get_lookback_start, wall_clock
from kerbside.network.lookups import filter_by_agency


def get_active_ids(
    vehicles: DataFrame, agency: str | None, as_of: date, days: int
) -> DataFrame:
    """Return the ids of the agency's vehicles seen within the last ``days`` calendar days."""
    return (
        filter_by_agency(vehicles, agency)
        .filter(_seen_recently(as_of, days))
        .select("id")
    )


def get_watched_ids(watch_list: DataFrame) -> DataFrame:
    """Return watch-list ids. The list is maintained manually, so other columns are unreliable."""
    return watch_list.select("id")


def build_polling_roster(
    vehicles: DataFrame,
    watch_list: DataFrame,
    agency: str | None,
    as_of: date,
    days: int,
) -> DataFrame:
    """Return one row per known or watched id, with ``known``, ``active`` and ``watched`` flags."""
    known = filter_by_agency(vehicles, agency).select(
        "id", F.lit(True).alias("known"), _seen_recently(as_of, days).alias("active")
    )
    watched = get_watched_ids(watch_list).withColumn("watched", F.lit(True))
    return known.join(watched, "id", "full_outer").fillna(False)


def _seen_recently(as_of: date, days: int) -> Column:
    return F.col("last_seen_active") >= wall_clock(get_lookback_start(as_of, days))
