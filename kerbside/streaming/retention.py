"""Retention for the readings and the per-reading tables maintained by streaming jobs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import get_lookback_start, get_time_range, wall_clock
from kerbside.schemas import READINGS, TableSpec
from kerbside.session import run_concurrently
from kerbside.sources.database import Database
from kerbside.streaming import loads, monitors, trips
from kerbside.streaming.runner import BatchHandler

# Each streaming job's tables at or near per-reading granularity. Counts, gaps and alerts are small
# and are exempt from purging, as are the validation readings.
DETAILED_TABLES = {
    "readings": (READINGS, loads.get_fetches_spec(READINGS)),
    "route-activity": (monitors.ROUTE_ACTIVITY_MINUTES,),
    "slowdowns": (monitors.SLOWDOWN_POLLS,),
    "trips": (trips.RECEIVED_READINGS, trips.DAILY_TRIPS),
}


def expire(database: Database, specs: Iterable[TableSpec], cutoff: datetime) -> None:
    """Apply ``Table.expire`` to the given tables, skipping any that do not exist."""
    tables = [table for table in map(database.table, specs) if table.exists()]
    run_concurrently(
        database.spark, [partial(table.expire, cutoff) for table in tables]
    )


@dataclass
class RetentionHandler:
    """A batch handler that purges its tables between batches, without stopping the stream.

    ``today`` advances with the ``clock`` column. Input older than the retention period is dropped.
    """

    handler: BatchHandler
    tables: Sequence[TableSpec]
    today: date
    retention_days: int
    clock: str = "fetched_at"
    purged_on: date | None = None

    def __call__(self, database: Database, batch: DataFrame) -> None:
        _, latest_time = get_time_range(batch, self.clock)
        self.today = max(self.today, latest_time.date() if latest_time else date.min)
        cutoff = get_lookback_start(self.today, self.retention_days)
        self.handler(database, batch.filter(F.col(self.clock) >= wall_clock(cutoff)))
        if self.purged_on != self.today:
            expire(database, self.tables, cutoff)
            self.purged_on = self.today
