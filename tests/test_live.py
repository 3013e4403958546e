"""Test the live system: one stream that loads readings, derives trips and purges expired data."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from kerbside.schemas import AGENCIES, DIRECTIONS, READINGS, RESPONSES, STOPS, VEHICLES
from kerbside.sources import feed
from kerbside.sources.database import Database
from kerbside.streaming import live, monitors
from kerbside.streaming.retention import DETAILED_TABLES, RetentionHandler
from tests.support import at, make_dataframe, collect_sorted_tuples, write_tables

HOUR, DAY = 3600, 86_400
TABLES = [AGENCIES, VEHICLES, READINGS, DIRECTIONS, STOPS]


def test_file_count_stabilizes_and_expired_readings_are_deleted_from_disk(
    spark, tmp_path
):
    vehicle = {"id": "v", "agency_tag": "x", "last_seen_active": at(9 * DAY)}
    source_dir = write_tables(
        tmp_path / "given", agencies=[{"id": 1, "tag": "x"}], vehicles=[vehicle]
    )
    database = Database(spark, source_dir).copy(TABLES, str(tmp_path / "db"))
    system = live.LiveSystem(retention_days=2, offset_hours=1)
    detail_tables = DETAILED_TABLES["route-activity"]
    monitor = RetentionHandler(
        monitors.count_route_activity, detail_tables, at(0).date(), retention_days=2
    )

    def process_batch(*fetch_times: int) -> list[Path]:
        # Synthetic poll responses for a single vehicle.
        report = {"id": "v", "routeTag": "7", "dirTag": "A", "secsSinceReport": 0}
        poll = {"endpoint": feed.VEHICLE_POLL, "agency_tag": "x", "vehicle_id": "v"}
        poll["payload"] = json.dumps({"vehicle": report})
        polls = [poll | {"response_id": t, "fetched_at": at(t)} for t in fetch_times]
        batch_df = make_dataframe(spark, RESPONSES, polls)
        monitor(database, batch_df)
        system(database, batch_df)
        files = (path for path in (tmp_path / "db").rglob("*") if path.is_file())
        # The per-route counts are a report, so they are exempt from retention.
        return [path for path in files if "route_activity.parquet" not in path.parts]

    file_listings = [
        process_batch(day * DAY, day * DAY + 60, day * DAY + 2 * HOUR)
        for day in range(4)
    ]
    file_listings += [
        process_batch(2 * DAY + 120, 180),
        process_batch(3 * DAY + 2 * HOUR + 60),
    ]
    assert len(set(map(len, file_listings[1:]))) == 1

    trip_times = [
        at(2 * DAY),
        at(2 * DAY + 60),
        at(2 * DAY + 120),
        at(3 * DAY),
        at(3 * DAY + 60),
    ]
    assert collect_sorted_tuples(database.read(live.HOURLY_TRIPS), "read_time") == [
        (t,) for t in trip_times
    ]
    stored_tables = [
        pq.ParquetFile(path).read()
        for path in file_listings[-1]
        if path.suffix == ".parquet"
    ]
    timestamped_tables = [
        table for table in stored_tables if "read_time" in table.schema.names
    ]
    assert min(
        time
        for table in timestamped_tables
        for time in collect_sorted_tuples(table, "read_time")
    ) == (at(2 * DAY),)
