"""Test that purge cost stays constant as a table ages and that late-arriving rows still expire."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from kerbside.schemas import READINGS
from kerbside.sources.database import Database
from kerbside.sources.sweep import SweepMark
from kerbside.sources.table import Table
from tests.support import make_dataframe, collect_sorted_tuples


def day(offset_days: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, 1, hour) + timedelta(days=offset_days)


def make_reading(
    vehicle_id: str, key_time: datetime, read_time: datetime | None
) -> dict:
    key = f"{vehicle_id}_{key_time:%Y-%m-%d %H:%M}"
    return {"reading_key": key, "id": vehicle_id, "read_time": read_time}


def vehicles(table: Table) -> list[str]:
    return [vehicle_id for (vehicle_id,) in collect_sorted_tuples(table.read(), "id")]


@pytest.fixture
def create(spark, tmp_path):
    def create_table(rows: list[dict]) -> Table:
        table = Database(spark, str(tmp_path)).table(READINGS)
        table.create(make_dataframe(spark, READINGS, rows))
        return table

    return create_table


@pytest.fixture
def opened(monkeypatch) -> set[str]:
    """Record the partition directories passed to Spark's Parquet reader."""
    partitions = set()
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        partitions.update(
            path.partition("period=")[2] for path in paths if "period=" in path
        )
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return partitions


def test_purge_reads_same_number_of_partitions_as_table_ages(create, opened):
    # Purging a day leaves an empty partition, an empty "-stray" partition, and one
    # holding a row with a null read_time, which never expires.
    cases = [("timed", 8, 8), ("stray", 9, 7), ("untimed", 10, None)]
    rows = [
        make_reading(
            name, day(offset_days, key_hour), read_hour and day(offset_days, read_hour)
        )
        for offset_days in range(33)
        for name, key_hour, read_hour in cases
    ]
    table = create(rows)

    def expire_and_get_scanned_partitions(cutoff: datetime) -> set[str]:
        opened.clear()
        table.expire(cutoff)
        return {
            partition for partition in opened if partition < table.partition_at(cutoff)
        }

    table.expire(day(1))
    early_partitions = expire_and_get_scanned_partitions(day(2))
    table.expire(day(31))
    assert early_partitions == {"2024-01-02T08", "2024-01-02T09-stray", "2024-01-02T10"}
    assert expire_and_get_scanned_partitions(day(32)) == {
        name.replace("01-02", "02-01") for name in early_partitions
    }
    assert expire_and_get_scanned_partitions(day(32)) == set()
    assert vehicles(table) == ["stray", "timed", *["untimed"] * 33]

    opened.clear()
    assert (
        table.read_around(day(0), day(40)).filter("read_time IS NOT NULL").count() == 2
    )
    assert len(opened) == 3


def test_late_arriving_rows_are_visible_and_purged_without_full_scan(
    spark, create, opened
):
    table = create([make_reading("a", day(n), day(n)) for n in range(6)])
    table.expire(day(5))
    late_rows = [
        make_reading("late", day(1), day(1)),
        make_reading("new hour", day(2, 3), day(0)),
    ]
    table.upsert(make_dataframe(spark, READINGS, late_rows))
    assert table.read_around(day(0), day(1)).count() == 2

    opened.clear()
    table.expire(day(5))
    assert opened == {"2024-01-02T00", "2024-01-03T03-stray", "2024-01-06T00"}
    assert vehicles(table) == ["a"]


def test_row_with_old_key_is_retained_until_its_read_time_expires(create):
    table = create(
        [make_reading("misfiled", day(0), day(9)), make_reading("a", day(20), day(20))]
    )
    for cutoff in (day(5), day(3), day(9)):
        table.expire(cutoff)
        assert collect_sorted_tuples(table.read_around(day(9), day(9)), "id") == [
            ("misfiled",)
        ]
    table.expire(day(10))
    assert vehicles(table) == ["a"]


def test_late_rows_still_expire_after_retention_is_extended(spark, create):
    table = create([make_reading("a", day(20), day(20))])
    table.expire(day(10))
    table.upsert(
        make_dataframe(spark, READINGS, [make_reading("late", day(7), day(7))])
    )
    table.expire(day(5))
    assert vehicles(table) == ["a", "late"]
    table.expire(day(10))
    assert vehicles(table) == ["a"]


def test_late_rows_are_visible_and_purged_if_writer_fails_before_restoring_sweep_mark(
    spark, create, monkeypatch
):
    table = create([make_reading("a", day(9), day(9))])
    table.expire(day(5))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(SweepMark, "revised")
        table.upsert(
            make_dataframe(spark, READINGS, [make_reading("late", day(1), day(1))])
        )
    assert vehicles(table) == ["a", "late"]
    table.expire(day(5))
    assert vehicles(table) == ["a"]


def test_corrupt_sweep_mark_is_treated_as_missing(create):
    table = create(
        [make_reading("old", day(6), day(6)), make_reading("a", day(9), day(9))]
    )
    table.expire(day(5))
    (marker_path,) = Path(str(table.path)).glob("_*SWEPT")
    marker_path.write_text('{"before": "2030')
    table.expire(day(8))
    assert vehicles(table) == ["a"]


def test_unrecoverable_commit_protocol_is_rejected(create, set_conf):
    table = create([make_reading("a", day(0), day(0))])
    unsupported_protocol = "org.apache.spark.internal.io.HadoopMapReduceCommitProtocol"
    set_conf("spark.sql.sources.commitProtocolClass", unsupported_protocol)
    with pytest.raises(RuntimeError, match="commitProtocolClass"):
        table.expire(day(1))
