from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from kerbside.ingest.legacy import REJECTED_LINES, import_export
from kerbside.ingest.loads import expire_readings
from kerbside.schemas import EXPORT_LINES, READINGS, SCHEDULES, VALIDATION_READINGS
from kerbside.sources.database import Database
from kerbside.sources.table import PERIOD_SETTING
from tests.support import make_dataframe, collect_sorted_tuples, write_tables

MONDAY = "a_2024-01-22 08:00"
TUESDAY = "a_2024-01-23 08:00"
UNDATED = "no time in this key"


def speeds(spark, key_speed_pairs):
    rows = [{"reading_key": key, "speed_kmhr": speed} for key, speed in key_speed_pairs]
    return make_dataframe(spark, READINGS, rows).select("reading_key", "speed_kmhr")


def read_speeds_by_key(table):
    return dict(collect_sorted_tuples(table.read(), "reading_key", "speed_kmhr"))


def list_data_files(table):
    return set(Path(str(table.path)).rglob("part-*.parquet"))


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path))


@pytest.fixture
def table(spark, database):
    rows = [
        {"reading_key": key, "speed_kmhr": 1, "id": "a"}
        for key in (MONDAY, TUESDAY, UNDATED)
    ]
    database.table(READINGS).create(make_dataframe(spark, READINGS, rows))
    return database.table(READINGS)


def test_upsert_is_idempotent_and_leaves_other_days_untouched(spark, table):
    monday_files = {
        file for file in list_data_files(table) if "2024-01-22" in str(file)
    }
    batch_df = speeds(
        spark, [(TUESDAY, 2), (TUESDAY, 3), (UNDATED, None), ("12:30", 4), (None, 5)]
    )
    for _ in range(2):
        table.upsert(batch_df)
        assert collect_sorted_tuples(
            table.read(), "reading_key", "speed_kmhr", "id"
        ) == sorted(
            [
                (MONDAY, 1, "a"),
                (TUESDAY, 3, "a"),
                (UNDATED, None, "a"),
                ("12:30", 4, None),
            ]
        )
    assert table.dated_partitions() == ["2024-01-22T08", "2024-01-23T08"]
    assert monday_files and monday_files <= list_data_files(table)


def test_upsert_preserves_hourly_partitioning_and_rewrites_only_affected_partition(
    spark, database, set_conf
):
    next_hour_key = "a_2024-01-22 09:59"
    set_conf(PERIOD_SETTING, "hour")
    database.table(READINGS).create(
        make_dataframe(spark, READINGS, [{"reading_key": MONDAY}])
    )
    set_conf(PERIOD_SETTING, "day")

    table = database.table(READINGS)
    files_before = list_data_files(table)
    for speed in (1, 2):
        table.upsert(speeds(spark, [(next_hour_key, speed)]))
    assert read_speeds_by_key(table) == {MONDAY: None, next_hour_key: 2}
    assert table.dated_partitions() == ["2024-01-22T08", "2024-01-22T09"]
    assert files_before < list_data_files(table)


def test_update_never_inserts_and_empty_upsert_writes_nothing(spark, table):
    table.update(
        speeds(
            spark, [(MONDAY, 9), ("a_2024-01-22 09:00", 9), ("a_2030-01-01 00:00", 9)]
        )
    )
    assert read_speeds_by_key(table) == {MONDAY: 9, TUESDAY: 1, UNDATED: 1}
    files_before = list_data_files(table)
    table.upsert(speeds(spark, []))
    assert list_data_files(table) == files_before


def test_single_partition_upsert_replaces_one_file_in_one_write(
    spark, database, monkeypatch
):
    reading_rows = [
        {"reading_key": f"a_2024-01-22 {hour:02d}:00"} for hour in range(24)
    ]
    schedule_rows = [
        {"schedule_key": f"{route}_w_{n:08d}"} for route in range(40) for n in range(3)
    ]
    for spec, rows in ((READINGS, reading_rows), (SCHEDULES, schedule_rows)):
        table = database.table(spec)
        table.create(make_dataframe(spark, spec, rows))
        files_before, write_spy = list_data_files(table), Mock(
            wraps=DataFrameWriter.parquet
        )
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", lambda *args: write_spy(*args))
            table.upsert(
                make_dataframe(spark, spec, rows[:1] if spec is READINGS else rows[:3])
            )
        assert (
            len(files_before) > 20 and len(files_before - list_data_files(table)) == 1
        )
        assert (
            sum(str(database.folder) in call.args[1] for call in write_spy.mock_calls)
            == 1
        )


def test_interrupted_partition_overwrite_loses_no_data(spark, table):
    table.upsert(speeds(spark, [("b_2024-01-22 08:00", 2)]))
    # Simulate a crash after Spark deletes the old partition but before it commits the new one.
    staging_dir = Path(f"{table.path}/.spark-staging-1")
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    (staging_dir.parent / "period=2024-01-22T08").rename(
        staging_dir / "period=2024-01-22T08"
    )
    assert read_speeds_by_key(table) == {
        MONDAY: 1,
        TUESDAY: 1,
        UNDATED: 1,
        "b_2024-01-22 08:00": 2,
    }

    table.upsert(speeds(spark, [("b_2024-01-22 08:00", 3)]))
    table.recover()
    assert read_speeds_by_key(table) == {
        MONDAY: 1,
        TUESDAY: 1,
        UNDATED: 1,
        "b_2024-01-22 08:00": 3,
    }


def test_unmanaged_table_directory_is_read_only(spark, tmp_path):
    unmanaged_table = Database(spark, write_tables(tmp_path)).table(READINGS)
    assert not unmanaged_table.create()
    with pytest.raises(PermissionError):
        unmanaged_table.upsert(speeds(spark, [(MONDAY, 1)]))


def test_retention_physically_deletes_rows_by_read_time(spark, database):
    read_times = {
        "gone_2024-01-10 12:00": datetime(2024, 1, 10, 12),
        "gone_2024-01-23 23:59": datetime(2024, 1, 23, 23, 59, 59),
        "gone_2024-01-29 12:00": datetime(2024, 1, 1),
        "kept_2024-01-23 23:59": datetime(2024, 1, 24),
        "kept_2024-01-02 12:00": None,
        "kept_2024-02-09 12:00": datetime(2024, 2, 9, 12),
    }
    readings_df = make_dataframe(
        spark,
        READINGS,
        [{"reading_key": k, "read_time": t} for k, t in read_times.items()],
    )
    for spec in (READINGS, VALIDATION_READINGS):
        database.table(spec).create(readings_df)

    expire_readings(database, as_of=date(2024, 1, 30), retention_days=7)
    files = list_data_files(database.table(READINGS))
    keys_on_disk = [
        key
        for f in files
        for key in pq.ParquetFile(f).read()["reading_key"].to_pylist()
    ]
    assert sorted(keys_on_disk) == sorted(
        key for key in read_times if key.startswith("kept")
    )
    assert database.read(VALIDATION_READINGS).count() == len(read_times)

    expire_readings(database, as_of=date(2024, 1, 30), retention_days=7)
    assert list_data_files(database.table(READINGS)) == files


def test_legacy_import_is_idempotent_for_readings_and_rejected_lines(
    spark, database, table
):
    # Synthetic export lines: an existing key, a later-corrected key, no key, and a truncated line.
    raw_lines = [
        f",,,{speed},,,,,,,{key}"
        for speed, key in enumerate([MONDAY, "k", "k", "None"], 5)
    ]
    rows = [
        {"line_id": i, "line_text": text}
        for i, text in enumerate([*raw_lines, "40,True"])
    ]
    for _ in range(2):
        import_export(database, make_dataframe(spark, EXPORT_LINES, rows))
        assert read_speeds_by_key(table) == {MONDAY: 1, TUESDAY: 1, UNDATED: 1, "k": 7}
        assert collect_sorted_tuples(database.read(REJECTED_LINES), "line_text") == [
            (raw_lines[3],),
            ("40,True",),
        ]


def test_copy_raises_when_source_directory_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Database(spark, str(tmp_path / "typo")).copy([READINGS])
