"""Batch handlers that produce exactly the same tables as a single load of all responses.

The tables do not record which fetch a row came from. Each handler tracks that in a state table,
so that a late-arriving older fetch does not overwrite a newer one.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.ingest import loads
from kerbside.ingest.flatten import latest_poll_order
from kerbside.operators.merge import keep_greatest, merge_rows
from kerbside.schemas import (
    INT,
    LONG,
    READINGS,
    TEXT,
    TIMESTAMP,
    VALIDATION_READINGS,
    VEHICLES,
    TableSpec,
    columns,
)
from kerbside.session import run_concurrently
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize, materialize_and_measure

VEHICLE_FETCHES = TableSpec(
    "vehicles_fetches",
    columns(id=TEXT, fetched_at=TIMESTAMP, last_seen_active=TIMESTAMP),
    key=("id",),
)

_POLL_COLUMNS = columns(
    reading_key=TEXT,
    fetched_at=TIMESTAMP,
    read_time=TIMESTAMP,
    response_id=LONG,
    entry_index=INT,
)


def store_polls(
    database: Database, responses: DataFrame, as_of: date, active_days: int
) -> None:
    """Upsert a batch of vehicle polls into the readings table and the validation table."""
    active_readings = loads.get_active_vehicle_readings(
        database, responses, as_of, active_days
    )
    watched_readings = loads.get_watched_vehicle_readings(database, responses)
    run_concurrently(
        database.spark,
        [
            lambda: upsert_latest_polls(database, READINGS, active_readings),
            lambda: upsert_latest_polls(
                database, VALIDATION_READINGS, watched_readings
            ),
        ],
    )


def store_sightings(database: Database, responses: DataFrame) -> None:
    """Upsert the sightings in a batch of route snapshots into the vehicles table."""
    fetches = database.open(VEHICLE_FETCHES)
    keep_latest = partial(
        keep_greatest, key=VEHICLES.key, rank=loads.LATEST_SIGHTING_ORDER
    )
    sightings = materialize(keep_latest(loads.sightings(database, responses)))
    fetches.rewrite(
        lambda stored: keep_latest(
            stored.unionByName(sightings.select(*stored.columns))
        )
    )
    updates = sightings.join(fetches.read(), VEHICLE_FETCHES.columns, "left_semi")
    database.table(VEHICLES).rewrite(
        lambda stored: merge_rows(
            stored, updates.select(*VEHICLES.columns), VEHICLES.key
        )
    )


def get_fetches_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the state table that tracks a readings table's latest poll per key."""
    return replace(spec, name=f"{spec.name}_fetches", schema=_POLL_COLUMNS)


def upsert_latest_polls(database: Database, spec: TableSpec, polls: DataFrame) -> None:
    """Upsert the latest poll per key into a readings table, unless a newer one is already stored."""
    table = database.table(spec)
    fetches = database.open(get_fetches_spec(spec))
    latest_polls, affected_partitions = materialize_and_measure(
        keep_greatest(polls, spec.key, latest_poll_order()),
        table=F.collect_set(table.partition),
        fetches=F.collect_set(fetches.partition),
    )
    rank = F.struct(*latest_poll_order())
    stored_ranks = (
        fetches.read(affected_partitions["fetches"])
        .select("reading_key", rank)
        .toDF("key", "rank")
    )
    is_superseded = (F.col("key") == F.col("reading_key")) & (F.col("rank") > rank)
    updates = latest_polls.join(stored_ranks, is_superseded, "left_anti")

    def upsert(stored: DataFrame) -> DataFrame:
        return merge_rows(stored, updates.select(*stored.columns), spec.key)

    table.rewrite(upsert, affected_partitions["table"])
    fetches.rewrite(upsert, affected_partitions["fetches"])
