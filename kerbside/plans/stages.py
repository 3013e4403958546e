"""Initialise a database and run its load, build and cleanup stages."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import get_lookback_start
from kerbside.ingest import loads
from kerbside.network import graph
from kerbside.schemas import AGENCIES, TRANSIT_TABLES
from kerbside.settings import Settings
from kerbside.sources.database import Database
from kerbside.streaming.retention import DETAILED_TABLES, expire

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline step that reads the output of upstream stages and writes its own tables."""

    name: str
    purpose: str
    run: Callable[[Database, DataFrame | None, Settings], None]
    reads_feed: bool = True


# Listed in the required execution order.
STAGES = (
    Stage(
        "load_transit_config",
        "load routes, directions and stops",
        lambda database, responses, _: loads.load_network(database, responses),
    ),
    Stage(
        "load_schedules",
        "load the timetables of known routes",
        lambda database, responses, _: loads.load_timetables(database, responses),
    ),
    Stage(
        "stop_connections",
        "connect stops within walking distance",
        lambda database, _, settings: graph.build_connections(
            database, settings.walking_distance_m
        ),
        reads_feed=False,
    ),
    Stage(
        "transit_graph",
        "build the graph of rides and walks",
        lambda database, *_: graph.build_graph(database),
        reads_feed=False,
    ),
    Stage(
        "snapshot_active_vehicles",
        "record when each vehicle was last seen",
        lambda database, responses, _: loads.load_sightings(database, responses),
    ),
    Stage(
        "load_vehicle_locations",
        "load the readings of recently active vehicles",
        lambda database, responses, settings: loads.load_readings(
            database, responses, settings.as_of, settings.retention_days
        ),
    ),
    Stage(
        "load_validation_locations",
        "load the readings of watch-list vehicles",
        lambda database, responses, _: loads.load_validation_readings(
            database, responses
        ),
    ),
    Stage(
        "apply_retention",
        "delete readings and stream state older than the retention period",
        lambda database, _, settings: expire(
            database,
            chain.from_iterable(DETAILED_TABLES.values()),
            get_lookback_start(settings.as_of, settings.retention_days),
        ),
        reads_feed=False,
    ),
)
STAGE_NAMES = tuple(stage.name for stage in STAGES)


def initialise_database(database: Database, agency: str | None) -> list[str]:
    """Create missing transit tables and return their names. Existing rows are never modified.

    ``agency`` is inserted with id 1, and only if the database has no agency yet.
    """
    created_tables = database.create_missing(TRANSIT_TABLES)
    if agency is not None and database.agency() is None:
        agency_df = database.spark.range(1, 2).withColumn("tag", F.lit(agency))
        database.table(AGENCIES).upsert(agency_df)
    return created_tables


def run_stages(
    database: Database,
    responses: DataFrame | None,
    settings: Settings,
    stages: Collection[str] = STAGE_NAMES,
    run_id: str | None = None,
) -> list[str]:
    """Run the selected stages in pipeline order and return the names of those executed.

    Every stage is idempotent, so an interrupted run can safely be restarted. Reusing the
    same ``run_id`` also skips stages that have already completed.
    """
    unknown = sorted(set(stages) - set(STAGE_NAMES))
    if unknown:
        raise ValueError(f"unknown stages: {unknown}")
    selected_stages = [stage for stage in STAGES if stage.name in stages]
    if responses is None and any(stage.reads_feed for stage in selected_stages):
        raise ValueError("the chosen stages need landed responses")

    initialise_database(database, settings.agency)
    for spec in TRANSIT_TABLES:
        database.table(spec).recover()

    executed_stages = []
    for stage in selected_stages:
        success_marker = (
            database.folder / f"_runs/{run_id}/{stage.name}" if run_id else None
        )
        if success_marker and success_marker.exists():
            logger.info("%s: finished earlier in run %s", stage.name, run_id)
            continue
        logger.info("%s: %s", stage.name, stage.purpose)
        stage.run(database, responses, settings)
        if success_marker:
            success_marker.touch()
        executed_stages.append(stage.name)
    return executed_stages
