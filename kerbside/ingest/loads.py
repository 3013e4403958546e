"""Jobs that bring a database up to date from landed responses.

Each considers only the responses of the database's agency, and of those only the ones that
the agency would ask for: the routes it runs, the vehicles it follows. All merge by key with a
fixed precedence, so running a job again, or landing a response twice, changes nothing.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import get_lookback_start
from kerbside.ingest import flatten
from kerbside.ingest.fleet import get_active_ids, get_watched_ids
from kerbside.network.lookups import filter_by_agency
from kerbside.operators.merge import keep_greatest, merge_rows
from kerbside.operators.partitioning import repartition_if_small
from kerbside.schemas import (
    DIRECTIONS,
    READINGS,
    ROUTES,
    SCHEDULES,
    STOPS,
    VALIDATION_READINGS,
    VEHICLES,
    WATCH_LIST,
)
from kerbside.session import run_concurrently
from kerbside.sources import feed
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize

_LATEST_FETCH_ORDER = ["fetched_at", "response_id"]

# Ordering used to deduplicate sightings; the greatest per vehicle is kept.
LATEST_SIGHTING_ORDER = ["fetched_at", "last_seen_active"]


def load_routes(database: Database, responses: DataFrame) -> None:
    """Upsert every listed route, with the title and bounds of its latest configuration."""
    _upsert_routes(database, *_get_listed_routes_and_configs(database, responses))


def load_network(database: Database, responses: DataFrame) -> None:
    """Upsert the listed routes with their directions and stops. Rows are never deleted."""
    listed_routes, configs = _get_listed_routes_and_configs(database, responses)
    # Break ties within a response by earliest entry, so a loop keeps its first visit to a stop.
    direction_order = [*_LATEST_FETCH_ORDER, -F.col("direction_index")]
    stop_order = [*direction_order, -F.col("stop_along_direction")]
    run_concurrently(
        database.spark,
        [
            lambda: _upsert_routes(database, listed_routes, configs),
            lambda: database.table(DIRECTIONS).upsert(
                flatten.directions(configs), direction_order
            ),
            lambda: database.table(STOPS).upsert(flatten.stops(configs), stop_order),
        ],
    )


def load_timetables(database: Database, responses: DataFrame) -> None:
    """Upsert timetables for known routes. Trailing rows from a longer, older version remain."""
    cells = flatten.timetable_cells(
        _filter_by_known_routes(database, responses, feed.SCHEDULE)
    )
    database.table(SCHEDULES).upsert(cells, prefer=["last_extracted", "response_id"])


def load_sightings(database: Database, responses: DataFrame) -> None:
    """Record when each vehicle was last seen in a snapshot of a known route."""
    database.table(VEHICLES).upsert(
        sightings(database, responses), prefer=LATEST_SIGHTING_ORDER
    )


def load_readings(
    database: Database, responses: DataFrame, as_of: date, active_days: int
) -> None:
    """Upsert the polled readings of vehicles seen within the last ``active_days`` days."""
    readings = get_active_vehicle_readings(database, responses, as_of, active_days)
    database.table(READINGS).upsert(readings, prefer=flatten.latest_poll_order())


def load_validation_readings(database: Database, responses: DataFrame) -> None:
    """Upsert the polled readings of watch-list vehicles into the validation table."""
    readings = get_watched_vehicle_readings(database, responses)
    database.table(VALIDATION_READINGS).upsert(
        readings, prefer=flatten.latest_poll_order()
    )


def expire_readings(database: Database, as_of: date, retention_days: int) -> None:
    """Delete readings older than the retention period.

    Readings with a null timestamp are retained, and the validation table is never purged.
    """
    database.table(READINGS).expire(get_lookback_start(as_of, retention_days))


def sightings(database: Database, responses: DataFrame) -> DataFrame:
    """Return every vehicle sighting in snapshots of known routes, with its ``fetched_at``."""
    snapshots = _filter_by_known_routes(database, responses, feed.ROUTE_SNAPSHOT)
    return flatten.fresh_readings(snapshots).select(
        "id", F.col("read_time").alias("last_seen_active"), "agency_tag", "fetched_at"
    )


def get_active_vehicle_readings(
    database: Database, responses: DataFrame, as_of: date, active_days: int
) -> DataFrame:
    """Return fresh readings from polls of recently active vehicles."""
    agency = database.agency()
    vehicles = get_active_ids(database.read(VEHICLES), agency, as_of, active_days)
    return _get_vehicle_readings(vehicles, filter_by_agency(responses, agency))


def get_watched_vehicle_readings(database: Database, responses: DataFrame) -> DataFrame:
    """Return fresh readings from polls of watch-list vehicles."""
    vehicles = get_watched_ids(database.read(WATCH_LIST))
    return _get_vehicle_readings(
        vehicles, filter_by_agency(responses, database.agency())
    )


def _get_vehicle_readings(vehicles: DataFrame, responses: DataFrame) -> DataFrame:
    polls = responses.filter(F.col("endpoint") == feed.VEHICLE_POLL)
    vehicle_ids = vehicles.select(F.col("id").alias("vehicle_id"))
    return flatten.fresh_readings(
        repartition_if_small(polls.join(vehicle_ids, "vehicle_id", "left_semi"))
    )


def _filter_by_routes(routes: DataFrame, responses: DataFrame) -> DataFrame:
    return responses.join(
        routes.select(F.col("tag").alias("route_tag")), "route_tag", "left_semi"
    )


def _filter_by_known_routes(
    database: Database, responses: DataFrame, endpoint: str
) -> DataFrame:
    agency = database.agency()
    agency_responses = filter_by_agency(responses, agency).filter(
        F.col("endpoint") == endpoint
    )
    return repartition_if_small(
        _filter_by_routes(
            filter_by_agency(database.read(ROUTES), agency), agency_responses
        )
    )


def _get_listed_routes_and_configs(
    database: Database, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the routes in the agency's route lists and the responses for those routes."""
    agency_responses = filter_by_agency(responses, database.agency())
    entry_order = [*_LATEST_FETCH_ORDER, -F.col("entry_index")]
    listed_routes = keep_greatest(
        flatten.listed_routes(agency_responses), ROUTES.key, entry_order
    )
    listed_routes = materialize(listed_routes.select(*ROUTES.columns))
    return listed_routes, _filter_by_routes(listed_routes, agency_responses)


def _upsert_routes(
    database: Database, listed_routes: DataFrame, configs: DataFrame
) -> None:
    bounds = keep_greatest(
        flatten.route_bounds(configs), ROUTES.key, _LATEST_FETCH_ORDER
    )
    routes = merge_rows(
        listed_routes, bounds.select(*ROUTES.columns), ROUTES.key, insert=False
    )
    database.table(ROUTES).upsert(routes)
