"""Model training and planning jobs that run on a directory of tables.

Jobs with a ``cutoff`` train only on data before it. Evaluation metrics for the later rows
are logged and appended as a JSON line in ``report_dir``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.models import forecasts, profiles, service_plan, synchronization
from kerbside.models.directions import infer_directions
from kerbside.network.graph import cluster_interchanges, read_positions
from kerbside.schemas import DIRECTIONS, PASSENGER_COUNTS, READINGS, SCHEDULES, STOPS
from kerbside.service.timetable import current_cells
from kerbside.session import run_concurrently
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize
from kerbside.trips.movement import summarise_trips
from kerbside.trips.visits import read_legs

DEFAULT_CUTOFF = datetime(2024, 1, 29)


def forecast_trip_duration(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    report_dir: str | None = None,
) -> DataFrame:
    """Forecast the duration of each post-cut-off trip from its direction and start time."""
    trips = summarise_trips(Database(spark, data_dir).read(READINGS))
    return forecasts.evaluate_trip_duration_forecast(trips, cutoff).report(
        "trip_duration", report_dir
    )


def forecast_leg_times(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    report_dir: str | None = None,
) -> DataFrame:
    """Forecast stop-to-stop times of post-cut-off trips, with a 90% upper prediction bound."""
    legs = read_legs(Database(spark, data_dir))
    return forecasts.evaluate_leg_time_forecast(legs, cutoff).report(
        "leg_times", report_dir
    )


def infer_missing_directions(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    report_dir: str | None = None,
) -> DataFrame:
    """Predict directions for untagged and post-cut-off readings from route, position and heading."""
    database = Database(spark, data_dir)
    evaluation = infer_directions(
        database.read(READINGS), database.read(DIRECTIONS), cutoff
    )
    return evaluation.report("directions", report_dir)


def cluster_direction_profiles(
    spark: SparkSession, data_dir: str, *, clusters: int = profiles.DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Cluster directions by daily usage pattern: all-day, rush-hour, evening, utility."""
    database = Database(spark, data_dir)
    hourly_profiles = profiles.build_hourly_profiles(
        database.read(READINGS), database.read(DIRECTIONS)
    )
    return profiles.cluster_profiles(hourly_profiles, clusters)


def improve_service_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle counts and skipped stops, per route and period, that minimise rider time.

    The fleet size never increases in any period. Demand comes from the ``passenger_counts`` table.
    """
    database = Database(spark, data_dir)
    directions = database.read(DIRECTIONS)
    stops = database.read(STOPS)

    def read_service() -> DataFrame:
        return service_plan.summarise_current_service(
            summarise_trips(database.read(READINGS)), directions
        )

    def read_ridership() -> DataFrame:
        return materialize(
            service_plan.compute_stop_ridership(stops, database.read(PASSENGER_COUNTS))
        )

    service, ridership = run_concurrently(spark, [read_service, read_ridership])
    return service_plan.optimise_service(service, directions, stops, ridership)


def synchronize_transfers(
    spark: SparkSession,
    data_dir: str,
    *,
    service_class: str = "wkd",
    max_regret: float = 0.05,
) -> DataFrame:
    """Compute a timetable shift of a few minutes per route to reduce waits at interchanges.

    Further single-route shifts could improve the saving by at most the fraction ``max_regret``.
    """
    database = Database(spark, data_dir)
    cells = current_cells(database.read(SCHEDULES)).filter(
        F.col("service_class") == service_class
    )
    stop_times = synchronization.collect_interchange_times(
        cells, cluster_interchanges(read_positions(database))
    )
    return synchronization.optimise_route_shifts(stop_times, max_regret)
