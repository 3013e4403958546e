"""Service analysis queries over a directory of tables."""

import math
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.network.graph import read_positions, find_walking_connections
from kerbside.schemas import DIRECTIONS, READINGS, SCHEDULES, STOPS
from kerbside.service import delivery, timetable, travel_times, usage, waits
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize_and_measure, new_scratch_path
from kerbside.trips.movement import summarise_trips
from kerbside.trips.segmentation import trip_readings
from kerbside.trips.tracks import Tracks
from kerbside.trips.visits import filter_visits, read_legs, read_visits, stop_times


def travel_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel-time statistics per stop-to-stop link, day type and hour."""
    return travel_times.compute_link_distributions(read_legs(Database(spark, data_dir)))


def approx_travel_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly quantiles of leg travel time, per direction and network-wide."""
    return travel_times.compute_hourly_quantiles(read_legs(Database(spark, data_dir)))


def update_travel_time_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    day: date | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge legs into the travel-time histograms stored in the ``target`` database directory.

    Pass a completed ``day`` for an incremental update, such as a nightly run, which reads little
    more than that day's data. Otherwise all dates are backfilled in batches from a single pass
    over the readings. Both modes produce the same table for the same dates.
    """
    legs, metrics = materialize_and_measure(
        read_legs(Database(spark, data_dir), day),
        dates=F.collect_set(F.to_date("depart_time")),
    )
    stats_db = Database(spark, target or new_scratch_path(spark, "statistics"))
    stats_db.create_missing([travel_times.TRAVEL_TIME_STATS])
    dates = [day] if day else sorted(metrics["dates"])
    for batch in batched(dates, math.ceil(len(dates) / batches) or 1):
        travel_times.merge_into_stats(stats_db, legs, batch)
    return travel_times.read_stats(stats_db)


def ride_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, p50 and p90 ride times for each origin-destination pair in a direction."""
    return travel_times.compute_ride_times(read_visits(Database(spark, data_dir)))


def transit_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin end-to-end trip durations per direction and start hour for a ridgeline chart."""
    trips = summarise_trips(Database(spark, data_dir).read(READINGS))
    return travel_times.build_trip_time_histogram(trips)


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways, bunching counts and expected wait time per stop and hour."""
    return waits.headways(read_visits(Database(spark, data_dir)))


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait times for transfers between routes at the same or a nearby stop."""
    source = Database(spark, data_dir)
    connections = find_walking_connections(read_positions(source))
    return waits.transfers(read_visits(source), source.read(DIRECTIONS), connections)


def scheduled_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current timetable's service span and maximum headway per timed stop."""
    schedule = timetable.current_cells(Database(spark, data_dir).read(SCHEDULES))
    return timetable.compute_service_spans(schedule)


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, on-time and late stop visits per route and day."""
    return timetable.summarise_punctuality(
        _load_visit_delays(Database(spark, data_dir))
    )


def timetable_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and observed running times between timed stops by period of day."""
    return timetable.compute_running_times(
        _load_visit_delays(Database(spark, data_dir))
    )


def service_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile scheduled runs with observed trips, labelling rows operated, missed or extra."""
    source = Database(spark, data_dir)
    schedule = timetable.current_cells(source.read(SCHEDULES))
    trips = summarise_trips(source.read(READINGS))
    return delivery.reconcile_trips(schedule, trips, source.read(DIRECTIONS))


def delivery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of scheduled runs operated and the on-time count per route and day."""
    return delivery.compute_delivery_rates(service_delivery(spark, data_dir))


def vehicle_duties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duty span, trips, routes, service time and layover time per vehicle and day."""
    source = Database(spark, data_dir)
    return usage.summarise_vehicle_duties(
        summarise_trips(source.read(READINGS)), source.read(DIRECTIONS)
    )


def peak_vehicles_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service time and peak vehicle requirement per route and day."""
    source = Database(spark, data_dir)
    return usage.compute_vehicle_demand(
        summarise_trips(source.read(READINGS)), source.read(DIRECTIONS)
    )


def direction_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by start time to distinguish main directions from utility and rush-hour runs."""
    source = Database(spark, data_dir)
    return usage.summarise_direction_usage(
        summarise_trips(source.read(READINGS)), source.read(DIRECTIONS)
    )


def _load_visit_delays(source: Database) -> DataFrame:
    directions = source.read(DIRECTIONS)
    schedule = timetable.current_cells(source.read(SCHEDULES))
    timed_stops = timetable.filter_timed_stops(source.read(STOPS), schedule)
    visits = filter_visits(
        stop_times(Tracks.from_readings(source.read(READINGS)), directions, timed_stops)
    )
    return timetable.compute_visit_delays(visits, directions, schedule)
