"""Optimise the service plan to minimise total rider time without adding vehicles.

Two kinds of change are allowed in each period of the day:

* Reallocating vehicles between routes. Wait time is a route's trip time divided by its vehicle count.
* Skipping stops, but never a terminus or two consecutive stops. This saves time for through
  riders and adds a walk for those who board or alight there.

The two costs are independent, and each is minimised exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.times import period_of_day
from kerbside.network.lookups import get_direction_routes
from kerbside.operators.joins import look_up
from kerbside.operators.ordering import Ordering
from kerbside.service.usage import count_concurrent_trips
from kerbside.sources.scratch import materialize

# For a skipped stop: the time saved per through rider, and added per rider who would have used it.
STOP_DELAY_S = 20
EXTRA_WALK_S = 240

SERVICE_KEYS = ["route_tag", "period"]

_DIRECTION_PERIOD_KEYS = ["direction_tag", "period"]
_ALLOCATION_ORDERING = Ordering(keys=["period"], order=["loss", "route_tag", "vehicle"])


def summarise_current_service(trips: DataFrame, directions: DataFrame) -> DataFrame:
    """Return mean ``trip_s`` and peak ``old_vehicles`` per route and period, across all dates."""
    return (
        count_concurrent_trips(trips, directions)
        .groupBy("route_tag", period_of_day("time").alias("period"))
        .agg(
            F.avg("duration_s").alias("trip_s"),
            F.max("under_way").alias("old_vehicles"),
        )
    )


def compute_stop_ridership(stops: DataFrame, passenger_counts: DataFrame) -> DataFrame:
    """Sum the riders ``boarding`` and ``alighting`` at each stop, by boarding period.

    Only positive counts for forward travel along a single direction are treated as valid.
    """
    stop_structs = _select_stop_sequence(stops).select(F.struct("*").alias("stop"))
    rides = passenger_counts.filter(F.col("riders") > 0).dropna(subset=["hour_start"])
    for end in ("from", "to"):
        rides = rides.join(
            stop_structs.toDF(end), F.col(f"{end}_stop_key") == F.col(f"{end}.stop_key")
        )
    same_direction = F.col("from.direction_tag") == F.col("to.direction_tag")
    riders = F.col("riders").cast("long")
    alights = F.col("alights")
    return (
        rides.filter(same_direction & (F.col("from.position") < F.col("to.position")))
        .select("*", F.posexplode(F.array("from", "to")).alias("alights", "stop"))
        .select(
            "stop.*", period_of_day("hour_start").alias("period"), "alights", "riders"
        )
        .groupBy(*_DIRECTION_PERIOD_KEYS, "position", "stop_key")
        .agg(
            F.sum(riders * (1 - alights)).alias("boarding"),
            F.sum(riders * alights).alias("alighting"),
        )
    )


def optimise_service(
    service: DataFrame, directions: DataFrame, stops: DataFrame, ridership: DataFrame
) -> DataFrame:
    """Add rider counts, the optimal plan, and the old and new rider time costs to ``service``.

    ``service`` comes from ``summarise_current_service``. ``ridership`` comes from
    ``compute_stop_ridership`` and is read several times.
    """
    routes = get_direction_routes(directions)
    riders = (
        ridership.join(routes, "direction_tag")
        .groupBy(*SERVICE_KEYS)
        .agg(F.sum("boarding"))
    )
    skipped_keys = F.sort_array(F.flatten(F.collect_list("keys"))).alias("skipped")
    grouped_skips = (
        select_stops_to_skip(stops, ridership)
        .join(routes, "direction_tag")
        .groupBy(*SERVICE_KEYS)
    )
    demand = service.join(
        riders.toDF(*SERVICE_KEYS, "riders"), SERVICE_KEYS, "left"
    ).fillna({"riders": 0})

    base_wait = F.col("riders") * F.col("trip_s")
    return (
        allocate_vehicles(materialize(demand))
        .join(
            grouped_skips.agg(skipped_keys, F.sum("gain").alias("gain")),
            SERVICE_KEYS,
            "left",
        )
        .select(
            *SERVICE_KEYS,
            "trip_s",
            "riders",
            "old_vehicles",
            "new_vehicles",
            F.coalesce("skipped", F.array()).alias("skipped_stops"),
            (base_wait / F.col("old_vehicles")).alias("old_cost_s"),
            (base_wait / F.col("new_vehicles") - F.zeroifnull("gain")).alias(
                "new_cost_s"
            ),
        )
    )


def allocate_vehicles(demand: DataFrame) -> DataFrame:
    """Add ``new_vehicles``: the allocation of each period's fleet that minimises total wait time.

    Every route keeps one vehicle. Its k-th vehicle saves ``riders * trip_s / (k * (k - 1))``, which
    decreases with k, so the rest are allocated greedily by marginal saving. A route's candidates
    are capped at its square root rule allocation for a fleet with one extra vehicle per route,
    which bounds the candidate count to a few times the fleet size. Periods without riders are
    left unchanged.
    """
    base_wait = F.col("riders") * F.col("trip_s")
    vehicle = F.col("vehicle")
    fleet_size = F.sum("old_vehicles")
    num_routes = F.count("*")
    period_stats = demand.groupBy("period").agg(
        (fleet_size - num_routes).alias("spare"),
        F.try_divide(fleet_size + num_routes, F.sum(F.sqrt(base_wait))).alias("rate"),
    )
    with_stats = look_up(demand, period_stats, "period")
    max_vehicles = F.floor(F.sqrt(base_wait) * F.col("rate")) + 2
    candidates = materialize(
        with_stats.filter(base_wait > 0)
        .withColumn("vehicle", F.explode(F.sequence(F.lit(2), max_vehicles)))
        .select(
            *SERVICE_KEYS,
            "spare",
            vehicle,
            (-base_wait / (vehicle * (vehicle - 1))).alias("loss"),
        )
    )
    ranked = _ALLOCATION_ORDERING.with_position(
        _ALLOCATION_ORDERING.prepare(candidates), "rank"
    )
    allocated = (
        ranked.filter(F.col("rank") <= F.col("spare")).groupBy(*SERVICE_KEYS).count()
    )
    new_vehicles = F.when(F.col("rate").isNull(), F.col("old_vehicles")).otherwise(
        F.zeroifnull("count") + 1
    )
    return with_stats.join(allocated, SERVICE_KEYS, "left").select(
        *demand.columns, new_vehicles.alias("new_vehicles")
    )


def select_stops_to_skip(stops: DataFrame, ridership: DataFrame) -> DataFrame:
    """Return the optimal stop ``keys`` to skip and the resulting ``gain``, per direction and period.

    A single dynamic programming pass over the positions with positive gain tracks the best solution
    so far and the best one that still serves the latest position. Each window partition and group
    holds the stops of only one direction.
    """
    position = F.col("position")
    stop_window = Window.partitionBy(*_DIRECTION_PERIOD_KEYS).orderBy(position)

    def over_range(agg_expr: Column, lower: int, upper: int) -> Column:
        return agg_expr.over(stop_window.rangeBetween(lower, upper))

    start = Window.unboundedPreceding
    through_riders = over_range(F.sum("boarding"), start, -1) - over_range(
        F.sum("alighting"), start, 0
    )
    is_intermediate = (over_range(F.count("*"), -1, -1) > 0) & (
        over_range(F.count("*"), 1, 1) > 0
    )
    gain = STOP_DELAY_S * through_riders - EXTRA_WALK_S * (
        F.col("boarding") + F.col("alighting")
    )
    candidates = (
        look_up(
            _select_stop_sequence(stops),
            ridership.select(*_DIRECTION_PERIOD_KEYS).distinct(),
            "direction_tag",
        )
        .join(ridership, [*_DIRECTION_PERIOD_KEYS, "position", "stop_key"], "left")
        .fillna({"boarding": 0, "alighting": 0})
        .withColumn("gain", F.when(is_intermediate, gain))
        .filter(F.col("gain") > 0)
        .groupBy(*_DIRECTION_PERIOD_KEYS, position)
        .agg(F.sum("gain").alias("gain"), F.collect_list("stop_key").alias("keys"))
    )

    def make_solution(gain: Column, keys: Column) -> Column:
        return F.struct(gain.alias("gain"), keys.alias("keys"))

    def make_state(
        best: Column, best_if_served: Column, last_position: Column
    ) -> Column:
        return F.struct(
            best.alias("best"),
            best_if_served.alias("served"),
            last_position.alias("latest"),
        )

    def update_state(acc: Column, candidate: Column) -> Column:
        best = acc["best"]
        is_adjacent = candidate["position"] == acc["latest"] + 1
        previous = F.when(is_adjacent, acc["served"]).otherwise(best)
        with_skip = make_solution(
            previous["gain"] + candidate["gain"],
            F.concat(previous["keys"], candidate["keys"]),
        )
        new_best = F.when(with_skip["gain"] > best["gain"], with_skip).otherwise(best)
        return make_state(new_best, best, candidate["position"])

    no_skips = make_solution(F.lit(0).cast("long"), F.array().cast("array<string>"))
    sorted_stops = F.sort_array(F.collect_list(F.struct(position, "gain", "keys")))
    best = F.aggregate(
        sorted_stops,
        make_state(no_skips, no_skips, F.lit(None).cast("long")),
        update_state,
    )["best"]
    return (
        candidates.groupBy(*_DIRECTION_PERIOD_KEYS)
        .agg(best.alias("best"))
        .select(*_DIRECTION_PERIOD_KEYS, "best.*")
    )


def _select_stop_sequence(stops: DataFrame) -> DataFrame:
    position = F.col("stop_along_direction").cast("long").alias("position")
    return stops.select("direction_tag", position, "stop_key").dropna()
