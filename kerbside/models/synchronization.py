"""Shift each route's timetable by a few minutes to reduce transfer wait times.

The wait between two routes depends only on their relative shift. The timetable is therefore read
once into a small table of waits per pair of connecting routes, and the search runs on that table.

The search partitions routes by their main interchange into blocks of bounded size. In each
iteration, every block runs coordinate descent on its own routes, holding all other routes fixed.
If the blocks' updates cancel out each other's gains, fewer are applied, down to the best block
alone. Every iteration thus reduces the total wait, and the search stops once single-route changes
offer little further improvement.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import look_up
from kerbside.operators.partitioning import get_shuffle_partitions
from kerbside.session import get_group_limit
from kerbside.sources.scratch import materialize, materialize_and_measure

MAX_SHIFT_MIN = 10
# The minimum transfer time, and the cap applied to each wait.
CHANGE_MS, LONGEST_WAIT_MS = 120_000, 1_800_000

_MS_PER_MINUTE = 60_000
_SHIFTS = range(-MAX_SHIFT_MIN, MAX_SHIFT_MIN + 1)
# Possible shifts of the second route in a pair relative to the first.
_RELATIVE_SHIFTS = range(-2 * MAX_SHIFT_MIN, 2 * MAX_SHIFT_MIN + 1)


def collect_interchange_times(cells: DataFrame, clusters: DataFrame) -> DataFrame:
    """Collect the distinct scheduled stop ``times`` per cluster and route for one service day."""
    grouped = cells.join(clusters, "stop_tag").groupBy("cluster_id", "route_tag")
    return grouped.agg(F.sort_array(F.collect_set("epoch_time")).alias("times"))


def optimise_route_shifts(stop_times: DataFrame, max_regret: float) -> DataFrame:
    """Return each route's ``shift_min``, outgoing ``transfers``, and their old and new wait times.

    Each stop time counts as one transfer to every other route in its cluster. A route's regret is
    the additional saving available from changing only its own shift. Total regret is at most the
    fraction ``max_regret`` of the plan's saving. The result is deterministic.
    """
    stop_times = materialize(stop_times)
    pairs = _compute_route_pair_waits(stop_times)
    plan, metrics = _evaluate_plan(pairs, _build_initial_plan(stop_times, pairs))
    for iteration in itertools.count():
        if (metrics["regret"] or 0) <= max_regret * (metrics["saving"] or 0):
            break
        proposals = _propose_shifts(pairs, plan, iteration)
        best_block = proposals.agg(F.max(F.struct("gain", "block"))["block"]).scalar()
        for attempt in itertools.count():
            is_sampled = F.xxhash64("block", F.lit(iteration)) % 2**attempt == 0
            shift = F.when(
                is_sampled | (F.col("block") == best_block), F.col("proposed")
            )
            candidate_plan = plan.join(proposals, "route_tag").withColumn(
                "shift", F.coalesce(shift, "shift")
            )
            candidate_plan, candidate_metrics = _evaluate_plan(pairs, candidate_plan)
            if candidate_metrics["saving"] > metrics["saving"]:
                plan, metrics = candidate_plan, candidate_metrics
                break

    routes = (
        stop_times.select("route_tag")
        .distinct()
        .join(plan, "route_tag", "left")
        .fillna(0)
    )
    shift = F.col("shift").cast("int").alias("shift_min")
    return routes.select("route_tag", shift, "transfers", "old_wait_ms", "new_wait_ms")


def _compute_route_pair_waits(stop_times: DataFrame) -> DataFrame:
    """Compute one-way (``waits``) and two-way (``both``) waits per route pair and relative shift."""
    cluster_routes = stop_times.select("cluster_id", "route_tag")
    # A large interchange explodes a small input into many pairs, so repartition its routes first.
    route_lists = cluster_routes.groupBy("cluster_id").agg(
        F.collect_list("route_tag").alias("others")
    )
    cluster_pairs = (
        look_up(stop_times, route_lists.filter(F.size("others") > 1), "cluster_id")
        .repartition(get_shuffle_partitions(stop_times), "cluster_id", "route_tag")
        .select("cluster_id", "route_tag", "times", F.explode("others").alias("other"))
        .filter(F.col("other") != F.col("route_tag"))
        .join(stop_times.toDF("cluster_id", "other", "onward"), ["cluster_id", "other"])
        .withColumn(
            "waits",
            F.arrow_udf(_compute_waits_by_relative_shift, "array<long>")(
                "times", "onward"
            ),
        )
    )
    waits = F.array(
        *(F.sum(F.col("waits")[i]) for i in range(len(_RELATIVE_SHIFTS)))
    ).alias("waits")
    transfers = F.sum(F.size("times")).alias("transfers")
    pairs = materialize(
        cluster_pairs.groupBy("route_tag", "other").agg(transfers, waits)
    )
    reverse_pairs = pairs.select("route_tag", "other", F.reverse("waits")).toDF(
        "other", "route_tag", "back"
    )
    two_way_waits = F.zip_with(
        "waits", "back", lambda forward, reverse: forward + reverse
    ).alias("both")
    return materialize(
        pairs.join(reverse_pairs, ["route_tag", "other"]).select(
            *pairs.columns, two_way_waits
        )
    )


def _compute_waits_by_relative_shift(times: pa.Array, onward: pa.Array) -> pa.Array:
    relative_shifts_ms = np.array(_RELATIVE_SHIFTS)[:, None] * _MS_PER_MINUTE
    waits = []
    for arrivals, departures in zip(times, onward):
        shifted_arrivals = arrivals.values.to_numpy() - relative_shifts_ms
        padded_departures = np.append(
            departures.values.to_numpy().astype(np.int64), 1 << 62
        )
        next_departures = padded_departures[
            np.searchsorted(padded_departures, shifted_arrivals + CHANGE_MS)
        ]
        waits.append(
            np.minimum(next_departures - shifted_arrivals, LONGEST_WAIT_MS).sum(axis=1)
        )
    return pa.array(waits)


def _build_initial_plan(stop_times: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each connecting route with a zero shift, its ``hub`` and the hub's number of ``blocks``."""
    cluster_sizes = stop_times.groupBy("cluster_id").count()
    hub = F.max(F.struct("count", "cluster_id"))["cluster_id"].alias("hub")
    hubs = (
        look_up(stop_times, cluster_sizes, "cluster_id").groupBy("route_tag").agg(hub)
    )
    routes = hubs.join(pairs.groupBy("route_tag").count(), "route_tag")
    blocks = F.ceil(
        F.sum("count")
        * len(_RELATIVE_SHIFTS)
        / get_group_limit(stop_times.sparkSession)
    ).alias("blocks")
    with_block_counts = look_up(routes, routes.groupBy("hub").agg(blocks), "hub")
    return materialize(with_block_counts.withColumn("shift", F.lit(0).cast("long")))


def _with_shifts(pairs: DataFrame, plan: DataFrame) -> DataFrame:
    route_shifts = plan.select("route_tag", "hub", "blocks", "shift")
    other_shifts = plan.select("route_tag", "shift").toDF("other", "other_shift")
    return pairs.join(other_shifts, "other").join(route_shifts, "route_tag")


def _evaluate_plan(pairs: DataFrame, plan: DataFrame) -> tuple[DataFrame, dict]:
    """Return the plan with per-route wait times, and its total ``saving`` and ``regret``."""

    def sum_waits(waits_col: str, relative_shift: Column) -> Column:
        return F.sum(
            F.col(waits_col)[(relative_shift - _RELATIVE_SHIFTS.start).cast("int")]
        )

    other_shift = F.col("other_shift")
    route_shift = F.col("shift")
    min_wait = F.least(*(sum_waits("both", other_shift - shift) for shift in _SHIFTS))
    routes = _with_shifts(pairs, plan).groupBy("route_tag", "hub", "blocks", "shift")
    return materialize_and_measure(
        routes.agg(
            F.sum("transfers").alias("transfers"),
            sum_waits("waits", F.lit(0)).alias("old_wait_ms"),
            sum_waits("waits", other_shift - route_shift).alias("new_wait_ms"),
            (sum_waits("both", other_shift - route_shift) - min_wait).alias("regret"),
        ),
        saving=F.sum(F.col("old_wait_ms") - F.col("new_wait_ms")),
        regret=F.sum("regret"),
    )


def _propose_shifts(pairs: DataFrame, plan: DataFrame, iteration: int) -> DataFrame:
    """Return each route's ``block``, its ``proposed`` shift, and the block's expected ``gain``."""
    bucket = F.pmod(F.xxhash64("route_tag", F.lit(iteration)), F.col("blocks"))
    rows = _with_shifts(pairs, plan).select(
        F.xxhash64("hub", bucket).alias("block"),
        "route_tag",
        "shift",
        "other",
        "other_shift",
        "both",
    )
    schema = "route_tag string, block long, proposed long, gain long"
    return materialize(
        rows.groupBy("block").applyInArrow(_run_coordinate_descent, schema)
    )


def _run_coordinate_descent(rows: pa.Table) -> pa.Table:
    """Optimise a block's shifts one route at a time until no route can improve."""
    rows = rows.sort_by("route_tag").combine_chunks()
    encoded_tags = pa.concat_arrays(
        [*rows["route_tag"].chunks, *rows["other"].chunks]
    ).dictionary_encode()
    route_ids, other_ids = np.split(encoded_tags.indices.to_numpy(), 2)
    shifts = np.zeros(len(encoded_tags.dictionary), np.int64)
    shifts[other_ids], shifts[route_ids] = rows["other_shift"], rows["shift"]
    wait_matrix = rows["both"].chunk(0).flatten().to_numpy().reshape(len(rows), -1)
    pair_indices_by_route = np.split(
        np.arange(len(rows)), np.flatnonzero(np.diff(route_ids)) + 1
    )

    # Break ties by the smallest absolute shift.
    candidate_shifts = sorted(_SHIFTS, key=abs)
    gain = 0
    previous_gain = None
    while gain != previous_gain:
        previous_gain = gain
        for route_id, pair_indices in enumerate(pair_indices_by_route):
            relative_shifts = shifts[other_ids[pair_indices], None] - candidate_shifts
            costs = wait_matrix[
                pair_indices[:, None], relative_shifts - _RELATIVE_SHIFTS.start
            ].sum(axis=0)
            if regret := costs[candidate_shifts.index(shifts[route_id])] - costs.min():
                shifts[route_id], gain = candidate_shifts[costs.argmin()], gain + regret

    num_routes = len(pair_indices_by_route)
    key_columns = {
        "route_tag": encoded_tags.dictionary[:num_routes],
        "block": rows["block"][:num_routes],
    }
    return pa.table(
        key_columns
        | {"proposed": shifts[:num_routes], "gain": np.full(num_routes, gain)}
    )
