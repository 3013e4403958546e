"""Greedy one-to-one matching of events from two tables, closest timestamps first.

Candidate pairs are never enumerated. Events with the same key, side and timestamp form an
*instant*, and the closest left and right instants with unmatched events are always adjacent in
time. Each task uses this to match one *tile*: a key and a time bucket, initially one day. Instants
whose match could depend on a neighbouring bucket are left unresolved, and those few are matched in
a later pass with wider buckets and different boundaries.
"""

import heapq
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.times import MICROS_PER_SECOND
from kerbside.operators.partitioning import get_shuffle_partitions
from kerbside.sources.scratch import materialize, materialize_and_measure

_DAY_MICROS = 86_400 * MICROS_PER_SECOND
_SPAN_GROWTH_FACTOR = 8

# A flow matches ``count`` events of a left and a right instant, starting at the given ranks. A row
# with only one side set represents an instant's unmatched events.
_FLOW_COLS = ["left", "left_rank", "right", "right_rank", "count"]


def pair_closest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
    tolerance_s: int,
) -> DataFrame:
    """Full outer join on ``keys``, matching rows one to one by nearest timestamp.

    Each order lists that side's timestamp column, which must be non-null, followed by its
    tie-breakers. Pairs at most ``tolerance_s`` apart are matched greedily by time difference, then
    left order, then right order, skipping rows that are already matched. Null keys never match.
    The two sides must have no columns in common other than the join keys.
    """

    def add_rank(df: DataFrame, side: str, order: Sequence[str]) -> DataFrame:
        # Each window partition holds the events of a single instant.
        rank = F.row_number().over(Window.partitionBy(*keys, order[0]).orderBy(*order))
        new_cols = {
            f"_{side}": F.unix_micros(order[0]),
            f"_{side}_rank": rank.cast("long"),
        }
        return materialize(df.withColumns(new_cols))

    def to_instants(df: DataFrame, side: str) -> DataFrame:
        counts = (
            df.dropna(subset=keys).groupBy(*keys, F.col(f"_{side}").alias(side)).count()
        )
        return counts.withColumn(f"{side}_rank", F.lit(1).cast("long"))

    keys = list(keys)
    left = add_rank(left, "left", left_order)
    right = add_rank(right, "right", right_order)
    instants = to_instants(left, "left").unionByName(
        to_instants(right, "right"), allowMissingColumns=True
    )
    rank_offset = F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    pairs = (
        _compute_flows(
            instants.select(*keys, *_FLOW_COLS), keys, tolerance_s * MICROS_PER_SECOND
        )
        .withColumn("step", rank_offset)
        .withColumns(
            {rank: F.col(rank) + F.col("step") for rank in ("left_rank", "right_rank")}
        )
        .select(*keys, *(F.col(name).alias(f"_{name}") for name in _FLOW_COLS[:-1]))
    )
    return (
        left.join(pairs, [*keys, "_left", "_left_rank"], "left")
        .join(right, [*keys, "_right", "_right_rank"], "full")
        .drop(*(f"_{name}" for name in _FLOW_COLS[:-1]))
    )


def _compute_flows(instants: DataFrame, keys: list[str], tolerance: int) -> DataFrame:
    schema, span, flows = instants.schema.toNullable(), _DAY_MICROS, []
    is_flow = F.col("left").isNotNull() & F.col("right").isNotNull()
    while True:
        # First-pass boundaries fall at 03:00, where they leave the fewest instants unresolved.
        timestamp = F.coalesce("left", "right")
        offset = span // 8
        tiles = instants.withColumn(
            "start", timestamp - F.pmod(timestamp - offset, F.lit(span))
        )
        tiles = tiles.repartition(
            get_shuffle_partitions(tiles), *keys, "start"
        ).groupBy(*keys, "start")

        def pair_group(key: tuple, table: pa.Table) -> pa.Table:
            *key_values, start = key
            rows = _pair_tile(
                table.select(_FLOW_COLS).to_pylist(), start.as_py(), span, tolerance
            )
            columns = [
                pa.array([row.get(name) for row in rows], pa.int64())
                for name in _FLOW_COLS
            ]
            return pa.table(
                [*(pa.repeat(k, len(rows)) for k in key_values), *columns], schema.names
            )

        result_df, metrics = materialize_and_measure(
            tiles.applyInArrow(pair_group, schema), in_doubt=F.count_if(~is_flow)
        )
        flows.append(result_df.filter(is_flow))
        if not metrics["in_doubt"]:
            return reduce(DataFrame.union, flows)
        instants, span = result_df.filter(~is_flow), span * _SPAN_GROWTH_FACTOR


def _pair_tile(
    instants: list[dict], start: int, span: int, tolerance: int
) -> list[dict]:
    """Return the flows that cannot be affected by other tiles, plus the unresolved instants.

    The tile boundaries are sentinels that start out unresolved. An instant becomes unresolved if
    it is at least as close to an unresolved entry as to its candidate match.
    """
    records = [
        {name: value for name, value in row.items() if value is not None}
        for row in instants
    ]
    nodes = [{}, *sorted(records, key=_get_timestamp), {}]
    timestamps = [start - 1, *map(_get_timestamp, nodes[1:-1]), start + span]
    prev_idx = list(range(-1, len(nodes)))
    next_idx = list(range(1, len(nodes) + 1))
    unresolved, candidates, flows = {0, len(nodes) - 1}, [], []

    def push_candidate(i: int, j: int) -> None:
        if (
            0 <= i
            and j < len(nodes)
            and (gap := timestamps[j] - timestamps[i]) <= tolerance
        ):
            if unresolved_count := (i in unresolved) + (j in unresolved):
                if unresolved_count == 1:
                    heapq.heappush(candidates, (gap, (), i, j))
            elif {"left", "right"} <= (pair := nodes[i] | nodes[j]).keys():
                heapq.heappush(candidates, (gap, (pair["left"], pair["right"]), i, j))

    for i in range(len(nodes) - 1):
        push_candidate(i, i + 1)
    while candidates:
        *_, i, j = heapq.heappop(candidates)
        if next_idx[i] != j or {i, j} <= unresolved:
            continue
        if i in unresolved or j in unresolved:
            unresolved |= {i, j}
            push_candidate(prev_idx[i], i)
            push_candidate(j, next_idx[j])
            continue
        match_count = min(nodes[i]["count"], nodes[j]["count"])
        flows.append(nodes[i] | nodes[j] | {"count": match_count})
        for node in (nodes[i], nodes[j]):
            node["count"] -= match_count
            node["left_rank" if "left" in node else "right_rank"] += match_count
        low = i if nodes[i]["count"] else prev_idx[i]
        high = j if nodes[j]["count"] else next_idx[j]
        next_idx[i] = None
        if high != j:
            next_idx[j] = None
        next_idx[low], prev_idx[high] = high, low
        push_candidate(low, high)
    return [*flows, *(nodes[idx] for idx in sorted(unresolved)[1:-1])]


def _get_timestamp(instant: dict) -> int:
    return instant.get("left", instant.get("right"))
