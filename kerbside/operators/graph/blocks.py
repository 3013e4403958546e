"""Graph searches that iterate block by block instead of edge by edge.

Transit networks have a large diameter, so advancing one edge per Spark job would take hundreds of
jobs. The edges are instead range-partitioned by ``place`` into blocks of bounded size. In each
superstep, every block that received a message converges locally and sends new messages across its
boundaries. The number of supersteps is the number of boundaries on a path, not its edge count.

Edges, messages and state are all partitioned by block on disk, so a superstep reads only the files
of active blocks. An active block's state is replaced, so it does not accumulate across supersteps.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.joins import look_up
from kerbside.session import get_group_limit
from kerbside.sources.scratch import materialize, new_scratch_path, write_and_measure

MIN_BLOCKS = 4


@dataclass(frozen=True)
class BlockedGraph:
    """A graph whose edges are partitioned into blocks.

    Attributes:
        edges: Each edge with its ``block`` and ``dst_block``, the home block of its destination.
            A hub's edges may span several blocks. Its home block then has a self-loop of ``cost``
            0 for each of the other blocks, with that block as the ``dst_block``.
        homes: The home (first) ``block`` of each ``node`` that has outgoing edges.
    """

    edges: DataFrame
    homes: DataFrame

    @classmethod
    def cut(cls, edges: DataFrame, min_blocks: int = MIN_BLOCKS) -> "BlockedGraph":
        """Partition materialized edges (``src``, ``dst``, ``cost``, ``place``, other columns)."""
        spark = edges.sparkSession
        # A block can be up to 1.5 times the mean size.
        num_blocks = max(
            min_blocks, math.ceil(1.5 * edges.count() / get_group_limit(spark) + 0.5)
        )
        blocked_edges = materialize(_assign_blocks(edges, num_blocks))

        range_aggs = [F.min("block").alias("block"), F.max("block").alias("last")]
        block_ranges = blocked_edges.groupBy("src").agg(*range_aggs)
        home_blocks = block_ranges.select(F.col("src").alias("node"), "block")
        hubs = block_ranges.filter(F.col("last") > F.col("block")).select(
            "src", "block"
        )
        forwarding_edges = (
            look_up(
                blocked_edges.select("src", F.col("block").alias("dst_block")),
                hubs,
                "src",
            )
            .filter(F.col("dst_block") != F.col("block"))
            .distinct()
            .withColumns({"dst": F.col("src"), "cost": F.lit(0)})
        )
        routed_edges = (
            look_up(blocked_edges, home_blocks.toDF("dst", "dst_block"), "dst", "left")
            .withColumn("dst_block", F.coalesce("dst_block", "block"))
            .unionByName(forwarding_edges, allowMissingColumns=True)
        )
        edges_path = new_scratch_path(spark, "edges")
        routed_edges.repartition("block").write.partitionBy("block").parquet(edges_path)
        return cls(
            spark.read.schema(routed_edges.schema).parquet(edges_path), home_blocks
        )

    def settle(
        self,
        messages: DataFrame,
        superstep: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Run supersteps until no messages remain, and return the final state of all blocks.

        Each row has a ``block`` and is either a message to it (``offer`` is true) or part of its
        state. ``superstep`` receives the edges and rows of the blocks with pending messages. It
        returns their complete new state and their outgoing messages.
        """
        spark = messages.sparkSession
        schema = messages.schema.toNullable()
        partition_key = F.concat(
            F.when(F.col("offer"), "offers").otherwise("state"), "block"
        )

        def read_partitions(paths: list[str]) -> DataFrame:
            empty_df = spark.range(0).select().to(schema)
            return spark.read.schema(schema).parquet(*paths) if paths else empty_df

        step_df, state_paths = messages, {}
        while True:
            step_path = new_scratch_path(spark, "step")
            metrics = write_and_measure(
                step_df.withColumn("shelf", partition_key),
                lambda df: df.write.partitionBy("shelf").parquet(step_path),
                offered=F.collect_set(F.when(F.col("offer"), F.col("block"))),
                changed=F.collect_set(F.when(~F.col("offer"), F.col("block"))),
            )
            state_paths |= {
                block: f"{step_path}/shelf=state{block}" for block in metrics["changed"]
            }
            if not (active_blocks := metrics["offered"]):
                return read_partitions(list(state_paths.values()))
            input_paths = [
                f"{step_path}/shelf=offers{block}" for block in active_blocks
            ]
            input_paths += [
                state_paths[block] for block in active_blocks if block in state_paths
            ]
            step_df = superstep(
                self.edges.filter(F.col("block").isin(active_blocks)),
                read_partitions(input_paths),
            )


def _assign_blocks(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Replace ``place`` with ``block``, choosing boundaries that keep the edge cut small.

    The edges are range-partitioned by ``place`` into equal slices. Every second slice is split
    between its two adjacent blocks at the point crossed by the fewest edges, so boundaries tend to
    fall between towns rather than within one.
    """
    range_partitioned = edges.repartitionByRange(
        2 * num_blocks - 1, "place", "src", "dst"
    )
    sliced_edges = materialize(
        range_partitioned.withColumn("slice", F.spark_partition_id())
    )
    src_position = F.struct("slice", "place", "src")
    dst_positions = sliced_edges.groupBy(F.col("src").alias("dst")).agg(
        F.min(src_position).alias("head")
    )
    endpoints = F.posexplode(
        F.array(F.least(src_position, "head"), F.greatest(src_position, "head"))
    )
    cut_size = F.sum("change").over(Window.partitionBy("slice").orderBy("at"))
    boundaries = (
        look_up(sliced_edges, dst_positions, "dst")
        .select(endpoints.alias("closes", "at"))
        .filter(F.col("at.slice") % 2 == 1)
        .groupBy(F.col("at.slice").alias("slice"), "at")
        .agg(F.sum(1 - 2 * F.col("closes")).alias("change"))
        .withColumn("spanning", cut_size)
        .groupBy("slice")
        .agg(F.min(F.struct("spanning", "at"))["at"].alias("border"))
    )
    past_boundary = (src_position > F.col("border")).eqNullSafe(True).cast("int")
    with_boundaries = look_up(sliced_edges, boundaries, "slice", "left")
    block = F.shiftright("slice", 1) + past_boundary
    return with_boundaries.withColumn("block", block).drop("slice", "place", "border")
