"""Train a gated attention network on a table of labelled bags, with gradients summed across tasks.

The bags are materialized once, in blocks. At each optimiser step, every task sums the loss and
gradient over its blocks. Only these partial sums are collected, so driver memory depends on the
model size rather than on the number or size of the bags.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.attention import GatedAttention, flatten_weights
from kerbside.llm.batches import from_list_array
from kerbside.llm.lbfgs import minimise
from kerbside.sources.scratch import materialize, materialize_and_measure

PASSES = 50

_WEIGHT_DECAY = 1e-4
_BLOCK_INSTANCES = 512
_MAX_TASKS = 512
# Sums use fixed-point arithmetic at this resolution, so summation order cannot change the model.
_RESOLUTION = 2.0**-24

# Maps a block's instances, bag offsets and labels to the values to sum across blocks.
BlockSum = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def train_on_bags(bags: DataFrame, width: int, prior: float) -> GatedAttention:
    """Train on each bag's ``label`` and flattened ``instances`` (``width`` features per instance).

    If there are no bags, the model always predicts ``prior``.
    """
    bags, stats = materialize_and_measure(
        bags, bags=F.count("*"), cells=F.sum(F.size("instances"))
    )
    if not stats["bags"]:
        return GatedAttention.untrained(np.zeros(width), np.ones(width), prior)
    num_instances = stats["cells"] // width
    blocks = _BagBlocks(bags, width, math.ceil(num_instances / _BLOCK_INSTANCES))
    return fit_network(blocks.total, stats["bags"], num_instances, prior)


def fit_network(
    sum_blocks: Callable[[BlockSum], np.ndarray],
    bags: int,
    num_instances: int,
    prior: float,
) -> GatedAttention:
    """Train for at most ``PASSES`` steps. ``sum_blocks`` sums a function over all blocks."""

    def sum_moments(instances: np.ndarray, *_) -> np.ndarray:
        return np.hstack([instances, instances**2]).sum(axis=0, dtype=np.float64)

    mean, mean_sq = np.split(sum_blocks(sum_moments) / num_instances, 2)
    # A minimum scale stops features with low training variance from exploding on other data.
    initial = GatedAttention.untrained(
        mean, np.sqrt(np.maximum(mean_sq - mean**2, 0)) + 0.1, prior
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        network = initial.with_weights(weights)

        def compute_loss_and_gradient(*block: np.ndarray) -> np.ndarray:
            loss, gradients = network.loss(*block)
            return np.append(loss, flatten_weights(gradients))

        means = sum_blocks(compute_loss_and_gradient) / bags
        decay = _WEIGHT_DECAY * weights
        return means[0] + decay @ weights / 2, means[1:] + decay

    return initial.with_weights(
        minimise(objective, flatten_weights(initial.weights), PASSES)
    )


class _BagBlocks:
    """Bags partitioned into blocks by content hash, so blocks do not depend on input order."""

    def __init__(self, bags: DataFrame, width: int, count: int) -> None:
        def pack_block(rows: pa.Table) -> pa.Table:
            (rows,) = rows.sort_by("hash").combine_chunks().to_batches()
            parts = [*from_list_array(rows["instances"]), rows["label"].to_numpy()]
            return pa.table(
                [[part.tobytes()] for part in parts], ["cells", "offsets", "labels"]
            )

        parallelism = bags.sparkSession.sparkContext.defaultParallelism
        self._width = width
        num_partitions = min(count, parallelism, _MAX_TASKS)
        hashed_df = bags.withColumn("hash", F.xxhash64("label", "instances"))
        bucketed_df = hashed_df.withColumn(
            "block", F.pmod("hash", F.lit(count)).cast("int")
        )
        blocks = bucketed_df.repartitionById(num_partitions, "block").groupBy("block")
        packed_df = blocks.applyInArrow(
            pack_block, "cells binary, offsets binary, labels binary"
        )
        self._rows = materialize(packed_df).coalesce(num_partitions)

    def total(self, block_fn: BlockSum) -> np.ndarray:
        width = self._width

        def evaluate_block(cells: bytes, offsets: bytes, labels: bytes) -> np.ndarray:
            instances = np.frombuffer(cells, np.float32).reshape(-1, width)
            bag_offsets = np.frombuffer(offsets, np.int64) // width
            values = block_fn(instances, bag_offsets, np.frombuffer(labels))
            return np.rint(values / _RESOLUTION).astype(np.int64)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                evaluate_block(**block)
                for batch in batches
                for block in batch.to_pylist()
            )
            yield pa.record_batch({"sums": [np.asarray(sums, np.int64).tobytes()]})

        partial_sums = self._rows.mapInArrow(sum_partition, "sums binary").collect()
        return _RESOLUTION * sum(
            np.frombuffer(row["sums"], np.int64) for row in partial_sums
        )
