"""PageRank with a guaranteed error bound for every node."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import look_up
from kerbside.session import get_group_limit
from kerbside.sources.scratch import materialize, materialize_and_measure

# Power iterations planned as one query before truncating the lineage and checking convergence.
_ITERATIONS_PER_CHECK = 8


def pagerank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each ``node`` with its ``out_links`` and ``score``. ``links`` must be distinct.

    Scores sum to 1, and each is within the relative ``tolerance`` of the fixed point in which
    dangling nodes redistribute their score uniformly. That redistribution only rescales all
    scores, so the iteration omits it and the result is normalised once at the end.
    """
    out_degrees = links.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("out_links")
    )
    nodes, max_degree = materialize_and_measure(
        nodes.select("node").join(out_degrees, "node", "left").fillna(0),
        out_links=F.zeroifnull(F.max("out_links")),
    )
    links_with_degree = links.withColumnRenamed("src", "node").join(nodes, "node")
    # A self-loop with a null share carries each node's weight from the previous iteration.
    transitions = materialize(
        links_with_degree.select(
            "node", "dst", (damping / F.col("out_links")).alias("share")
        ).unionByName(
            nodes.select("node", F.col("node").alias("dst")), allowMissingColumns=True
        )
    )
    has_hot_key = max_degree["out_links"] > get_group_limit(nodes.sparkSession)
    join_transitions = (
        partial(look_up, transitions) if has_hot_key else transitions.join
    )

    reset_prob = 1 - damping
    new_weight = reset_prob + F.zeroifnull(F.sum(F.col("share") * F.col("weight")))
    previous_weight = F.max(F.when(F.col("share").isNull(), F.col("weight")))
    # Once no weight changes by over e * reset_prob, each is within a factor 1 +- e of its limit.
    convergence_threshold = reset_prob * tolerance / (2 + tolerance)

    weights = nodes.select("node", F.lit(1.0).alias("weight"))
    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            contributions = join_transitions(weights, "node").groupBy(
                F.col("dst").alias("node")
            )
            weights = contributions.agg(
                new_weight.alias("weight"), previous_weight.alias("previous")
            )
        weights, metrics = materialize_and_measure(
            weights,
            change=F.zeroifnull(F.max(F.abs(F.col("weight") - F.col("previous")))),
            total=F.sum("weight"),
        )
        if metrics["change"] <= convergence_threshold:
            score = F.col("weight") / F.lit(metrics["total"])
            return nodes.join(weights, "node").select(
                "node", "out_links", score.alias("score")
            )
