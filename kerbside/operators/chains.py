"""Resolve parent chains to their roots by pointer jumping, in O(log(chain length)) iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import look_up
from kerbside.sources.scratch import materialize_and_measure


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Follow ``parent`` links to find the ``root`` of each ``node`` and its depth in ``steps``.

    ``links`` must have one row per node, and every parent must be a node. A root has a null parent
    and depth zero. Each iteration replaces a node's pointer with its target's pointer, doubling
    the distance covered, so no chain or tree has to be collected into one task. Raises
    ``ValueError`` if the links contain a cycle.
    """
    parent = F.col("parent")
    is_resolved = F.col("arrived")
    state = links.select(
        "node",
        F.coalesce(parent, "node").alias("root"),
        parent.isNotNull().cast("long").alias("steps"),
        parent.isNull().alias("arrived"),
    )
    unresolved_count = None
    while True:
        state, metrics = materialize_and_measure(
            state, under_way=F.count_if(~is_resolved)
        )
        if not metrics["under_way"]:
            return state.drop("arrived")
        if metrics["under_way"] == unresolved_count:
            raise ValueError("the links hold a cycle")
        unresolved_count = metrics["under_way"]
        ancestors = state.toDF("root", "further", "more_steps", "arrives")
        updated = look_up(state.filter(~is_resolved), ancestors, "root").select(
            "node", "further", F.col("steps") + F.col("more_steps"), "arrives"
        )
        state = state.filter(is_resolved).union(updated)
