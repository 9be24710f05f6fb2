"""Traversal of arbitrarily long linked lists using pointer doubling."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.keyed import lookup_join
from shelfcast.session import checkpoint_with_metrics


def walk_chains(nodes: DataFrame) -> DataFrame:
    """Traverse each chain from its start node until it ends or cycles back to a visited node.

    ``nodes`` has a unique ``node``, its ``successor`` (another node or null), a non-negative ``weight``
    and ``is_start``; no node may be reachable from two start nodes. Returns each visited ``node`` with its
    1-based ``step_no`` and ``weight_before``, the cumulative weight of the preceding steps.

    Each iteration doubles the pointer distance, and with it the visited prefix of each chain. A chain of
    n nodes takes log n iterations, each distributed across all tasks. Visited nodes with a null pointer
    leave the working set, so later iterations only process the long chains.
    """
    state = nodes.selectExpr(
        "node",
        "successor AS target",
        "bigint(weight) AS jumped_weight",
        "if(is_start, 1L, NULL) AS step_no",
        "if(is_start, 0L, NULL) AS weight_before",
    )
    resolved_dfs = []
    distance = 1
    should_continue = True
    while should_continue:
        state, metrics = checkpoint_with_metrics(
            _pointer_doubling_step(state, distance),
            steps="max(step_no)",
            open_chains="count_if(step_no = 1 AND target IS NOT NULL)",
        )
        distance *= 2
        should_continue = metrics["steps"] == distance and metrics["open_chains"] > 0
        resolved_dfs.append(
            state.filter("target IS NULL") if should_continue else state
        )
        state = state.filter("target IS NOT NULL")
    return (
        reduce(DataFrame.union, resolved_dfs)
        .filter("step_no IS NOT NULL")
        .select("node", "step_no", "weight_before")
    )


def _pointer_doubling_step(state: DataFrame, distance: int) -> DataFrame:
    """Visit the nodes ``distance`` steps past those already visited, and double each pointer's distance."""
    active_nodes = state.filter("target IS NOT NULL")
    next_hops = active_nodes.selectExpr(
        "node AS target", "target AS far_target", "jumped_weight AS onward_weight"
    )
    doubled_pointers = lookup_join(active_nodes, next_hops, ["target"]).selectExpr(
        "node", "far_target AS target", "jumped_weight + onward_weight AS jumped_weight"
    )
    visits = state.filter("step_no IS NOT NULL").selectExpr(f"""stack(2,
            node,   step_no,              weight_before,
            target, step_no + {distance}, weight_before + jumped_weight
        ) AS (node, step_no, weight_before)""")
    # Cycles revisit nodes; taking the minimum step number and weight keeps the first visit.
    updates = doubled_pointers.unionByName(
        visits.filter("node IS NOT NULL"), allowMissingColumns=True
    )
    return updates.groupBy("node").agg(
        *(F.min(name).alias(name) for name in state.columns if name != "node")
    )
