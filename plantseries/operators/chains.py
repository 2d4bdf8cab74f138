"""Traversal of arbitrarily long chains using pointer jumping.

Each iteration replaces every edge with one that spans several hops, so a chain of length n takes about log n
iterations, and no chain is ever collected in a single task. Both functions take ``edges`` with key columns, a
``node`` that is unique per key, and the ``target`` it points to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantseries.storage.scratch import materialize, materialize_with_metrics

# Edges followed per iteration. Values above two trade extra joins for fewer materialized tables.
_HOPS = 4


def resolve_chain_ends(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each node's terminal ``target`` and the distance to it as ``n_steps``.

    A chain ends at a target with no outgoing edge. Both columns are null if the chain enters a cycle.
    """
    state = materialize(
        edges.selectExpr(*keys, "node", "target", "1L as n_steps", "false as has_ended")
    )
    max_depth = 1
    while True:
        next_hops = state.selectExpr(
            *keys, "node as via", "struct(target, n_steps, has_ended) as onward"
        )
        for _ in range(_HOPS - 1):
            # Completed paths join on their own node, so a common terminal node does not become a hot join key.
            joined = state.selectExpr("*", "if(has_ended, node, target) as via").join(
                next_hops, [*keys, "via"], "left"
            )
            state = joined.withColumn(
                "moves", F.expr("not has_ended and onward is not null")
            ).selectExpr(
                *keys,
                "node",
                "if(moves, onward.target, target) as target",
                "n_steps + if(moves, onward.n_steps, 0) as n_steps",
                "not moves or onward.has_ended as has_ended",
            )
        max_depth *= _HOPS
        state, metrics = materialize_with_metrics(
            state, longest=F.expr("max(if(has_ended, n_steps, 0))")
        )
        # All paths shorter than max_depth are complete. A longer path would have a suffix of every shorter length.
        if (metrics["longest"] or 0) < max_depth - 1:
            terminal_exprs = [
                "if(has_ended, target, null) as target",
                "if(has_ended, n_steps, null) as n_steps",
            ]
            return state.selectExpr(*keys, "node", *terminal_exprs)


def find_reachable_nodes(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the nodes reachable from the node flagged ``is_start``, with their distance from it as ``n_steps``.

    Every ``target`` must be a node or null. Cycles are traversed once.
    """
    state = edges.selectExpr(
        *keys, "node", "target", "if(is_start, 0L, null) as n_steps"
    )
    stride = 1
    while True:
        paths = state.selectExpr(*keys, "node", "n_steps", "target as hop_1")
        next_hops = state.selectExpr(*keys, "node as via", "target as onward")
        for hop in range(1, _HOPS):
            # Completed paths join on their own node, so null does not become a hot join key.
            joined = paths.selectExpr("*", f"nvl(hop_{hop}, node) as via").join(
                next_hops, [*keys, "via"]
            )
            paths = joined.selectExpr(
                *paths.columns, f"nvl2(hop_{hop}, onward, null) as hop_{hop + 1}"
            )
        pointer_update = f"struct(node, hop_{_HOPS} as target, n_steps)"
        distance_updates = [
            f"struct(nvl2(n_steps, hop_{hop}, null) as node, null as target, n_steps + {hop * stride} as n_steps)"
            for hop in range(1, _HOPS)
        ]
        merged = (
            paths.selectExpr(
                *keys, f"inline(array({pointer_update}, {', '.join(distance_updates)}))"
            )
            .filter("node is not null")
            .groupBy(*keys, "node")
            .agg(F.max("target").alias("target"), F.min("n_steps").alias("n_steps"))
        )
        stride *= _HOPS
        state, metrics = materialize_with_metrics(merged, longest=F.max("n_steps"))
        if (metrics["longest"] or 0) < stride - 1:
            return state.filter("n_steps is not null").drop("target")
