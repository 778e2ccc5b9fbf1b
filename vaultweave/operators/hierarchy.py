"""Operators for parent-child hierarchies (one row per node) of any depth, including those with cycles.

Both operators use pointer jumping. Each pass quadruples the distance a pointer spans, so a chain of a million
nodes takes ten passes. Neither enumerates a node's ancestors, and both keep one row per node. Resolved nodes
are dropped from the iteration, and every pass is materialized to shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.operators.ranking import union_all
from vaultweave.operators.skew import skew_safe_join
from vaultweave.scratch import materialize

# Number of times each pass follows the previous pass's pointers.
_HOPS_PER_PASS = 3


def roots(nodes: DataFrame, *, key: str, parent: str) -> DataFrame:
    """Return each node's ``root`` and ``depth``. A node is a root if its parent is null or not in ``nodes``.

    For nodes in or below a cycle, both are null and ``is_cyclic`` is true.
    """
    edges = nodes.select(
        F.col(key).alias("node"), F.col(parent).alias("top")
    ).distinct()
    known_nodes = edges.select(F.col("node").alias("top"), F.lit(True).alias("_known"))
    is_root = F.isnull("_known")
    state = materialize(
        skew_safe_join(edges, known_nodes, "top").select(
            "node",
            F.when(is_root, F.col("node")).otherwise(F.col("top")).alias("top"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("at_root"),
        )
    )
    resolved, needs_another_pass = [], True
    while needs_another_pass:
        pointers = union_all([*resolved, state]).toDF(
            "top", "_top", "_depth", "_at_root"
        )
        resolved.append(state.where("at_root"))
        unresolved = state.where("not at_root")
        for _ in range(_HOPS_PER_PASS):
            unresolved = unresolved.join(pointers, "top").selectExpr(
                "node",
                "_top as top",
                "depth + _depth as depth",
                "_at_root as at_root",
                "at_root as _was_at_root",
            )
        next_state = materialize(unresolved)
        # Depths are contiguous, so if no node reached its root on the last hop, the rest are in or below a cycle.
        needs_another_pass = not next_state.where(
            "at_root and not _was_at_root"
        ).isEmpty()
        state = next_state.drop("_was_at_root")
    at_root = F.col("at_root")
    return union_all([*resolved, state]).select(
        F.col("node").alias(key),
        F.when(at_root, F.col("top")).alias("root"),
        F.when(at_root, F.col("depth")).alias("depth"),
        (~at_root).alias("is_cyclic"),
    )


def rollup(nodes: DataFrame, *, key: str, parent: str, value: str) -> DataFrame:
    """Return the ``member_count`` and the ``total`` of ``value`` over each node and all of its descendants.

    Each member is counted once, so all nodes in a cycle share one group: the cycle and all of its descendants.
    """
    total_type = nodes.select(F.sum(value)).schema[0].dataType
    node_value = F.col(value).cast(total_type)
    state = materialize(
        nodes.select(key, parent, value)
        .distinct()
        .select(
            F.col(key).alias("node"),
            F.col(parent).alias("ancestor"),
            node_value.alias("own"),
            F.lit(1).cast("bigint").alias("member_count"),
            node_value.alias("total"),
            F.col(key).alias("least_member"),
        )
    )
    output_columns = [
        F.col("node").alias(key),
        "member_count",
        F.col("total").cast(total_type).alias("total"),
    ]
    is_resolved = F.isnull("ancestor") & ~F.col("is_reached")
    resolved, needs_another_pass = [], True
    while needs_another_pass:
        state = materialize(_propagate_to_ancestors(state))
        needs_another_pass = not state.where("is_unsettled").isEmpty()
        resolved.append(state.where(is_resolved))
        state = state.where(~is_resolved)
    partial_results = [
        *resolved,
        state.where("not is_reached"),
        _recompute_cycle_totals(state),
    ]
    return union_all(df.select(*output_columns) for df in partial_results)


def _propagate_to_ancestors(state: DataFrame) -> DataFrame:
    """Run one pass of the rollup.

    On entry, a node's ``ancestor`` is d levels up, and its sums cover the nodes fewer than d levels below it.
    Each node sends its sums to the ancestors at distances d, 2d and 3d.

    ``is_reached`` marks nodes that received a message on the last hop. The rollup converges once that hop reaches
    the same nodes as the previous hop and lowers no ``least_member``. The reached nodes are then exactly those in
    cycles, and all other sums are final.
    """
    pointers = state.where(F.isnotnull("ancestor")).select("node", "ancestor")
    with_ancestors = state.withColumnsRenamed({"node": "_up0", "ancestor": "_up1"})
    for hop in range(1, _HOPS_PER_PASS + 1):
        with_ancestors = with_ancestors.join(
            pointers.toDF(f"_up{hop}", f"_up{hop + 1}"), f"_up{hop}", "left"
        )
    receivers = F.array(*(f"_up{hop}" for hop in range(_HOPS_PER_PASS + 1)))
    messages = with_ancestors.select(
        "*", F.posexplode(receivers).alias("hop", "node")
    ).where(F.isnotnull("node"))

    def get_value_at_hop(hop: int, column_name: str) -> Column:
        return F.min(F.when(F.col("hop") == hop, F.col(column_name)))

    min_member_before_last_hop = F.min(
        F.when(F.col("hop") < _HOPS_PER_PASS, F.col("least_member"))
    )
    is_unconverged = (F.max("hop") == _HOPS_PER_PASS - 1) | (
        F.min("least_member") < min_member_before_last_hop
    )
    return (
        messages.groupBy("node")
        .agg(
            get_value_at_hop(0, f"_up{_HOPS_PER_PASS + 1}").alias("ancestor"),
            get_value_at_hop(0, "own").alias("own"),
            F.sum("member_count").alias("member_count"),
            F.sum("total").alias("total"),
            F.min("least_member").alias("least_member"),
            (F.max("hop") == _HOPS_PER_PASS).alias("is_reached"),
            is_unconverged.alias("is_unsettled"),
            (F.min("hop") == 0).alias("_is_node"),
        )
        .where("_is_node")
        .drop("_is_node")
    )


def _recompute_cycle_totals(state: DataFrame) -> DataFrame:
    """Recompute the sums of cycle nodes from the original node values, since propagation overcounts them.

    After convergence, every node in or below a cycle points into it, and a cycle's nodes share one ``least_member``.
    """
    sums = [F.sum("member_count").alias("member_count"), F.sum("total").alias("total")]
    cycle_nodes = state.where("is_reached").select("node", "least_member")
    totals_by_ancestor = state.groupBy(F.col("ancestor").alias("node")).agg(
        F.count("*").alias("member_count"), F.sum("own").alias("total")
    )
    return skew_safe_join(
        cycle_nodes,
        cycle_nodes.join(totals_by_ancestor, "node").groupBy("least_member").agg(*sums),
        "least_member",
        "inner",
    )
