"""Connected components for same-as links.

Implements the algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): alternating
large-star and small-star steps redirect edges to smaller nodes until every component is a star. The edge count
never grows, and each step is an aggregation and a join, so a node's neighbours are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import ColumnNames, names
from vaultweave.operators.skew import skew_safe_join
from vaultweave.scratch import materialize


def build_shared_value_edges(
    df: DataFrame, *, key: str, value: ColumnNames
) -> DataFrame:
    """Link each key (``high``) to the smallest key with the same ``value`` (``low``), preserving all-pairs connectivity."""
    key_ranges = df.groupBy(*names(value)).agg(
        F.min(key).alias("low"), F.max(key).alias("_greatest")
    )
    shared_values = key_ranges.where("low < _greatest").drop("_greatest")
    return (
        skew_safe_join(df, shared_values, value, "inner")
        .withColumnRenamed(key, "high")
        .where("low < high")
    )


def clusters(nodes: DataFrame, edges: DataFrame, *, key: str) -> DataFrame:
    """Return each ``key`` in ``nodes`` with its cluster's smallest key (``master_<key>``) and ``member_count``.

    ``edges`` is undirected: its ``high`` and ``low`` columns may hold the two keys in either order.
    """
    master_key = f"master_{key}"
    components = _connected_components(edges).toDF(key, master_key)
    cluster_sizes = components.groupBy(master_key).agg(
        (F.count("*") + 1).alias("member_count")
    )
    members = skew_safe_join(
        components, cluster_sizes, master_key, "inner"
    ).unionByName(cluster_sizes.withColumn(key, F.col(master_key)))
    return (
        nodes.select(key)
        .distinct()
        .join(members, key, "left")
        .withColumns(
            {
                master_key: F.coalesce(master_key, key),
                "member_count": F.coalesce("member_count", F.lit(1)),
            }
        )
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge ``(high, low)`` to each component's smallest node from every other node in the component."""
    endpoints = ("high", "low")
    directed_edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).where("low < high")
    current_edges = materialize(directed_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return node_stats.where("points = 1 and edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "_least")
    return skew_safe_join(edges, min_neighbours, "low").select(
        "high", F.coalesce("_least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("_least"))
    source_node = F.when(F.col("low") == F.col("_least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_safe_join(edges, min_neighbours, "high", "inner")
        .select(source_node.alias("high"), F.col("_least").alias("low"))
        .distinct()
    )
