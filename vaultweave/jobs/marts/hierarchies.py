"""Customer hierarchies built from the parent keys in the latest extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultweave.jobs.steps import read_latest_extract
from vaultweave.operators import hierarchy


def hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's root ancestor and depth. Both are null if its parent chain contains a cycle."""
    customers_df = read_latest_extract(spark, data_dir, "customer_extract")
    return hierarchy.roots(
        customers_df, key="c_custkey", parent="c_parentkey"
    ).withColumnRenamed("root", "root_custkey")


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and total balance of each customer's subtree (the customer and all its descendants)."""
    customers_df = read_latest_extract(spark, data_dir, "customer_extract")
    rollup_df = hierarchy.rollup(
        customers_df, key="c_custkey", parent="c_parentkey", value="c_acctbal"
    )
    return rollup_df.withColumnRenamed("total", "group_balance")
