"""Approximate source profiling to guide data modelling decisions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.functions import micros_between
from vaultweave.jobs.steps import read, staged
from vaultweave.jobs.warehouse import ORDER_STAGE
from vaultweave.operators import profiling


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts per order feed column, to help choose business keys."""
    return profiling.profile_columns(read(spark, data_dir, "order_feed"))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival lag percentiles for order changes, to decide whether a high-water mark is safe."""
    lags = read(spark, data_dir, "order_feed").select(
        F.to_date("received_at").alias("received_date"),
        micros_between("changed_at", "received_at").alias("lag_micros"),
    )
    return profiling.estimate_percentiles(
        lags, group="received_date", value="lag_micros", levels=[50, 90, 95, 99]
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find customer and product hash keys, including the ghost key, covering at least ``share`` of the order feed."""
    stage = staged(spark, data_dir, replace(ORDER_STAGE, ghost=False))
    return profiling.find_frequent_keys(stage, ["hk_customer", "hk_product"], share)


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer key overlap for each pair of sources, to decide whether they belong in the same hub."""
    sources = (
        "customer_extract",
        "contact_extract",
        "subscription_extract",
        "order_feed",
    )
    return profiling.estimate_key_overlap(
        {name: read(spark, data_dir, name) for name in sources}, "c_custkey"
    )
