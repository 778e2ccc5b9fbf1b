"""Effectivity satellite loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import DrivingKeySatellite, EffectivitySatellite
from vaultweave.conventions import RUN_TIME_COLUMN
from vaultweave.functions import hex_hashes
from vaultweave.jobs.steps import (
    DEFAULT_RUN_TIME,
    read_appended_rows,
    create_empty_vault,
    load_daily_extracts,
    load_latest_extracts,
    open_stored_vault,
)
from vaultweave.jobs.warehouse import (
    CUSTOMER_EFFECTIVITY,
    RUN_TIME_WAREHOUSE,
    SUBSCRIPTION_EFFECTIVITY,
    WAREHOUSE,
)
from vaultweave.operators.ranking import latest_per_key

# Warehouse variant in which a customer stays active as long as it appears in any snapshot source.
_MULTI_SOURCE_MODEL = WAREHOUSE.with_models(
    replace(
        CUSTOMER_EFFECTIVITY, stage=["stg_customer", "stg_contact", "stg_subscription"]
    )
)

_VERDICT_SCHEMA = """
    extract_date date, live_count bigint, staged_count bigint, missing_count bigint, arriving_count bigint,
    is_accepted boolean
"""


def esat_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record new, deleted and reactivated customers for each extract and return the appended rows."""
    vault = open_stored_vault(spark, data_dir, out_dir)
    load_daily_extracts(vault, data_dir, ["customer_es"])
    return read_appended_rows(vault, "customer_es")


def link_esat_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record new, deleted, reassigned and reactivated subscriptions without reading the link table."""
    vault = open_stored_vault(spark, data_dir, out_dir)
    load_daily_extracts(vault, data_dir, ["subscription_es"])
    return read_appended_rows(vault, "subscription_es")


def esat_composite_key_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track when each contact point was active, keyed by customer and contact number, without storing its value."""
    satellite = EffectivitySatellite(
        name="contact_es", stage="stg_contact", key="hk_customer", sub_key="contact_no"
    )
    vault = create_empty_vault(
        spark, out_dir, RUN_TIME_WAREHOUSE.with_models(satellite)
    )
    load_daily_extracts(vault, data_dir, [satellite.name])
    return hex_hashes(vault.read(satellite.name))


def link_driving_key_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track changes to each order's customer and product across the feed's daily batches and return the history.

    The feed is incremental, so a relationship ends only when its order (the driving key) appears in a different one.
    """
    satellite = DrivingKeySatellite(
        name="order_link_es",
        stage="stg_order",
        key="hk_order_link",
        driving_key="hk_order",
        order_by="change_id",
        tracked_by="order_seen_s",
    )
    vault = create_empty_vault(
        spark,
        out_dir,
        WAREHOUSE.with_models(satellite, satellite.tracker("changed_at")),
    )
    load_daily_extracts(
        vault, data_dir, ["order_l", satellite.name], delivered="received_at"
    )
    return read_appended_rows(vault, satellite.name).withColumnRenamed(
        "extract_date", "load_date"
    )


def esat_multi_source_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the customer effectivity satellite from three sources, using each key's earliest occurrence."""
    vault = create_empty_vault(spark, out_dir, _MULTI_SOURCE_MODEL)
    load_latest_extracts(vault, data_dir, ["customer_es"])
    return hex_hashes(vault.read("customer_es"))


def esat_multi_source_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the stored effectivity satellite from three sources, marking a key deleted only if missing from all."""
    vault = open_stored_vault(spark, data_dir, out_dir, _MULTI_SOURCE_MODEL)
    load_latest_extracts(vault, data_dir, ["customer_es"], run_time)
    return read_appended_rows(vault, "customer_es").drop("extract_date")


def esat_delete_guard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_delete_share: float = 0.25,
) -> DataFrame:
    """Load each subscription extract unless it would delete too many active keys, and return each guard result."""
    satellite = replace(
        SUBSCRIPTION_EFFECTIVITY, max_delete_share=max_delete_share, never_backdate=True
    )
    vault = open_stored_vault(
        spark, data_dir, out_dir, WAREHOUSE.with_models(satellite)
    )
    load_daily_extracts(vault, data_dir, [satellite.name])
    guard_log = vault.guard_log(satellite.name)
    if not guard_log.exists():
        return spark.createDataFrame([], _VERDICT_SCHEMA)
    latest_results_df = latest_per_key(guard_log.history(), RUN_TIME_COLUMN)
    return latest_results_df.select(
        F.to_date(RUN_TIME_COLUMN).alias("extract_date"), "*"
    ).drop(RUN_TIME_COLUMN)
