"""Hub and link loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from vaultweave.functions import hex_hashes
from vaultweave.jobs.steps import (
    read_appended_rows,
    create_empty_vault,
    load_daily_extracts,
    load_full_sources,
    open_stored_vault,
)
from vaultweave.jobs.warehouse import CUSTOMER_HUB, WAREHOUSE


def hub_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each customer extract into the stored hub and return the keys inserted per extract."""
    vault = open_stored_vault(spark, data_dir, out_dir)
    load_daily_extracts(vault, data_dir, ["customer_h"])
    return read_appended_rows(vault, "customer_h")


def hub_multi_source_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load customer keys from all sources, including foreign keys, into the stored hub and return the new rows."""
    hub = replace(
        CUSTOMER_HUB,
        stage=["stg_customer", "stg_contact", "stg_subscription", "stg_order"],
    )
    vault = open_stored_vault(spark, data_dir, out_dir, WAREHOUSE.with_models(hub))
    load_full_sources(vault, data_dir, [hub.name])
    return read_appended_rows(vault, hub.name).drop("extract_date")


def hub_composite_key_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and return the product hub, one extract at a time. Its two key columns may be empty or collide."""
    vault = create_empty_vault(spark, out_dir)
    load_daily_extracts(vault, data_dir, ["product_h"])
    return hex_hashes(vault.read("product_h"))


def link_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each subscription extract into the stored link and return the relationships inserted per extract."""
    vault = open_stored_vault(spark, data_dir, out_dir)
    load_daily_extracts(vault, data_dir, ["subscription_l"])
    return read_appended_rows(vault, "subscription_l")
