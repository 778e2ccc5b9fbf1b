"""Satellite and multi-active satellite loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import Intake, MultiActiveSatellite, Satellite, VaultModel
from vaultweave.functions import hex_hashes
from vaultweave.jobs.feeds import WEBSHOP_CUSTOMER_ID, WEBSHOP_STAGE, read_landing_lines
from vaultweave.jobs.steps import (
    read_appended_rows,
    create_empty_vault,
    load_daily_extracts,
    load_latest_extracts,
    load_full_sources,
    read_without_ghost,
    open_stored_vault,
)
from vaultweave.jobs.warehouse import (
    CONTACT_SATELLITE,
    CUSTOMER_PAYLOAD,
    CUSTOMER_SATELLITE,
    ORDER_SATELLITE,
    RUN_TIME_WAREHOUSE,
    WAREHOUSE,
)
from vaultweave.scratch import materialize
from vaultweave.sources.lines import BODY, REJECT_REASON, Field, JsonLines


def sat_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each customer extract into the stored satellite using its high-water mark, and return the new versions."""
    vault = open_stored_vault(spark, data_dir, out_dir)
    load_daily_extracts(vault, data_dir, ["customer_s"])
    return read_appended_rows(vault, "customer_s")


def sat_load_without_mark(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load like :func:`sat_load`, but compare each late row only with its own key's history so it is not lost."""
    satellite = replace(CUSTOMER_SATELLITE, high_water_mark=False)
    vault = open_stored_vault(
        spark, data_dir, out_dir, WAREHOUSE.with_models(satellite)
    )
    load_daily_extracts(vault, data_dir, [satellite.name])
    return read_appended_rows(vault, satellite.name)


def sat_load_case_sensitive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and return a customer name satellite with case-sensitive change detection."""
    satellite = replace(
        CUSTOMER_SATELLITE,
        name="customer_name_s",
        hashdiff="hd_customer_name_s",
        payload=["c_name", "c_segment"],
        case_sensitive=True,
    )
    vault = create_empty_vault(
        spark, out_dir, RUN_TIME_WAREHOUSE.with_models(satellite)
    )
    load_daily_extracts(vault, data_dir, [satellite.name])
    return read_without_ghost(vault, satellite.name)


def sat_load_excluded_column(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and return a satellite that stores the frequently changing balance but excludes it from the hashdiff."""
    satellite = replace(
        CUSTOMER_SATELLITE,
        name="customer_detail_s",
        hashdiff="hd_customer_detail_s",
        payload=["c_name", "c_segment", "c_comment", "c_acctbal"],
        exclude="c_acctbal",
    )
    vault = create_empty_vault(
        spark, out_dir, RUN_TIME_WAREHOUSE.with_models(satellite)
    )
    load_daily_extracts(vault, data_dir, [satellite.name])
    return read_without_ghost(vault, satellite.name)


def sat_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize a product satellite from the full catalog, which has no unique key, keeping every distinct row."""
    satellite = Satellite(
        name="product_s",
        stage="stg_product",
        key="hk_product",
        hashdiff="hd_product_s",
        payload=["p_name", "p_price"],
    )
    vault = create_empty_vault(spark, out_dir, WAREHOUSE.with_models(satellite))
    load_full_sources(vault, data_dir, [satellite.name])
    return hex_hashes(vault.read(satellite.name))


def link_sat_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and return a link satellite with the history of each subscription's seats and fee."""
    vault = create_empty_vault(spark, out_dir)
    load_daily_extracts(vault, data_dir, ["subscription_s"])
    return read_without_ghost(vault, "subscription_s")


def sat_append_new_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add ``c_country`` to the stored customer satellite, continue loading, and return both old and new rows.

    The new column is part of the hashdiff, so the first load creates a new version for every key. Excluding it from
    the hashdiff would avoid that.
    """
    satellite = replace(CUSTOMER_SATELLITE, payload=[*CUSTOMER_PAYLOAD, "c_country"])
    vault = open_stored_vault(
        spark, data_dir, out_dir, RUN_TIME_WAREHOUSE.with_models(satellite)
    )
    load_daily_extracts(vault, data_dir, [satellite.name])
    return _ensure_column(hex_hashes(vault.read(satellite.name)), "c_country", "string")


def sat_history_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the order satellite's full history from the feed in one load, as a baseline for daily loads."""
    satellite = replace(ORDER_SATELLITE, intake=Intake.HISTORY)
    vault = create_empty_vault(spark, out_dir, WAREHOUSE.with_models(satellite))
    load_full_sources(vault, data_dir, [satellite.name])
    return read_without_ghost(vault, satellite.name)


def sat_nested_payload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the history of web shop addresses, stored as a struct column, and return it with the struct flattened."""
    line_format = JsonLines(
        [
            WEBSHOP_CUSTOMER_ID,
            Field("city", path="address.city"),
            Field("zip", path="address.zip"),
        ]
    )
    derived = {
        **WEBSHOP_STAGE.derived,
        "last_updated": "received_at",
        "address": "struct(city, zip)",
    }
    stage = replace(WEBSHOP_STAGE, derived=derived)
    satellite = Satellite(
        name="address_s",
        stage=stage.name,
        key="hk_customer",
        hashdiff="hd_address_s",
        payload="address",
        intake=Intake.HISTORY,
        order_by="line_id",
    )
    valid_df = line_format.parse(read_landing_lines(spark, data_dir, "webshop")).where(
        F.isnull(REJECT_REASON)
    )
    vault = create_empty_vault(spark, out_dir, VaultModel([stage, satellite]))
    vault.load({stage.source: materialize(valid_df.drop(BODY))})
    return hex_hashes(
        vault.read(satellite.name).select("*", "address.*").drop("address")
    )


def msat_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each contact extract into the stored multi-active satellite and return the new versions and tombstones."""
    vault = open_stored_vault(spark, data_dir, out_dir)
    load_daily_extracts(vault, data_dir, ["contact_ms"])
    return read_appended_rows(vault, "contact_ms", with_ghost_key=True)


def msat_append_new_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add ``modified_at`` to the stored contact satellite, continue loading, and return both old and new rows.

    A tombstone copies the row it marks as deleted, so tombstones for older rows are null in the new column.
    """
    satellite = replace(
        CONTACT_SATELLITE, payload=[*CONTACT_SATELLITE.payload, "modified_at"]
    )
    vault = open_stored_vault(
        spark, data_dir, out_dir, RUN_TIME_WAREHOUSE.with_models(satellite)
    )
    load_daily_extracts(vault, data_dir, [satellite.name])
    return _ensure_column(
        hex_hashes(vault.read(satellite.name)), "modified_at", "timestamp_ntz"
    )


def msat_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize a multi-active satellite of subscriptions per customer. Rows with no customer get the ghost key."""
    satellite = MultiActiveSatellite(
        name="subscription_ms",
        stage="stg_subscription",
        key="hk_customer",
        multi_active_key="subscription_id",
        hashdiff="hd_subscription_ms",
        payload=["company_code", "article_no", "seats", "monthly_fee"],
    )
    vault = create_empty_vault(spark, out_dir, WAREHOUSE.with_models(satellite))
    load_latest_extracts(vault, data_dir, [satellite.name])
    return hex_hashes(vault.read(satellite.name))


def _ensure_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add the column as a typed null if it is missing.

    A table's schema only evolves on its next load, and no load runs if the source has no extracts.
    """
    return (
        df if name in df.columns else df.withColumn(name, F.lit(None).cast(data_type))
    )
