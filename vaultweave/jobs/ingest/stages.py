"""Jobs that stage full source tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultweave import RUN_TIME, AllExcept, Sources, Stage
from vaultweave.functions import hex_hashes
from vaultweave.jobs.steps import DEFAULT_RUN_TIME, staged
from vaultweave.jobs.warehouse import CUSTOMER_STAGE, ORDER_STAGE, with_load_time


def stage_customer(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stage all customer rows with their record source, run time and hash key, plus one ghost record."""
    return hex_hashes(
        staged(spark, data_dir, with_load_time(CUSTOMER_STAGE, RUN_TIME), run_time)
    )


def stage_passthrough_ghost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a table that already has vault columns, adding only a ghost record inferred from the column names."""
    stage = Stage(name="stg_stored_contact", source=("vault", "contact_ms"))
    return hex_hashes(
        stage.apply(Sources(spark, systems={"vault": data_dir}).read(stage.source))
    )


def stage_derived_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the manually maintained catalog, normalizing keys so that case and whitespace variants share a hash key."""
    stage = Stage(
        name="stg_clean_product",
        source="product_extract",
        derived={
            "COMPANY_CODE": "upper(trim(company_code))",
            "ARTICLE_NO": "upper(trim(article_no))",
            "DV_SOURCE": "!catalog",
            "LAST_UPDATED": "cast(extract_date as timestamp_ntz)",
        },
        hashed={
            "HK_PRODUCT": ["COMPANY_CODE", "ARTICLE_NO"],
            "PLANT_NO": ["PLANT_COMPANY", "PLANT_NO"],
        },
    )
    return hex_hashes(staged(spark, data_dir, stage))


def stage_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order feed with only the columns hub and link loads need: hash keys, load time and record source."""
    return hex_hashes(
        staged(spark, data_dir, replace(ORDER_STAGE, include_source_columns=False))
    )


def stage_hash_all_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage subscriptions with a change detection hash over all columns except the extract's audit timestamps."""
    stage = Stage(
        name="stg_subscription_row",
        source="subscription_extract",
        hashed={"hk_row": AllExcept(["EXTRACT_DATE", "MODIFIED_AT"])},
        ghost=False,
    )
    return hex_hashes(staged(spark, data_dir, stage))
