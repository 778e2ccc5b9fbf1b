"""End-to-end pipeline runs, from the sources through multiple vault tables to the consumer-facing output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import RUN_TIME, Satellite, Stage, Vault
from vaultweave.conventions import RUN_TIME_COLUMN
from vaultweave.functions import hex_hashes
from vaultweave.jobs.steps import (
    STORED_TABLES,
    create_empty_vault,
    load_daily_extracts,
    load_latest_extracts,
    read_without_ghost,
    open_stored_vault,
)
from vaultweave.jobs.warehouse import (
    CUSTOMER_EFFECTIVITY,
    CUSTOMER_HUB,
    CUSTOMER_SATELLITE,
    CUSTOMER_STAGE,
    RUN_TIME_WAREHOUSE,
    WAREHOUSE,
    with_derived,
)
from vaultweave.operators.ranking import first_per_key, union_all
from vaultweave.plans.raw_models import RawModel

CUSTOMER_TABLES = ("customer_h", "customer_s", "customer_es")


def customer_vault_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the daily customer loads into the stored hub and both satellites, and return the current customers."""
    vault = open_stored_vault(spark, data_dir, out_dir, RUN_TIME_WAREHOUSE)
    load_daily_extracts(vault, data_dir, CUSTOMER_TABLES)
    return hex_hashes(vault.read("customer_bs"))


def resume_customer_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume interrupted customer loads in ``out_dir`` and return the rows of the three tables.

    Each table tracks its own completed runs, so only the missing loads are executed.
    """
    vault = create_empty_vault(spark, out_dir, RUN_TIME_WAREHOUSE)
    load_daily_extracts(vault, data_dir, CUSTOMER_TABLES)
    return (
        _union_customer_tables(vault)
        .withColumnRenamed("load_time", "last_updated")
        .drop("record_source")
    )


def vault_per_table_stamps_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load three tables from one stage, each with its own audit columns, and return their rows.

    The hub and the effectivity satellite record the run time and source system. The satellite records the source
    timestamp and source file.
    """
    stage = with_derived(
        replace(CUSTOMER_STAGE, derived={}),
        loaded_at=RUN_TIME,
        source_system="!crm",
        source_file="concat('crm/', extract_date)",
    )
    run_audit_columns = {"load_time": "loaded_at", "record_source": "source_system"}
    model = WAREHOUSE.with_models(
        stage,
        replace(CUSTOMER_HUB, **run_audit_columns),
        replace(CUSTOMER_EFFECTIVITY, **run_audit_columns),
        replace(
            CUSTOMER_SATELLITE, load_time="modified_at", record_source="source_file"
        ),
    )
    vault = create_empty_vault(spark, out_dir, model)
    load_daily_extracts(vault, data_dir, CUSTOMER_TABLES)
    return _union_customer_tables(vault)


def computed_satellite_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a computed satellite of customer credit standing alongside the raw tables and return its history.

    Its stage reads the business satellite, so in each run it loads after the three upstream tables.
    """
    standing_expr = "case when c_acctbal < 0 then 'overdrawn' when c_acctbal >= 0 then 'in credit' else 'unknown' end"
    stage = Stage(
        name="stg_standing",
        source="customer_bs",
        derived={
            "standing": standing_expr,
            "last_updated": RUN_TIME,
            "dv_source": "!standing_rule",
        },
    )
    satellite = Satellite(
        name="standing_s",
        stage=stage.name,
        key="hk_customer",
        hashdiff="hd_standing_s",
        payload="standing",
    )
    vault = create_empty_vault(
        spark, out_dir, RUN_TIME_WAREHOUSE.with_models(stage, satellite)
    )
    load_daily_extracts(vault, data_dir, [*CUSTOMER_TABLES, satellite.name])
    return read_without_ghost(vault, satellite.name)


def contact_vault_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a vault from only the contact extracts and return the current contact points."""
    contact_models = (
        replace(model, stage="stg_contact")
        for model in (CUSTOMER_HUB, CUSTOMER_EFFECTIVITY)
    )
    vault = create_empty_vault(
        spark, out_dir, RUN_TIME_WAREHOUSE.with_models(*contact_models)
    )
    load_daily_extracts(vault, data_dir, ["customer_h", "customer_es", "contact_ms"])
    return hex_hashes(vault.read("contact_bs"))


def subscription_vault_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a vault from three sources and return the active subscriptions of active customers and products."""
    vault = create_empty_vault(spark, out_dir, RUN_TIME_WAREHOUSE)
    hub_tables = ["customer_h", "customer_es", "product_h", "product_es"]
    load_daily_extracts(
        vault,
        data_dir,
        [*hub_tables, "subscription_l", "subscription_es", "subscription_s"],
    )
    return hex_hashes(vault.read("subscription_bs").drop("company_code", "article_no"))


def order_feed_vault_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the order feed into a hub, link and satellite, one batch per arrival date, and return the satellite."""
    vault = create_empty_vault(spark, out_dir)
    load_daily_extracts(
        vault, data_dir, ["order_h", "order_l", "order_s"], delivered="received_at"
    )
    return read_without_ghost(vault, "order_s")


def vault_initial_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the six raw vault tables from each source's latest extract and return one record per written row."""
    vault = create_empty_vault(spark, out_dir)
    load_latest_extracts(vault, data_dir, STORED_TABLES)
    return hex_hashes(_union_vault_tables(vault).drop(RUN_TIME_COLUMN))


def vault_incremental_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every extract into the six stored tables and return each table's new keys with their first extract date."""
    late_data_model = WAREHOUSE.with_models(
        replace(CUSTOMER_SATELLITE, high_water_mark=False)
    )
    vault = open_stored_vault(spark, data_dir, out_dir, late_data_model)
    load_daily_extracts(vault, data_dir, STORED_TABLES)
    combined_df = _union_vault_tables(vault).where(
        ~vault.model.conventions.is_ghost("hash_key")
    )
    # Pre-existing rows have a null run time, so they sort first.
    earliest_df = first_per_key(
        combined_df, ["target", "hash_key"], [RUN_TIME_COLUMN, "last_updated"]
    )
    new_keys_df = earliest_df.where(F.isnotnull(RUN_TIME_COLUMN)).select(
        "target",
        "hash_key",
        F.to_date(RUN_TIME_COLUMN).alias("extract_date"),
        "last_updated",
        "dv_source",
    )
    return hex_hashes(new_keys_df)


def _union_customer_tables(vault: Vault) -> DataFrame:
    """Read and union the three customer tables with a common schema, excluding ghost records."""

    def read_normalized(kind: str, table: str) -> DataFrame:
        renames = dict(
            zip(
                vault.model.conventions_of(table).audit_columns,
                ("load_time", "record_source"),
                strict=True,
            )
        )
        return (
            read_without_ghost(vault, table)
            .withColumnsRenamed(renames)
            .withColumn("target", F.lit(kind))
        )

    hub_df, sat_df, esat_df = map(
        read_normalized, ("hub", "sat", "esat"), CUSTOMER_TABLES
    )
    combined_df = hub_df.unionByName(sat_df, allowMissingColumns=True).unionByName(
        esat_df, allowMissingColumns=True
    )
    hashdiff = F.col("hd_customer_s").alias("hashdiff")
    return combined_df.select(
        "target", "hk_customer", "load_time", "record_source", hashdiff, "is_deleted"
    )


def _union_vault_tables(vault: Vault) -> DataFrame:
    """Read and union the six raw vault tables with a common schema."""

    def read_normalized(table: str) -> DataFrame:
        df = vault.with_run_times(table)
        contact_no = F.col("contact_no") if "contact_no" in df.columns else F.lit(None)
        return df.select(
            F.lit(table).alias("target"),
            F.col(vault.model.get(table, RawModel).key).alias("hash_key"),
            contact_no.alias("contact_no"),
            "last_updated",
            "dv_source",
            RUN_TIME_COLUMN,
        )

    return union_all(map(read_normalized, STORED_TABLES))
