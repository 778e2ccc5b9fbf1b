"""Vault correction jobs: recover late-arriving rows, roll back bad loads and erase personal data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import RUN_TIME, BusinessLink, EffectivitySatellite, Satellite
from vaultweave.conventions import IS_DELETED, LOAD_NO
from vaultweave.functions import hex_hashes
from vaultweave.jobs.steps import (
    DAILY_RUN_TIME,
    read_appended_rows,
    iter_daily_runs,
    create_empty_vault,
    load_daily_extracts,
    load_latest_extracts,
    open_stored_vault,
)
from vaultweave.jobs.warehouse import (
    CONTACT_SATELLITE,
    CUSTOMER_SATELLITE,
    CUSTOMER_STAGE,
    RUN_TIME_WAREHOUSE,
    SUBSCRIPTION_STAGE,
    WAREHOUSE,
    with_derived,
)
from vaultweave.operators.effectivity import get_keys_deleted_before
from vaultweave.operators.ranking import union_all
from vaultweave.plans.maintenance import erase_personal_data
from vaultweave.plans.run import get_run_load_numbers

_CATCH_UP_RUN = "catch-up"

# Balances and fees use source timestamps, so rows may arrive late. Their effectivity satellites use the run time.
_AMOUNTS_MODEL = WAREHOUSE.with_models(
    *(
        with_derived(stage, loaded_at=RUN_TIME)
        for stage in (CUSTOMER_STAGE, SUBSCRIPTION_STAGE)
    ),
    replace(WAREHOUSE.get("customer_es", EffectivitySatellite), load_time="loaded_at"),
    replace(
        WAREHOUSE.get("subscription_es", EffectivitySatellite), load_time="loaded_at"
    ),
    replace(CUSTOMER_SATELLITE, payload="c_acctbal", personal=()),
    replace(WAREHOUSE.get("subscription_s", Satellite), payload="monthly_fee"),
    replace(WAREHOUSE.get("subscription_bl", BusinessLink), hubs=["customer_bh"]),
)


def vault_catch_up_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover late rows skipped by the high-water mark and return the current amounts, flagging the recovered ones.

    After the daily runs, the latest extracts are reloaded with different vault-wide settings: the high-water mark is
    disabled, and natural and integer keys are enabled. The model definitions are unchanged.
    """
    tables = [
        "customer_h",
        "customer_es",
        "customer_s",
        "subscription_l",
        "subscription_es",
        "subscription_s",
    ]
    daily_vault = create_empty_vault(spark, out_dir, _AMOUNTS_MODEL)
    load_daily_extracts(daily_vault, data_dir, tables)
    model = _AMOUNTS_MODEL.with_settings(
        high_water_mark=False, natural_key=True, integer_key=True
    )
    vault = create_empty_vault(spark, daily_vault.folder, model)
    load_latest_extracts(vault, data_dir, tables, run_name=_CATCH_UP_RUN)

    def read_table(name: str) -> DataFrame:
        is_caught_up = F.col(LOAD_NO).isin(
            get_run_load_numbers(vault.table(name), _CATCH_UP_RUN)
        )
        history_df = vault.history(name)
        return (
            history_df.withColumn("is_caught_up", is_caught_up)
            if isinstance(model[name], Satellite)
            else history_df
        )

    def get_current_amounts(view: str, satellite: Satellite) -> DataFrame:
        return model.read(view, read_table).select(
            F.lit(satellite.name).alias("target"),
            F.col(satellite.key).alias("hash_key"),
            "nk_customer",
            "sk_customer",
            F.col(satellite.payload).alias("amount"),
            "last_updated",
            "is_caught_up",
        )

    satellites_by_view = {
        "customer_bs": model["customer_s"],
        "subscription_bs": model["subscription_s"],
    }
    return hex_hashes(
        union_all(get_current_amounts(*item) for item in satellites_by_view.items())
    )


def vault_load_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    withdrawn: date = date(2025, 3, 3),
) -> DataFrame:
    """Load all subscription extracts, roll back one day's load, and label each row as kept, removed or added."""
    tables = ["subscription_l", "subscription_es"]
    vault = open_stored_vault(spark, data_dir, out_dir, RUN_TIME_WAREHOUSE)
    runs = list(iter_daily_runs(vault, data_dir, tables))
    vault.load_series(runs, only=tables)

    def read_snapshot(state_col: str) -> DataFrame:
        link_df, esat_df = (
            read_appended_rows(vault, name).withColumn("target", F.lit(name))
            for name in tables
        )
        combined_df = link_df.unionByName(esat_df, allowMissingColumns=True)
        return combined_df.select(
            "target",
            "hk_subscription",
            "last_updated",
            F.struct(IS_DELETED).alias(state_col),
        )

    before_df = read_snapshot("before")
    vault.withdraw(datetime.combine(withdrawn, DAILY_RUN_TIME), runs, only=tables)
    action = (
        F.when(F.isnull("after"), "removed")
        .when(F.isnull("before"), "added")
        .otherwise("kept")
    )
    join_keys = ["target", "hk_subscription", "last_updated"]
    is_deleted = F.coalesce("after", "before")[IS_DELETED].alias(IS_DELETED)
    return before_df.join(read_snapshot("after"), join_keys, "full").select(
        *join_keys, is_deleted, action.alias("action")
    )


def vault_erase_personal_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deleted_before: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Erase the names and contact values of customers deleted before the cutoff from all history.

    Return the rows of both the customer and contact satellites.
    """
    vault = open_stored_vault(spark, data_dir, out_dir)
    keys_to_erase_df = get_keys_deleted_before(
        vault.history("customer_es"), "hk_customer", deleted_before
    )
    customers_df, contacts_df = (
        erase_personal_data(vault, satellite.name, keys_to_erase_df)
        .withColumnsRenamed(
            {satellite.hashdiff: "hashdiff", satellite.personal: "personal_value"}
        )
        .withColumn("target", F.lit(satellite.name))
        for satellite in (CUSTOMER_SATELLITE, CONTACT_SATELLITE)
    )
    combined_df = customers_df.unionByName(
        contacts_df, allowMissingColumns=True
    ).select(
        "target",
        "hk_customer",
        "contact_no",
        "last_updated",
        "dv_source",
        "hashdiff",
        "personal_value",
        "is_erased",
    )
    return hex_hashes(combined_df)
