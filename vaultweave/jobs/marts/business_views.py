"""Business hubs, links and satellites that expose the vault's current state."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import (
    BusinessHub,
    BusinessLink,
    EffectivitySatellite,
    Hub,
    HubRole,
    Link,
    Stage,
)
from vaultweave.functions import hex_hashes, natural_key
from vaultweave.jobs.steps import (
    create_empty_vault,
    load_daily_extracts,
    load_latest_extracts,
    read,
    read_latest_extract,
    staged,
    open_stored_vault,
)
from vaultweave.jobs.warehouse import (
    CHANGE_SORT_COLUMNS,
    ORDER_STAGE,
    PRODUCT_KEY,
    PRODUCT_STAGE,
    RUN_TIME_WAREHOUSE,
    WAREHOUSE,
    with_load_time,
)
from vaultweave.operators.business import get_current_versions
from vaultweave.operators.ranking import latest_per_key
from vaultweave.operators.satellites import build_staged_versions
from vaultweave.scratch import materialize

# Warehouse variant whose business hubs also have natural and integer keys.
_MART_KEYS_MODEL = WAREHOUSE.with_settings(natural_key=True, integer_key=True)


def business_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active customers and register them as the SQL view ``customer_bh``. Nothing is persisted."""
    return hex_hashes(open_stored_vault(spark, data_dir).create_view("customer_bh"))


def business_hub_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active customers with their natural and integer keys."""
    return hex_hashes(
        open_stored_vault(spark, data_dir, model=_MART_KEYS_MODEL).read("customer_bh")
    )


def business_sat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current attributes of every active customer."""
    return hex_hashes(open_stored_vault(spark, data_dir).read("customer_bs"))


def business_sat_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Return a point-in-time view of customers and their attributes as of ``instant``."""
    return hex_hashes(
        open_stored_vault(spark, data_dir).read("customer_bs", as_of=instant)
    )


def business_sat_multi_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current contact points of every active customer."""
    return hex_hashes(open_stored_vault(spark, data_dir).read("contact_bs"))


def business_sat_by_source_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest state by source time, so that late-arriving rows do not override newer ones.

    Versions use the arrival time as their load time. Orders are never deleted and each version includes the order
    key, so no hub join is needed.
    """
    staged_df = staged(
        spark,
        data_dir,
        with_load_time(replace(ORDER_STAGE, ghost=False), "received_at"),
    )
    payload = [
        "o_orderkey",
        "change_id",
        "o_status",
        "o_quantity",
        "o_total",
        "o_note",
        "changed_at",
    ]
    versions_df = build_staged_versions(
        staged_df, key="hk_order", hashdiff="hd_order_s", payload=payload
    )
    orders_df = get_current_versions(
        versions_df, key="hk_order", rank_by=CHANGE_SORT_COLUMNS
    )
    return hex_hashes(
        orders_df.select("hk_order", *payload, "last_updated", "dv_source")
    )


def business_link(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the product hub and return the active subscriptions of active customers to active products."""
    vault = open_stored_vault(spark, data_dir, out_dir)
    load_latest_extracts(vault, data_dir, ["product_h", "product_es"])
    return hex_hashes(vault.read("subscription_bl"))


def business_link_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the same subscriptions as :func:`business_link`, with each hub's natural and integer keys for a mart."""
    vault = open_stored_vault(spark, data_dir, out_dir, _MART_KEYS_MODEL)
    load_latest_extracts(vault, data_dir, ["product_h", "product_es"])
    return hex_hashes(vault.read("subscription_bl").drop("c_custkey", *PRODUCT_KEY))


def business_link_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Return the active subscriptions of active customers as of ``instant``. Products are not checked."""
    view = replace(WAREHOUSE.get("subscription_bl", BusinessLink), hubs=["customer_bh"])
    return hex_hashes(
        open_stored_vault(spark, data_dir, model=WAREHOUSE.with_models(view)).read(
            view.name, as_of=instant
        )
    )


def business_link_column_clash(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return products with their plants.

    Both hubs have a ``company_code`` column. The product hub takes precedence because it is listed first.
    """
    plant_key = ["plant_company", "plant_no"]
    link_key = [*PRODUCT_KEY, *plant_key]
    model = WAREHOUSE.with_models(
        replace(
            PRODUCT_STAGE,
            hashed={
                "hk_product": PRODUCT_KEY,
                "hk_plant": plant_key,
                "hk_product_plant": link_key,
            },
        ),
        Stage(
            name="stg_plant",
            source="stg_product",
            derived={"company_code": "plant_company"},
            ghost=False,
        ),
        Hub(
            name="plant_h",
            stage="stg_plant",
            key="hk_plant",
            business_key=["company_code", "plant_no"],
        ),
        EffectivitySatellite(name="plant_es", stage="stg_plant", key="hk_plant"),
        BusinessHub(name="plant_bh", hub="plant_h", effectivity="plant_es"),
        Link(
            name="made_in_l",
            stage="stg_product",
            key="hk_product_plant",
            hub_keys=["hk_product", "hk_plant"],
            tie_break=link_key,
        ),
        EffectivitySatellite(
            name="made_in_es", stage="stg_product", key="hk_product_plant"
        ),
        BusinessLink(
            name="made_in_bl",
            link="made_in_l",
            effectivity="made_in_es",
            hubs=["product_bh", "plant_bh"],
        ),
    )
    vault = create_empty_vault(spark, out_dir, model)
    load_latest_extracts(
        vault,
        data_dir,
        ["product_h", "product_es", "plant_h", "plant_es", "made_in_l", "made_in_es"],
    )
    return hex_hashes(vault.read("made_in_bl"))


def business_link_roles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return active customers with their active parents, using a link that references the customer hub in two roles."""
    stage = RUN_TIME_WAREHOUSE.get("stg_customer", Stage)
    role_keys = {"child_hk_customer": "c_custkey", "parent_hk_customer": "c_parentkey"}
    model = RUN_TIME_WAREHOUSE.with_models(
        replace(
            stage,
            hashed={
                **stage.hashed,
                **role_keys,
                "hk_customer_parent": ["c_custkey", "c_parentkey"],
            },
        ),
        Link(
            name="parent_l",
            stage=stage.name,
            key="hk_customer_parent",
            hub_keys=list(role_keys),
        ),
        EffectivitySatellite(
            name="parent_es", stage=stage.name, key="hk_customer_parent"
        ),
        BusinessLink(
            name="parent_bl",
            link="parent_l",
            effectivity="parent_es",
            hubs=[HubRole("customer_bh", "child"), HubRole("customer_bh", "parent")],
        ),
    )
    vault = create_empty_vault(spark, out_dir, model)
    load_daily_extracts(
        vault, data_dir, ["customer_h", "customer_es", "parent_l", "parent_es"]
    )
    return hex_hashes(vault.read("parent_bl"))


def business_link_three_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its current customer and product, where both are active.

    Only the customer tables are stored; the others are computed from their sources. The feed is read once and reduced
    to each order's current relationship, so the link needs no effectivity satellite.
    """
    model = WAREHOUSE.with_models(
        replace(with_load_time(ORDER_STAGE, "first_seen_at"), source="live_orders"),
        BusinessHub(name="order_bh", hub="order_h"),
        BusinessLink(
            name="order_bl",
            link="order_l",
            hubs=["order_bh", "customer_bh", "product_bh"],
        ),
    )
    source_dfs = {
        "live_orders": materialize(
            _get_current_orders(read(spark, data_dir, "order_feed"))
        ),
        "product_extract": read_latest_extract(spark, data_dir, "product_extract"),
    }
    return hex_hashes(
        open_stored_vault(spark, data_dir, model=model).read_virtual(
            "order_bl", source_dfs
        )
    )


def _get_current_orders(feed: DataFrame) -> DataFrame:
    """Return each order's latest customer and product, with the time that combination was first seen."""
    link_key = natural_key(feed, ORDER_STAGE.hashed["hk_order_link"])
    last_change = F.max(
        F.struct(*CHANGE_SORT_COLUMNS, "c_custkey", *PRODUCT_KEY)
    ).alias("last_change")
    first_seen = F.min("changed_at").alias("first_seen_at")
    relationships_df = feed.groupBy("o_orderkey", link_key).agg(last_change, first_seen)
    latest_df = latest_per_key(relationships_df, "o_orderkey", "last_change")
    return latest_df.select("o_orderkey", "last_change.*", "first_seen_at")
