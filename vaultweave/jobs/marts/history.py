"""Historical marts and reports: point-in-time, bridge, dimension and fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.conventions import ACTION
from vaultweave.functions import hash_key, hex_hashes, integer_key
from vaultweave.jobs.steps import (
    resolve_output_dir,
    read,
    open_stored_vault,
    overwrite_and_read,
)
from vaultweave.jobs.warehouse import CUSTOMER_PAYLOAD, CHANGE_SORT_COLUMNS, PRODUCT_KEY
from vaultweave.operators import history, snapshots
from vaultweave.operators.ranking import latest_per_key
from vaultweave.plans.current_state import merge_current_state
from vaultweave.scratch import materialize
from vaultweave.sources.keyed_table import KeyedTable
from vaultweave.sources.snapshot_table import SnapshotTable

# Monthly snapshot timestamps from January 2024 to March 2025.
MONTH_STARTS = tuple(
    datetime(2024 + month // 12, month % 12 + 1, 1) for month in range(15)
)


def point_in_time_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    instants: Sequence[datetime] = MONTH_STARTS,
) -> DataFrame:
    """Write a point-in-time (PIT) table referencing each satellite's effective row per customer and snapshot time.

    Existing snapshots not listed in ``instants`` are preserved.
    """
    hub = read(spark, data_dir, "customer_h")
    satellites = {
        "sat": read(spark, data_dir, "customer_s"),
        "esat": read(spark, data_dir, "customer_es"),
    }
    pit = snapshots.build_point_in_time(
        hub, satellites, key="hk_customer", instants=instants
    )
    table = SnapshotTable(spark, f"{resolve_output_dir(spark, out_dir)}/customer_pit")
    table.write(pit, instants)
    return hex_hashes(table.read())


def bridge_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    instants: Sequence[datetime] = MONTH_STARTS,
) -> DataFrame:
    """Write a bridge table of active subscriptions with an active customer at each snapshot time.

    Existing snapshots not listed in ``instants`` are preserved.
    """
    effectivity = {
        "hk_subscription": read(spark, data_dir, "subscription_es"),
        "hk_customer": read(spark, data_dir, "customer_es"),
    }
    bridge = snapshots.build_bridge(
        read(spark, data_dir, "subscription_l"),
        effectivity,
        key="hk_subscription",
        instants=instants,
    )
    table = SnapshotTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/subscription_bridge"
    )
    table.write(bridge, instants)
    return hex_hashes(table.read())


def customer_dimension_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 customer dimension, with gaps for periods when a customer was deleted."""
    tables = (
        read(spark, data_dir, name)
        for name in ("customer_h", "customer_s", "customer_es")
    )
    dimension = history.build_scd2_dimension(
        *tables, key="hk_customer", payload=CUSTOMER_PAYLOAD
    )
    return hex_hashes(overwrite_and_read(dimension, out_dir, "customer_dimension"))


def order_fact_as_of(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one fact row per order, with integer surrogate keys and the customer version as of the order time."""
    feed = read(spark, data_dir, "order_feed")
    orders = latest_per_key(feed, "o_orderkey", CHANGE_SORT_COLUMNS).select(
        "o_orderkey",
        hash_key(feed, "c_custkey").alias("hk_customer"),
        integer_key(feed, "c_custkey").alias("sk_customer"),
        integer_key(feed, PRODUCT_KEY).alias("sk_product"),
        "ordered_at",
        "o_status",
        "o_total",
    )
    facts = history.join_as_of(
        materialize(orders),
        read(spark, data_dir, "customer_s"),
        key="hk_customer",
        at="ordered_at",
        fact_id="o_orderkey",
        take={"customer_version": "last_updated", "c_segment": "c_segment"},
    )
    return overwrite_and_read(facts.drop("hk_customer"), out_dir, "order_fact")


def effectivity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's effectivity periods, end-dated by the next deletion, if any."""
    return hex_hashes(
        history.effectivity_periods(
            read(spark, data_dir, "subscription_es"), "hk_subscription"
        )
    )


def live_keys_per_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2025, 2, 28),
) -> DataFrame:
    """Count active, new, deleted and reactivated customers per day."""
    return history.count_daily_keys(
        read(spark, data_dir, "customer_es"), "hk_customer", first_day, last_day
    )


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of customer attribute changes, with the timestamp, old value and new value."""
    return hex_hashes(
        history.get_attribute_changes(
            read(spark, data_dir, "customer_s"), "hk_customer", CUSTOMER_PAYLOAD
        )
    )


def business_sat_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Merge unapplied changes into the customer current-state table and return each key's ``action``.

    If the table does not exist, it is first initialized with the state just before ``since``.
    """
    vault = open_stored_vault(spark, data_dir, out_dir)
    state = KeyedTable(spark, f"{vault.folder}/customer_state", "hk_customer")
    if not state.exists():
        state.replace(
            vault.read("customer_bs", as_of=since - timedelta(microseconds=1))
        )
    merge_current_state(vault, "customer_bs", state)
    action = F.coalesce(ACTION, F.lit("keep")).alias("action")
    value_columns = ["c_custkey", *CUSTOMER_PAYLOAD, "last_updated", "dv_source"]
    return hex_hashes(
        state.last_changes().select("hk_customer", action, *value_columns)
    )
