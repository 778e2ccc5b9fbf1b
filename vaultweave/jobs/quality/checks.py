"""Read-only data quality checks and audits of the sources and the stored vault."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.functions import hash_key, hex_hashes
from vaultweave.jobs.steps import (
    STORED_TABLES,
    read,
    read_latest_extract,
    staged,
    open_stored_vault,
)
from vaultweave.jobs.warehouse import (
    CONTACT_SATELLITE,
    CONTACT_STAGE,
    CUSTOMER_PAYLOAD,
    CUSTOMER_STAGE,
    PRODUCT_KEY,
)
from vaultweave.operators import audit, checks
from vaultweave.operators.ranking import union_all

# Referential integrity rules by hash key: every key in a pair's first table must exist in the second.
INTEGRITY_RULES = {
    "hk_customer": [
        ("customer_s", "customer_h"),
        ("customer_es", "customer_h"),
        ("contact_ms", "customer_h"),
        ("subscription_l", "customer_h"),
        ("customer_h", "customer_es"),
        ("customer_h", "customer_s"),
    ],
    "hk_subscription": [
        ("subscription_es", "subscription_l"),
        ("subscription_l", "subscription_es"),
    ],
}


def check_source_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and orders with multiple versions in the same daily batch.

    A satellite with ``check_unique`` runs the same check and fails before writing.
    """

    def find_conflicts(
        table: str, delivery_column: str, key: Sequence[str], version: Sequence[str]
    ) -> DataFrame:
        df = read(spark, data_dir, table)
        batch_keys = {
            "batch_date": F.to_date(delivery_column),
            "hash_key": hash_key(df, key),
        }
        conflicts = checks.find_conflicting_versions(
            df.withColumns(batch_keys), key=list(batch_keys), version=version
        )
        return conflicts.select(F.lit(table).alias("source_table"), "*")

    products = find_conflicts(
        "product_extract", "extract_date", PRODUCT_KEY, ["p_name", "p_price"]
    )
    orders = find_conflicts(
        "order_feed",
        "received_at",
        ["o_orderkey"],
        ["changed_at", "o_status", "o_quantity", "o_total"],
    )
    return hex_hashes(products.unionByName(orders))


def check_hash_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct product keys, across all sources, that have the same hash key and would share a hub row."""
    return hex_hashes(
        checks.find_key_collisions(
            _read_product_keys(spark, data_dir), key="hk_product", fields=PRODUCT_KEY
        )
    )


def check_key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product keys that differ only in case or leading/trailing spaces, producing separate hub rows."""
    return hex_hashes(
        checks.find_key_variants(
            _read_product_keys(spark, data_dir), key="hk_product", fields=PRODUCT_KEY
        )
    )


def check_vault_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan keys that violate ``INTEGRITY_RULES`` and would be silently dropped by business views."""
    tables = {name: read(spark, data_dir, name) for name in STORED_TABLES}
    return hex_hashes(
        union_all(
            checks.find_orphan_keys(tables, key=key, rules=rules)
            for key, rules in INTEGRITY_RULES.items()
        )
    )


def sat_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving customer changes that the satellite load would silently drop due to stale timestamps."""
    output_columns = ["hk_customer", "c_custkey", "extract_date", "modified_at"]
    stage = staged(spark, data_dir, replace(CUSTOMER_STAGE, ghost=False))
    late_rows = checks.find_late_arriving_rows(
        stage.select(*output_columns, "last_updated", *CUSTOMER_PAYLOAD),
        read(spark, data_dir, "customer_s"),
        key="hk_customer",
        payload=CUSTOMER_PAYLOAD,
    )
    return hex_hashes(late_rows.select(*output_columns, "stored_at", "reason"))


def msat_blocked_revivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts that reappear in the source but stay deleted because they predate their tombstones."""
    key_columns = ["hk_customer", "c_custkey", "contact_no"]
    stage = staged(spark, data_dir, CONTACT_STAGE).select(
        *key_columns, "extract_date", "last_updated"
    )
    blocked = checks.find_blocked_reactivations(
        stage, read(spark, data_dir, "contact_ms"), key=CONTACT_SATELLITE.whole_key
    )
    contact_summary = blocked.groupBy(*key_columns, "deleted_at").agg(
        F.max("last_updated").alias("modified_at"),
        F.min("extract_date").alias("first_extract"),
        F.count_distinct("extract_date").alias("extract_count"),
    )
    return hex_hashes(contact_summary)


def reconcile_source_with_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation status of each customer in the latest extract or the vault's current view."""
    vault = open_stored_vault(spark, data_dir)
    statuses = audit.reconcile(
        CUSTOMER_STAGE.apply(read_latest_extract(spark, data_dir, "customer_extract")),
        vault.read("customer_bh"),
        vault.history("customer_s"),
        key="hk_customer",
        business_key="c_custkey",
        payload=CUSTOMER_PAYLOAD,
    )
    return hex_hashes(statuses)


def vault_load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded rows, keys, deletions and repeated rows per vault table, record source and month."""
    return audit.load_statistics(
        {name: read(spark, data_dir, name) for name in STORED_TABLES}
    )


def _read_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = ("product_extract", "subscription_extract", "order_feed")
    return union_all(
        read(spark, data_dir, name).select(*PRODUCT_KEY) for name in sources
    )
