"""Reports that combine multiple vault tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import Vault
from vaultweave.conventions import DEFAULT_CONVENTIONS
from vaultweave.functions import hex_hashes, normalized
from vaultweave.jobs.steps import open_stored_vault
from vaultweave.jobs.warehouse import CUSTOMER_PAYLOAD
from vaultweave.operators.business import get_current_versions, get_active_relationships
from vaultweave.operators.skew import skew_safe_join


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current customer's attributes, first email address, and contact and subscription counts.

    Contacts and subscriptions are aggregated to one row per customer before the join.
    """
    vault = open_stored_vault(spark, data_dir)
    email_contact_no = F.when(F.col("contact_type") == "email", F.col("contact_no"))
    contacts = (
        get_current_versions(
            vault.history("contact_ms"),
            key="hk_customer",
            multi_active_key="contact_no",
        )
        .groupBy("hk_customer")
        .agg(
            F.count("*").alias("contact_count"),
            F.min_by("contact_value", email_contact_no).alias("email"),
        )
    )
    subscriptions = (
        _get_active_subscriptions(vault)
        .groupBy("hk_customer")
        .agg(F.count("*").alias("subscription_count"))
    )
    overview = (
        _get_current_customers(vault)
        .where(~DEFAULT_CONVENTIONS.is_ghost("hk_customer"))
        .join(contacts, "hk_customer", "left")
        .join(subscriptions, "hk_customer", "left")
        .fillna(0, ["contact_count", "subscription_count"])
    )
    return hex_hashes(overview)


def subscriptions_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current customers' active subscriptions by segment, along with their distinct customers and products."""
    vault = open_stored_vault(spark, data_dir)
    segment = F.coalesce(normalized("c_segment"), F.lit("UNKNOWN")).alias("segment")
    segments = _get_current_customers(vault).select("hk_customer", segment)
    return (
        skew_safe_join(
            _get_active_subscriptions(vault), segments, "hk_customer", "inner"
        )
        .groupBy("segment")
        .agg(
            F.count("*").alias("subscription_count"),
            F.count_distinct(
                F.nullif("hk_customer", DEFAULT_CONVENTIONS.ghost_hash())
            ).alias("customer_count"),
            F.count_distinct(
                F.nullif("hk_product", DEFAULT_CONVENTIONS.ghost_hash())
            ).alias("product_count"),
        )
    )


def _get_current_customers(vault: Vault) -> DataFrame:
    """Left-join the business hub, including the ghost record, to the current customer attributes."""
    versions = get_current_versions(vault.history("customer_s"), key="hk_customer")
    attributes = versions.select("hk_customer", *CUSTOMER_PAYLOAD)
    return (
        vault.read("customer_bh")
        .select("hk_customer", "c_custkey")
        .join(attributes, "hk_customer", "left")
    )


def _get_active_subscriptions(vault: Vault) -> DataFrame:
    return get_active_relationships(
        vault.history("subscription_l"),
        vault.history("subscription_es"),
        "hk_subscription",
    )
