"""Jobs that compute natural keys, integer keys and hashdiffs for source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import Conventions
from vaultweave.functions import hashdiff, hex_hashes, integer_key, natural_key
from vaultweave.jobs.steps import read
from vaultweave.jobs.warehouse import CHANGE_SORT_COLUMNS, PRODUCT_KEY
from vaultweave.operators.timeline import PreviousValue, Timeline


def natural_key_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer, product and composite customer-product natural keys for each order change."""
    feed = read(spark, data_dir, "order_feed")
    return _deduplicate_changes(
        feed,
        natural_key(feed, "c_custkey").alias("nk_customer"),
        natural_key(feed, PRODUCT_KEY).alias("nk_product"),
        natural_key(feed, ["c_custkey", *PRODUCT_KEY]).alias("nk_customer_product"),
    )


def integer_key_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stable 64-bit order, customer and product keys per change, for marts that use numeric join keys."""
    feed = read(spark, data_dir, "order_feed")
    return _deduplicate_changes(
        feed,
        integer_key(feed, "o_orderkey").alias("sk_order"),
        integer_key(feed, "c_custkey").alias("sk_customer"),
        integer_key(feed, PRODUCT_KEY).alias("sk_product"),
    )


def hashdiff_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case-insensitive and case-sensitive hashdiffs for each order change.

    The payload mixes string, numeric and timestamp columns.
    """
    feed = read(spark, data_dir, "order_feed")
    payload = ["o_status", "o_quantity", "o_total", "o_note", "changed_at"]
    hashdiffs_df = _deduplicate_changes(
        feed,
        hashdiff(feed, payload).alias("hd_default"),
        hashdiff(feed, payload, case_sensitive=True).alias("hd_case_sensitive"),
    )
    return hex_hashes(hashdiffs_df)


def hashdiff_custom_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product catalog hashdiffs using both default and custom separators and null placeholders."""
    products_df = read(spark, data_dir, "product_extract")
    payload = ["p_name", "p_price", "plant_no"]
    custom_conventions = Conventions(hashdiff_separator=";", hashdiff_null="<null>")
    hashdiffs_df = products_df.select(
        *PRODUCT_KEY,
        "extract_date",
        hashdiff(products_df, payload).alias("hd_default"),
        hashdiff(products_df, payload, conventions=custom_conventions).alias(
            "hd_custom"
        ),
    )
    return hex_hashes(hashdiffs_df)


def hashdiff_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order changes that affect the status, the bulk-order classification or the sign of the total.

    The hashdiff includes a version literal so that a new rule never reproduces an old hashdiff.
    """
    feed = read(spark, data_dir, "order_feed")
    order_hashdiff = hashdiff(
        feed, ["o_status", "(o_quantity >= 10)", "(o_total < 0)", "!orders v2"]
    )
    changes_df = feed.select(
        "o_orderkey", *CHANGE_SORT_COLUMNS, order_hashdiff.alias("hd_order")
    )
    timeline = Timeline.of(changes_df, "o_orderkey", CHANGE_SORT_COLUMNS).with_columns(
        before=PreviousValue(F.col("hd_order"))
    )
    is_changed = ~F.equal_null("hd_order", "before")
    return hex_hashes(
        timeline.rows.select(
            "change_id", "o_orderkey", "hd_order", is_changed.alias("is_changed")
        )
    )


def _deduplicate_changes(feed: DataFrame, *columns: Column) -> DataFrame:
    """Deduplicate redelivered changes, projecting ``columns`` first to avoid shuffling long notes."""
    return feed.select("change_id", *columns).distinct()
