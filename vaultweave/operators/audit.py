"""Audit reports: source-to-vault reconciliation and load statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import ColumnNames, column, columns_except, names
from vaultweave.conventions import DEFAULT_CONVENTIONS, IS_DELETED, LOAD_NO, Conventions
from vaultweave.functions import comparable_payload
from vaultweave.operators.business import get_current_versions
from vaultweave.operators.ranking import latest_per_key, union_all


def reconcile(
    stage: DataFrame,
    business_hub: DataFrame,
    satellite: DataFrame,
    *,
    key: str,
    business_key: ColumnNames,
    payload: ColumnNames,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Compare a staged snapshot with the vault's current view and return one row per key found in either.

    ``status`` is 'source_only', 'vault_only', 'no_attributes' (the satellite lacks the key), 'differs' or 'equal'.
    Payloads are compared by value rather than by stored hashdiff, so an incorrect hashdiff cannot hide a mismatch.
    """
    business_key_struct = F.struct(*names(business_key))
    source = latest_per_key(stage, key, conventions.load_time).select(
        key,
        business_key_struct.alias("_in_source"),
        comparable_payload(stage, payload).alias("_staged"),
    )
    current = get_current_versions(satellite, key=key, conventions=conventions)
    attributes = current.select(
        key, comparable_payload(satellite, payload).alias("_stored")
    )
    vault = business_hub.select(key, business_key_struct.alias("_in_vault")).join(
        attributes, key, "left"
    )
    status = (
        F.when(F.isnull("_in_vault"), "source_only")
        .when(F.isnull("_in_source"), "vault_only")
        .when(F.isnull("_stored"), "no_attributes")
        .when(F.col("_staged") != F.col("_stored"), "differs")
        .otherwise("equal")
    )
    return (
        source.join(vault, key, "full")
        .where(~conventions.is_ghost(key))
        .select(
            key,
            F.coalesce("_in_source", "_in_vault").alias("_identity"),
            status.alias("status"),
        )
        .select(key, "_identity.*", "status")
    )


def load_statistics(
    tables: Mapping[str, DataFrame], conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Count rows, keys, deletions and exact duplicates per table, record source and load month.

    Each table's first column is used as its key. Aggregation runs in stages (by distinct row, then key, then
    month), so a skewed record source stays distributed across all tasks until only counts remain.
    """
    group_columns = ["table_name", conventions.record_source, "load_month"]
    sums = [
        F.sum(name).alias(name)
        for name in ("row_count", "deleted_count", "repeat_count")
    ]
    return (
        union_all(
            _count_row_copies(name, df, conventions) for name, df in tables.items()
        )
        .groupBy(*group_columns, "_key")
        .agg(*sums)
        .groupBy(*group_columns)
        .agg(F.count("_key").alias("key_count"), *sums)
        .select(
            *group_columns, "row_count", "key_count", "deleted_count", "repeat_count"
        )
    )


def _count_row_copies(
    table_name: str, df: DataFrame, conventions: Conventions
) -> DataFrame:
    copy_count = F.col("_copies")
    is_deleted = F.col(IS_DELETED) if IS_DELETED in names(df.columns) else F.lit(False)
    return (
        df.groupBy(*map(column, columns_except(df, [LOAD_NO])))
        .agg(F.count("*").alias("_copies"))
        .select(
            F.lit(table_name).alias("table_name"),
            conventions.record_source,
            F.trunc(F.to_date(conventions.load_time), "month").alias("load_month"),
            column(df.columns[0]).alias("_key"),
            copy_count.alias("row_count"),
            F.when(is_deleted, copy_count).otherwise(0).alias("deleted_count"),
            (copy_count - 1).alias("repeat_count"),
        )
    )
