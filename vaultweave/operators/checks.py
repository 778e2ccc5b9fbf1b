"""Data quality checks for sources and the vault. Each returns its violations, so valid input yields no rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.columns import ColumnNames, column, names, get_column_types
from vaultweave.conventions import DEFAULT_CONVENTIONS, IS_DELETED, Conventions
from vaultweave.functions import as_text, comparable_payload, hash_key, normalized
from vaultweave.operators.ranking import latest_per_key, union_all
from vaultweave.operators.skew import skew_safe_join


def find_conflicting_versions(
    df: DataFrame, *, key: ColumnNames, version: ColumnNames
) -> DataFrame:
    """Return the keys with multiple distinct ``version`` values, which a standard satellite load cannot handle.

    ``row_count`` includes exact duplicates, but duplicates alone are not a conflict.
    """
    return (
        df.groupBy(*dict.fromkeys([*names(key), *names(version)]))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*names(key))
        .agg(F.count("*").alias("version_count"), F.sum("_copies").alias("row_count"))
        .where("version_count > 1")
    )


def find_key_collisions(
    df: DataFrame,
    *,
    key: str,
    fields: ColumnNames,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the distinct business keys whose hash ``key`` collides due to embedded separators or empty fields."""
    # Window partitions stay small: each is bounded by the number of ways to split one string at its separators.
    keys_per_hash = F.count("*").over(Window.partitionBy(key))
    return (
        df.groupBy(*names(fields))
        .agg(F.count("*").alias("row_count"))
        .withColumn(key, hash_key(df, fields, conventions))
        .select(key, *names(fields), keys_per_hash.alias("pair_count"), "row_count")
        .where("pair_count > 1")
    )


def find_key_variants(
    df: DataFrame,
    *,
    key: str,
    fields: ColumnNames,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Find business keys that differ only in case or leading/trailing spaces, and map each to a master key.

    The master is the most frequent variant, with ties broken by the smallest value. Nulls count as empty strings.
    """
    fields = names(fields)
    normalized_fields = [normalized(field) for field in fields]
    string_keys = df.select(
        *(
            as_text(column(name), data_type).alias(name)
            for name, data_type in get_column_types(df, fields).items()
        )
    )
    variants = (
        string_keys.fillna("")
        .groupBy(*fields)
        .agg(F.count("*").alias("row_count"))
        .where(F.coalesce(*normalized_fields).isNotNull())
        .withColumns(
            {
                key: hash_key(string_keys, fields, conventions),
                "_meaning": F.struct(*normalized_fields),
            }
        )
    )
    master_key = F.min_by(key, F.struct(-F.col("row_count"), *fields)).alias(
        f"master_{key}"
    )
    masters = (
        variants.groupBy("_meaning")
        .agg(master_key, F.count("*").alias("_spellings"))
        .where("_spellings > 1")
    )
    return skew_safe_join(variants, masters, "_meaning", "inner").select(
        *fields, key, f"master_{key}", "row_count"
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], *, key: str, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each rule ``(found_in, missing_from)``, return the keys present in the first table but not the second.

    All rules are evaluated in a single aggregation, so each table is read once however many rules reference it.
    """
    counts = {
        name: F.count_if(F.col("_table") == name) for rule in rules for name in rule
    }
    occurrences = union_all(
        tables[name].select(key, F.lit(name).alias("_table")) for name in counts
    )
    violations = (
        F.when(
            counts[missing_from] == 0,
            F.struct(
                F.lit(found_in).alias("found_in"),
                F.lit(missing_from).alias("missing_from"),
                counts[found_in].alias("row_count"),
            ),
        )
        for found_in, missing_from in rules
    )
    return (
        occurrences.groupBy(F.col(key).alias("hash_key"))
        .agg(F.array(*violations).alias("_findings"))
        .select("hash_key", F.inline("_findings"))
        .where("row_count > 0")
        .select("found_in", "missing_from", "hash_key", "row_count")
    )


def find_late_arriving_rows(
    stage: DataFrame,
    satellite: DataFrame,
    *,
    key: str,
    payload: ColumnNames,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return distinct new or changed staged rows at or before the satellite's high-water mark, with a ``reason``.

    'late_new_key' and 'late_change' rows would be loaded with the high-water mark disabled. 'stale_stamp' rows are
    changes at or before ``stored_at``, the load time of the key's latest stored row, and are never loaded.
    """
    load_time_col = F.col(conventions.load_time)
    late_rows = stage.where(
        load_time_col <= satellite.select(F.max(load_time_col)).scalar()
    ).distinct()
    latest = latest_per_key(satellite, key, conventions.load_time)
    stored_payloads = latest.select(
        key,
        load_time_col.alias("stored_at"),
        comparable_payload(latest, payload).alias("_stored"),
    )
    reason = (
        F.when(F.isnull("stored_at"), "late_new_key")
        .when(load_time_col > F.col("stored_at"), "late_change")
        .otherwise("stale_stamp")
    )
    changes = skew_safe_join(late_rows, stored_payloads, key).where(
        ~F.equal_null(comparable_payload(stage, payload), "_stored")
    )
    return changes.drop("_stored").withColumn("reason", reason)


def find_blocked_reactivations(
    stage: DataFrame,
    satellite: DataFrame,
    *,
    key: ColumnNames,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return distinct staged rows too old to reactivate a multi-active satellite key (at or before ``deleted_at``)."""
    load_time_col = F.col(conventions.load_time)
    latest = latest_per_key(satellite, key, conventions.load_time)
    tombstones = latest.where(IS_DELETED).select(
        *names(key), load_time_col.alias("deleted_at")
    )
    return skew_safe_join(stage.distinct(), tombstones, key, "inner").where(
        load_time_col <= F.col("deleted_at")
    )
