"""Effectivity satellites: which keys of a hub or link exist in the source, judged from full snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import ColumnNames, names
from vaultweave.conventions import (
    DEFAULT_CONVENTIONS,
    END_DATE,
    END_OF_TIME,
    IS_DELETED,
    START_DATE,
    Conventions,
)
from vaultweave.functions import timestamp
from vaultweave.operators.hubs import union_stages
from vaultweave.operators.ranking import first_per_key, latest_per_key


def get_effectivity_changes(
    stages: DataFrame | Sequence[DataFrame],
    stored: DataFrame | None,
    *,
    key: ColumnNames,
    run_time: datetime,
    never_backdate: bool = False,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the rows to append to an effectivity satellite, given ``stages`` that together form a full snapshot.

    A new key gets an active row from its first occurrence. An active key missing from every stage gets a tombstone
    at ``run_time``, since a snapshot does not record when it was deleted. A reactivated key gets an active row,
    at ``run_time`` if its own load time is not after the deletion. The ghost key is never deleted.

    A future-dated row takes precedence over rows written by later runs. With ``never_backdate``, those rows use
    its timestamp instead of the run time, so the active keys after a load always match its snapshot.
    """
    load_time, record_source = conventions.audit_columns
    staged_at = F.col("staged")[load_time]
    stored_at = F.col("stored")[load_time]
    effective_run_time = (
        F.greatest(timestamp(run_time), stored_at)
        if never_backdate
        else timestamp(run_time)
    )
    is_missing = F.isnull("staged")
    return (
        _join_staged_and_stored(stages, stored, key, conventions)
        .where(
            _is_new_or_reactivated()
            | (_is_newly_deleted() & ~conventions.is_ghost(names(key)[0]))
        )
        .select(
            *names(key),
            F.when(is_missing | (staged_at <= stored_at), effective_run_time)
            .otherwise(staged_at)
            .alias(load_time),
            F.coalesce(
                F.col("staged")[record_source], F.col("stored")[record_source]
            ).alias(record_source),
            F.when(is_missing, stored_at).otherwise(staged_at).alias(START_DATE),
            F.when(is_missing, effective_run_time)
            .otherwise(timestamp(END_OF_TIME))
            .alias(END_DATE),
            is_missing.alias(IS_DELETED),
        )
    )


def validate_snapshot(
    stages: DataFrame | Sequence[DataFrame],
    stored: DataFrame | None,
    *,
    key: ColumnNames,
    max_delete_share: float,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return a one-row summary of the changes that loading the snapshot would make, excluding the ghost key.

    ``is_accepted`` is false if more than ``max_delete_share`` of the active keys are missing, which suggests a
    truncated extract.
    """
    return (
        _join_staged_and_stored(stages, stored, key, conventions)
        .where(~conventions.is_ghost(names(key)[0]))
        .agg(
            F.count_if(_is_active()).alias("live_count"),
            F.count("staged").alias("staged_count"),
            F.count_if(_is_newly_deleted()).alias("missing_count"),
            F.count_if(_is_new_or_reactivated()).alias("arriving_count"),
        )
        .withColumn(
            "is_accepted",
            F.col("missing_count") <= F.col("live_count") * max_delete_share,
        )
    )


def get_active_keys(
    effectivity: DataFrame,
    key: ColumnNames,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the keys whose latest row is not deleted. Filtering before ranking would wrongly include deleted keys."""
    latest = latest_per_key(effectivity, key, conventions.load_time)
    return latest.where(~F.col(IS_DELETED)).select(*names(key))


def get_keys_deleted_before(
    effectivity: DataFrame,
    key: str,
    cut_off: datetime,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the non-ghost keys that were deleted before ``cut_off`` and have not been reactivated."""
    latest = latest_per_key(
        effectivity.where(~conventions.is_ghost(key)), key, conventions.load_time
    )
    return latest.where(
        F.col(IS_DELETED) & (F.col(conventions.load_time) < timestamp(cut_off))
    ).select(key)


def _join_staged_and_stored(
    stages: DataFrame | Sequence[DataFrame],
    stored: DataFrame | None,
    key: ColumnNames,
    conventions: Conventions,
) -> DataFrame:
    """Full outer join each key's first ``staged`` occurrence to its latest ``stored`` row; either may be null.

    Each side is partially aggregated before its single shuffle, and the join reuses that partitioning.
    """
    keys = names(key)
    audit_columns = conventions.audit_columns
    first_seen = first_per_key(
        union_stages(stages, [*keys, *audit_columns]), keys, audit_columns
    )
    staged = first_seen.select(*keys, F.struct(*audit_columns).alias("staged"))
    if stored is None:
        return staged.withColumn(
            "stored",
            F.when(F.lit(False), F.col("staged").withField(IS_DELETED, F.lit(False))),
        )
    latest = latest_per_key(stored, keys, conventions.load_time)
    existing = latest.select(
        *keys, F.struct(*audit_columns, IS_DELETED).alias("stored")
    )
    if len(keys) == 1:
        return staged.join(existing, keys, "full")
    # A hash key is never null, but additional key columns may be. Union and group for a null-safe match.
    grouped = staged.unionByName(existing, allowMissingColumns=True).groupBy(*keys)
    return grouped.agg(F.max("staged").alias("staged"), F.max("stored").alias("stored"))


def _is_active() -> Column:
    return F.col("stored")[IS_DELETED].eqNullSafe(False)


def _is_new_or_reactivated() -> Column:
    return F.isnotnull("staged") & ~_is_active()


def _is_newly_deleted() -> Column:
    return F.isnull("staged") & _is_active()
