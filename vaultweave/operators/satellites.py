"""Change detection for standard and multi-active satellites. Each change to a key's payload inserts a new row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave import functions
from vaultweave.columns import ColumnNames, column, columns_except, listed, names
from vaultweave.conventions import DEFAULT_CONVENTIONS, IS_DELETED, Conventions
from vaultweave.operators.ranking import null_safe_key_columns, latest_per_key
from vaultweave.operators.skew import skew_safe_join
from vaultweave.operators.timeline import PreviousValue, Timeline
from vaultweave.scratch import materialize

# Column names for the load time and hashdiff of a key's latest stored row.
STORED_AT = "_stored_at"
STORED_HASHDIFF = "_stored_hashdiff"


def build_staged_versions(
    stage: DataFrame,
    *,
    key: ColumnNames,
    hashdiff: str,
    payload: ColumnNames,
    exclude: ColumnNames = (),
    also_hashed: ColumnNames = (),
    case_sensitive: bool = False,
    carry: ColumnNames = (),
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Project staged rows to the satellite schema: key, hashdiff, load time, record source, payload.

    Payload columns in ``exclude`` are stored but not hashed; expressions and constants in ``also_hashed`` are
    hashed but not stored. Columns in ``carry`` are passed through for downstream steps that order a key's rows.
    """
    hash_inputs = listed(payload) + listed(also_hashed)
    hashdiff_expr = functions.hashdiff(
        stage,
        hash_inputs,
        exclude=exclude,
        case_sensitive=case_sensitive,
        conventions=conventions,
    )
    other_columns = dict.fromkeys(
        [*conventions.audit_columns, *names(payload), *names(carry)]
    )
    return stage.select(
        *names(key),
        hashdiff_expr.alias(hashdiff.lower()),
        *(column(name) for name in other_columns if name not in names(key)),
    )


def filter_after_high_water_mark(
    versions: DataFrame,
    high_water_mark: str | None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return rows later than ``high_water_mark`` (a table's maximum load time as a string), or all rows if it is None.

    The value is passed as a literal so that the source scan can skip older files. Late-arriving rows are dropped
    even for new keys; :func:`vaultweave.operators.checks.find_late_arriving_rows` lists what would be lost.
    """
    return (
        versions
        if high_water_mark is None
        else versions.where(F.col(conventions.load_time) > F.lit(high_water_mark))
    )


def get_changed_versions(
    versions: DataFrame,
    stored: DataFrame | None,
    *,
    key: ColumnNames,
    hashdiff: str,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the distinct satellite rows to insert from a batch with one row per key.

    A row is inserted if its key is new, or if it is later than the key's latest stored row and has a different
    hashdiff. Incoming rows are compared only with the stored row, not with each other.
    """
    incoming = versions.distinct()
    if stored is None:
        return incoming
    return _filter_new_or_changed(
        with_latest_stored(incoming, stored, key, hashdiff, conventions),
        hashdiff,
        conventions,
    )


def get_latest_changes(
    versions: DataFrame,
    stored: DataFrame | None,
    *,
    key: ColumnNames,
    hashdiff: str,
    tie_break: ColumnNames = (),
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the satellite rows to insert, considering only each key's latest row by load time and ``tie_break``."""
    incoming = latest_per_key(
        versions, key, [conventions.load_time, *names(tie_break), hashdiff]
    )
    if stored is None:
        return incoming
    joined = with_latest_stored(
        incoming, stored, key, hashdiff, conventions, may_be_hot=False
    )
    return _filter_new_or_changed(joined, hashdiff, conventions)


def get_history_changes(
    versions: DataFrame,
    stored: DataFrame | None,
    *,
    key: ColumnNames,
    hashdiff: str,
    tie_break: ColumnNames = (),
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the satellite rows to insert from a historical batch with any number of rows per key.

    Each key's rows are ordered by load time and deduplicated per timestamp, keeping the highest ``tie_break``.
    A row is a new version if its hashdiff differs from the previous row's. The comparison continues from the
    stored history, so rows at or before the key's latest stored load time are skipped.
    """
    previous_hashdiff = F.col("_before")
    if stored is not None:
        joined = with_latest_stored(versions, stored, key, hashdiff, conventions)
        versions = joined.where(
            F.isnull(STORED_AT) | _is_later_than_stored(conventions)
        )
        previous_hashdiff = F.coalesce(previous_hashdiff, STORED_HASHDIFF)
    timeline = Timeline.of(
        versions, key, conventions.load_time, prefer=[*names(tie_break), hashdiff]
    )
    return (
        timeline.with_columns(_before=PreviousValue(F.col(hashdiff)))
        .rows.where(~previous_hashdiff.eqNullSafe(F.col(hashdiff)))
        .drop("_before", STORED_AT, STORED_HASHDIFF)
    )


def get_multi_active_changes(
    versions: DataFrame,
    stored: DataFrame | None,
    *,
    key: ColumnNames,
    hashdiff: str,
    run_time: datetime,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the multi-active satellite rows to insert from a full snapshot.

    ``key`` is the hash key plus the multi-active key, compared with null-safe equality. A staged row is inserted if
    its key is new, or if it is later than the key's latest row and that row is deleted or has a different hashdiff.
    An active key missing from the snapshot gets a tombstone: a copy of its latest row, marked deleted at ``run_time``.
    """
    if stored is None:
        return versions.distinct().withColumn(IS_DELETED, F.lit(False))
    load_time = conventions.load_time
    changes = materialize(
        diff_multi_active_snapshot(
            versions, stored, key=key, hashdiff=hashdiff, conventions=conventions
        )
    )
    new_versions = changes.where(F.isnotnull("new")).select(
        "_key.*", "new.*", F.lit(False).alias(IS_DELETED)
    )
    # Stored payloads are only read here. The materialized diff is small and of known size, so Spark can broadcast it.
    deleted_keys = changes.where(F.isnull("new")).select(
        "_key.*", F.col(STORED_AT).alias(load_time)
    )
    latest_rows = latest_per_key(
        skew_safe_join(stored, deleted_keys, deleted_keys.columns, "left_semi"),
        key,
        load_time,
    )
    tombstones = latest_rows.withColumns(
        {load_time: functions.timestamp(run_time), IS_DELETED: F.lit(True)}
    )
    return new_versions.unionByName(tombstones, allowMissingColumns=True).select(
        *map(column, new_versions.columns)
    )


def diff_multi_active_snapshot(
    versions: DataFrame,
    stored: DataFrame,
    *,
    key: ColumnNames,
    hashdiff: str,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return each changed ``_key`` with its stored load time and its ``new`` row (null if missing from the snapshot).

    The snapshot is shuffled once. From the history, only the key, load time, hashdiff and delete flag are shuffled.
    """
    load_time = conventions.load_time
    join_keys = null_safe_key_columns(*names(key))
    row_struct = F.struct(*map(column, columns_except(versions, names(key))))
    incoming = versions.withColumns(join_keys).select(
        *join_keys, row_struct.alias("new")
    )
    latest_stored = latest_per_key(
        stored.withColumns(join_keys), list(join_keys), load_time
    )
    existing = latest_stored.select(
        *join_keys, F.struct(load_time, hashdiff, IS_DELETED).alias("old")
    )
    joined = incoming.join(existing, list(join_keys), "full")

    new, old = F.col("new"), F.col("old")
    was_deleted = old[IS_DELETED].eqNullSafe(True)
    is_changed = (new[load_time] > old[load_time]) & (
        was_deleted | (new[hashdiff] != old[hashdiff])
    )
    changes = joined.where(old.isNull() | is_changed | (new.isNull() & ~was_deleted))
    return changes.select("_key", "new", old[load_time].alias(STORED_AT)).distinct()


def with_latest_stored(
    versions: DataFrame,
    stored: DataFrame,
    key: ColumnNames,
    hashdiff: str,
    conventions: Conventions,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add the load time and hashdiff of each key's latest stored row, without reading the stored payload."""
    join_keys = names(key)
    latest_stored = latest_per_key(stored, join_keys, conventions.load_time).select(
        *join_keys,
        F.col(conventions.load_time).alias(STORED_AT),
        F.col(hashdiff).alias(STORED_HASHDIFF),
    )
    # A plain join reuses the ranking's shuffle, but can neither split a hot key nor match a null sub-key.
    return (
        skew_safe_join(versions, latest_stored, join_keys)
        if may_be_hot or len(join_keys) > 1
        else versions.join(latest_stored, join_keys, "left")
    )


def _filter_new_or_changed(
    joined: DataFrame, hashdiff: str, conventions: Conventions
) -> DataFrame:
    """Keep rows with a new key, or with a later load time and a different hashdiff than the latest stored row."""
    is_changed = _is_later_than_stored(conventions) & (
        F.col(hashdiff) != F.col(STORED_HASHDIFF)
    )
    return joined.where(F.isnull(STORED_AT) | is_changed).drop(
        STORED_AT, STORED_HASHDIFF
    )


def _is_later_than_stored(conventions: Conventions) -> Column:
    return F.col(conventions.load_time) > F.col(STORED_AT)
