"""Rewrite a satellite's stored history. Load numbers are preserved if present, as they break ties on load time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave import functions
from vaultweave.columns import ColumnNames, column, columns_except, names
from vaultweave.conventions import DEFAULT_CONVENTIONS, LOAD_NO, Conventions
from vaultweave.operators.skew import skew_safe_join
from vaultweave.operators.timeline import (
    NextValue,
    PreviousValue,
    RunningCount,
    Timeline,
)


def rehash_history(history: DataFrame, *, hashdiff: str, fresh: Column) -> DataFrame:
    """Recompute hashdiffs with ``fresh``, adding ``old_hashdiff`` and ``is_changed``. Only exact duplicates are dropped.

    A hashdiff computed under an older rule never matches a staged one, so without rehashing the next load would
    insert new versions for unchanged keys.
    """
    grouped = _with_load_numbers(history).groupBy(
        *map(column, columns_except(history, [LOAD_NO]))
    )
    deduplicated = grouped.agg(F.max(LOAD_NO).alias(LOAD_NO)).select(
        *map(column, history.columns)
    )
    rehashed = deduplicated.withColumns(
        {hashdiff.lower(): fresh, "old_hashdiff": F.col(hashdiff)}
    )
    return rehashed.withColumn("is_changed", ~F.equal_null(hashdiff, "old_hashdiff"))


def erase_personal_values(
    history: DataFrame,
    keys_to_erase: DataFrame,
    *,
    key: str,
    personal: ColumnNames,
    hashdiff: str,
    fresh: Column,
) -> DataFrame:
    """Null out the ``personal`` columns for ``keys_to_erase`` and return all rows with an ``is_erased`` flag.

    Erased rows are rehashed with ``fresh``, because the old hashdiff could be used to confirm a guessed value.
    ``is_changed`` flags the rows that were actually modified.
    """
    is_erased = F.isnotnull("_due")
    erasure_state = F.struct(
        hashdiff, *(column(name).isNull() for name in names(personal))
    )
    return (
        skew_safe_join(
            history,
            keys_to_erase.select(key, F.lit(True).alias("_due")).distinct(),
            key,
        )
        .withColumn("_before", erasure_state)
        .withColumns(
            {name: F.when(~is_erased, column(name)) for name in names(personal)}
        )
        .withColumn(
            hashdiff.lower(), F.when(is_erased, fresh).otherwise(F.col(hashdiff))
        )
        .withColumns(
            {"is_erased": is_erased, "is_changed": erasure_state != F.col("_before")}
        )
        .drop("_due", "_before")
    )


def compact_history(
    history: DataFrame,
    *,
    key: ColumnNames,
    payload: ColumnNames,
    case_sensitive: bool = False,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Deduplicate consecutive versions with the same payload, regardless of their stored hashdiffs.

    Distinct versions with the same key and load time are all kept. ``merged_count`` is the number of versions a
    row represents: itself plus the duplicates dropped after it.
    """
    columns = columns_except(history, [LOAD_NO])
    normalized_payload = functions.comparable_payload(
        history, payload, case_sensitive=case_sensitive
    )
    raw_row_hash = F.xxhash64(F.to_json(F.struct(*map(column, columns))))
    tie_breakers = {
        "_load": F.col(LOAD_NO),
        "_state": F.xxhash64(F.to_json(normalized_payload)),
        "_spelling": raw_row_hash,
    }
    versions = _with_load_numbers(history).withColumns(tie_breakers)
    is_changed = ~F.equal_null(normalized_payload, "_state_before")
    # Keep each key's last row until the final filter, as its position is needed to compute the last run's length.
    run_boundary = F.col("_position") + (~is_changed).cast("int")
    return (
        Timeline.of(versions, key, [conventions.load_time, *tie_breakers])
        .with_columns(
            _state_before=PreviousValue(normalized_payload),
            _position=RunningCount(F.lit(True)),
            _next_time=NextValue(F.col(conventions.load_time)),
        )
        .where(is_changed | F.isnull("_next_time"))
        .with_columns(_next_run=NextValue(run_boundary))
        .rows.where(is_changed)
        .withColumn(
            "merged_count", F.coalesce(F.expr("_next_run - _position"), F.lit(1))
        )
        .withColumnRenamed("_load", LOAD_NO)
        .select(*map(column, history.columns), "merged_count")
    )


def _with_load_numbers(history: DataFrame) -> DataFrame:
    return (
        history if LOAD_NO in history.columns else history.withColumn(LOAD_NO, F.lit(0))
    )
