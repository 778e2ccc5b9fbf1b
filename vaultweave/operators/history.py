"""Derive validity intervals, attribute changes and daily counts from insert-only history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import (
    ColumnNames,
    column,
    columns_except,
    names,
    get_column_types,
)
from vaultweave.conventions import (
    DEFAULT_CONVENTIONS,
    END_OF_TIME,
    IS_DELETED,
    LOAD_NO,
    Conventions,
)
from vaultweave.functions import as_text, normalized, timestamp
from vaultweave.operators.skew import skew_safe_join
from vaultweave.operators.timeline import (
    NextValue,
    PreviousValue,
    RunningCount,
    Timeline,
)


def effectivity_periods(
    effectivity: DataFrame, key: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return each key's active periods, numbered from 1. A period runs from activation to the next deletion."""
    load_time = conventions.load_time
    is_period_start = ~F.col(IS_DELETED)
    return (
        _get_state_transitions(effectivity, key, conventions)
        .with_columns(
            period_no=RunningCount(is_period_start),
            _closed_at=NextValue(F.col(load_time)),
        )
        .rows.where(is_period_start)
        .select(
            key,
            "period_no",
            F.col(load_time).alias("valid_from"),
            F.coalesce("_closed_at", timestamp(END_OF_TIME)).alias("valid_to"),
            F.isnull("_closed_at").alias("is_open"),
        )
    )


def count_daily_keys(
    effectivity: DataFrame,
    key: str,
    start_date: date,
    end_date: date,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return daily counts of new, deleted and reactivated keys, and of keys active at the end of the day."""
    if end_date < start_date:
        raise ValueError("the report must not end before it starts")
    load_date = F.to_date(conventions.load_time)
    is_deleted = F.col(IS_DELETED)
    event_conditions = {
        "new_count": F.isnull("_was_deleted"),
        "deleted_count": is_deleted,
        "revived_count": F.col("_was_deleted"),
    }
    daily_counts = (
        _get_state_transitions(
            effectivity.where(load_date <= end_date), key, conventions
        )
        .rows.groupBy(F.greatest(load_date, F.lit(start_date)).alias("day"))
        .agg(
            (F.count_if(~is_deleted) - F.count_if(is_deleted)).alias("net_change"),
            *(
                F.count_if(condition & (load_date >= start_date)).alias(name)
                for name, condition in event_conditions.items()
            ),
        )
    )
    # Each day's net change carries forward to all later days. A seed row for the start date ensures every day appears.
    seed_row = effectivity.sparkSession.range(1, numPartitions=1).select(
        F.lit(start_date).alias("day")
    )
    is_report_date = F.col("day") == F.col("report_date")
    return (
        daily_counts.unionByName(seed_row, allowMissingColumns=True)
        .withColumn("report_date", F.explode(F.sequence("day", F.lit(end_date))))
        .groupBy("report_date")
        .agg(
            F.sum("net_change").alias("live_count"),
            *(
                F.sum(F.when(is_report_date, F.col(name))).alias(name)
                for name in event_conditions
            ),
        )
        .fillna(0)
    )


def get_attribute_changes(
    satellite: DataFrame,
    key: str,
    attributes: ColumnNames,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return one row for each attribute whose exact value differs from the key's previous version.

    Values are returned as strings. ``is_cosmetic`` flags changes that do not affect the hashdiff.
    """
    load_time = conventions.load_time
    string_values = F.array(
        *(
            as_text(column(name), dtype)
            for name, dtype in get_column_types(satellite, attributes).items()
        )
    )
    versions = satellite.where(~conventions.is_ghost(key)).withColumn(
        "new_value", string_values
    )
    zipped_values = F.arrays_zip(
        F.lit(names(attributes)).alias("attribute"), "old_value", "new_value"
    )
    return (
        build_stored_timeline(versions, key, ["new_value"], conventions)
        .with_columns(old_value=PreviousValue(F.col("new_value")))
        .rows.select(key, load_time, F.inline(zipped_values))
        .where(~F.equal_null("old_value", "new_value"))
        .withColumn(
            "is_cosmetic",
            F.equal_null(normalized("old_value"), normalized("new_value")),
        )
    )


def build_scd2_dimension(
    hub: DataFrame,
    satellite: DataFrame,
    effectivity: DataFrame,
    *,
    key: str,
    payload: ColumnNames,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build an SCD Type 2 dimension with half-open intervals between consecutive changes in either satellite.

    Periods in which the key was deleted or had no attributes yet are omitted.
    """
    valid_from = F.col(conventions.load_time).alias("valid_from")
    versions = satellite.select(
        key,
        valid_from,
        _load_no(satellite),
        F.struct(*names(payload)).alias("_payload"),
    )
    states = effectivity.select(key, valid_from, _load_no(effectivity), IS_DELETED)
    events = versions.unionByName(states, allowMissingColumns=True).where(
        ~conventions.is_ghost(key)
    )
    events = events.withColumn("_is_version", F.isnotnull("_payload"))
    timeline = Timeline.of(
        events, key, ["valid_from", "_is_version"], prefer="_load"
    ).with_columns(
        _earlier_payload=PreviousValue(F.col("_payload")),
        _was_deleted=PreviousValue(F.col(IS_DELETED)),
        _next=NextValue(F.col("valid_from")),
    )
    # When both satellites change at the same timestamp, only the second event reflects both changes.
    intervals = (
        timeline.rows.where(
            ~F.equal_null("valid_from", "_next")
            & ~F.coalesce(IS_DELETED, "_was_deleted")
        )
        .select(
            key,
            "valid_from",
            "_next",
            F.coalesce("_payload", "_earlier_payload").alias("_payload"),
        )
        .where(F.isnotnull("_payload"))
    )
    hub_keys = hub.select(*columns_except(hub, [*conventions.audit_columns, LOAD_NO]))
    return skew_safe_join(intervals, hub_keys, key, "inner").select(
        *hub_keys.columns,
        "valid_from",
        F.coalesce("_next", timestamp(END_OF_TIME)).alias("valid_to"),
        F.isnull("_next").alias("is_current"),
        "_payload.*",
    )


def join_as_of(
    facts: DataFrame,
    satellite: DataFrame,
    *,
    key: str,
    at: str,
    fact_id: ColumnNames,
    take: Mapping[str, str],
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Join each fact to the satellite version in effect for its ``key`` as of its ``at`` timestamp.

    ``take`` maps output column names to satellite columns, and ``fact_id`` uniquely identifies a fact. All facts
    are preserved; the added columns are null before a key's first version and for the ghost key.

    Facts and versions are unioned into one timeline to avoid a range join, which would compare every fact with
    every version of the same key.
    """
    version_struct = F.struct(
        *(column(source).alias(name) for name, source in take.items())
    )
    versions = satellite.where(~conventions.is_ghost(key)).select(
        key,
        F.col(conventions.load_time).alias(at),
        _load_no(satellite),
        version_struct.alias("_version"),
    )
    events = facts.unionByName(versions, allowMissingColumns=True).withColumn(
        "_is_fact", F.isnull("_version")
    )
    return (
        Timeline.of(events, key, [at, "_is_fact", *names(fact_id)], prefer="_load")
        .with_columns(_in_force=PreviousValue(F.col("_version")))
        .rows.where("_is_fact")
        .select(*map(column, facts.columns), "_in_force.*")
    )


def build_stored_timeline(
    history: DataFrame, key: ColumnNames, columns: ColumnNames, conventions: Conventions
) -> Timeline:
    """Build a timeline of ``columns`` ordered by load time, keeping the latest load's row per key and timestamp."""
    selected_columns = dict.fromkeys(
        [*names(key), conventions.load_time, *names(columns)]
    )
    projected = history.select(*map(column, selected_columns), _load_no(history))
    return Timeline.of(projected, key, conventions.load_time, prefer="_load")


def _get_state_transitions(
    effectivity: DataFrame, key: str, conventions: Conventions
) -> Timeline:
    """Return the rows where a key is activated or deleted. ``_was_deleted`` is null in a key's first row."""
    return (
        build_stored_timeline(
            effectivity.where(~conventions.is_ghost(key)), key, IS_DELETED, conventions
        )
        .with_columns(_was_deleted=PreviousValue(F.col(IS_DELETED)))
        .where(F.col(IS_DELETED) != F.coalesce("_was_deleted", F.lit(True)))
    )


def _load_no(history: DataFrame) -> Column:
    return (F.col(LOAD_NO) if LOAD_NO in history.columns else F.lit(0)).alias("_load")
