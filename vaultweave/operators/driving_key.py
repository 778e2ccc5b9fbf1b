"""Link effectivity from a change feed: a relationship is end-dated when its driving key gets a new link key."""

from __future__ import annotations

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
from vaultweave.operators.ranking import latest_per_key
from vaultweave.operators.skew import skew_safe_join
from vaultweave.operators.timeline import PreviousValue, Timeline


def get_driving_key_changes(
    stage: DataFrame,
    stored: DataFrame | None,
    processed: DataFrame | None,
    *,
    key: str,
    driving_key: str,
    tie_break: ColumnNames = (),
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the rows to append to the effectivity satellite of link ``key`` for a batch of changes.

    Each ``driving_key`` has one active relationship. Its rows are processed in load time order, keeping the row
    with the greatest ``tie_break`` on ties. A row with a different link key opens that relationship and closes the
    previous one. Rows at or before the active relationship's start, or the driving key's latest load time in
    ``processed``, are ignored as stale. A relationship missing from the batch stays open.
    """
    key, driving_key = names([key, driving_key])
    load_time, record_source = conventions.audit_columns
    load_time_col = F.col(load_time)
    relationship = F.struct(key, load_time)
    batch = stage.select(
        *dict.fromkeys([key, driving_key, load_time, record_source, *names(tie_break)])
    )
    if processed is not None:
        high_water_marks = processed.groupBy(driving_key).agg(
            F.max(load_time).alias("_seen_at")
        )
        batch = skew_safe_join(batch, high_water_marks, driving_key).where(
            F.isnull("_seen_at") | (load_time_col > F.col("_seen_at"))
        )
    previous_relationship = F.col("_before")
    if stored is not None:
        active = latest_per_key(
            stored.where(~F.col(IS_DELETED)), driving_key, load_time
        )
        batch = skew_safe_join(
            batch, active.select(driving_key, relationship.alias("_live")), driving_key
        )
        batch = batch.where(
            F.isnull("_live") | (load_time_col > F.col("_live")[load_time])
        )
        previous_relationship = F.coalesce(previous_relationship, "_live")

    # The first pass drops consecutive duplicates of a relationship, so the second finds each one's start time.
    transitions = (
        Timeline.of(batch, driving_key, load_time, prefer=[*names(tie_break), key])
        .with_columns(_before=PreviousValue(relationship))
        .where(~previous_relationship[key].eqNullSafe(F.col(key)))
        .with_columns(_before=PreviousValue(relationship))
    )

    def build_event(link_struct: Column, end_date: Column, is_deleted: bool) -> Column:
        values = {
            key: link_struct[key],
            START_DATE: link_struct[load_time],
            END_DATE: end_date,
            IS_DELETED: F.lit(is_deleted),
        }
        return F.when(
            link_struct.isNotNull(),
            F.struct(*(value.alias(name) for name, value in values.items())),
        )

    events = F.array_compact(
        F.array(
            build_event(relationship, timestamp(END_OF_TIME), False),
            build_event(previous_relationship, load_time_col, True),
        )
    )
    changes = transitions.rows.select(
        driving_key, load_time, record_source, F.inline(events)
    )
    return changes.select(
        key, driving_key, load_time, record_source, START_DATE, END_DATE, IS_DELETED
    )
