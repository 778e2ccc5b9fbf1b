"""Volume and arrival lag monitoring for change streams."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultweave.conventions import ACTION, INSERT, UPDATE
from vaultweave.functions import hour_start, micros_between
from vaultweave.sources.keyed_table import KeyedTable
from vaultweave.sources.table import Table
from vaultweave.streaming.batches import StreamRun


def monitor_arrivals(
    stream: DataFrame,
    windows: KeyedTable,
    ledger: Table,
    run: StreamRun,
    *,
    event_id: str,
    source_time: str,
    arrival_time: str,
    late_after: timedelta = timedelta(hours=1),
    counts: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Maintain one row of metrics in ``windows`` per clock hour of ``source_time``, counting each event once.

    Each row has ``change_count``, ``late_count``, an event count for each condition in ``counts``, and
    ``max_lag_micros``. There is no watermark, so late events always update their window.

    Processed events are recorded in ``ledger`` for deduplication. Duplicates share the same ``arrival_time``, so a
    batch is compared only with ledger rows at or after its earliest arrival time, and the scan skips older files.
    """
    lag_micros = micros_between(source_time, arrival_time)
    is_late = lag_micros > late_after // timedelta(microseconds=1)
    conditions = {"change_count": F.lit(True), "late_count": is_late, **(counts or {})}
    events_df = stream.select(
        event_id,
        arrival_time,
        hour_start(source_time).alias(windows.key),
        *(
            F.when(condition, 1).otherwise(0).cast("bigint").alias(name)
            for name, condition in conditions.items()
        ),
        lag_micros.alias("max_lag_micros"),
    )

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        new_events_df = batch_df.dropDuplicates([event_id])
        if ledger.exists():
            recent_events_df = ledger.read().where(
                F.col(arrival_time) >= batch_df.select(F.min(arrival_time)).scalar()
            )
            new_events_df = new_events_df.join(recent_events_df, event_id, "left_anti")
        ledger.append(new_events_df, load_id)
        windows.merge(
            _update_hourly_counts(ledger.last_load(), windows, list(conditions)),
            load_id,
        )
        ledger.fold_small_loads()

    return run.start(events_df, load_batch)


def _update_hourly_counts(
    events_df: DataFrame, windows: KeyedTable, counts: list[str]
) -> DataFrame:
    """Return upserts for the hours in ``events_df``, aggregating its events with the existing metrics in ``windows``."""
    combined_df = events_df.withColumn("_is_new", F.lit(True))
    if windows.exists():
        combined_df = combined_df.unionByName(
            windows.read().withColumn("_is_new", F.lit(False)), allowMissingColumns=True
        )
    action = F.when(F.bool_and("_is_new"), INSERT).when(F.bool_or("_is_new"), UPDATE)
    agg_exprs = [
        *(F.sum(name).alias(name) for name in counts),
        F.max("max_lag_micros").alias("max_lag_micros"),
    ]
    return (
        combined_df.groupBy(windows.key)
        .agg(*agg_exprs, action.alias(ACTION))
        .where(F.isnotnull(ACTION))
    )
