"""Stream enrichment with the vault's current attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultweave.columns import ColumnNames, columns_except, names
from vaultweave.conventions import DEFAULT_CONVENTIONS, IS_DELETED, LOAD_NO, Conventions
from vaultweave.operators.business import get_current_versions
from vaultweave.operators.ranking import latest_per_key
from vaultweave.operators.skew import skew_safe_join
from vaultweave.sources.table import Table
from vaultweave.streaming.batches import StreamRun


def key_directory(
    hub_df: DataFrame,
    effectivity_df: DataFrame,
    satellite_df: DataFrame,
    *,
    key: str,
    attributes: ColumnNames,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build a lookup table of hub keys with their business key, ``key_state`` and current attributes.

    ``key_state`` is 'current' or 'deleted'. Attributes are null for deleted keys.
    """
    status_df = latest_per_key(effectivity_df, key, conventions.load_time).select(
        key, IS_DELETED
    )
    attributes_df = get_current_versions(
        satellite_df, key=key, conventions=conventions
    ).select(key, *names(attributes))
    is_current = ~F.col(IS_DELETED)
    key_columns = columns_except(hub_df, [*conventions.audit_columns, LOAD_NO])
    return (
        hub_df.select(*key_columns)
        .join(status_df, key)
        .join(attributes_df, key, "left")
        .select(
            *key_columns,
            F.when(is_current, "current").otherwise("deleted").alias("key_state"),
            *(
                F.when(is_current, F.col(name)).alias(name)
                for name in names(attributes)
            ),
        )
    )


def stream_enriched(
    stream: DataFrame,
    directory: Table,
    target: Table,
    run: StreamRun,
    *,
    key: str,
    event_id: str,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> StreamingQuery:
    """Join events to a :func:`key_directory` lookup table on ``key`` and append each to ``target`` exactly once.

    ``key_state`` is 'ghost' for the ghost key and 'unknown' for unmatched keys. Events are deduplicated against the
    ``event_id`` values in ``target``, however late they are redelivered, so there is no growing streaming state.
    Both tables are pruned to the batch's keys before the joins, with data skipping if they set ``locate_by``.
    """
    key_state = F.when(conventions.is_ghost(key), "ghost").otherwise(
        F.coalesce("key_state", F.lit("unknown"))
    )

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        events_df = batch_df.dropDuplicates([event_id])
        if target.exists():
            events_df = events_df.join(
                target.history_for(batch_df, event_id), event_id, "left_anti"
            )
        lookup_df = directory.history_for(batch_df, key).drop(
            LOAD_NO, *columns_except(batch_df, [key])
        )
        target.append(
            skew_safe_join(events_df, lookup_df, key).withColumn(
                "key_state", key_state
            ),
            load_id,
        )
        target.fold_small_loads()

    return run.start(stream, load_batch)
