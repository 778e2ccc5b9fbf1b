"""Sequential satellite loading, which treats each row of a batch as a separate load, in arrival order.

Whether a row is accepted depends on the last accepted row, which a window function cannot express. Instead, each
key's positions, load times and hashdiffs are collected into an array and folded, then joined back to their
payloads. Hot keys are first split into range slices to bound the array size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.columns import ColumnNames, names
from vaultweave.conventions import DEFAULT_CONVENTIONS, Conventions
from vaultweave.operators.ranking import null_safe_key_columns
from vaultweave.operators.satellites import (
    STORED_AT,
    STORED_HASHDIFF,
    with_latest_stored,
)
from vaultweave.operators.skew import (
    SLICE,
    assign_range_slices,
    find_hot_keys,
    skew_safe_join,
)
from vaultweave.scratch import materialize

# Appending to an array copies it, so long arrays are built in chunks of this many events.
_CHUNK_SIZE = 256


def get_sequential_changes(
    versions: DataFrame,
    stored: DataFrame | None,
    *,
    key: ColumnNames,
    hashdiff: str,
    sequence: ColumnNames,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the satellite rows to insert as if ``versions`` were loaded one at a time in ``sequence`` order.

    The result is unaffected by batch boundaries or redelivered rows.
    """
    key, load_time = names(key), conventions.load_time
    event = F.struct(
        F.struct(*names(sequence)).alias("position"),
        _version(load_time, hashdiff).alias("version"),
    )
    empty_history = versions.where(F.lit(False))
    events = (
        with_latest_stored(
            versions,
            empty_history if stored is None else stored,
            key,
            hashdiff,
            conventions,
        )
        .where(F.isnull(STORED_AT) | (F.col(load_time) > F.col(STORED_AT)))
        .select(
            *key,
            event.alias("_step"),
            _version(STORED_AT, STORED_HASHDIFF).alias("_start"),
        )
    )
    hot_keys = find_hot_keys(versions, key)
    replayed = _walk(
        _collect_ordered_versions(
            events.where(~hot_keys.matches) if hot_keys else events, key
        )
    )
    if hot_keys:
        slices = assign_range_slices(
            events.where(hot_keys.matches).distinct(),
            [*key, "_step"],
            hot_keys.slice_count,
        )
        replayed = replayed.unionByName(
            _replay_slices(
                materialize(_collect_ordered_versions(slices, [*key, SLICE])), key
            ).drop(SLICE)
        )
    join_keys = null_safe_key_columns(*key, "_step")
    accepted = (
        replayed.withColumn("_step", F.explode_outer("_taken"))
        .withColumns(join_keys)
        .select(*join_keys)
    )
    incoming = (
        versions.withColumn("_step", event)
        .withColumns(join_keys)
        .dropDuplicates(list(join_keys))
    )
    return incoming.join(accepted, list(join_keys)).drop("_step", *join_keys)


def _version(load_time: str, hashdiff: str) -> Column:
    return F.struct(F.col(load_time).alias("at"), F.col(hashdiff).alias("hashdiff"))


def _collect_ordered_versions(events: DataFrame, group_keys: list[str]) -> DataFrame:
    """Collect each group's incoming events into a sorted ``_steps`` array, keeping the stored version as ``_start``."""
    return events.groupBy(*group_keys, "_start").agg(
        F.sort_array(F.collect_list("_step")).alias("_steps")
    )


def _walk(grouped_events: DataFrame) -> DataFrame:
    """Replay each group's ``_steps`` from ``_start``, replacing both columns with the accepted events in ``_taken``."""
    empty_array = F.slice("_steps", 1, 0)

    def get_last_version(events: Column) -> Column:
        return F.try_element_at(events, F.lit(-1))["version"]

    def process_chunk(acc: Column, chunk_start: Column) -> Column:
        def append_if_changed(chunk_acc: Column, event: Column) -> Column:
            incoming = event["version"]
            latest = F.coalesce(
                get_last_version(chunk_acc), get_last_version(acc), "_start"
            )
            is_changed = (incoming["at"] > latest["at"]) & (
                incoming["hashdiff"] != latest["hashdiff"]
            )
            return F.when(
                latest["hashdiff"].isNull() | is_changed,
                F.array_append(chunk_acc, event),
            ).otherwise(chunk_acc)

        return F.concat(
            acc,
            F.aggregate(
                F.slice("_steps", chunk_start, _CHUNK_SIZE),
                empty_array,
                append_if_changed,
            ),
        )

    accepted = F.aggregate(
        F.sequence(F.lit(1), F.size("_steps"), F.lit(_CHUNK_SIZE)),
        empty_array,
        process_chunk,
    )
    return grouped_events.withColumn("_taken", accepted).drop("_start", "_steps")


def _replay_slices(slices: DataFrame, key: list[str]) -> DataFrame:
    """Replay hot-key slices in parallel, starting each from an estimate of the last version accepted before it.

    The estimates are updated from the results until they converge. Each iteration finalizes at least one more slice.
    Replays from different starting versions soon accept the same rows, so two or three iterations usually suffice.
    """
    slice_keys = [*key, SLICE]
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    estimated_start = (
        F.max(F.try_element_at("_taken", F.lit(-1))["version"])
        .over(preceding_window)
        .alias("_guess")
    )
    replayed, previous_estimates = _walk(slices), None
    while True:
        # Only the first key in a slice can have earlier slices, so there is at most one estimate per slice.
        estimates = materialize(
            replayed.select(*slice_keys, estimated_start).where(F.isnotnull("_guess"))
        )
        if (
            previous_estimates is not None
            and estimates.exceptAll(previous_estimates).isEmpty()
        ):
            return replayed
        updated_slices = skew_safe_join(
            slices, F.broadcast(estimates), slice_keys
        ).withColumn("_start", F.coalesce("_guess", "_start"))
        replayed = _walk(updated_slices.drop("_guess"))
        previous_estimates = estimates
