"""Point-in-time (PIT) and bridge tables: snapshots of the vault at a list of as-of timestamps.

Each history is first aggregated to one row per key, with one value per timestamp, and rows are only exploded
by timestamp after the last join. Every table is therefore read and shuffled once, without key skew.
Pass at most a year of daily timestamps per call; a snapshot table can be populated over multiple writes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import columns_except
from vaultweave.conventions import (
    AS_OF,
    DEFAULT_CONVENTIONS,
    IS_DELETED,
    LOAD_NO,
    Conventions,
)
from vaultweave.functions import timestamp
from vaultweave.operators.ranking import recency_order
from vaultweave.operators.skew import skew_safe_join


def build_point_in_time(
    hub_df: DataFrame,
    satellites: Mapping[str, DataFrame],
    *,
    key: str,
    instants: Sequence[datetime],
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build a PIT table that references each satellite's effective row per as-of timestamp and hub key loaded by then.

    ``<name>_hk`` and ``<name>_<load time>`` identify that row. If there is none, they reference the ghost record,
    so downstream queries only need inner equi-joins.
    """
    load_time = conventions.load_time
    as_of_times = _as_of_timestamps(instants)
    pit_df = hub_df.where(~conventions.is_ghost(key)).select(key, load_time)
    pointers = []
    for name, satellite_df in satellites.items():
        effective_times = _in_force(
            satellite_df, F.col(load_time), as_of_times, load_time
        ).alias(f"_{name}")
        pit_df = pit_df.join(
            satellite_df.groupBy(key).agg(effective_times), key, "left"
        )
        effective_time = F.get(f"_{name}", "_instant")
        pointers += [
            F.when(effective_time.isNull(), conventions.ghost_hash())
            .otherwise(F.col(key))
            .alias(f"{name}_hk"),
            F.coalesce(effective_time, timestamp(conventions.ghost_time)).alias(
                f"{name}_{load_time}"
            ),
        ]
    return (
        _explode_as_of(pit_df, as_of_times)
        .where(F.col(load_time) <= F.col(AS_OF))
        .select(key, AS_OF, *pointers)
    )


def build_bridge(
    link_df: DataFrame,
    effectivities: Mapping[str, DataFrame],
    *,
    key: str,
    instants: Sequence[datetime],
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build a bridge table of the link rows whose keys were all active at each as-of timestamp.

    ``effectivities`` maps each of the link's hash keys that should be checked to its effectivity satellite.
    """
    as_of_times = _as_of_timestamps(instants)
    key_columns = columns_except(link_df, [*conventions.audit_columns, LOAD_NO])
    df = link_df.where(~conventions.is_ghost(key)).select(*key_columns)
    all_active = F.lit(True)
    for join_key, effectivity_df in effectivities.items():
        active_flags = _in_force(
            effectivity_df, ~F.col(IS_DELETED), as_of_times, conventions.load_time
        )
        status_df = effectivity_df.groupBy(join_key).agg(
            active_flags.alias(f"_live_{join_key}")
        )
        df = (
            df.join(status_df, key)
            if join_key == key
            else skew_safe_join(df, status_df, join_key, "inner")
        )
        all_active &= F.get(f"_live_{join_key}", "_instant")
    return _explode_as_of(df, as_of_times).where(all_active).select(AS_OF, *key_columns)


def _as_of_timestamps(instants: Sequence[datetime]) -> list[Column]:
    if not instants:
        raise ValueError("a snapshot table needs at least one instant")
    return [timestamp(instant) for instant in sorted(set(instants))]


def _in_force(
    history_df: DataFrame, value: Column, as_of_times: list[Column], load_time: str
) -> Column:
    """Return an array aggregate of ``value`` from the latest row at or before each as-of timestamp."""
    recency = recency_order(history_df, load_time)
    return F.array(
        *(
            F.max_by(value, F.when(F.col(load_time) <= as_of, recency))
            for as_of in as_of_times
        )
    )


def _explode_as_of(df: DataFrame, as_of_times: list[Column]) -> DataFrame:
    return df.select("*", F.posexplode(F.array(*as_of_times)).alias("_instant", AS_OF))
