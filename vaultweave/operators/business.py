"""Business views: the current state of hubs, links and satellites."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave import functions
from vaultweave.columns import ColumnNames, column, columns_except, names
from vaultweave.conventions import (
    DEFAULT_CONVENTIONS,
    HASH_KEY_PREFIX,
    INTEGER_KEY_PREFIX,
    IS_DELETED,
    LOAD_NO,
    NATURAL_KEY_PREFIX,
    Conventions,
)
from vaultweave.operators.effectivity import get_active_keys
from vaultweave.operators.ranking import latest_per_key
from vaultweave.operators.skew import skew_safe_join


@dataclass(frozen=True)
class LinkedHub:
    """A business hub referenced by a link.

    A link that references the same hub twice gives each reference a ``role``. The link then stores the key as
    ``<role>_<key>``, and all of the hub's columns get that prefix.
    """

    rows: DataFrame
    key: str
    role: str | None = None


def role_column_name(name: str, role: str | None) -> str:
    """Return the hub column ``name`` as it appears in a link: lowercased and prefixed with ``role``, if any."""
    return (f"{role}_{name}" if role else name).lower()


def business_hub(
    hub: DataFrame,
    effectivity: DataFrame | None,
    *,
    key: str,
    natural_key: bool = False,
    integer_key: bool = False,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the hub rows with an active key, optionally adding natural and integer key columns.

    The ghost key is retained so that link rows with no business key for this hub still match in joins.
    ``effectivity`` may be None if the hub's keys are never deleted, as with transactions.
    """
    key = key.lower()
    business_key = columns_except(hub, [key, *conventions.audit_columns, LOAD_NO])
    entity = key.removeprefix(HASH_KEY_PREFIX)
    extra_keys = []
    if natural_key:
        extra_keys.append(
            functions.natural_key(hub, business_key).alias(NATURAL_KEY_PREFIX + entity)
        )
    if integer_key:
        extra_keys.append(
            functions.integer_key(hub, business_key).alias(INTEGER_KEY_PREFIX + entity)
        )
    current = (
        hub
        if effectivity is None
        else hub.join(get_active_keys(effectivity, key, conventions), key)
    )
    return current.select(
        key, *extra_keys, *map(column, columns_except(hub, [key, LOAD_NO]))
    )


def business_link(
    link: DataFrame,
    effectivity: DataFrame | None,
    hubs: Sequence[LinkedHub],
    *,
    key: str,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the active relationships whose keys are current in all ``hubs``, joined with each hub's columns.

    If hubs share a column name, the earlier hub takes precedence. Without ``effectivity``, all relationships
    are treated as active.
    """
    hub_keys = [role_column_name(hub.key, hub.role) for hub in hubs]
    joined = get_active_relationships(link, effectivity, key, conventions).select(
        key, *hub_keys, *conventions.audit_columns
    )
    output_columns = [key.lower()]
    for hub, hub_key in zip(hubs, hub_keys, strict=True):
        hub_df = hub.rows.drop(*conventions.audit_columns)
        hub_df = hub_df.toDF(
            *(role_column_name(name, hub.role) for name in hub_df.columns)
        )
        hub_columns = [hub_key, *columns_except(hub_df, joined.columns)]
        joined = skew_safe_join(
            joined, hub_df.select(*map(column, hub_columns)), hub_key, "inner"
        )
        output_columns += hub_columns
    return joined.select(*map(column, output_columns), *conventions.audit_columns)


def business_satellite(
    parent: DataFrame,
    satellite: DataFrame,
    *,
    key: str,
    hashdiff: str,
    multi_active_key: ColumnNames = (),
    rank_by: ColumnNames = (),
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Join a business hub or link to its current satellite attributes, load time and record source.

    See :func:`get_current_versions` for how current satellite rows are selected. A column present in both the
    satellite and the parent is returned once, from the parent.
    """
    current = get_current_versions(
        satellite,
        key=key,
        multi_active_key=multi_active_key,
        rank_by=rank_by,
        conventions=conventions,
    )
    parent_rows = parent.drop(*conventions.audit_columns)
    attributes = columns_except(
        current,
        [*parent_rows.columns, hashdiff, IS_DELETED, *conventions.audit_columns],
    )
    current = current.select(key, *map(column, attributes), *conventions.audit_columns)
    is_one_to_one = (
        not multi_active_key and parent_rows.columns[0].lower() == key.lower()
    )
    joined = (
        current.join(parent_rows, key)
        if is_one_to_one
        else skew_safe_join(current, parent_rows, key, "inner")
    )
    return joined.select(
        *map(column, [*parent_rows.columns, *attributes]), *conventions.audit_columns
    )


def get_active_relationships(
    link: DataFrame,
    effectivity: DataFrame | None,
    key: str,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the non-ghost link rows with an active link key, whether or not their hub keys are active."""
    non_ghost_rows = link.where(~conventions.is_ghost(key)).drop(LOAD_NO)
    return (
        non_ghost_rows
        if effectivity is None
        else non_ghost_rows.join(get_active_keys(effectivity, key, conventions), key)
    )


def get_current_versions(
    satellite: DataFrame,
    *,
    key: str,
    multi_active_key: ColumnNames = (),
    rank_by: ColumnNames = (),
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the latest satellite row for each non-ghost key, ranked by ``rank_by`` (load time by default).

    With a ``multi_active_key``, the latest row is selected for each of its values and kept only if its delete
    flag, where the satellite has one, is false. A deleted row never falls back to an older version.
    """
    non_ghost_rows = satellite.where(~conventions.is_ghost(key))
    latest = latest_per_key(
        non_ghost_rows,
        [key, *names(multi_active_key)],
        rank_by or conventions.load_time,
    )
    return (
        latest.where(~F.col(IS_DELETED))
        if multi_active_key and IS_DELETED in names(latest.columns)
        else latest
    )
