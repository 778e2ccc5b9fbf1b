"""Hubs and links: each key is recorded once, when it is first seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vaultweave.columns import ColumnNames, names
from vaultweave.conventions import DEFAULT_CONVENTIONS, Conventions
from vaultweave.operators.ranking import first_per_key, union_all


def get_new_keys(
    stages: DataFrame | Sequence[DataFrame],
    stored: DataFrame | None,
    *,
    key: str,
    columns: ColumnNames,
    tie_break: ColumnNames = (),
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """The rows that a hub or link gains: the first occurrence of each ``key`` that ``stored`` lacks.

    ``columns`` are a hub's business key or a link's hub keys. The first occurrence has the smallest load
    time, then record source, then ``tie_break`` values, then ``columns``; so the order of stages and rows
    never matters. The ghost key is only ever taken from a ghost row, not from rows whose key is empty.
    """
    written = [key.lower(), *names(columns), *conventions.audit_columns]
    order = list(
        dict.fromkeys([*conventions.audit_columns, *names(tie_break), *names(columns)])
    )
    is_ghost_row = conventions.is_ghost_row(key)
    # Before the ranking, this filter would be pushed below the stage and hash every row a second time.
    first_seen = (
        first_per_key(
            union_stages(stages, [key, *order]), key, [is_ghost_row.desc(), *order]
        )
        .where(is_ghost_row | ~conventions.is_ghost(key))
        .select(*written)
    )
    return first_seen if stored is None else first_seen.join(stored, key, "left_anti")


def union_stages(
    stages: DataFrame | Sequence[DataFrame], columns: Sequence[str]
) -> DataFrame:
    """The ``columns`` of one stage or of several."""
    return union_all(
        stage.select(*columns)
        for stage in ([stages] if isinstance(stages, DataFrame) else stages)
    )
