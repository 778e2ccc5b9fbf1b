"""Payload hashing and comparison for satellite change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import ColumnNames, listed, names
from vaultweave.conventions import DEFAULT_CONVENTIONS, Conventions
from vaultweave.errors import MetadataError
from vaultweave.functions.entries import resolve_entries
from vaultweave.functions.text import comparable


def hashdiff(
    df: DataFrame,
    payload: ColumnNames,
    *,
    exclude: ColumnNames = (),
    case_sensitive: bool = False,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> Column:
    """Return the 16-byte MD5 of the ``payload`` entries resolved against ``df``, omitting those in ``exclude``.

    An entry is a column name, a SQL expression or a literal such as ``'!v2'``. Entries are sorted case-insensitively,
    so their input order does not matter. Values are trimmed of spaces and, by default, uppercased. Nulls and empty
    strings are equivalent. The result is never null, even for an all-null payload.
    """
    columns = names(df.columns)
    excluded = names(exclude)
    entries = {
        entry.lower() if entry.lower() in columns else entry
        for entry in listed(payload)
    }
    hash_inputs = sorted(
        sorted(entry for entry in entries if entry.lower() not in excluded),
        key=str.lower,
    )
    if not hash_inputs:
        raise MetadataError(
            "a hashdiff needs at least one payload column that is not excluded"
        )
    null_placeholder = F.lit(conventions.hashdiff_null)
    values = (
        F.coalesce(value, null_placeholder)
        for value in _normalize_payload(df, hash_inputs, case_sensitive)
    )
    return F.unhex(F.md5(F.concat_ws(conventions.hashdiff_separator, *values)))


def comparable_payload(
    df: DataFrame, payload: ColumnNames, *, case_sensitive: bool = False
) -> Column:
    """Return the normalized payload as an array, for direct comparison when stored hashdiffs are unreliable."""
    return F.array(*_normalize_payload(df, names(payload), case_sensitive))


def _normalize_payload(
    df: DataFrame, payload: Sequence[str], case_sensitive: bool
) -> list[Column]:
    return [
        comparable(*entry, case_sensitive=case_sensitive)
        for entry in resolve_entries(df, payload)
    ]
