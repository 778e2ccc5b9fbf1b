"""Hash, natural and integer keys derived from business key fields.

Fields are not normalized, so case and whitespace are significant. Nulls and empty strings are equivalent, and the
separator is not escaped: ``('A-', 'B')`` and ``('A', '-B')`` produce the same key. All three key types use the same
session-independent string representation. A field is a column of the input DataFrame or an expression over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import ColumnNames
from vaultweave.conventions import DEFAULT_CONVENTIONS, Conventions
from vaultweave.errors import MetadataError
from vaultweave.functions.entries import resolve_entries
from vaultweave.functions.text import as_text

# Separator between key fields, and the natural key used when all fields are empty.
KEY_SEPARATOR = "-"
EMPTY_NATURAL_KEY = "00000000000000000000000000000000"


def hash_key(
    rows: DataFrame, fields: ColumnNames, conventions: Conventions = DEFAULT_CONVENTIONS
) -> Column:
    """Return the 16-byte MD5 of the concatenated fields, or the ghost key if all fields are empty."""
    return F.coalesce(
        F.unhex(F.md5(_concat_key_fields(rows, fields))), conventions.ghost_hash()
    )


def natural_key(rows: DataFrame, fields: ColumnNames) -> Column:
    """Return the concatenated fields as a readable string, or 32 zeros if all fields are empty."""
    return F.coalesce(_concat_key_fields(rows, fields), F.lit(EMPTY_NATURAL_KEY))


def integer_key(rows: DataFrame, fields: ColumnNames) -> Column:
    """Return the lower 64 bits of the natural key's MD5 as a decimal, since unsigned values can overflow ``bigint``."""
    lower_half = F.substring(F.md5(natural_key(rows, fields)), 17, 16)
    return F.conv(lower_half, 16, 10).cast("decimal(20,0)")


def _concat_key_fields(rows: DataFrame, fields: ColumnNames) -> Column:
    """Concatenate the fields as strings, returning null if all are empty."""
    key_parts = [
        F.coalesce(as_text(*field), F.lit(""))
        for field in resolve_entries(rows, fields)
    ]
    if not key_parts:
        raise MetadataError("a key needs at least one field")
    return F.nullif(
        F.concat_ws(KEY_SEPARATOR, *key_parts),
        F.lit(KEY_SEPARATOR * (len(key_parts) - 1)),
    )
