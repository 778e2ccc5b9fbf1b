"""Helpers for case-insensitive column names, specified in metadata as a string or a sequence of strings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from vaultweave.errors import MetadataError

ColumnNames = str | Sequence[str]


def listed(values: ColumnNames) -> list[str]:
    """Convert a string or a sequence of strings to a list."""
    return [values] if isinstance(values, str) else list(values)


def names(columns: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list of lowercase names."""
    return [name.lower() for name in listed(columns)]


def column(name: str) -> Column:
    """Return the top-level column ``name``, quoted so that the name can contain dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the column names of ``df`` in schema order, omitting those in ``exclude``."""
    excluded_names = {name.lower() for name in exclude}
    return [name for name in df.columns if name.lower() not in excluded_names]


def get_column_types(df: DataFrame, columns: ColumnNames) -> dict[str, DataType]:
    """Return the data type of each requested column. Raise :class:`MetadataError` if any is missing from ``df``."""
    column_types = {field.name.lower(): field.dataType for field in df.schema}
    missing = [name for name in names(columns) if name not in column_types]
    if missing:
        raise MetadataError(
            f"no column {', '.join(missing)} among {', '.join(column_types)}"
        )
    return {name: column_types[name] for name in names(columns)}
