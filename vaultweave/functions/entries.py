"""Resolve the key and hashdiff entries listed in metadata: column names, SQL expressions and literals."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from vaultweave.columns import ColumnNames, column, listed, get_column_types
from vaultweave.errors import MetadataError

# Entries with this prefix are treated as string literals.
LITERAL_PREFIX = "!"


def parse_literal_or_expression(entry: str) -> Column:
    """Parse ``entry`` as a string literal if it starts with ``LITERAL_PREFIX``, otherwise as a SQL expression."""
    return (
        F.lit(entry.removeprefix(LITERAL_PREFIX))
        if entry.startswith(LITERAL_PREFIX)
        else F.expr(entry)
    )


def resolve_entries(
    df: DataFrame, entries: ColumnNames
) -> list[tuple[Column, DataType]]:
    """Resolve each entry against ``df`` to a column expression and its data type.

    An entry that is not a column name must be a prefixed literal or a valid SQL expression.
    """
    column_types = get_column_types(df, df.columns)

    def resolve(entry: str) -> tuple[Column, DataType]:
        if entry.lower() in column_types:
            return column(entry), column_types[entry.lower()]
        try:
            expr = parse_literal_or_expression(entry)
            return expr, df.select(expr).schema[0].dataType
        except AnalysisException as error:
            raise MetadataError(
                f"{entry} is no column among {', '.join(column_types)} and no expression of them"
            ) from error

    return [resolve(entry) for entry in listed(entries)]
