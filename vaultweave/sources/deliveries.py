"""Split multi-day source tables into daily deliveries.

Each day is selected with a simple range filter, which allows partition and row group pruning on the source.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import get_column_types
from vaultweave.errors import VaultError
from vaultweave.sources.catalog import SourceName

# The input to one run: a DataFrame per source, or None for a source with no delivery.
Deliveries = Mapping[SourceName, DataFrame | None]


def get_latest_delivery_date(
    df: DataFrame, date_column: str = "extract_date"
) -> date | None:
    """Return the maximum value of ``date_column``, or None if there are no rows."""
    return df.select(F.max(date_column)).first()[0]


def get_latest_extract(df: DataFrame, date_column: str = "extract_date") -> DataFrame:
    """Return the rows with the latest ``date_column`` value, which is computed eagerly, once per call."""
    (latest_date,) = df.select(F.max(date_column).cast("string")).first()
    return df.where(F.col(date_column) == F.lit(latest_date))


def iter_daily_deliveries(
    tables: Mapping[SourceName, DataFrame], date_column: str, time_of_day: time
) -> Iterator[tuple[datetime, Deliveries]]:
    """Yield the run time and deliveries for each day on which any table has rows, in date order.

    ``date_column`` must be a date or timestamp column in every table. A table with no rows for a day maps to
    None rather than an empty snapshot, which would imply that all its keys were deleted.
    """
    table_dates = _collect_delivery_dates(list(tables.values()), date_column)
    for day in sorted({day for _, day in table_dates}):
        deliveries = {
            name: (
                _filter_by_delivery_date(df, date_column, day)
                if (index, day) in table_dates
                else None
            )
            for index, (name, df) in enumerate(tables.items())
        }
        yield datetime.combine(day, time_of_day), deliveries


def _collect_delivery_dates(
    tables: list[DataFrame], date_column: str
) -> set[tuple[int, date]]:
    """Collect the distinct (table index, date) pairs. The result grows with the number of days, not rows."""
    date_dfs = (
        df.select(F.lit(index), F.to_date(date_column))
        for index, df in enumerate(tables)
    )
    table_dates = {
        tuple(row) for row in reduce(DataFrame.union, date_dfs).distinct().collect()
    }
    if any(day is None for _, day in table_dates):
        raise VaultError(f"rows without {date_column} belong to no delivery")
    return table_dates


def _filter_by_delivery_date(df: DataFrame, date_column: str, day: date) -> DataFrame:
    (data_type,) = get_column_types(df, date_column).values()
    start, end = (
        F.lit(bound.isoformat()).cast(data_type)
        for bound in (day, day + timedelta(days=1))
    )
    return df.where((F.col(date_column) >= start) & (F.col(date_column) < end))
