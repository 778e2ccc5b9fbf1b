"""Deduplicate to one row per key by ranking.

Spark optimizes ``row_number() = 1`` into a window group limit before and after the shuffle, so each task
shuffles at most one row per key, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.columns import ColumnNames, names
from vaultweave.conventions import LOAD_NO


def first_per_key(
    df: DataFrame, key: ColumnNames, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ranked by ``order_by``."""
    rank = F.row_number().over(Window.partitionBy(*names(key)).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def latest_per_key(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames = ()
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key. In stored history, the latest load breaks ties."""
    sort_columns = (
        [*names(order_by), LOAD_NO] if LOAD_NO in df.columns else names(order_by)
    )
    return first_per_key(df, key, [F.desc(name) for name in sort_columns]).drop(LOAD_NO)


def recency_order(history: DataFrame, load_time: str) -> Column:
    """Return the sort key of :func:`latest_per_key` as a single column, for aggregates such as ``max_by``."""
    return (
        F.struct(load_time, LOAD_NO) if LOAD_NO in history.columns else F.col(load_time)
    )


def null_safe_key_columns(*key_columns: Column | str) -> dict[str, Column]:
    """Return a null-safe hash and struct of ``key_columns``, so that a ranking and a join can share one shuffle.

    The hash comes first because Spark sorts by it faster than by the struct.
    """
    return {"_key_hash": F.xxhash64(*key_columns), "_key": F.struct(*key_columns)}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
