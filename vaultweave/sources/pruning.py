"""Filters that limit the scan and shuffle of a large table to the rows relevant to a batch.

Hash keys are distributed uniformly across files, so filtering on them reduces the shuffle but not the scan. For data
skipping, a table is sorted by a business key, so a batch's key ranges can be checked against Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from vaultweave import tuning
from vaultweave.bloom import apply_bloom_filter
from vaultweave.columns import column, get_column_types

# The number of buckets for integer keys, and the maximum number of ranges those buckets are merged into.
_RANGE_BUCKETS = 4096
_MAX_RANGES = 16

# Maximum number of rows in the Bloom filter of a batch's keys (about 10 MB in memory).
_BLOOM_FILTER_SLOTS = 1 << 18


def build_key_filter(batch_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that drops nearly all rows whose ``key`` is not in ``batch_df`` before any shuffle.

    Only a Bloom filter of the keys is broadcast, so there are a few false positives. These keys retain all their
    rows and are the same in every table. If the distinct key count exceeds the broadcast threshold, the transform
    is a no-op and the downstream shuffle join does the filtering.
    """
    (data_type,) = get_column_types(batch_df, key).values()
    key_hash = F.xxhash64(column(key).try_cast(data_type))
    hashes_df = batch_df.select(key_hash.alias("_hash"))
    if hashes_df.distinct().count() > tuning.MAX_BROADCAST_KEYS.value(
        batch_df.sparkSession
    ):
        return lambda df: df
    return lambda df: apply_bloom_filter(df, key_hash, hashes_df, _BLOOM_FILTER_SLOTS)


def build_range_filter(batch_df: DataFrame, col_name: str) -> Column:
    """Build a pushdown predicate that matches null and every value of ``col_name`` in ``batch_df``.

    Integer columns use multiple ranges, so a late update to one old key does not force a scan of all later keys.
    """
    col, (data_type,) = column(col_name), get_column_types(batch_df, col_name).values()
    if not isinstance(
        data_type, IntegralType | DecimalType | StringType | DateType | TimestampNTZType
    ):
        return F.lit(True)
    # Collect the bounds as strings to avoid time zone conversion.
    bounds = batch_df.agg(F.min(col).cast("string"), F.max(col).cast("string")).first()
    ranges = [[F.lit(bound).cast(data_type) for bound in bounds]]
    if isinstance(data_type, IntegralType) and None not in bounds:
        min_value, max_value = map(int, bounds)
        bucket = F.call_function(
            "div", col, F.lit((max_value - min_value) // _RANGE_BUCKETS + 1)
        ).alias("_cell")
        ranges = _merge_ranges(
            sorted(
                batch_df.groupBy(bucket)
                .agg(F.min(col), F.max(col))
                .dropna()
                .drop("_cell")
                .collect()
            )
        )
    return reduce(or_, (col.between(low, high) for low, high in ranges), col.isNull())


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge the sorted ``ranges`` into at most ``_MAX_RANGES``, splitting at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = sorted(indices_by_gap[: _MAX_RANGES - 1])
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *split_points, len(ranges)])
    ]
