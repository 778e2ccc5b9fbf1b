"""A table-backed Bloom filter for prefiltering the large side of a join before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from vaultweave.bloom import apply_bloom_filter

# Maximum number of filter rows (two longs each), regardless of input size. This bounds the broadcast size.
BLOOM_FILTER_SLOTS = 1 << 20


def sieve(df: DataFrame, hash_col: Column, lookup_df: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose 64-bit hash may be in the single-column ``lookup_df``, with no false negatives.

    The false positive rate is below 0.1% for one million lookup hashes, and 5% for ten million. Beyond that the
    filter saturates and the rate keeps rising, so it must be followed by an exact join.
    """
    return apply_bloom_filter(df, hash_col, lookup_df, BLOOM_FILTER_SLOTS)
