"""A DataFrame-backed Bloom filter whose broadcast size is bounded regardless of input size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_bloom_filter(
    df: DataFrame, hash_col: Column, build_df: DataFrame, num_slots: int
) -> DataFrame:
    """Return the rows of ``df`` whose 64-bit hash may appear in the single column of ``build_df``.

    False positives are possible; false negatives are not. The filter has at most ``num_slots`` rows of two longs.
    ``num_slots`` must be a power of two.
    """
    build_hash = F.col(build_df.columns[0])
    mask = num_slots - 1
    bloom_df = build_df.groupBy(build_hash.bitwiseAND(mask).alias("_slot")).agg(
        F.bit_or(_bits(build_hash)).alias("_bits")
    )
    all_bits_set = bloom_df["_bits"].bitwiseAND(_bits(hash_col)) == _bits(hash_col)
    return df.join(
        F.broadcast(bloom_df),
        (hash_col.bitwiseAND(mask) == bloom_df["_slot"]) & all_bits_set,
        "left_semi",
    )


def _bits(hash_col: Column) -> Column:
    """Build a 64-bit mask with up to three bits set, using hash bits that are not part of the slot index."""
    one = F.lit(1).cast("long")
    first, second, third = (
        F.call_function("shiftleft", one, _extract_six_bits(hash_col, offset))
        for offset in (40, 46, 52)
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def _extract_six_bits(hash_col: Column, offset: int) -> Column:
    return F.shiftright(hash_col, offset).bitwiseAND(63).cast("int")
