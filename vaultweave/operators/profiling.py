"""Approximate profiling of source data before modelling. Each profile scans once and shuffles only fixed-size sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import ColumnNames, column, names
from vaultweave.operators.ranking import union_all

# Distinct-count sketches use 2^14 buckets, for a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# Pre-aggregate sketches into this many groups, so that no task has to merge one from every input split.
_MERGE_GROUPS = 256

# Percentile sketches cannot be merged in stages, so cap the number of scan tasks to limit the sketch count.
_PERCENTILE_TASKS = 8192


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the exact row and null counts and an approximate distinct count for each column."""
    indexed_columns = dict(enumerate(df.columns))
    partial_aggs = df.groupBy(_merge_group()).agg(
        F.count("*").alias("rows"),
        *(
            F.count(column(name)).alias(f"values_{i}")
            for i, name in indexed_columns.items()
        ),
        *(
            F.hll_sketch_agg(_hash_or_null(name), _SKETCH_BITS).alias(f"sketch_{i}")
            for i, name in indexed_columns.items()
        ),
    )
    row_count = F.zeroifnull(F.sum("rows"))
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - F.zeroifnull(F.sum(f"values_{i}"))).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{i}")).alias(
                "distinct_estimate"
            ),
        )
        for i, name in indexed_columns.items()
    )
    return partial_aggs.agg(F.array(*column_stats).alias("findings")).select(
        F.inline("findings")
    )


def estimate_key_overlap(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Estimate the union and intersection cardinality of non-null ``key`` values for each pair of tables.

    Theta sketches are intersected directly, which is more accurate than subtracting one estimate from another.
    """
    partial_aggs = union_all(
        df.groupBy(F.lit(name).alias("table"), _merge_group()).agg(
            F.theta_sketch_agg(_hash_or_null(key), _SKETCH_BITS).alias("sketch")
        )
        for name, df in tables.items()
    )
    sketches = {
        name: F.theta_union_agg(
            F.when(F.col("table") == name, F.col("sketch")), _SKETCH_BITS
        )
        for name in tables
    }
    pair_stats = (
        F.struct(
            F.lit(left).alias("left_table"),
            F.lit(right).alias("right_table"),
            F.theta_sketch_estimate(
                F.theta_union(sketches[left], sketches[right], _SKETCH_BITS)
            ).alias("union_estimate"),
            F.theta_sketch_estimate(
                F.theta_intersection(sketches[left], sketches[right])
            ).alias("shared_estimate"),
        )
        for left, right in combinations(sorted(tables), 2)
    )
    return (
        partial_aggs.agg(F.array(*pair_stats).alias("pairs"))
        .select(F.inline("pairs"))
        .withColumn("shared_estimate", F.least("shared_estimate", "union_estimate"))
    )


def estimate_percentiles(
    df: DataFrame, *, group: ColumnNames, value: str, levels: Sequence[int]
) -> DataFrame:
    """Return each group's exact ``row_count`` and approximate percentiles of ``value`` at ``levels`` (0-100)."""
    estimates = F.percentile_approx(
        value, [level / 100 for level in levels], _PERCENTILE_ACCURACY
    )
    return (
        df.coalesce(_PERCENTILE_TASKS)
        .groupBy(*names(group))
        .agg(F.count("*").alias("row_count"), estimates.alias(value))
        .select(
            *names(group),
            "row_count",
            F.inline(F.arrays_zip(F.lit(list(levels)).alias("percentile"), value)),
        )
        .select(*names(group), "percentile", "row_count", value)
    )


def find_frequent_keys(
    df: DataFrame, keys: ColumnNames, min_fraction: float
) -> DataFrame:
    """Return the hash key values found in at least ``min_fraction`` of rows, as hex, with estimated row counts.

    There are no false negatives, and no value with a frequency below half the threshold is returned.
    """
    # The sketch's count error is under 4 / max_tracked of all rows, which here is min_fraction / 40.
    k = F.lit(ceil(2 / min_fraction))
    max_tracked = F.lit(ceil(160 / min_fraction))
    sketches = (
        F.call_function("approx_top_k_accumulate", F.hex(key), max_tracked).alias(key)
        for key in names(keys)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    return (
        df.groupBy(_merge_group())
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", names(keys), "key_name", "sketch")
        .groupBy("key_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select("rows", "key_name", F.inline(top_k).alias("value", "row_estimate"))
        .where(F.col("row_estimate") >= 0.75 * min_fraction * F.col("rows"))
        .select("key_name", F.lower("value").alias("hash_key"), "row_estimate")
    )


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group")


def _hash_or_null(name: str) -> Column:
    """Hash a column, preserving nulls. Needed because sketches support few types and ignore empty strings."""
    return F.when(column(name).isNotNull(), F.xxhash64(column(name)))
