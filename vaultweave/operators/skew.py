"""Skew handling: detect hot keys and distribute their rows across tasks."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave import tuning
from vaultweave.columns import ColumnNames, names
from vaultweave.scratch import materialize

# The slice ID column for hot keys, and its sentinel value for keys that are not sliced.
SLICE = "_slice"
UNSLICED = -1

# Slices are hash-partitioned across tasks, so keep them small enough for one task to process several.
_SLICES_PER_TASK = 4

# The hash bucket count scales with cluster size within these bounds and also caps the slice count. This makes it
# safe to collect the per-bucket counts and to broadcast a table with a few rows per slice.
_MIN_BUCKETS = 256
_MAX_BUCKETS = 32_768


@dataclass(frozen=True)
class HotKeys:
    """A predicate for hot-key rows (``matches``) and the total number of slices to split them into."""

    matches: Column
    slice_count: int


def find_hot_keys(df: DataFrame, key: ColumnNames) -> HotKeys | None:
    """Detect keys with too many rows for a single task. Return None if there are none.

    Rows are counted per hash bucket, which reads only the key columns and needs a minimal shuffle. Keys that
    share a bucket with a hot key are also treated as hot; this affects execution but not results.
    """
    rows_per_task = tuning.ROWS_PER_TASK.value(df.sparkSession)
    num_buckets = min(
        max(
            _SLICES_PER_TASK * tuning.get_shuffle_partitions(df.sparkSession),
            _MIN_BUCKETS,
        ),
        _MAX_BUCKETS,
    )
    bucket = F.pmod(F.xxhash64(*names(key)), F.lit(num_buckets))
    bucket_counts = dict(
        df.groupBy(bucket).count().where(F.col("count") > rows_per_task).collect()
    )
    skew_threshold = 2 * sum(bucket_counts.values()) / num_buckets
    hot_buckets = {
        bucket_id: count
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    }
    if not hot_buckets:
        return None
    return HotKeys(
        bucket.isin(list(hot_buckets)),
        min(
            ceil(_SLICES_PER_TASK * sum(hot_buckets.values()) / rows_per_task),
            num_buckets,
        ),
    )


def assign_range_slices(
    df: DataFrame, order_by: ColumnNames, slice_count: int
) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal slices and store the slice ID in ``SLICE``.

    Spark resamples range boundaries on each execution, so the result is materialized to keep slice IDs stable.
    """
    partitioned_df = df.repartitionByRange(slice_count, *names(order_by))
    return materialize(partitioned_df.withColumn(SLICE, F.spark_partition_id()))


def skew_safe_join(
    df: DataFrame, dimension_df: DataFrame, key: ColumnNames, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a dimension with one row per key, using null-safe equality.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle. A dimension
    just ranked or grouped by the join key does not, so a hot key would be joined in a single task. The null-safe
    comparison requires its own partitioning, so Spark measures both sides and then broadcasts or splits.
    """
    key_aliases = {name: f"_lookup_{name}" for name in names(key)}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        dimension_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
