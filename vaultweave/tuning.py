"""Spark session settings for tuning execution plans. None of them affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Threshold:
    """An integer threshold that can be overridden with the Spark config key ``setting``."""

    setting: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


# A key with more rows than this is treated as skewed and split into chunks before its rows are processed in order.
ROWS_PER_TASK = Threshold("spark.vaultweave.rowsPerTask", 250_000)

# Maximum number of keys to broadcast, directly or as a Bloom filter, when filtering a table.
MAX_BROADCAST_KEYS = Threshold("spark.vaultweave.broadcastKeys", 2_000_000)

# Tables up to this size are cheaper to shuffle than to filter by a batch's keys.
SMALL_TABLE_BYTES = Threshold("spark.vaultweave.smallTableBytes", 64 * 1024 * 1024)

# Tables written by streams or merges have their small loads compacted once the load count exceeds this.
MAX_LOADS = Threshold("spark.vaultweave.maxLoads", 32)
