"""A snapshot table, such as a point-in-time or bridge table, whose snapshots are overwritten independently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.conventions import AS_OF, LOAD_NO
from vaultweave.functions import timestamp
from vaultweave.sources.table import Table


class SnapshotTable:
    """A table stored at ``path``, partitioned by ``as_of`` so that readers can prune to a single snapshot."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = Table(spark, path, partition_by=[AS_OF])

    def write(self, df: DataFrame, snapshot_times: Sequence[datetime]) -> None:
        """Overwrite only the snapshots at ``snapshot_times``, emptying any that have no rows in ``df``."""
        self._log.append(df, instants=[as_of.isoformat() for as_of in snapshot_times])

    def read(self) -> DataFrame:
        """Return the latest version of each snapshot. Partition pruning skips superseded files."""
        latest_loads = {
            as_of: load.number
            for load in self._log.loads()
            for as_of in load.tags["instants"]
        }
        snapshot_times = F.array(
            *(timestamp(datetime.fromisoformat(as_of)) for as_of in latest_loads)
        )
        load_no_by_snapshot = F.map_from_arrays(
            snapshot_times, F.lit(list(latest_loads.values()))
        )
        return (
            self._log.history()
            .where(F.col(LOAD_NO) == load_no_by_snapshot[F.col(AS_OF)])
            .drop(LOAD_NO)
        )
