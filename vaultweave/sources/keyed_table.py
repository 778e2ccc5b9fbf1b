"""A merge-on-read current-state table with one row per key, supporting inserts, updates and deletes.

Hash keys spread every batch across all files, so a copy-on-write merge would rewrite the entire table.
Instead, a merge appends only the changed rows, and reads take each key from the latest load that contains it.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.conventions import ACTION, DELETE, LOAD_NO
from vaultweave.operators.ranking import latest_per_key
from vaultweave.sources.table import Table


class KeyedTable:
    """A table stored at ``path`` with one row per ``key`` value. See :class:`Table` for ``locate_by``."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, locate_by: str | None = None
    ) -> None:
        self.key = key
        self._log = Table(spark, path, locate_by=locate_by)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._log.exists()

    def tags(self) -> Mapping[str, Any]:
        """Return the tags recorded with the latest write."""
        return self._log.loads()[-1].tags

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return _drop_deleted_rows(self.last_changes())

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``batch_df``. The result may also include other keys."""
        return _drop_deleted_rows(
            self._last_per_key(self._log.history_for(batch_df, self.key))
        )

    def last_changes(self) -> DataFrame:
        """Return the latest row and action for each key, including deleted keys.

        The action is null for keys that have not changed since the last full overwrite.
        """
        return self._last_per_key(self._log.history())

    def replace(self, df: DataFrame, **tags: Any) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._log.replace(df.withColumn(ACTION, F.lit(None).cast("string")), **tags)

    def merge(
        self, changes_df: DataFrame, load_id: str | None = None, **tags: Any
    ) -> None:
        """Atomically apply ``changes_df`` (one row per key, with its ``ACTION``). Idempotent per ``load_id``."""
        self._log.append(changes_df, load_id, **tags)
        self._log.fold_small_loads(self._last_per_key)

    def _last_per_key(self, history_df: DataFrame) -> DataFrame:
        return (
            history_df.drop(LOAD_NO)
            if len(self._log.loads()) == 1
            else latest_per_key(history_df, self.key)
        )


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.where(~F.col(ACTION).eqNullSafe(DELETE)).drop(ACTION)
