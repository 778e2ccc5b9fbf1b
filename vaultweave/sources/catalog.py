"""Resolve the source tables referenced in model metadata."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vaultweave.errors import MetadataError
from vaultweave.sources.folder import Folder

# A table name or a (source system, table name) pair.
SourceName = str | tuple[str, str]


class Sources:
    """Reads source tables by name, each with its own schema.

    A plain name is looked up in ``folder``, and a ``(system, table)`` pair in the folder that ``systems`` maps
    the system to. The Parquet table must be named ``<table>`` or ``<table>.parquet``. If no folder is configured,
    the name resolves to a table or view in the Spark catalog, with the system as its database.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        systems: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._systems = systems or {}

    def read(self, name: SourceName) -> DataFrame:
        """Read the full source table."""
        if self._folder_of(name) is not None:
            return self.spark.read.parquet(self.path_of(name))
        qualified_name = name if isinstance(name, str) else ".".join(name)
        if not self.spark.catalog.tableExists(qualified_name):
            raise MetadataError(f"no source table {qualified_name} in the catalog")
        return self.spark.table(qualified_name)

    def path_of(self, name: SourceName) -> str:
        """Return the storage path of the source table."""
        table = name if isinstance(name, str) else name[1]
        base_path = self._folder_of(name)
        if base_path is None:
            raise MetadataError(f"no folder is given for the source table {table}")
        folder = Folder(self.spark, base_path)
        for entry in (f"{table}.parquet", table):
            if folder.has(entry):
                return folder.path_of(entry)
        raise MetadataError(f"no source table {table} in {folder.path}")

    def _folder_of(self, name: SourceName) -> str | None:
        return self._folder if isinstance(name, str) else self._systems.get(name[0])
