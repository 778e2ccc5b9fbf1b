"""An insert-only Parquet table with atomic loads.

Spark writes each load to its own folder. The load is then committed by writing a small manifest that lists the
folders that make up the table::

    customer_s/dv_load_no=1/part-*.parquet
    customer_s/dv_load_no=2/part-*.parquet
    customer_s/_manifests/0000000002.json

Files from a failed write are not in any manifest, so readers never see them. Files are never overwritten or
deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import count, groupby
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultweave import tuning
from vaultweave.columns import column, get_column_types
from vaultweave.conventions import LOAD_NO
from vaultweave.errors import TableError
from vaultweave.sources.folder import Folder
from vaultweave.sources.pruning import build_key_filter, build_range_filter

_MANIFEST_FOLDER = "_manifests"
_REWRITE_PREFIX = "rewrite-"


@dataclass(frozen=True)
class Load:
    """Metadata for a single write. ``load_id`` is the idempotency key for retries.

    ``origin`` is set if the files are external to the table, and ``within`` if they are under a rewrite folder.
    """

    number: int
    size_bytes: int
    load_id: str | None = None
    tags: Mapping[str, Any] = field(default_factory=dict)
    origin: str | None = None
    within: str = ""

    @property
    def folder(self) -> str:
        """The load's folder, relative to the table root."""
        return f"{self.within}/{_load_folder(self.number)}".lstrip("/")


@dataclass(frozen=True)
class _Manifest:
    """A table version. ``marks`` maps a column to a load number and its high-water mark (a string) at that load."""

    version: int = 0
    schema: StructType = field(default_factory=StructType)
    loads: tuple[Load, ...] = ()
    marks: dict[str, tuple[int, str | None]] = field(default_factory=dict)


class Table:
    """A table stored at ``path``, optionally partitioned by columns within each load.

    ``locate_by`` names a sort column determined by the row's key, such as an order number. Files are sorted by it,
    so :meth:`history_for` can skip row groups that cannot contain a batch's values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        locate_by: str | None = None,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._locate_by = locate_by and locate_by.lower()
        self._known = _Manifest()
        self._scans: dict[int, DataFrame] = {}

    @property
    def path(self) -> str:
        """The table's root folder."""
        return self._folder.path

    def exists(self) -> bool:
        """Return whether the table has any committed loads."""
        return bool(self.loads())

    def loads(self) -> tuple[Load, ...]:
        """Return the loads that make up the table, oldest first."""
        return self._manifest().loads

    def has_load(self, load_id: str) -> bool:
        """Return whether the table contains a load with this ``load_id``."""
        return any(load.load_id == load_id for load in self.loads())

    def size_bytes(self) -> int:
        """Return the total size of the table's files in bytes."""
        return sum(load.size_bytes for load in self.loads())

    def read(self) -> DataFrame:
        """Return all rows using the latest schema. Columns added later are null in older rows."""
        return self.history().drop(LOAD_NO)

    def history(self) -> DataFrame:
        """Return all rows with their load number, the tiebreaker for rows with the same load time."""
        manifest = self._manifest()
        if not manifest.loads:
            raise TableError(f"no finished load in {self.path}")
        if manifest.version not in self._scans:
            self._scans = {manifest.version: self._scan(manifest)}
        return self._scans[manifest.version]

    def history_for(self, batch_df: DataFrame, key: str) -> DataFrame:
        """Return the history of the ``key`` values in ``batch_df``. Rows for other keys may be included.

        For a large table, shuffle size scales with the batch. With ``locate_by``, scan size does too.
        """
        history_df = self.history()
        if self.size_bytes() <= tuning.SMALL_TABLE_BYTES.value(self.spark):
            return history_df
        if self._locate_by in history_df.columns:
            history_df = history_df.where(build_range_filter(batch_df, self._locate_by))
        # Keys of different types, such as '07' and 7, can match in a join but hash differently.
        return (
            build_key_filter(batch_df, key)(history_df)
            if get_column_types(batch_df, key) == get_column_types(history_df, key)
            else history_df
        )

    def greatest(self, name: str) -> str | None:
        """Return a column's maximum as a string. It is saved with the next load, so only newer loads are scanned."""
        manifest = self._manifest()
        last_scanned_load_no, max_value = manifest.marks.get(name, (-1, None))
        if last_scanned_load_no < manifest.loads[-1].number:
            new_rows_df = (
                self.history()
                .where(F.col(LOAD_NO) > last_scanned_load_no)
                .select(column(name))
            )
            previous_max = F.lit(max_value).cast(new_rows_df.schema[0].dataType)
            (max_value,) = new_rows_df.select(
                F.greatest(F.max(column(name)), previous_max).cast("string")
            ).first()
            manifest.marks[name] = (manifest.loads[-1].number, max_value)
        return max_value

    def last_load(self) -> DataFrame:
        """Return the rows of the latest load."""
        return (
            self.history()
            .where(F.col(LOAD_NO) == self.loads()[-1].number)
            .drop(LOAD_NO)
        )

    def clone(self, source_path: str) -> None:
        """Initialize the table as a shallow clone of the Parquet table at ``source_path``.

        No data is copied and later loads never write to ``source_path``, whose files must remain unchanged.
        """
        if self.exists():
            raise TableError(f"{self.path} already holds a table")
        source_folder = Folder(self.spark, source_path)
        load = Load(0, source_folder.size(), origin=source_folder.uri())
        self._publish(
            _Manifest(1, self.spark.read.parquet(source_path).schema, (load,))
        )

    def append(self, df: DataFrame, load_id: str | None = None, **tags: Any) -> None:
        """Append ``df``, adding any new columns to the schema. A no-op if the table already contains ``load_id``."""
        if load_id is not None and self.has_load(load_id):
            return
        manifest = self._manifest()
        schema = _merge_schemas(manifest.schema, df.schema)
        load = self.write_files(df, load_id, **tags)
        self._publish(
            _Manifest(
                manifest.version + 1, schema, (*manifest.loads, load), manifest.marks
            )
        )

    def replace(self, df: DataFrame, load_id: str | None = None, **tags: Any) -> None:
        """Atomically replace the table's contents with ``df``. Readers see the old version until the commit."""
        manifest = self._manifest()
        load = self.write_files(df, load_id, **tags)
        self._publish(_Manifest(manifest.version + 1, df.schema, (load,)))

    def rewrite(self, history_df: DataFrame) -> None:
        """Replace the table with a transformed version of its :meth:`history` in a single write.

        Every row stays in its load. Loads are renumbered but keep their order, IDs and tags.
        """
        manifest = self._manifest()
        rewrite_folder = f"{_REWRITE_PREFIX}{uuid4().hex}"
        offset = manifest.loads[-1].number - manifest.loads[0].number + 1
        self._write(
            history_df.withColumn(LOAD_NO, F.col(LOAD_NO) + offset),
            rewrite_folder,
            [LOAD_NO, *self._partition_by],
        )
        renumbered_loads = (
            replace(
                load, number=load.number + offset, origin=None, within=rewrite_folder
            )
            for load in manifest.loads
        )
        loads_with_sizes = (
            replace(
                load,
                size_bytes=(
                    self._folder.size(load.folder)
                    if self._folder.has(load.folder)
                    else 0
                ),
            )
            for load in renumbered_loads
        )
        self._publish(
            _Manifest(
                manifest.version + 1,
                history_df.drop(LOAD_NO).schema,
                tuple(loads_with_sizes),
            )
        )

    def roll_back(self, load_no: int) -> None:
        """Remove load ``load_no`` and all later loads from the manifest without deleting their files."""
        manifest = self._manifest()
        retained_loads = tuple(load for load in manifest.loads if load.number < load_no)
        self._publish(_Manifest(manifest.version + 1, manifest.schema, retained_loads))

    def fold_small_loads(
        self, combine: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the latest loads into one when the load count exceeds ``MAX_LOADS``, as happens with streaming.

        The compacted load keeps the last load's ID. A load larger than all later loads combined is skipped to limit
        write amplification. ``combine`` may reduce the compacted rows before their load numbers are dropped.
        """
        manifest = self._manifest()
        if len(manifest.loads) <= max(tuning.MAX_LOADS.value(self.spark), 1):
            return
        sizes = [load.size_bytes for load in manifest.loads]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        df = self.history().where(F.col(LOAD_NO) >= manifest.loads[start_index].number)
        df = (combine(df) if combine else df).drop(LOAD_NO)
        if self._locate_by:
            df = df.repartitionByRange(self._locate_by)
        compacted_load = self.write_files(
            df, manifest.loads[-1].load_id, **manifest.loads[-1].tags
        )
        self._publish(
            _Manifest(
                manifest.version + 1,
                manifest.schema,
                (*manifest.loads[:start_index], compacted_load),
                manifest.marks,
            )
        )

    def write_files(
        self, df: DataFrame, load_id: str | None = None, **tags: Any
    ) -> Load:
        """Write ``df`` to a new load folder without committing it, so it is not yet visible to readers."""
        if not self.exists() and not all(map(_is_table_entry, self._folder.entries())):
            raise TableError(
                f"{self.path} holds other data; to continue a Parquet table, clone it into a new folder"
            )
        last_load_no = max((load.number for load in self.loads()), default=0)
        load_no = next(
            n for n in count(last_load_no + 1) if not self._folder.has(_load_folder(n))
        )
        self._write(df, _load_folder(load_no), self._partition_by)
        return Load(load_no, self._folder.size(_load_folder(load_no)), load_id, tags)

    def unused_folders(self) -> list[str]:
        """List folders of superseded and uncommitted loads, for a retention job to delete while no writer is active."""
        referenced = {
            _MANIFEST_FOLDER,
            *(load.within or load.folder for load in self.loads()),
        }
        table_entries = filter(_is_table_entry, self._folder.entries())
        return [
            self._folder.path_of(name)
            for name in table_entries
            if name not in referenced
        ]

    def _write(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        if self._locate_by in df.columns:
            df = df.sortWithinPartitions(*partition_by, self._locate_by)
        df.write.partitionBy(*partition_by).parquet(self._folder.path_of(folder))

    def _scan(self, manifest: _Manifest) -> DataFrame:
        """Read all regular loads in one scan, unioned with another scan if the table was cloned or rewritten."""
        scans = [
            self.spark.read.schema(manifest.schema)
            .parquet(load.origin)
            .withColumn(LOAD_NO, F.lit(load.number))
            for load in manifest.loads
            if load.origin
        ]
        schema = StructType(list(manifest.schema)).add(LOAD_NO, "integer")
        managed_loads = (
            load for load in manifest.loads if load.size_bytes and not load.origin
        )
        for parent_folder, loads in groupby(managed_loads, lambda load: load.within):
            reader = self.spark.read.schema(schema).option(
                "basePath", self._folder.path_of(parent_folder)
            )
            scans.append(
                reader.parquet(*(self._folder.path_of(load.folder) for load in loads))
            )
        df = (
            reduce(DataFrame.unionByName, scans)
            if scans
            else self.spark.createDataFrame([], schema)
        )
        return df.select(*map(column, manifest.schema.names), LOAD_NO)

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so list them once, then probe for the next version."""
        version = self._known.version
        if not version:
            manifest_files = (
                name
                for name in self._folder.entries(_MANIFEST_FOLDER)
                if name.endswith(".json")
            )
            version = int(max(manifest_files, default="0").removesuffix(".json"))
        while self._folder.has(_manifest_file(version + 1)):
            version += 1
        if version != self._known.version:
            content = json.loads(self._folder.read_text(_manifest_file(version)))
            loads = tuple(Load(**load) for load in content["loads"])
            self._known = _Manifest(
                version,
                StructType.fromJson(content["schema"]),
                loads,
                content.get("marks", {}),
            )
        return self._known

    def _publish(self, manifest: _Manifest) -> None:
        loads = [asdict(load) for load in manifest.loads]
        content = {
            "schema": manifest.schema.jsonValue(),
            "loads": loads,
            "marks": manifest.marks,
        }
        try:
            self._folder.create_text(
                _manifest_file(manifest.version), json.dumps(content)
            )
        except FileExistsError as error:
            raise TableError(
                f"another writer changed {self.path} during this load"
            ) from error
        self._known = manifest


def _load_folder(load_no: int) -> str:
    return f"{LOAD_NO}={load_no}"


def _is_table_entry(name: str) -> bool:
    return name == _MANIFEST_FOLDER or name.startswith((f"{LOAD_NO}=", _REWRITE_PREFIX))


def _manifest_file(version: int) -> str:
    return f"{_MANIFEST_FOLDER}/{version:010d}.json"


def _merge_schemas(
    existing_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Append new columns to the existing schema. Raise ``TableError`` if an existing column changes type."""
    fields = {
        existing_field.name.lower(): existing_field
        for existing_field in existing_schema
    }
    for incoming_field in incoming_schema:
        existing_type = fields.setdefault(
            incoming_field.name.lower(), incoming_field
        ).dataType.simpleString()
        if existing_type != incoming_field.dataType.simpleString():
            raise TableError(
                f"column {incoming_field.name} is stored as {existing_type}, not {incoming_field.dataType.simpleString()}"
            )
    return StructType(list(fields.values()))
