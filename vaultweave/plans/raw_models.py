"""Metadata for stages and raw vault tables. Each table model computes the rows to insert for a batch."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame

from vaultweave import functions
from vaultweave.columns import ColumnNames, columns_except, listed, names
from vaultweave.conventions import DEFAULT_CONVENTIONS, Conventions
from vaultweave.errors import DuplicateKeyError, MetadataError
from vaultweave.operators import effectivity, hubs, satellites, staging
from vaultweave.operators.checks import find_conflicting_versions
from vaultweave.operators.driving_key import get_driving_key_changes
from vaultweave.operators.sequence import get_sequential_changes
from vaultweave.sources.catalog import SourceName
from vaultweave.sources.table import Table


@dataclass(frozen=True, kw_only=True)
class Stage:
    """A source with derived columns and hash keys; see :func:`vaultweave.operators.staging.stage`.

    ``source`` is a source table name, a ``(system, table)`` pair, or the name of another model.
    """

    name: str
    source: SourceName
    derived: Mapping[str, staging.Derivation] = field(default_factory=dict)
    hashed: Mapping[str, staging.HashFields] = field(default_factory=dict)
    include_source_columns: bool = True
    ghost: bool = True

    @property
    def inputs(self) -> list[SourceName]:
        """The stage's upstream dependencies."""
        return [self.source]

    def apply(
        self,
        source_df: DataFrame,
        run_time: datetime | Column | None = None,
        conventions: Conventions = DEFAULT_CONVENTIONS,
        other_audit_columns: staging.AuditColumns = (),
    ) -> DataFrame:
        """Apply the staging transformations to ``source_df``."""
        try:
            return staging.stage(
                source_df,
                derived=self.derived,
                hashed=self.hashed,
                include_source_columns=self.include_source_columns,
                ghost=self.ghost,
                run_time=run_time,
                conventions=conventions,
                other_audit_columns=other_audit_columns,
            )
        except (AnalysisException, MetadataError) as error:
            raise MetadataError(f"stage {self.name}: {error}") from error


@dataclass(frozen=True)
class LoadContext:
    """The inputs for a single table load. ``target`` is None on the initial load.

    ``earlier`` returns the rows that previous runs wrote to another table, or None if that table does not exist.
    """

    stages: Sequence[DataFrame]
    target: Table | None
    run_time: datetime
    conventions: Conventions
    earlier: Callable[[str], DataFrame | None]

    def stored(self) -> DataFrame | None:
        """Return the target's full history."""
        return self.target.history() if self.target else None

    def stored_for(self, df: DataFrame, key: str) -> DataFrame | None:
        """Return the target's history for the keys in ``df``. The result may also include other keys."""
        return self.target.history_for(df, key) if self.target else None


@dataclass(frozen=True, kw_only=True)
class RawModel(ABC):
    """An insert-only table with hash key ``key``, loaded from one or more stages named in ``stage``.

    ``load_time`` and ``record_source`` name staged columns to store instead of the vault's default audit columns.
    ``locate_by`` names a staged column that is functionally dependent on the key, such as an order number. A hub, link
    or satellite stores this column and is sorted by it, so small batches can skip most of the table.
    """

    name: str
    stage: ColumnNames
    key: str
    load_time: str | None = None
    record_source: str | None = None
    locate_by: str | None = None

    # Whether each batch must be a full snapshot, because missing keys are treated as deleted.
    needs_snapshot: ClassVar[bool] = False

    @property
    def inputs(self) -> list[str]:
        """The stages that feed the table."""
        return listed(self.stage)

    @property
    def companions(self) -> list[str]:
        """Other tables whose previous loads are read when loading this table."""
        return []

    @property
    def locator(self) -> list[str]:
        """``locate_by`` as a single-element list, or an empty list if unset."""
        return names(self.locate_by or ())

    @property
    def whole_key(self) -> list[str]:
        """The hash key plus any additional key columns that history is tracked by."""
        return names(self.key)

    def staged_columns(self) -> list[str]:
        """Return the columns required in every stage, in addition to load time and record source."""
        return self.whole_key

    def check_streamable(self, conventions: Conventions) -> None:
        """Raise :class:`MetadataError` if the table's contents would depend on micro-batch boundaries."""
        if self.needs_snapshot:
            raise MetadataError(
                f"{self.name} needs full snapshots; a micro-batch would delete every key it lacks"
            )

    def verdict(self, batch: LoadContext) -> DataFrame | None:
        """Validate the batch and return one row with an ``is_accepted`` flag, or None if no check is configured."""
        return None

    @abstractmethod
    def new_rows(self, batch: LoadContext) -> DataFrame:
        """Return the rows to append."""


@dataclass(frozen=True, kw_only=True)
class Hub(RawModel):
    """Records each distinct business key and when it was first seen."""

    business_key: ColumnNames

    def __post_init__(self) -> None:
        if set(self.locator) - set(names(self.business_key)):
            raise MetadataError(
                f"hub {self.name} can only be located by a part of its business key"
            )

    def staged_columns(self) -> list[str]:
        return [self.key, *names(self.business_key)]

    def new_rows(self, batch: LoadContext) -> DataFrame:
        return _get_new_batch_keys(batch, self.key, self.business_key)


@dataclass(frozen=True, kw_only=True)
class Link(RawModel):
    """Records each distinct relationship between hub keys and when it was first seen.

    If rows with different hub keys share a link key, the row with the lowest ``tie_break`` values is kept.
    """

    hub_keys: ColumnNames
    tie_break: ColumnNames = ()

    def staged_columns(self) -> list[str]:
        return [self.key, *names(self.hub_keys), *names(self.tie_break)]

    def new_rows(self, batch: LoadContext) -> DataFrame:
        return _get_new_batch_keys(
            batch, self.key, names(self.hub_keys) + self.locator, self.tie_break
        )


@dataclass(frozen=True, kw_only=True)
class EffectivitySatellite(RawModel):
    """Tracks when the keys of a hub or link were inserted, deleted and reactivated.

    ``sub_key`` names additional key columns. If ``max_delete_share`` is set, a snapshot missing more than that
    fraction of the active keys is rejected. For ``never_backdate``, see
    :func:`vaultweave.operators.effectivity.get_effectivity_changes`.
    """

    sub_key: ColumnNames = ()
    max_delete_share: float | None = None
    never_backdate: bool = False

    needs_snapshot = True

    @property
    def whole_key(self) -> list[str]:
        return names(self.key) + names(self.sub_key)

    def verdict(self, batch: LoadContext) -> DataFrame | None:
        if self.max_delete_share is None:
            return None
        return effectivity.validate_snapshot(
            batch.stages,
            batch.stored(),
            key=self.whole_key,
            max_delete_share=self.max_delete_share,
            conventions=batch.conventions,
        )

    def new_rows(self, batch: LoadContext) -> DataFrame:
        return effectivity.get_effectivity_changes(
            batch.stages,
            batch.stored(),
            key=self.whole_key,
            run_time=batch.run_time,
            never_backdate=self.never_backdate,
            conventions=batch.conventions,
        )


@dataclass(frozen=True, kw_only=True)
class DrivingKeySatellite(EffectivitySatellite):
    """Tracks link effectivity from incremental batches, with one active relationship per ``driving_key`` at a time.

    Among a driving key's rows with the same timestamp, the one with the highest ``order_by`` is kept. A change that
    does not alter the relationship writes no row here, but still supersedes older, late-arriving changes. For this
    reason, ``tracked_by`` names the satellite that records each driving key's latest change; see :meth:`tracker`.
    """

    driving_key: str
    tracked_by: str
    order_by: ColumnNames = ()

    needs_snapshot = False

    def __post_init__(self) -> None:
        if self.sub_key or self.never_backdate or self.max_delete_share is not None:
            raise MetadataError(
                f"{self.name} takes no snapshots, and so none of their options"
            )

    @property
    def companions(self) -> list[str]:
        return [self.tracked_by]

    def tracker(self, change_time: str) -> Satellite:
        """Build the ``tracked_by`` satellite. ``change_time`` is the staged column that supplies the load time."""
        return Satellite(
            name=self.tracked_by,
            stage=self.stage,
            key=self.driving_key,
            load_time=self.load_time,
            record_source=self.record_source,
            hashdiff=f"hd_{self.tracked_by}",
            payload=change_time,
            high_water_mark=False,
            intake=Intake.NEWEST,
        )

    def staged_columns(self) -> list[str]:
        return [self.key, self.driving_key, *names(self.order_by)]

    def check_streamable(self, conventions: Conventions) -> None:
        raise MetadataError(
            f"{self.name} skips what earlier batches outdated, so it depends on where they are cut"
        )

    def new_rows(self, batch: LoadContext) -> DataFrame:
        return get_driving_key_changes(
            hubs.union_stages(
                batch.stages,
                list(
                    dict.fromkeys(
                        [*self.staged_columns(), *batch.conventions.audit_columns]
                    )
                ),
            ),
            batch.stored(),
            batch.earlier(self.tracked_by),
            key=self.key,
            driving_key=self.driving_key,
            tie_break=self.order_by,
            conventions=batch.conventions,
        )


@dataclass(frozen=True, kw_only=True)
class PayloadModel(RawModel):
    """A table of ``payload`` versions loaded from a single stage.

    Change detection ignores the columns in ``exclude`` and includes the expressions in ``also_hashed``.
    ``personal`` lists the PII columns that are cleared on erasure.
    """

    hashdiff: str
    payload: ColumnNames
    exclude: ColumnNames = ()
    also_hashed: ColumnNames = ()
    personal: ColumnNames = ()
    case_sensitive: bool = False
    check_unique: bool = False

    def __post_init__(self) -> None:
        if len(self.inputs) != 1:
            raise MetadataError(f"satellite {self.name} must have exactly one stage")
        if unknown := set(names(self.exclude) + names(self.personal)) - set(
            names(self.payload)
        ):
            raise MetadataError(
                f"satellite {self.name} names {', '.join(sorted(unknown))}, which is no payload"
            )

    def staged_columns(self) -> list[str]:
        return [*self.whole_key, *names(self.payload)]

    def fingerprint(self, df: DataFrame, conventions: Conventions) -> Column:
        """Return the hashdiff expression for staged or stored rows, using the model's hashing rule."""
        hash_inputs = listed(self.payload) + listed(self.also_hashed)
        return functions.hashdiff(
            df,
            hash_inputs,
            exclude=self.exclude,
            case_sensitive=self.case_sensitive,
            conventions=conventions,
        )

    def _versions(self, batch: LoadContext, carry: ColumnNames = ()) -> DataFrame:
        """Build the staged versions. With ``check_unique``, fail before writing if a key has multiple versions."""
        versions_df = satellites.build_staged_versions(
            batch.stages[0],
            key=self.whole_key,
            hashdiff=self.hashdiff,
            payload=self.payload,
            exclude=self.exclude,
            also_hashed=self.also_hashed,
            case_sensitive=self.case_sensitive,
            carry=carry,
            conventions=batch.conventions,
        )
        if self.check_unique:
            non_ghost_df = versions_df.where(~batch.conventions.is_ghost_row(self.key))
            conflicts_df = find_conflicting_versions(
                non_ghost_df, key=self.whole_key, version=versions_df.columns
            )
            if example := functions.hex_hashes(conflicts_df).first():
                raise DuplicateKeyError(
                    f"the batch for {self.name} has several versions of a key: {example.asDict()}"
                )
        return versions_df


class Intake(StrEnum):
    """The load strategy a satellite applies to rows that share a key within a batch."""

    # Expect one row per key. Any additional rows are each compared only with the stored row.
    UNIQUE = "unique"
    # Consider only the latest row, ranked by load time and then ``order_by``.
    NEWEST = "newest"
    # Treat all rows as versions ordered by load time; on ties, keep the highest ``order_by``.
    HISTORY = "history"
    # Treat each row as a separate load, ordered by ``order_by``.
    SEQUENCE = "sequence"


@dataclass(frozen=True, kw_only=True)
class Satellite(PayloadModel):
    """Stores the version history of a key's attributes. Supports full snapshots and incremental batches.

    ``sub_key`` names additional key columns, such as a line number. With ``high_water_mark``, rows at or before the
    table's latest load time are dropped before change detection; if unset, the vault's setting applies.
    """

    sub_key: ColumnNames = ()
    high_water_mark: bool | None = None
    intake: Intake = Intake.UNIQUE
    order_by: ColumnNames = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.intake not in list(Intake):
            raise MetadataError(
                f"the intake of satellite {self.name} must be one of {', '.join(Intake)}"
            )
        if self.intake == Intake.SEQUENCE and not self.order_by:
            raise MetadataError(
                f"satellite {self.name} needs order_by to take its rows in sequence"
            )

    @property
    def whole_key(self) -> list[str]:
        return names(self.key) + names(self.sub_key)

    def staged_columns(self) -> list[str]:
        return [*super().staged_columns(), *names(self.order_by)]

    def check_streamable(self, conventions: Conventions) -> None:
        if self._has_mark(conventions) or self.intake != Intake.SEQUENCE:
            raise MetadataError(
                f"what {self.name} keeps would depend on where batches are cut; "
                f"a streamed satellite needs the intake '{Intake.SEQUENCE}' and no high-water mark"
            )

    def new_rows(self, batch: LoadContext) -> DataFrame:
        conventions = batch.conventions
        versions_df = self._versions(batch, carry=names(self.order_by) + self.locator)
        if self._has_mark(conventions) and batch.target:
            high_water_mark = batch.target.greatest(conventions.load_time)
            versions_df = satellites.filter_after_high_water_mark(
                versions_df, high_water_mark, conventions
            )
        target_df = batch.stored_for(versions_df, self.key)
        common_args = {
            "key": self.whole_key,
            "hashdiff": self.hashdiff,
            "conventions": conventions,
        }
        if self.intake == Intake.HISTORY:
            changes_df = satellites.get_history_changes(
                versions_df, target_df, tie_break=self.order_by, **common_args
            )
        elif self.intake == Intake.SEQUENCE:
            changes_df = get_sequential_changes(
                versions_df, target_df, sequence=self.order_by, **common_args
            )
        elif self.intake == Intake.NEWEST:
            changes_df = satellites.get_latest_changes(
                versions_df, target_df, tie_break=self.order_by, **common_args
            )
        else:
            changes_df = satellites.get_changed_versions(
                versions_df, target_df, **common_args
            )
        output_columns = [
            *self.whole_key,
            self.hashdiff,
            *conventions.audit_columns,
            *names(self.payload),
            *self.locator,
        ]
        return changes_df.drop(*columns_except(changes_df, output_columns))

    def _has_mark(self, conventions: Conventions) -> bool:
        return (
            conventions.high_water_mark
            if self.high_water_mark is None
            else self.high_water_mark
        )


@dataclass(frozen=True, kw_only=True)
class MultiActiveSatellite(PayloadModel):
    """Stores multiple active rows per key, identified by ``multi_active_key``, with tombstones for deleted rows."""

    multi_active_key: ColumnNames

    needs_snapshot = True

    @property
    def whole_key(self) -> list[str]:
        return names(self.key) + names(self.multi_active_key)

    def new_rows(self, batch: LoadContext) -> DataFrame:
        return satellites.get_multi_active_changes(
            self._versions(batch),
            batch.stored(),
            key=self.whole_key,
            hashdiff=self.hashdiff,
            run_time=batch.run_time,
            conventions=batch.conventions,
        )


def _get_new_batch_keys(
    batch: LoadContext, key: str, columns: ColumnNames, tie_break: ColumnNames = ()
) -> DataFrame:
    target_df = batch.stored_for(
        hubs.union_stages(batch.stages, [key, *names(columns)]), key
    )
    return hubs.get_new_keys(
        batch.stages,
        target_df,
        key=key,
        columns=columns,
        tie_break=tie_break,
        conventions=batch.conventions,
    )
