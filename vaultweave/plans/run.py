"""A single vault run: stage the source deliveries and load the vault tables from them."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from enum import StrEnum
from functools import partial
from typing import TYPE_CHECKING

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from vaultweave.columns import get_column_types
from vaultweave.conventions import RUN_TIME_COLUMN
from vaultweave.errors import MetadataError, OutdatedSnapshotError, VaultError
from vaultweave.functions import timestamp
from vaultweave.plans.raw_models import LoadContext, RawModel, Stage
from vaultweave.sources.deliveries import Deliveries
from vaultweave.sources.table import Table

if TYPE_CHECKING:
    from vaultweave.plans.vault import Vault

logger = logging.getLogger(__name__)


class Outcome(StrEnum):
    """The load status of one table in a run. ``OUTDATED`` and ``FAILED`` make the run fail."""

    LOADED = "loaded"
    ALREADY_LOADED = "already loaded"
    OUTDATED = "older than the last snapshot"
    WITHDRAWN = "withdrawn"
    NO_DELIVERY = "no delivery"
    REFUSED = "refused"
    FAILED = "failed"
    HELD_BACK = "held back by a table that it reads"


class RunFailed(VaultError):
    """Raised when some tables fail to load. Successful loads are kept, and a retry loads only what is missing."""

    def __init__(
        self, outcomes: Mapping[str, Outcome], errors: Mapping[str, BaseException]
    ) -> None:
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in errors.items())
        )
        self.outcomes = outcomes
        self.errors = errors


@dataclass(frozen=True)
class VaultRun:
    """A single run that loads ``deliveries`` into ``vault``; see :meth:`vaultweave.Vault.load`."""

    vault: Vault
    deliveries: Deliveries
    run_time: datetime
    run_id: str | None = None
    full_refresh: Collection[str] = ()
    _staged: dict[str, DataFrame | None] = field(default_factory=dict, init=False)

    def load_all(
        self, tables: Sequence[RawModel], max_workers: int
    ) -> dict[str, Outcome]:
        """Load ``tables`` in parallel. A table whose stage reads other vault tables waits for them to finish."""
        upstream = {
            table.name: self.vault.model.upstream_tables(table.name) for table in tables
        }
        # Staging only builds plans and triggers no jobs, so invalid metadata is caught before the first write.
        for table in tables:
            if not upstream[table.name]:
                self._stages_of(table)
        futures: dict[str, Future[Outcome]] = {}
        with ThreadPoolExecutor(max_workers) as pool:
            for table in sorted(tables, key=lambda table: len(upstream[table.name])):
                dependencies = [
                    future
                    for name, future in futures.items()
                    if name in upstream[table.name]
                ]
                # Each load gets its own copy of the caller's job group and scheduler pool.
                thread_target = inheritable_thread_target(self.vault.spark)(
                    self._load_after
                )
                futures[table.name] = pool.submit(thread_target, dependencies, table)
        errors = {
            name: future.exception()
            for name, future in futures.items()
            if future.exception() is not None
        }
        outcomes = {name: _get_load_outcome(future) for name, future in futures.items()}
        logger.info(
            "run at %s: %s",
            self.run_time,
            ", ".join(f"{name} {status}" for name, status in outcomes.items()),
        )
        if errors:
            raise RunFailed(outcomes, errors) from next(iter(errors.values()))
        return outcomes

    def new_rows(self, table: RawModel) -> DataFrame:
        """Return the rows this run would write to ``table``."""
        stages = self._stages_of(table)
        if not stages:
            raise VaultError(f"the deliveries hold nothing to load {table.name} from")
        return table.new_rows(self._batch(table, stages))

    def _load_after(
        self, dependencies: Sequence[Future[Outcome]], table: RawModel
    ) -> Outcome:
        if {Outcome.FAILED, Outcome.OUTDATED, Outcome.REFUSED, Outcome.HELD_BACK} & set(
            map(_get_load_outcome, dependencies)
        ):
            return Outcome.HELD_BACK
        stages = self._stages_of(table)
        if not stages:
            return Outcome.NO_DELIVERY
        context = self._batch(table, stages)
        # Include the stage names in the load ID so a hub can still load a late-arriving source for a completed run.
        load_id = f"{self.run_id or self.run_time.isoformat()} from {', '.join(sorted(stages))}"
        if context.target and context.target.has_load(load_id):
            return Outcome.ALREADY_LOADED
        if self.run_id is None and self.vault.is_withdrawn(table.name, self.run_time):
            return Outcome.WITHDRAWN
        if (
            context.target
            and table.needs_snapshot
            and any(ts > self.run_time for ts in get_run_times(context.target).values())
        ):
            if (
                self.run_time
                in get_run_times(self.vault.guard_log(table.name)).values()
            ):
                return Outcome.REFUSED
            raise OutdatedSnapshotError(
                f"it holds a snapshot that is later than the run at {self.run_time}"
            )
        if not self._passes_guard(table, context):
            return Outcome.REFUSED
        target = self.vault.table(table.name)
        write = target.replace if table.name in self.full_refresh else target.append
        write(table.new_rows(context), load_id, run_time=self.run_time.isoformat())
        return Outcome.LOADED

    def _passes_guard(self, table: RawModel, context: LoadContext) -> bool:
        guard_result_df = table.verdict(context)
        if guard_result_df is None:
            return True
        guard_log = self.vault.guard_log(table.name)
        log_entry_df = guard_result_df.select(
            timestamp(self.run_time).alias(RUN_TIME_COLUMN), "*"
        )
        guard_log.append(log_entry_df, run_time=self.run_time.isoformat())
        return guard_log.last_load().first()["is_accepted"]

    def _batch(self, table: RawModel, stages: Mapping[str, DataFrame]) -> LoadContext:
        target = (
            None
            if table.name in self.full_refresh
            else self.vault.load_target(table.name)
        )
        conventions = self.vault.model.conventions_of(table.name)
        return LoadContext(
            list(stages.values()),
            target,
            self.run_time,
            conventions,
            self._from_earlier_runs,
        )

    def _from_earlier_runs(self, name: str) -> DataFrame | None:
        return (
            self.vault.history(name, self.run_time - timedelta.resolution)
            if self.vault.has_table(name)
            else None
        )

    def _stages_of(self, table: RawModel) -> dict[str, DataFrame]:
        """Return the staged inputs of ``table``. A snapshot is used only if all of its sources were delivered."""
        stages = {
            name: df for name in table.inputs if (df := self._stage(name)) is not None
        }
        audit_columns = self.vault.model.conventions_of(table.name).audit_columns
        for name, df in stages.items():
            try:
                get_column_types(
                    df, [*table.staged_columns(), *table.locator, *audit_columns]
                )
            except MetadataError as error:
                raise MetadataError(
                    f"stage {name} cannot feed {table.name}: {error}"
                ) from None
        return (
            {}
            if table.needs_snapshot and stages.keys() != set(table.inputs)
            else stages
        )

    def _stage(self, name: str) -> DataFrame | None:
        if name in self.deliveries:
            return self.deliveries[name]
        if name not in self._staged:
            model = self.vault.model
            stage = model.get(name, Stage)
            df = self._source_of(stage)
            if df is not None:
                df = stage.apply(
                    df, self.run_time, model.conventions, model.other_audit_columns()
                )
            self._staged[name] = df
        return self._staged[name]

    def _source_of(self, stage: Stage) -> DataFrame | None:
        model = self.vault.model
        if stage.source in self.deliveries:
            return self.deliveries[stage.source]
        if stage.source not in model:
            raise MetadataError(
                f"stage {stage.name} reads {stage.source}, which is neither delivered nor a model"
            )
        if isinstance(model[stage.source], Stage):
            return self._stage(stage.source)
        if not all(map(self.vault.has_table, model.upstream_tables(stage.name))):
            return None
        # A backfill must read the vault as of this run, not in its current state.
        return model.read(
            stage.source, partial(self.vault.history, up_to_run=self.run_time)
        )


def get_run_times(table: Table) -> dict[int, datetime]:
    """Map load number to run time for each load of ``table`` that was written by a run."""
    tagged_loads = (load for load in table.loads() if "run_time" in load.tags)
    return {
        load.number: datetime.fromisoformat(load.tags["run_time"])
        for load in tagged_loads
    }


def get_run_load_numbers(table: Table, run_id: str) -> list[int]:
    """Return the load numbers of runs whose ID equals ``run_id`` or starts with it followed by a space."""
    return [
        load.number
        for load in table.loads()
        if (load.load_id or "").startswith(f"{run_id} ")
    ]


def _get_load_outcome(load: Future[Outcome]) -> Outcome:
    if isinstance(load.exception(), OutdatedSnapshotError):
        return Outcome.OUTDATED
    return load.result() if load.exception() is None else Outcome.FAILED
