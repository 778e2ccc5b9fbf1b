"""A folder-backed vault: load its tables from deliveries and read its tables and views."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.conventions import LOAD_NO, RUN_TIME_COLUMN
from vaultweave.errors import VaultError
from vaultweave.functions.times import timestamp, utc_now
from vaultweave.plans.raw_models import RawModel
from vaultweave.plans.run import Outcome, VaultRun, RunFailed, get_run_times
from vaultweave.plans.vault_model import VaultModel
from vaultweave.sources.deliveries import Deliveries
from vaultweave.sources.folder import Folder
from vaultweave.sources.table import Table


class Vault:
    """The tables defined by ``model``, each stored in a subfolder of ``folder``.

    ``start_from`` maps table names to existing Parquet tables that provide their initial data. These are
    read in place and never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: VaultModel,
        folder: str,
        start_from: Mapping[str, str] | None = None,
        parallel_loads: int = 8,
    ) -> None:
        self.spark = spark
        self.model = model
        self.folder = str(folder).rstrip("/")
        self._start_from = start_from or {}
        self._parallel_loads = parallel_loads
        self._tables: dict[str, Table] = {}
        self._withdrawals = Folder(spark, f"{self.folder}/_withdrawn")

    def load(
        self,
        deliveries: Deliveries,
        run_time: datetime | None = None,
        *,
        only: Sequence[str] | None = None,
        full_refresh: Collection[str] = (),
        run_id: str | None = None,
    ) -> dict[str, Outcome]:
        """Stage the ``deliveries`` and load all tables from them, or just those listed in ``only``.

        A delivery keyed by a stage name is treated as already staged. The metadata is validated against the
        deliveries before anything is written. Tables load in parallel, and a failure blocks only downstream
        tables; :class:`~vaultweave.RunFailed` is raised once all loads have finished.

        A run is identified by ``run_id`` if given, otherwise by ``run_time``, which defaults to now in UTC. Tables
        that already contain the run are skipped, so an interrupted run can be resumed by rerunning it with the same
        run time. Tables in ``full_refresh`` are overwritten with an initial load.
        """
        run = VaultRun(
            self,
            deliveries,
            run_time or utc_now(),
            run_id,
            self.model.table_names(full_refresh),
        )
        tables = [
            self.model.get(name, RawModel) for name in self.model.table_names(only)
        ]
        return run.load_all(tables, self._parallel_loads)

    def load_series(
        self,
        runs: Iterable[tuple[datetime, Deliveries]],
        *,
        only: Sequence[str] | None = None,
        full_refresh: Collection[str] = (),
        report: Callable[[datetime, Mapping[str, Outcome]], None] | None = None,
    ) -> None:
        """Load each ``(run_time, deliveries)`` pair in ``runs`` in order, passing its outcomes to ``report``.

        A failed table and its downstream tables are skipped in later runs to avoid gaps in their history. All other
        tables continue to load. A table in ``full_refresh`` is overwritten by the first run that loads it.
        """
        tables, to_refresh = self.model.table_names(only), set(full_refresh)
        last_outcomes: dict[str, Outcome] = {}
        errors: dict[str, BaseException] = {}
        for run_time, deliveries in runs:
            try:
                outcomes = self.load(
                    deliveries, run_time, only=tables, full_refresh=to_refresh
                )
            except RunFailed as failure:
                outcomes = failure.outcomes
                errors |= failure.errors
                tables = [
                    name
                    for name in tables
                    if not errors.keys() & {name, *self.model.upstream_tables(name)}
                ]
            last_outcomes |= outcomes
            to_refresh -= {
                name for name, outcome in outcomes.items() if outcome == Outcome.LOADED
            }
            if report:
                report(run_time, outcomes)
        if errors:
            raise RunFailed(last_outcomes, errors) from next(iter(errors.values()))

    def withdraw(
        self,
        run_time: datetime,
        runs: Iterable[tuple[datetime, Deliveries]],
        *,
        only: Sequence[str] | None = None,
    ) -> None:
        """Revert the run at ``run_time`` in all tables, or just those in ``only``, as if it had never happened.

        Its load and all later loads are rolled back, then the later ones are replayed from ``runs``, which must
        contain their deliveries. Earlier loads are unaffected. Calling this again resumes an interrupted withdrawal
        and is otherwise a no-op. A withdrawn run is not loaded again unless it is given a ``run_id``.
        """
        later_runs = [run for run in runs if run[0] > run_time]
        tables = self.model.table_names(only)
        loads = {
            name: times
            for name in tables
            if run_time in (times := get_run_times(self.table(name))).values()
        }
        cutoffs = {
            name: min(load_no for load_no, ts in times.items() if ts == run_time)
            for name, times in loads.items()
        }
        rollback_times = {
            ts
            for name, times in loads.items()
            for load_no, ts in times.items()
            if load_no >= cutoffs[name]
        }
        if missing_times := rollback_times - {run_time, *(ts for ts, _ in later_runs)}:
            raise VaultError(
                f"the run at {min(missing_times)} cannot be done again from the given deliveries"
            )
        for name, load_no in cutoffs.items():
            if not self.is_withdrawn(name, run_time):
                self._withdrawals.create_text(
                    _withdrawal_marker_path(name, run_time), utc_now().isoformat()
                )
            self.table(name).roll_back(load_no)
        if affected_tables := [
            name for name in tables if self.is_withdrawn(name, run_time)
        ]:
            self.load_series(later_runs, only=affected_tables)

    def is_withdrawn(self, name: str, run_time: datetime) -> bool:
        """Return whether the run at ``run_time`` was withdrawn from the table ``name``."""
        return self._withdrawals.has(_withdrawal_marker_path(name, run_time))

    def preview(
        self, name: str, deliveries: Deliveries, run_time: datetime | None = None
    ) -> DataFrame:
        """Return the rows that loading the ``deliveries`` would append to the table ``name``."""
        return VaultRun(self, deliveries, run_time or utc_now()).new_rows(
            self.model.get(name, RawModel)
        )

    def read(self, name: str, as_of: datetime | None = None) -> DataFrame:
        """Read a table or business view. If ``as_of`` is given, exclude rows with a later load time."""
        return self.model.read(name, self.history, as_of)

    def read_virtual(
        self, name: str, deliveries: Deliveries, run_time: datetime | None = None
    ) -> DataFrame:
        """Read a view, computing any underlying table that does not exist from the ``deliveries``."""
        run = VaultRun(self, deliveries, run_time or utc_now())

        def read_table(table: str) -> DataFrame:
            return (
                self.history(table)
                if self.has_table(table)
                else run.new_rows(self.model.get(table, RawModel))
            )

        return self.model.read(name, read_table)

    def create_view(self, name: str) -> DataFrame:
        """Register the current state of a table or business view as a Spark SQL temp view of the same name."""
        self.read(name).createOrReplaceTempView(name)
        return self.spark.table(name)

    def history(self, name: str, up_to_run: datetime = datetime.max) -> DataFrame:
        """Read a table's history, including load numbers for ranking once this vault has written to it.

        Loads from runs after ``up_to_run`` are excluded by partition pruning.
        """
        if self._is_untouched_copy(name):
            return self.spark.read.parquet(self._start_from[name])
        table = self.table(name)
        later_loads = [
            load_no for load_no, ts in get_run_times(table).items() if ts > up_to_run
        ]
        return (
            table.history().where(~F.col(LOAD_NO).isin(later_loads))
            if later_loads
            else table.history()
        )

    def with_run_times(self, name: str) -> DataFrame:
        """Read a table with the ``run_time`` of the run that wrote each row; null for rows from ``start_from``."""
        run_time = F.lit(None).cast("timestamp_ntz")
        if runs := get_run_times(self.table(name)):
            run_time = F.map_from_arrays(
                F.lit(list(runs)), F.array(*map(timestamp, runs.values()))
            )[F.col(LOAD_NO)]
        return self.history(name).withColumn(RUN_TIME_COLUMN, run_time).drop(LOAD_NO)

    def guard_log(self, name: str) -> Table:
        """Return the log of a table's guard results, accepted or rejected, each with its counts and ``run_time``."""
        return self.table(f"{name}.guard")

    def has_table(self, name: str) -> bool:
        """Return whether the table ``name`` can be read."""
        return name in self._start_from or self.table(name).exists()

    def table(self, name: str) -> Table:
        """Return a handle to the stored table ``name``, which may not exist yet."""
        if name not in self._tables:
            locate_by = (
                self.model.get(name, RawModel).locate_by if name in self.model else None
            )
            self._tables[name] = Table(
                self.spark, f"{self.folder}/{name}", locate_by=locate_by
            )
        return self._tables[name]

    def own_table(self, name: str) -> Table:
        """Return the stored table ``name``, first cloning it from ``start_from`` if needed."""
        if self._is_untouched_copy(name):
            self.table(name).clone(self._start_from[name])
        return self.table(name)

    def load_target(self, name: str) -> Table | None:
        """Return the target table for an incremental load of ``name``, or None if there is none."""
        return self.own_table(name) if self.has_table(name) else None

    def _is_untouched_copy(self, name: str) -> bool:
        return name in self._start_from and not self.table(name).exists()


def _withdrawal_marker_path(table: str, run_time: datetime) -> str:
    return f"{table}/{run_time:%Y%m%dT%H%M%S.%f}"
