"""The registry of a vault's models, with validation of the references between them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from functools import cache
from graphlib import CycleError, TopologicalSorter
from typing import Any, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.conventions import DEFAULT_CONVENTIONS, LOAD_NO, Conventions
from vaultweave.errors import MetadataError
from vaultweave.functions import timestamp
from vaultweave.plans.raw_models import RawModel, Stage
from vaultweave.plans.view_models import TableReader, ViewModel
from vaultweave.sources.catalog import SourceName

Model = Stage | RawModel | ViewModel
Kind = TypeVar("Kind")


class VaultModel:
    """Stages, tables and views by name. References to missing or incompatible models are rejected on construction."""

    def __init__(
        self, models: Iterable[Model], conventions: Conventions = DEFAULT_CONVENTIONS
    ) -> None:
        self.conventions = conventions
        self._models: dict[str, Model] = {}
        for model in models:
            if model.name in self._models:
                raise MetadataError(f"two models are called {model.name}")
            self._models[model.name] = model
        for table in self.all(RawModel):
            if not [self.get(stage, Stage) for stage in table.inputs]:
                raise MetadataError(f"no stage feeds {table.name}")
            if table.locate_by and table.needs_snapshot:
                raise MetadataError(
                    f"{table.name} is compared with full snapshots, so nothing can be located in it"
                )
            for companion in table.companions:
                self.get(companion, RawModel)
        for view in self.all(ViewModel):
            view.check(self)
        try:
            TopologicalSorter(
                {name: self._reads(name) for name in self._models}
            ).prepare()
        except CycleError as error:
            raise MetadataError(
                f"models read each other in a circle: {', '.join(error.args[1])}"
            ) from None

    def __contains__(self, name: object) -> bool:
        return name in self._models

    def __getitem__(self, name: str) -> Model:
        if name not in self._models:
            raise MetadataError(f"no model is called {name}")
        return self._models[name]

    def get(self, name: str, model_type: type[Kind]) -> Kind:
        """Return the model ``name``, which must be an instance of ``model_type``."""
        model = self[name]
        if not isinstance(model, model_type):
            raise MetadataError(
                f"{name} is a {type(model).__name__} where a {model_type.__name__} is needed"
            )
        return model

    def all(self, model_type: type[Kind]) -> list[Kind]:
        """Return all models of ``model_type`` in declaration order."""
        return [
            model for model in self._models.values() if isinstance(model, model_type)
        ]

    def table_names(self, only: Iterable[str] | None = None) -> list[str]:
        """Return all stored table names, or the validated names in ``only`` plus their required companion tables."""
        tables = (
            self.all(RawModel)
            if only is None
            else [self.get(name, RawModel) for name in only]
        )
        return list(
            dict.fromkeys(
                name for table in tables for name in (table.name, *table.companions)
            )
        )

    def sources_of(self, tables: Iterable[str]) -> list[SourceName]:
        """Return the source tables that ``tables`` are loaded from, through any number of stages."""
        stages = (
            stage for table in tables for stage in self.get(table, RawModel).inputs
        )
        return [
            source
            for source in dict.fromkeys(map(self._origin, stages))
            if source not in self
        ]

    def upstream_tables(self, name: str) -> set[str]:
        """Return the vault tables that the model ``name`` depends on, directly or transitively."""
        dependencies = [self[source] for source in self._reads(name) if source in self]
        direct_tables = {
            model.name for model in dependencies if isinstance(model, RawModel)
        }
        return direct_tables.union(
            *(self.upstream_tables(model.name) for model in dependencies)
        )

    def conventions_of(self, table: str) -> Conventions:
        """Return the vault's conventions with the table's load time and record source column overrides applied."""
        model = self.get(table, RawModel)
        defaults = self.conventions
        return replace(
            defaults,
            load_time=model.load_time or defaults.load_time,
            record_source=model.record_source or defaults.record_source,
        )

    def other_audit_columns(self) -> list[tuple[str, str]]:
        """Return the (load time, record source) column pairs that tables use instead of the vault's defaults."""
        pairs = {self.conventions_of(name).audit_columns for name in self.table_names()}
        return sorted(pairs - {self.conventions.audit_columns})

    def with_settings(self, **overrides: Any) -> VaultModel:
        """Return a copy with modified :class:`~vaultweave.Conventions`, e.g. to disable high-water marks for a run."""
        return VaultModel(self._models.values(), replace(self.conventions, **overrides))

    def with_models(self, *models: Model) -> VaultModel:
        """Return a copy with ``models`` added, replacing any existing models of the same name."""
        return VaultModel(
            {**self._models, **{model.name: model for model in models}}.values(),
            self.conventions,
        )

    def read(
        self, name: str, read_table: TableReader, as_of: datetime | None = None
    ) -> DataFrame:
        """Read a table or view using ``read_table``, excluding rows with a load time after ``as_of``.

        Views use the vault's load time and record source column names, even if their tables override them.
        """

        @cache
        def read_model(model_name: str) -> DataFrame:
            model = self[model_name]
            if isinstance(model, ViewModel):
                return model.rows(self, read_model)
            table_conventions = self.conventions_of(model_name)
            df = read_table(model_name)
            if as_of is not None:
                df = df.where(F.col(table_conventions.load_time) <= timestamp(as_of))
            if model_name == name or table_conventions == self.conventions:
                return df
            rename_map = dict(
                zip(
                    table_conventions.audit_columns,
                    self.conventions.audit_columns,
                    strict=True,
                )
            )
            return df.drop(
                *set(rename_map.values()) - rename_map.keys()
            ).withColumnsRenamed(rename_map)

        return read_model(name).drop(LOAD_NO)

    def _reads(self, name: str) -> list[SourceName]:
        model = self[name]
        return (
            model.inputs + model.companions
            if isinstance(model, RawModel)
            else model.inputs
        )

    def _origin(self, name: SourceName) -> SourceName:
        """Resolve a chain of stages to its root source."""
        model = self._models.get(name)
        return self._origin(model.source) if isinstance(model, Stage) else name
