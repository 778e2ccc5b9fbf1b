"""Business view metadata. A view is not materialized: it is a query plan over the models it references."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from vaultweave.columns import ColumnNames, listed, names
from vaultweave.errors import MetadataError
from vaultweave.operators import business
from vaultweave.plans.raw_models import (
    EffectivitySatellite,
    Hub,
    Link,
    PayloadModel,
    RawModel,
)

if TYPE_CHECKING:
    from vaultweave.plans.vault_model import VaultModel

# Reads a table or view by name.
TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True, kw_only=True)
class ViewModel(ABC):
    """Base class for current-state views over part of the vault."""

    name: str

    @property
    @abstractmethod
    def inputs(self) -> list[str]:
        """The names of the tables and views that this view reads."""

    @abstractmethod
    def check(self, model: VaultModel) -> None:
        """Raise :class:`MetadataError` if any referenced model is missing or incompatible."""

    @abstractmethod
    def rows(self, model: VaultModel, read_table: TableReader) -> DataFrame:
        """Build the view's DataFrame."""


@dataclass(frozen=True, kw_only=True)
class BusinessHub(ViewModel):
    """A hub excluding keys marked as deleted in ``effectivity``, optionally with ``nk_`` and ``sk_`` columns.

    ``natural_key`` and ``integer_key`` default to the vault's settings.
    """

    hub: str
    effectivity: str | None = None
    natural_key: bool | None = None
    integer_key: bool | None = None

    @property
    def inputs(self) -> list[str]:
        return [self.hub, self.effectivity] if self.effectivity else [self.hub]

    def check(self, model: VaultModel) -> None:
        hub = model.get(self.hub, Hub)
        if self.effectivity:
            _check_same_key(hub, model.get(self.effectivity, EffectivitySatellite))

    def rows(self, model: VaultModel, read_table: TableReader) -> DataFrame:
        return business.business_hub(
            read_table(self.hub),
            read_table(self.effectivity) if self.effectivity else None,
            key=model.get(self.hub, Hub).key,
            natural_key=(
                model.conventions.natural_key
                if self.natural_key is None
                else self.natural_key
            ),
            integer_key=(
                model.conventions.integer_key
                if self.integer_key is None
                else self.integer_key
            ),
            conventions=model.conventions,
        )


@dataclass(frozen=True)
class HubRole:
    """A link's reference to the business hub ``hub``. ``role`` prefixes its columns, including the hash key."""

    hub: str
    role: str | None = None

    def key(self, model: VaultModel) -> str:
        """Return the hub's hash key column name, without the role prefix."""
        return model.get(model.get(self.hub, BusinessHub).hub, Hub).key


@dataclass(frozen=True, kw_only=True)
class BusinessLink(ViewModel):
    """A link joined to any number of business ``hubs``, excluding relationships marked deleted in ``effectivity``."""

    link: str
    effectivity: str | None = None
    hubs: Sequence[str | HubRole]

    @property
    def inputs(self) -> list[str]:
        return [
            self.link,
            *listed(self.effectivity or ()),
            *(hub_ref.hub for hub_ref in self._ends()),
        ]

    def check(self, model: VaultModel) -> None:
        link = model.get(self.link, Link)
        if self.effectivity:
            _check_same_key(link, model.get(self.effectivity, EffectivitySatellite))
        for hub_ref in self._ends():
            if (
                hub_key := business.role_column_name(hub_ref.key(model), hub_ref.role)
            ) not in names(link.hub_keys):
                raise MetadataError(f"link {link.name} has no hub key {hub_key}")

    def rows(self, model: VaultModel, read_table: TableReader) -> DataFrame:
        return business.business_link(
            read_table(self.link),
            read_table(self.effectivity) if self.effectivity else None,
            [
                business.LinkedHub(
                    read_table(hub_ref.hub), hub_ref.key(model), hub_ref.role
                )
                for hub_ref in self._ends()
            ],
            key=model.get(self.link, Link).key,
            conventions=model.conventions,
        )

    def _ends(self) -> list[HubRole]:
        return [
            HubRole(hub_ref) if isinstance(hub_ref, str) else hub_ref
            for hub_ref in self.hubs
        ]


@dataclass(frozen=True, kw_only=True)
class BusinessSatellite(ViewModel):
    """A business hub or link with its latest attributes, ranked by ``rank_by`` or, by default, by load time."""

    parent: str
    satellite: str
    rank_by: ColumnNames = ()

    @property
    def inputs(self) -> list[str]:
        return [self.parent, self.satellite]

    def check(self, model: VaultModel) -> None:
        model.get(self.parent, ViewModel)
        model.get(self.satellite, PayloadModel)

    def rows(self, model: VaultModel, read_table: TableReader) -> DataFrame:
        satellite = model.get(self.satellite, PayloadModel)
        key, *multi_active_key = satellite.whole_key
        return business.business_satellite(
            read_table(self.parent),
            read_table(self.satellite),
            key=key,
            hashdiff=satellite.hashdiff,
            multi_active_key=multi_active_key,
            rank_by=self.rank_by,
            conventions=model.conventions,
        )


def _check_same_key(parent: RawModel, satellite: RawModel) -> None:
    if parent.whole_key != satellite.whole_key:
        raise MetadataError(
            f"{satellite.name} must have the key of {parent.name}, which is {parent.key}"
        )
