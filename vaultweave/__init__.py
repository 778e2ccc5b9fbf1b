"""Data Vault 2.0 on PySpark: staging, insert-only loads and business views, driven by model metadata."""

from vaultweave.conventions import Conventions
from vaultweave.errors import (
    DuplicateKeyError,
    MetadataError,
    OutdatedSnapshotError,
    TableError,
    VaultError,
)
from vaultweave.operators.staging import RUN_TIME, AllExcept
from vaultweave.plans.model_file import read_model
from vaultweave.plans.raw_models import (
    DrivingKeySatellite,
    EffectivitySatellite,
    Hub,
    Intake,
    Link,
    MultiActiveSatellite,
    Satellite,
    Stage,
)
from vaultweave.plans.run import Outcome, RunFailed
from vaultweave.plans.vault import Vault
from vaultweave.plans.vault_model import VaultModel
from vaultweave.plans.view_models import (
    BusinessHub,
    BusinessLink,
    BusinessSatellite,
    HubRole,
)
from vaultweave.session import build_session
from vaultweave.sources.catalog import Sources

__all__ = [
    "RUN_TIME",
    "AllExcept",
    "BusinessHub",
    "BusinessLink",
    "BusinessSatellite",
    "Conventions",
    "DrivingKeySatellite",
    "DuplicateKeyError",
    "EffectivitySatellite",
    "Hub",
    "HubRole",
    "Intake",
    "Link",
    "MetadataError",
    "MultiActiveSatellite",
    "Outcome",
    "OutdatedSnapshotError",
    "RunFailed",
    "Satellite",
    "Sources",
    "Stage",
    "TableError",
    "Vault",
    "VaultError",
    "VaultModel",
    "build_session",
    "read_model",
]
