"""Load model metadata from a TOML, JSON or YAML file.

The ``models`` section has one entry per model, containing its ``kind`` and the arguments for the matching class.
An optional ``conventions`` section holds the arguments for :class:`~vaultweave.conventions.Conventions`.
"""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path
from typing import Any

from vaultweave.conventions import Conventions
from vaultweave.errors import MetadataError
from vaultweave.operators.staging import AllExcept
from vaultweave.plans.raw_models import (
    DrivingKeySatellite,
    EffectivitySatellite,
    Hub,
    Link,
    MultiActiveSatellite,
    Satellite,
    Stage,
)
from vaultweave.plans.vault_model import Model, VaultModel
from vaultweave.plans.view_models import (
    BusinessHub,
    BusinessLink,
    BusinessSatellite,
    HubRole,
)

MODEL_CLASSES = {
    "stage": Stage,
    "hub": Hub,
    "link": Link,
    "satellite": Satellite,
    "multi_active_satellite": MultiActiveSatellite,
    "effectivity_satellite": EffectivitySatellite,
    "driving_key_satellite": DrivingKeySatellite,
    "business_hub": BusinessHub,
    "business_link": BusinessLink,
    "business_satellite": BusinessSatellite,
}


def read_model(path: str | Path) -> VaultModel:
    """Read a vault model from ``path``, inferring the format from the file extension. YAML requires PyYAML."""
    path = Path(path)
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _parse_yaml,
        ".yml": _parse_yaml,
    }
    if path.suffix not in parsers:
        raise MetadataError(f"a model file must end in one of {', '.join(parsers)}")
    try:
        config = parsers[path.suffix](path.read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise MetadataError(f"cannot read the model file {path}: {error}") from error
    return model_from_dict(config or {})


def model_from_dict(config: Mapping[str, Any]) -> VaultModel:
    """Build a vault model from a parsed model file."""
    if "models" not in config or config.keys() - {"models", "conventions"}:
        raise MetadataError(
            "a model file holds 'models', optionally 'conventions', and nothing else"
        )
    models = (
        _build_model(name, dict(entry)) for name, entry in config["models"].items()
    )
    return VaultModel(models, _conventions(dict(config.get("conventions", {}))))


def _build_model(name: str, arguments: dict[str, Any]) -> Model:
    kind = arguments.pop("kind", None)
    if kind not in MODEL_CLASSES:
        raise MetadataError(
            f"the kind of model {name} must be one of {', '.join(MODEL_CLASSES)}"
        )
    try:
        return MODEL_CLASSES[kind](
            name=name,
            **{key: _parse_argument(key, value) for key, value in arguments.items()},
        )
    except TypeError as error:
        raise MetadataError(f"model {name}: {error}") from None


def _parse_argument(key: str, value: Any) -> Any:
    """Convert parsed dicts and lists to the types that certain model arguments expect."""
    match key, value:
        case "source", [system, table]:
            return system, table
        case "source", dict() if len(value) == 1:
            return next(iter(value.items()))
        case "hashed", dict():
            return {
                name: AllExcept(**rule) if isinstance(rule, dict) else rule
                for name, rule in value.items()
            }
        case "hubs", list():
            return [HubRole(**hub) if isinstance(hub, dict) else hub for hub in value]
    return value


def _conventions(arguments: dict[str, Any]) -> Conventions:
    try:
        if "ghost_time" in arguments:
            arguments["ghost_time"] = datetime.fromisoformat(
                str(arguments["ghost_time"])
            )
        return Conventions(**arguments)
    except (TypeError, ValueError) as error:
        raise MetadataError(f"conventions: {error}") from None


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise MetadataError(
            "reading a YAML model needs the PyYAML package; TOML and JSON do not"
        ) from error
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(error) from error
