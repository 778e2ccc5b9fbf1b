"""Incremental refresh of a materialized business satellite."""

from __future__ import annotations

from pyspark.sql import functions as F

from vaultweave.conventions import LOAD_NO
from vaultweave.operators.merge import diff_states
from vaultweave.operators.ranking import union_all
from vaultweave.plans.raw_models import Satellite
from vaultweave.plans.vault import Vault
from vaultweave.plans.view_models import BusinessHub, BusinessSatellite
from vaultweave.sources.keyed_table import KeyedTable
from vaultweave.sources.pruning import build_key_filter
from vaultweave.sources.table import Load


def merge_current_state(vault: Vault, view_name: str, target: KeyedTable) -> None:
    """Sync ``target`` with a hub's business satellite ``view_name``, merging only the changes in a single load.

    The target checkpoints the last merged load of each source table. Only keys in later loads can have changed,
    regardless of their timestamps; if there are few, the view is recomputed for those keys only. If a checkpoint is
    missing or its load no longer exists (e.g. after a rewrite), all keys are compared. A new target is written in full.
    """
    model = vault.model
    satellite_view = model.get(view_name, BusinessSatellite)
    parent = model.get(satellite_view.parent, BusinessHub)
    satellite = model.get(satellite_view.satellite, Satellite)
    tables = {name: vault.own_table(name) for name in (*parent.inputs, satellite.name)}
    loads_by_table = {name: table.loads() for name, table in tables.items()}
    histories = {name: table.history() for name, table in tables.items()}
    new_checkpoints = {
        name: _load_identity(loads[-1]) for name, loads in loads_by_table.items()
    }
    if not target.exists():
        target.replace(model.read(view_name, histories.get), merged=new_checkpoints)
        return

    checkpoints = target.tags().get("merged", {})
    target_df = target.read()
    if all(
        checkpoints.get(name) in map(_load_identity, loads)
        for name, loads in loads_by_table.items()
    ):
        incremental_dfs = (
            df.where(F.col(LOAD_NO) > checkpoints[name]["number"])
            for name, df in histories.items()
        )
        key_filter = build_key_filter(
            union_all(df.select(target.key) for df in incremental_dfs), target.key
        )
        histories, target_df = {
            name: key_filter(df) for name, df in histories.items()
        }, key_filter(target_df)
    target.merge(
        diff_states(target_df, model.read(view_name, histories.get), target.key),
        merged=new_checkpoints,
    )


def _load_identity(load: Load) -> dict[str, int | str]:
    """Return an identifier for ``load`` that is unique over its table's lifetime."""
    return {"number": load.number, "folder": load.folder}
