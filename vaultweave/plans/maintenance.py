"""Metadata-driven maintenance operations that rewrite a stored satellite.

Each function returns a report on the rewrite. The report is a lazy DataFrame over files that remain in place, so it
costs nothing unless it is evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultweave.conventions import LOAD_NO
from vaultweave.errors import MetadataError
from vaultweave.operators.maintenance import (
    compact_history,
    erase_personal_values,
    rehash_history,
)
from vaultweave.plans.raw_models import PayloadModel, Satellite
from vaultweave.plans.vault import Vault


def rehash_satellite(vault: Vault, name: str) -> DataFrame:
    """Recompute all stored hashdiffs. Required after the payload definition or hashing rule changes."""
    model = vault.model.get(name, PayloadModel)
    table = vault.own_table(name)
    new_hashdiff = model.fingerprint(table.history(), vault.model.conventions)
    report_df = rehash_history(
        table.history(), hashdiff=model.hashdiff, fresh=new_hashdiff
    )
    table.rewrite(report_df.drop("old_hashdiff", "is_changed"))
    return report_df.drop(LOAD_NO)


def compact_satellite(vault: Vault, name: str) -> DataFrame:
    """Keep only the versions that changed the payload."""
    model = vault.model.get(name, Satellite)
    table = vault.own_table(name)
    report_df = compact_history(
        table.history(),
        key=model.whole_key,
        payload=model.payload,
        case_sensitive=model.case_sensitive,
        conventions=vault.model.conventions_of(name),
    )
    table.rewrite(report_df.drop("merged_count"))
    return report_df.drop(LOAD_NO)


def erase_personal_data(vault: Vault, name: str, keys_df: DataFrame) -> DataFrame:
    """Erase a satellite's ``personal`` columns in all rows for the hash keys in ``keys_df``; report ``is_erased``.

    The rewrite is skipped if there is nothing to erase. Old values become inaccessible to readers immediately, but stay
    on disk until the table's ``unused_folders`` are deleted. A table the vault was initialized from is not modified.
    """
    model = vault.model.get(name, PayloadModel)
    table = vault.own_table(name)
    if not model.personal:
        raise MetadataError(f"satellite {name} declares no personal columns")

    def build_report() -> DataFrame:
        history_df = table.history()
        new_hashdiff = model.fingerprint(history_df, vault.model.conventions)
        return erase_personal_values(
            history_df,
            keys_df,
            key=model.key,
            personal=model.personal,
            hashdiff=model.hashdiff,
            fresh=new_hashdiff,
        )

    if not build_report().where("is_changed").isEmpty():
        table.rewrite(build_report().drop("is_erased", "is_changed"))
    return build_report().drop("is_changed", LOAD_NO)
