"""Jobs that rewrite the stored customer satellite. Readers see the old table until the new one is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultweave.functions import hex_hashes
from vaultweave.jobs.steps import load_latest_extracts, open_stored_vault
from vaultweave.jobs.warehouse import CUSTOMER_SATELLITE
from vaultweave.plans.maintenance import compact_satellite, rehash_satellite


def sat_full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the satellite's history with an initial load of the latest extract and return the new table."""
    vault = open_stored_vault(spark, data_dir, out_dir)
    load_latest_extracts(vault, data_dir, [CUSTOMER_SATELLITE.name], full_refresh=True)
    return hex_hashes(vault.read(CUSTOMER_SATELLITE.name))


def sat_rehash(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite every hashdiff using the current hashing rules and return the versions with their old hashdiffs."""
    return hex_hashes(
        rehash_satellite(
            open_stored_vault(spark, data_dir, out_dir), CUSTOMER_SATELLITE.name
        )
    )


def sat_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop duplicates and unchanged versions, and return each remaining row with the number of rows it represents."""
    return hex_hashes(
        compact_satellite(
            open_stored_vault(spark, data_dir, out_dir), CUSTOMER_SATELLITE.name
        )
    )
