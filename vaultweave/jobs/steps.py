"""Shared job helpers for opening a vault, loading extracts and reading the appended rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import Sources, Stage, Vault, VaultModel
from vaultweave.conventions import DEFAULT_CONVENTIONS, RUN_TIME_COLUMN
from vaultweave.functions import hex_hashes
from vaultweave.jobs.warehouse import WAREHOUSE
from vaultweave.plans.raw_models import RawModel
from vaultweave.scratch import new_scratch_path
from vaultweave.sources.catalog import SourceName
from vaultweave.sources.deliveries import (
    Deliveries,
    iter_daily_deliveries,
    get_latest_delivery_date,
    get_latest_extract,
)
from vaultweave.sources.table import Table

# Vault tables stored in the data directory.
STORED_TABLES = (
    "customer_h",
    "customer_s",
    "customer_es",
    "contact_ms",
    "subscription_l",
    "subscription_es",
)

# Time of day at which daily deliveries are loaded.
DAILY_RUN_TIME = time(6)

# Jobs that output the run time take it as a parameter. The default is fixed for reproducibility.
DEFAULT_RUN_TIME = datetime(2025, 3, 5, 6)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full table from the data directory."""
    return Sources(spark, data_dir).read(table)


def read_latest_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's latest extract from the data directory."""
    return get_latest_extract(read(spark, data_dir, table))


def staged(
    spark: SparkSession, data_dir: str, stage: Stage, run_time: datetime | None = None
) -> DataFrame:
    """Apply ``stage`` to its full source table."""
    return stage.apply(Sources(spark, data_dir).read(stage.source), run_time)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, falling back to a new shared scratch directory."""
    return out_dir or new_scratch_path(spark, "job")


def create_empty_vault(
    spark: SparkSession, out_dir: str | None, model: VaultModel = WAREHOUSE
) -> Vault:
    """Create a vault with no initial tables."""
    return Vault(spark, model, resolve_output_dir(spark, out_dir))


def open_stored_vault(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: VaultModel = WAREHOUSE,
) -> Vault:
    """Open a vault initialized as a copy of the stored tables. Nothing is written until the first load."""
    table_paths = {name: f"{data_dir}/{name}.parquet" for name in STORED_TABLES}
    return Vault(
        spark, model, resolve_output_dir(spark, out_dir), start_from=table_paths
    )


def read_sources(
    vault: Vault, data_dir: str, tables: Sequence[str]
) -> dict[SourceName, DataFrame]:
    """Read each source of ``tables`` in full."""
    sources = Sources(vault.spark, data_dir)
    return {name: sources.read(name) for name in vault.model.sources_of(tables)}


def iter_daily_runs(
    vault: Vault, data_dir: str, tables: Sequence[str]
) -> Iterator[tuple[datetime, Deliveries]]:
    """Yield the run time and extracts for each day with a delivery from any source of ``tables``."""
    return iter_daily_deliveries(
        read_sources(vault, data_dir, tables), "extract_date", DAILY_RUN_TIME
    )


def get_latest_run_time(dates: Iterable[date | None]) -> datetime:
    """Return the daily run time for the latest delivery date, or the ghost timestamp if there is none."""
    return max(
        (datetime.combine(day, DAILY_RUN_TIME) for day in dates if day),
        default=DEFAULT_CONVENTIONS.ghost_time,
    )


def load_daily_extracts(
    vault: Vault, data_dir: str, tables: Sequence[str], delivered: str = "extract_date"
) -> None:
    """Load ``tables`` in one run per delivery day, in date order."""
    sources = read_sources(vault, data_dir, tables)
    vault.load_series(
        iter_daily_deliveries(sources, delivered, DAILY_RUN_TIME), only=tables
    )
    # Create tables even for sources with no deliveries, so that downstream views can be read.
    if missing_tables := [name for name in tables if not vault.has_table(name)]:
        empty_sources = {name: df.where(F.lit(False)) for name, df in sources.items()}
        vault.load(
            empty_sources, vault.model.conventions.ghost_time, only=missing_tables
        )


def load_latest_extracts(
    vault: Vault,
    data_dir: str,
    tables: Sequence[str],
    run_time: datetime | None = None,
    full_refresh: bool = False,
    run_name: str | None = None,
) -> None:
    """Load ``tables`` from the latest extract of each source.

    If ``run_time`` is omitted, each table's run time comes from its own latest extract, so that daily loads can resume
    from there. ``run_name`` distinguishes this run from the daily run with the same timestamp.
    """
    sources = read_sources(vault, data_dir, tables)
    latest_dates = {name: get_latest_delivery_date(df) for name, df in sources.items()}
    extracts = {
        name: df.where(F.col("extract_date") == latest_dates[name])
        for name, df in sources.items()
    }
    run_times = {
        table: run_time
        or get_latest_run_time(map(latest_dates.get, vault.model.sources_of([table])))
        for table in tables
    }
    for batch_time in sorted(set(run_times.values())):
        batch_tables = [table for table in tables if run_times[table] == batch_time]
        run_id = run_name and f"{run_name} {batch_time.isoformat()}"
        vault.load(
            extracts,
            batch_time,
            only=batch_tables,
            full_refresh=batch_tables if full_refresh else (),
            run_id=run_id,
        )


def load_full_sources(vault: Vault, data_dir: str, tables: Sequence[str]) -> None:
    """Load ``tables`` in one run from all rows of each source."""
    vault.load(read_sources(vault, data_dir, tables), only=tables)


def read_without_ghost(vault: Vault, table: str) -> DataFrame:
    """Read a full table with ghost records removed and hashes hex-encoded."""
    return hex_hashes(_drop_ghost_records(vault, table, vault.read(table)))


def read_appended_rows(
    vault: Vault, table: str, with_ghost_key: bool = False
) -> DataFrame:
    """Read the rows appended to a table by this vault's runs, with each run's date as ``extract_date``."""
    appended = vault.with_run_times(table).where(F.isnotnull(RUN_TIME_COLUMN))
    if not with_ghost_key:
        appended = _drop_ghost_records(vault, table, appended)
    return hex_hashes(
        appended.withColumn("extract_date", F.to_date(RUN_TIME_COLUMN)).drop(
            RUN_TIME_COLUMN
        )
    )


def overwrite_and_read(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table ``name`` with ``df`` and read it back."""
    table = Table(
        df.sparkSession, f"{resolve_output_dir(df.sparkSession, out_dir)}/{name}"
    )
    table.replace(df)
    return table.read()


def _drop_ghost_records(vault: Vault, table: str, df: DataFrame) -> DataFrame:
    return df.where(
        ~vault.model.conventions.is_ghost(vault.model.get(table, RawModel).key)
    )
