"""Streaming loads into raw vault tables, landing tables and current-state tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultweave.columns import ColumnNames, column, names
from vaultweave.functions import in_utc
from vaultweave.operators.merge import compute_upserts
from vaultweave.operators.staging import build_ghost_record
from vaultweave.plans.landing import LandingZone
from vaultweave.plans.raw_models import RawModel, Stage
from vaultweave.plans.vault import Vault
from vaultweave.sources.keyed_table import KeyedTable
from vaultweave.sources.lines import BODY
from vaultweave.streaming.batches import StreamRun, arriving_files


def stream_into_vault(
    stream: DataFrame,
    vault: Vault,
    run: StreamRun,
    *,
    stage: str,
    tables: Sequence[str],
) -> StreamingQuery:
    """Apply the vault's ``stage`` to ``stream`` and load ``tables`` from each micro-batch.

    All state is stored in the tables. There is no watermark, so late rows are never dropped and keys never expire.
    Tables whose contents would depend on micro-batch boundaries are rejected: those that require full snapshots,
    and satellites that use a high-water mark or do not process rows in sequence.
    """
    stage_model = vault.model.get(stage, Stage)
    conventions = vault.model.conventions
    other_audit_columns = vault.model.other_audit_columns()
    required_columns = []
    for table in (vault.model.get(name, RawModel) for name in tables):
        table.check_streamable(conventions)
        required_columns += names(table.staged_columns()) + table.locator
        required_columns += vault.model.conventions_of(table.name).audit_columns

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        df = (
            batch_df.union(
                build_ghost_record(batch_df, conventions, other_audit_columns)
            )
            if stage_model.ghost
            else batch_df
        )
        inputs = {**dict.fromkeys(vault.model.sources_of(tables)), stage: df}
        vault.load(inputs, only=tables, run_id=load_id)
        for name in tables:
            vault.table(name).fold_small_loads()

    # Spark cannot push column pruning through foreachBatch, so select the required columns up front.
    run_time = in_utc(F.current_timestamp())
    staged_df = replace(stage_model, ghost=False).apply(
        stream, run_time, conventions, other_audit_columns
    )
    return run.start(
        staged_df.select(*map(column, dict.fromkeys(required_columns))), load_batch
    )


def stream_upserts(
    stream: DataFrame,
    state: KeyedTable,
    run: StreamRun,
    *,
    rank_by: ColumnNames,
    least: ColumnNames = (),
) -> StreamingQuery:
    """Upsert into ``state`` each key's row with the highest ``rank_by``, keeping the minimum of each ``least`` column."""

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        existing_df = state.read_for(batch_df) if state.exists() else None
        state.merge(
            compute_upserts(
                batch_df, existing_df, key=state.key, rank_by=rank_by, least=least
            ),
            load_id,
        )

    return run.start(stream, upsert_batch)


def watch_landing_folder(
    spark: SparkSession,
    folder: str,
    landing: LandingZone,
    run: StreamRun,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Ingest each line of the files arriving in ``folder`` exactly once, along with its ``file_name``."""
    file_stream = arriving_files(spark, folder, "text", "value string", files_per_batch)
    lines_df = file_stream.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias(BODY)
    )
    return run.start(lines_df, landing.load)
