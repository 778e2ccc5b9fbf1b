"""Warehouse streaming jobs. Each watches a directory, keeps a table up to date and resumes from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultweave import Intake, Link, Vault
from vaultweave.jobs.feeds import WEBSHOP_LINE_FORMAT, WEBSHOP_STAGE
from vaultweave.jobs.steps import create_empty_vault, open_stored_vault
from vaultweave.jobs.warehouse import (
    CUSTOMER_HUB,
    ORDER_SATELLITE,
    ORDER_STAGE,
    WAREHOUSE,
    with_load_time,
)
from vaultweave.plans.landing import LandingZone
from vaultweave.sources.keyed_table import KeyedTable
from vaultweave.sources.table import Table
from vaultweave.streaming.batches import StreamRun, arriving_files
from vaultweave.streaming.enrichment import key_directory, stream_enriched
from vaultweave.streaming.loads import (
    stream_into_vault,
    stream_upserts,
    watch_landing_folder,
)
from vaultweave.streaming.monitor import monitor_arrivals

ORDER_FEED_SCHEMA = """
    change_id bigint, o_orderkey bigint, c_custkey bigint, company_code string, article_no string,
    o_status string, o_quantity int, o_total decimal(18,2), o_note string,
    ordered_at timestamp_ntz, changed_at timestamp_ntz, received_at timestamp_ntz
"""
ARRIVAL_SORT_COLUMNS = ("received_at", "change_id")

# Order keys increase over time and most changes affect recent orders, so a batch only needs a narrow key range.
ORDER_KEY_COLUMN = "o_orderkey"

_CHANGE_TIME_STAGE = replace(ORDER_STAGE, ghost=False)
_ARRIVAL_TIME_STAGE = with_load_time(_CHANGE_TIME_STAGE, "received_at")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: ``start`` starts or resumes the query, and ``read`` returns the output written so far."""

    start: Callable[[StreamRun], StreamingQuery]
    read: Callable[[], DataFrame]


def read_order_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the order feed as a stream of Parquet files arriving in ``input_dir``, oldest first."""
    return arriving_files(
        spark, input_dir, "parquet", ORDER_FEED_SCHEMA, files_per_batch
    )


def customer_hub_stream(changes: DataFrame, data_dir: str, out_dir: str) -> StreamJob:
    """Insert new customer keys from the change feed into the stored hub, using the arrival time as the load time."""
    model = WAREHOUSE.with_models(
        _ARRIVAL_TIME_STAGE,
        replace(CUSTOMER_HUB, stage=_ARRIVAL_TIME_STAGE.name, locate_by="c_custkey"),
    )
    return _build_vault_stream(
        changes,
        open_stored_vault(changes.sparkSession, data_dir, out_dir, model),
        "customer_h",
    )


def order_link_stream(changes: DataFrame, out_dir: str) -> StreamJob:
    """Insert each combination of order, customer and product into a link, with its first arrival time."""
    model = WAREHOUSE.with_models(
        _ARRIVAL_TIME_STAGE,
        replace(WAREHOUSE.get("order_l", Link), locate_by=ORDER_KEY_COLUMN),
    )
    return _build_vault_stream(
        changes, create_empty_vault(changes.sparkSession, out_dir, model), "order_l"
    )


def order_satellite_stream(changes: DataFrame, out_dir: str) -> StreamJob:
    """Append each change to the order satellite if, on arrival, it is newer than and differs from the order's state."""
    satellite = replace(
        ORDER_SATELLITE,
        high_water_mark=False,
        intake=Intake.SEQUENCE,
        order_by=ARRIVAL_SORT_COLUMNS,
    )
    model = WAREHOUSE.with_models(
        _CHANGE_TIME_STAGE, replace(satellite, locate_by=ORDER_KEY_COLUMN)
    )
    return _build_vault_stream(
        changes,
        create_empty_vault(changes.sparkSession, out_dir, model),
        satellite.name,
    )


def order_state_stream(changes: DataFrame, out_dir: str) -> StreamJob:
    """Upsert each order's latest state and first arrival time. A late, older change never overwrites a newer one."""
    state_table = KeyedTable(
        changes.sparkSession,
        f"{out_dir}/order_state",
        "hk_order",
        locate_by=ORDER_KEY_COLUMN,
    )
    staged_df = _CHANGE_TIME_STAGE.apply(changes).select(
        "hk_order",
        "o_orderkey",
        "change_id",
        "c_custkey",
        *ORDER_SATELLITE.payload,
        "last_updated",
        F.col("received_at").alias("first_received_at"),
    )
    start = partial(
        stream_upserts,
        staged_df,
        state_table,
        rank_by=["last_updated", "change_id"],
        least="first_received_at",
    )
    return StreamJob(start, state_table.read)


def customer_lookup_stream(
    changes: DataFrame, data_dir: str, out_dir: str
) -> StreamJob:
    """Write each change once, enriched with its customer's vault status and, if active, name and segment."""
    vault = open_stored_vault(changes.sparkSession, data_dir)
    history_dfs = map(vault.history, ("customer_h", "customer_es", "customer_s"))
    lookup_table = Table(
        changes.sparkSession, f"{out_dir}/customer_directory", locate_by="c_custkey"
    )
    lookup_table.replace(
        key_directory(
            *history_dfs, key="hk_customer", attributes=["c_name", "c_segment"]
        )
    )
    target_table = Table(
        changes.sparkSession, f"{out_dir}/enriched_changes", locate_by="change_id"
    )
    events_df = _CHANGE_TIME_STAGE.apply(changes).select(
        "change_id", "o_orderkey", "hk_customer", "c_custkey"
    )
    start = partial(
        stream_enriched,
        events_df,
        lookup_table,
        target_table,
        key="hk_customer",
        event_id="change_id",
    )
    return StreamJob(start, lambda: target_table.read().drop("c_custkey"))


def arrival_monitor_stream(changes: DataFrame, out_dir: str) -> StreamJob:
    """Count total changes, late changes and changes without a customer per hourly event-time window."""
    windows_table = KeyedTable(
        changes.sparkSession, f"{out_dir}/arrival_windows", "window_start"
    )
    start = partial(
        monitor_arrivals,
        changes,
        windows_table,
        Table(changes.sparkSession, f"{out_dir}/arrival_ledger"),
        event_id="change_id",
        source_time="changed_at",
        arrival_time="received_at",
        counts={"ghost_customer_count": F.isnull("c_custkey")},
    )
    return StreamJob(start, windows_table.read)


def webshop_landing_stream(
    spark: SparkSession, input_dir: str, out_dir: str, files_per_batch: int = 1000
) -> StreamJob:
    """Stage the valid lines of each web shop file that lands in ``input_dir`` and aggregate them per customer."""
    landing_zone = LandingZone(spark, out_dir, WEBSHOP_LINE_FORMAT, WEBSHOP_STAGE)

    def aggregate_by_customer() -> DataFrame:
        return (
            landing_zone.staged.read()
            .groupBy("hk_customer", "c_custkey")
            .agg(
                F.count("*").alias("line_count"),
                F.min("last_updated").alias("first_updated"),
                F.max("last_updated").alias("last_updated"),
            )
        )

    start = partial(
        watch_landing_folder,
        spark,
        input_dir,
        landing_zone,
        files_per_batch=files_per_batch,
    )
    return StreamJob(start, aggregate_by_customer)


def _build_vault_stream(changes: DataFrame, vault: Vault, table: str) -> StreamJob:
    start = partial(
        stream_into_vault, changes, vault, stage=ORDER_STAGE.name, tables=[table]
    )
    return StreamJob(start, lambda: vault.read(table).drop(ORDER_KEY_COLUMN))
