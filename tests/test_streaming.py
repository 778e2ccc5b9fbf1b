"""Streaming tests that stop each job and restart it from its checkpoint, replaying the last micro-batch."""

import os
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet
import pytest

from tests.support import (
    AUDIT_FIELDS,
    EFFECTIVITY_SCHEMA,
    GHOST_KEY,
    END_OF_TIME,
    make_arrow_table,
    assert_rows_equal,
    day,
    capture_executed_plans,
    get_final_plan,
    md5,
    settings,
)
from vaultweave import MetadataError, Vault, tuning
from vaultweave.jobs.loads import streams
from vaultweave.jobs.warehouse import RUN_TIME_WAREHOUSE, WAREHOUSE
from vaultweave.sources.table import Table
from vaultweave.streaming.batches import StreamRun
from vaultweave.streaming.loads import stream_into_vault


def at_minute(minutes):
    return day(1) + timedelta(minutes=minutes)


def make_change(
    change_id, order_key, customer_key, status, changed_minute, received_minute
):
    return (
        change_id,
        order_key,
        customer_key,
        "A",
        "1",
        status,
        1,
        None,
        None,
        day(0),
        at_minute(changed_minute),
        at_minute(received_minute),
    )


FIRST_CHANGE = make_change(1, 10, 1, "open", 0, 5)
REFORMATTED_CHANGE = make_change(2, 10, 1, "OPEN ", 50, 55)
GUEST_CHANGE = make_change(3, 11, None, "open", 70, 60)
OUT_OF_ORDER_CHANGE = make_change(4, 10, 2, "paid", 30, 200)
STALE_CHANGE = make_change(5, 10, 3, "draft", 10, 300)
BATCHES = [
    [FIRST_CHANGE, REFORMATTED_CHANGE, REFORMATTED_CHANGE],
    [REFORMATTED_CHANGE, GUEST_CHANGE, OUT_OF_ORDER_CHANGE],
    [STALE_CHANGE, FIRST_CHANGE],
]


class StreamHarness:
    def __init__(self, spark, folder):
        self.path = folder / "inbox"
        self.out_dir = str(folder / "out")
        self._checkpoint = folder / "checkpoint"
        self.path.mkdir()
        self.changes = streams.read_order_stream(
            spark, str(self.path), files_per_batch=1
        )

    def deliver(self, content, days_old=0):
        file_index = len(list(self.path.iterdir()))
        file = self.path / f"delivery-{file_index}"
        if isinstance(content, str):
            file.write_text(content)
        else:
            pyarrow.parquet.write_table(
                make_arrow_table(streams.ORDER_FEED_SCHEMA, content), file
            )
        os.utime(file, (0, 1_700_000_000 + file_index - 86_400 * days_old))

    def run(self, make_job, deliveries=BATCHES):
        """Stream all but the last delivery, delete the last commit marker to force a replay, then stream the rest."""
        for content in deliveries[:-1]:
            self.deliver(content)
        make_job().start(StreamRun(str(self._checkpoint))).awaitTermination()
        last_batch_id = len(deliveries) - 2
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (self._checkpoint / "commits" / name).unlink()
        self.deliver(deliveries[-1])
        job = make_job()
        job.start(StreamRun(str(self._checkpoint))).awaitTermination()
        return job.read()


@pytest.fixture
def inbox(spark, tmp_path):
    """Compact tables after every batch and treat them as large, so replays use pruned reads of compacted tables."""
    with settings({tuning.MAX_LOADS.setting: 1, tuning.SMALL_TABLE_BYTES.setting: 0}):
        yield StreamHarness(spark, tmp_path)


@pytest.fixture
def data_dir(tmp_path):
    """Create a vault in which customer 1 is current, customer 2 is deleted and customer 3 is unknown."""
    tables = {
        "customer_h": (
            f"hk_customer binary, c_custkey bigint, {AUDIT_FIELDS}",
            [(md5(n), n, day(0), "crm") for n in (1, 2)],
        ),
        "customer_es": (
            EFFECTIVITY_SCHEMA.replace("hk", "hk_customer"),
            [(md5(n), day(0), "crm", day(0), END_OF_TIME, n == 2) for n in (1, 2, 3)],
        ),
        "customer_s": (
            f"hk_customer binary, {AUDIT_FIELDS}, c_name string, c_segment string",
            [(md5(n), day(0), "crm", f"name {n}", "Retail") for n in (1, 2, 3)],
        ),
    }
    for name, (schema, rows) in tables.items():
        pyarrow.parquet.write_table(
            make_arrow_table(schema, rows), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


def test_hub_stream_inserts_each_new_key_once(inbox, data_dir):
    hub_df = inbox.run(
        lambda: streams.customer_hub_stream(inbox.changes, data_dir, inbox.out_dir)
    )
    assert_rows_equal(
        hub_df,
        [
            (md5(1), 1, day(0), "crm"),
            (md5(2), 2, day(0), "crm"),
            (md5(3), 3, at_minute(300), "orders"),
        ],
    )


def test_link_stream_inserts_each_relationship_on_first_arrival(inbox):
    link_df = inbox.run(lambda: streams.order_link_stream(inbox.changes, inbox.out_dir))
    first_arrivals = {"10-1-A-1": 5, "11--A-1": 60, "10-2-A-1": 200, "10-3-A-1": 300}
    expected = [(md5(key), at_minute(minute)) for key, minute in first_arrivals.items()]
    assert_rows_equal(link_df.select("hk_order_link", "last_updated"), expected)


def test_satellite_stream_compares_each_change_with_last_inserted_version(inbox):
    satellite_df = inbox.run(
        lambda: streams.order_satellite_stream(inbox.changes, inbox.out_dir)
    )
    assert_rows_equal(
        satellite_df.select("hk_order", "last_updated", "o_status"),
        [
            (md5(10), at_minute(0), "open"),
            (md5(10), at_minute(30), "paid"),
            (md5(11), at_minute(70), "open"),
        ],
    )


def test_late_change_does_not_overwrite_current_state(inbox):
    state_df = inbox.run(
        lambda: streams.order_state_stream(inbox.changes, inbox.out_dir),
        BATCHES[1:] + BATCHES[:1],
    )
    assert_rows_equal(
        state_df.select("o_orderkey", "change_id", "first_received_at"),
        [(10, 2, at_minute(5)), (11, 3, at_minute(60))],
    )


def test_each_change_is_enriched_once(inbox, data_dir):
    enriched_df = inbox.run(
        lambda: streams.customer_lookup_stream(inbox.changes, data_dir, inbox.out_dir)
    )
    current_rows = [(1, "current", "name 1"), (2, "current", "name 1")]
    unmatched_rows = [(3, "ghost", None), (4, "deleted", None), (5, "unknown", None)]
    assert_rows_equal(
        enriched_df.select("change_id", "key_state", "c_name"),
        current_rows + unmatched_rows,
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (streams.customer_hub_stream, ["c_custkey"]),
        (streams.customer_lookup_stream, ["c_custkey", "change_id"]),
        (streams.order_link_stream, ["o_orderkey"]),
        (streams.order_satellite_stream, ["o_orderkey"]),
        (streams.order_state_stream, ["o_orderkey"]),
    ],
)
def test_batch_range_filters_are_pushed_down_to_stored_table_scans(
    spark, inbox, data_dir, job, pushed
):
    dirs = (
        [data_dir, inbox.out_dir]
        if job.__name__.startswith("customer")
        else [inbox.out_dir]
    )
    plans = capture_executed_plans(
        spark, lambda: inbox.run(lambda: job(inbox.changes, *dirs), BATCHES[:2])
    )
    assert all(f"And(GreaterThanOrEqual({name}," in plans for name in pushed)
    assert "BroadcastHashJoin LeftSemi" in plans


def test_arrival_monitor_deduplicates_out_of_order_changes(inbox):
    windows_df = inbox.run(
        lambda: streams.arrival_monitor_stream(inbox.changes, inbox.out_dir)
    )
    assert_rows_equal(
        windows_df,
        [
            (at_minute(0), 4, 2, 0, 290 * 60_000_000),
            (at_minute(60), 1, 0, 1, -10 * 60_000_000),
        ],
    )


def test_landing_files_are_staged_exactly_once(spark, inbox):
    # These JSON lines are synthetic test data.
    make_line = '{{"customer_id":7,"updated_at":"2025-01-0{}T00:00:00"}}\n'.format
    files = [
        make_line(2) + make_line(2),
        make_line(3) + '{"customer_id":7,"upd\n',
        "\n" + make_line(1),
    ]
    staged_df = inbox.run(
        lambda: streams.webshop_landing_stream(
            spark, str(inbox.path), inbox.out_dir, 1
        ),
        files,
    )
    assert_rows_equal(staged_df, [(md5(7), 7, 4, day(1), day(3))])
    assert_rows_equal(
        Table(spark, f"{inbox.out_dir}/stg_webshop.quarantine").read(),
        [
            ("delivery-1", '{"customer_id":7,"upd', "syntax"),
            ("delivery-2", "", "syntax"),
        ],
    )


def test_ingests_file_with_old_modification_time(inbox, tmp_path):
    job = streams.order_link_stream(inbox.changes, inbox.out_dir)
    for rows, days_old in [([FIRST_CHANGE], 0), ([GUEST_CHANGE], 400)]:
        inbox.deliver(rows, days_old)
        job.start(StreamRun(str(tmp_path / "checkpoint"))).awaitTermination()
    assert job.read().count() == 2


def test_streaming_stage_supports_run_time_and_ghost_record(spark, inbox, tmp_path):
    vault = Vault(spark, RUN_TIME_WAREHOUSE, inbox.out_dir)
    inbox.deliver([FIRST_CHANGE])
    inbox.deliver([GUEST_CHANGE])
    run = StreamRun(str(tmp_path / "checkpoint"))
    stream_into_vault(
        inbox.changes, vault, run, stage="stg_order", tables=["order_h"]
    ).awaitTermination()
    timestamped_df = vault.read("order_h").dropna(subset="last_updated")
    assert_rows_equal(
        timestamped_df.select("hk_order"), [(GHOST_KEY,), (md5(10),), (md5(11),)]
    )


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    for run_index, rows in enumerate([[FIRST_CHANGE], [GUEST_CHANGE]]):
        (folder := tmp_path / str(run_index)).mkdir()
        inbox = StreamHarness(spark, folder)
        inbox.deliver(rows)
        job = streams.order_link_stream(inbox.changes, str(tmp_path / "out"))
        job.start(StreamRun(str(folder / "checkpoint"))).awaitTermination()
    assert job.read().count() == 2


def test_micro_batch_load_enables_aqe_for_skew_handling(inbox, tmp_path):
    plans = []
    inbox.deliver([FIRST_CHANGE])
    run = StreamRun(str(tmp_path / "checkpoint"))
    run.start(
        inbox.changes,
        lambda batch_df, _: plans.append(get_final_plan(batch_df.distinct())),
    ).awaitTermination()
    assert [plan.split()[0] for plan in plans] == ["AdaptiveSparkPlan"]


def test_streaming_rejects_tables_that_require_full_snapshots(spark, inbox):
    vault = Vault(spark, WAREHOUSE, inbox.out_dir)
    with pytest.raises(MetadataError, match="full snapshots"):
        stream_into_vault(
            inbox.changes,
            vault,
            StreamRun("unused"),
            stage="stg_customer",
            tables=["customer_es"],
        )


@pytest.mark.parametrize(
    "options", [{}, {"high_water_mark": False}, {"intake": "sequence"}]
)
def test_streaming_rejects_satellites_that_depend_on_batch_boundaries(
    spark, inbox, options
):
    vault = Vault(
        spark,
        WAREHOUSE.with_models(replace(WAREHOUSE["order_s"], **options)),
        inbox.out_dir,
    )
    with pytest.raises(MetadataError, match="where batches are cut"):
        stream_into_vault(
            inbox.changes,
            vault,
            StreamRun("unused"),
            stage="stg_order",
            tables=["order_s"],
        )
