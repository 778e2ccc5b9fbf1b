"""Query plan tests for tables that are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AUDIT_FIELDS,
    day,
    capture_executed_plans,
    get_final_plan,
    make_df,
    md5,
    settings,
)
from vaultweave import tuning
from vaultweave.functions import hash_key, timestamp
from vaultweave.jobs.index import get_batch_jobs
from vaultweave.operators import satellites
from vaultweave.operators.business import LinkedHub, business_hub, business_link
from vaultweave.operators.effectivity import get_effectivity_changes
from vaultweave.operators.hubs import get_new_keys
from vaultweave.operators.near_names import find_fuzzy_pairs
from vaultweave.operators.sequence import get_sequential_changes
from vaultweave.operators.skew import find_hot_keys
from vaultweave.operators.timeline import PreviousValue, Timeline
from vaultweave.scratch import materialize


@pytest.fixture(autouse=True)
def no_broadcasts():
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    ):
        yield


@pytest.fixture
def stored():
    schema = f"hk binary, no int, hd binary, {AUDIT_FIELDS}, is_deleted boolean, bulky string"
    return materialize(
        make_df(schema, [(md5(1), 1, md5(1), day(1), "crm", False, "x")])
    )


@pytest.fixture
def staged():
    return materialize(
        make_df(
            f"hk binary, no int, hd binary, {AUDIT_FIELDS}",
            [(md5(2), 1, md5(1), day(2), "crm")],
        )
    )


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("stage_keys_only", 0),
        ("attribute_change_log", 1),
        ("effectivity_periods", 1),
        ("business_hub", 2),
        ("check_vault_orphans", 2),
        ("business_sat", 3),
    ],
)
def test_jobs_have_expected_shuffle_count_and_avoid_expensive_operators(
    spark, data_root, job, expected
):
    plan = get_final_plan(get_batch_jobs()[job](spark, str(data_root / "sf0.001")))
    assert count_shuffles(plan) == expected
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_key_loads_partially_deduplicate_and_shuffle_each_side_once(staged, stored):
    hub_plan = get_final_plan(get_new_keys(staged, stored, key="hk", columns="no"))
    effectivity_plan = get_final_plan(
        get_effectivity_changes(staged, stored, key="hk", run_time=day(3))
    )
    assert (count_shuffles(hub_plan), hub_plan.count(", 1, Partial")) == (2, 1)
    assert (
        count_shuffles(effectivity_plan),
        effectivity_plan.count(", 1, Partial"),
    ) == (2, 2)
    assert (
        hub_plan.index("LeftAnti")
        < hub_plan.index("Exchange")
        < hub_plan.index(", 1, Partial")
    )
    assert "bulky" not in hub_plan + effectivity_plan


def test_hub_load_hashes_each_row_once(staged):
    hashed_df = staged.withColumn("hk", hash_key(staged, "no"))
    assert (
        get_final_plan(get_new_keys(hashed_df, None, key="hk", columns="no")).count(
            "md5("
        )
        == 1
    )


def test_get_latest_changes_shuffles_each_side_once(staged, stored):
    assert (
        count_shuffles(
            get_final_plan(
                satellites.get_latest_changes(staged, stored, key="hk", hashdiff="hd")
            )
        )
        == 2
    )


def test_multi_active_load_shuffles_snapshot_once_and_prunes_stored_payload(stored):
    snapshot_df = materialize(stored.drop("is_deleted").withColumn("no", F.lit(2)))
    plan = get_final_plan(
        satellites.diff_multi_active_snapshot(
            snapshot_df, stored, key=["hk", "no"], hashdiff="hd"
        )
    )
    assert count_shuffles(plan[plan.index("FullOuter") :]) == 2
    assert ["bulky" in line for line in plan.splitlines() if "FileScan" in line] == [
        True,
        False,
    ]


def test_sequential_load_avoids_python_udfs_and_payload_aggregation(stored):
    plan = get_final_plan(
        get_sequential_changes(stored, None, key="hk", hashdiff="hd", sequence="no")
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    assert not any(
        "bulky" in line for line in plan.splitlines() if "collect_list" in line
    )


@pytest.mark.parametrize(
    "job", ["business_sat_by_source_time", "business_link_three_hubs"]
)
def test_order_feed_is_scanned_once(spark, data_root, job):
    plans = capture_executed_plans(
        spark,
        lambda: get_batch_jobs()[job](spark, str(data_root / "sf0.001")).collect(),
    )
    assert len(re.findall("Location: .*order_feed", plans)) == 1


def test_high_water_mark_is_pushed_down_and_stored_payload_is_pruned(staged, stored):
    filtered_df = satellites.filter_after_high_water_mark(staged, str(day(1)))
    plan = get_final_plan(
        satellites.get_changed_versions(filtered_df, stored, key="hk", hashdiff="hd")
    )
    assert "GreaterThan(last_updated,2025-01-01T00:00)" in plan
    assert "bulky" not in plan


def test_link_to_hot_hub_key_uses_skew_join(spark):
    audit_columns = (
        timestamp(day(1)).alias("last_updated"),
        F.lit("crm").alias("dv_source"),
        F.lit(False).alias("is_deleted"),
    )
    ids_df = spark.range(30_000)
    unique_key = hash_key(ids_df, "id")
    skewed_key = hash_key(ids_df, "if(id % 3 = 0, 0, id)")
    hub_df = materialize(ids_df.select(unique_key.alias("hk_x"), *audit_columns))
    link_df = materialize(
        ids_df.select(unique_key.alias("hk"), skewed_key.alias("hk_x"), *audit_columns)
    )
    linked_hub = LinkedHub(
        business_hub(hub_df.drop("is_deleted"), hub_df, key="hk_x"), "hk_x"
    )
    small_cluster_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(small_cluster_conf):
        assert "skew=true" in get_final_plan(
            business_link(link_df.drop("is_deleted"), link_df, [linked_hub], key="hk")
        )


def test_timeline_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    small_cluster_conf = {
        tuning.ROWS_PER_TASK.setting: 2000,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(small_cluster_conf):
        assert find_hot_keys(skewed_df, "id") is None
        lagged_df = (
            Timeline.of(skewed_df, "key", "id")
            .with_columns(before=PreviousValue(F.col("id")))
            .rows
        )
        partition_counts = (
            lagged_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("before"))
            .collect()
        )
    assert sum(row[2] for row in partition_counts) == 20_000 - 1
    assert max(row[1] for row in partition_counts) < 60_000 / 10


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_fuzzy_pairs_for_frequent_name_are_spread_across_partitions(
    spark, broadcast_limit
):
    same_name_df = spark.range(4000).withColumn("name", F.lit("unknown"))
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.shuffle.partitions": 32,
        }
    ):
        pairs_df = find_fuzzy_pairs(same_name_df, key="id", name="name")
        partition_counts = [
            count
            for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_counts) == 4000 * 3999 // 2
    assert max(partition_counts) < sum(partition_counts) / 4
