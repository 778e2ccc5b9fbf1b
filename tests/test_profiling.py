"""Tests that compare approximate profiling results with exact counts."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, connect_duckdb, make_df
from vaultweave.functions import hash_key
from vaultweave.jobs.quality import profiles
from vaultweave.operators import profiling


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.1")


def test_profile_distinguishes_nulls_empty_strings_case_and_whitespace():
    df = make_df(
        "text string, nothing int",
        [(text, None) for text in ("a", "a", "A", "a ", "", None)],
    )
    assert_rows_equal(
        profiling.profile_columns(df), [("text", 6, 1, 4), ("nothing", 6, 6, 0)]
    )


def test_profiling_handles_empty_tables():
    empty_df = make_df("id binary", [])
    assert_rows_equal(profiling.profile_columns(empty_df), [("id", 0, 0, 0)])
    assert_rows_equal(profiling.find_frequent_keys(empty_df, "id", 0.01), [])
    overlap_df = profiling.estimate_key_overlap(
        {"b": empty_df, "a": make_df("id binary", [(b"x",), (None,)])}, "id"
    )
    assert_rows_equal(overlap_df, [("a", "b", 1, 0)])


def test_overlap_estimate_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    overlap = profiling.estimate_key_overlap(
        {"a": spark.range(300_000), "b": spark.range(200_000, 400_000)}, "id"
    ).first()
    assert overlap.union_estimate == pytest.approx(400_000, rel=0.03)
    assert overlap.shared_estimate == pytest.approx(100_000, rel=0.06)


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_size(spark):
    id_col = F.col("id")
    owner_col = (
        F.when(id_col % 100 == 0, -1)
        .when(id_col % 250 == 1, -2)
        .when(id_col % 3 > 0, id_col)
    )
    owners_df = spark.range(400_000).select(owner_col.alias("owner"))
    keys_df = owners_df.select(hash_key(owners_df, "owner").alias("hk"))
    exact_counts = dict(
        keys_df.groupBy(F.lower(F.hex("hk"))).count().where("count >= 4000").collect()
    )
    estimates = {
        row.hash_key: row.row_estimate
        for row in profiling.find_frequent_keys(keys_df, "hk", 0.01).collect()
    }
    assert len(exact_counts) == 2
    assert estimates == pytest.approx(exact_counts, abs=200)


def test_order_feed_profile_approximates_exact_counts(spark, data_dir):
    conn = connect_duckdb(data_dir)
    profile = profiles.approx_source_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == conn.view("order_feed").columns
    for name, row_count, null_count, distinct_estimate in profile:
        exact_counts = conn.sql(
            f"select count(*), count(*) - count({name}), count(distinct {name}) from order_feed"
        )
        assert (
            row_count,
            null_count,
            pytest.approx(distinct_estimate, rel=0.03),
        ) == exact_counts.fetchall()[0]


def test_source_overlap_approximates_exact_counts(spark, data_dir):
    conn = connect_duckdb(data_dir)
    pairs = profiles.approx_source_overlap(spark, data_dir).collect()
    assert len(pairs) == 6
    for *tables, union_estimate, shared_estimate in pairs:
        left, right = (
            set(conn.sql(f"select c_custkey from {name}").fetchall()) - {(None,)}
            for name in tables
        )
        assert (union_estimate, shared_estimate) == pytest.approx(
            (len(left | right), len(left & right)), rel=0.03
        )


def test_arrival_lag_percentiles_are_within_rank_tolerance(spark, data_dir):
    conn = connect_duckdb(data_dir)
    estimates = profiles.approx_arrival_lag(spark, data_dir).collect()
    lags_by_date = dict(
        conn.sql(
            "select received_at::date, list(epoch_us(received_at) - epoch_us(changed_at)) from order_feed group by all"
        ).fetchall()
    )
    assert {row[:2] for row in estimates} == {
        (date, percentile) for date in lags_by_date for percentile in (50, 90, 95, 99)
    }
    for date, percentile, count, lag_estimate in estimates:
        assert count == len(lags_by_date[date])
        assert lag_estimate in lags_by_date[date]
        assert (
            sum(lag < lag_estimate for lag in lags_by_date[date])
            <= (percentile + 0.1) / 100 * count
        )
        assert (
            sum(lag <= lag_estimate for lag in lags_by_date[date])
            >= (percentile - 0.1) / 100 * count
        )


def test_order_feed_hot_keys_approximate_exact_counts(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        """select key_name, coalesce(md5(text), repeat('0', 32)), count(*), (select count(*) from order_feed)
        from (
            select unnest(['hk_customer', 'hk_product']) as key_name,
                unnest([c_custkey::text, nullif(concat(company_code, '-', article_no), '-')]) as text
            from order_feed
        ) group by all"""
    )
    estimates = {
        row[:2]: row.row_estimate
        for row in profiles.approx_hot_keys(spark, data_dir).collect()
    }
    for name, key, count, total in exact_counts.fetchall():
        if (name, key) in estimates:
            assert count >= total / 200
            assert estimates.pop((name, key)) == pytest.approx(count, abs=total / 1000)
        else:
            assert count < total / 100
    assert not estimates
