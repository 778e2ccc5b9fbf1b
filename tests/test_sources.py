from datetime import datetime, time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import assert_rows_equal, day, make_df
from vaultweave import MetadataError, Sources, VaultError
from vaultweave.scratch import materialize, materialized, new_scratch_path
from vaultweave.sources.deliveries import iter_daily_deliveries, get_latest_extract


def test_resolves_source_by_name_system_or_catalog(spark, tmp_path):
    df = make_df("id int", [(1,)])
    df.write.parquet(str(tmp_path / "plain.parquet"))
    df.write.parquet(str(tmp_path / "crm" / "customers"))
    df.createOrReplaceGlobalTempView("listed")
    sources = Sources(spark, str(tmp_path), {"crm": str(tmp_path / "crm")})
    for name in ("plain", ("crm", "customers"), ("global_temp", "listed")):
        assert_rows_equal(sources.read(name), df)
    for name in ("customers", ("crm", "plain"), ("global_temp", "unlisted")):
        with pytest.raises(MetadataError):
            sources.read(name)


def test_yields_deliveries_in_date_order_with_none_for_missing():
    feed_df = make_df(
        "came timestamp_ntz",
        [(day(3),), (day(1),), (datetime(2025, 1, 1, 23, 59, 59, 999_999),)],
    )
    extracts_df = make_df("came date", [(day(2).date(),), (day(3).date(),)])
    runs = iter_daily_deliveries(
        {"feed": feed_df, "extracts": extracts_df}, "came", time(6)
    )
    row_counts = [
        (run_time, [df and df.count() for df in deliveries.values()])
        for run_time, deliveries in runs
    ]
    assert row_counts == [
        (day(1.25), [2, None]),
        (day(2.25), [None, 1]),
        (day(3.25), [1, 1]),
    ]


def test_null_delivery_date_raises():
    with pytest.raises(VaultError, match="no delivery"):
        list(
            iter_daily_deliveries(
                {"extracts": make_df("came date", [(None,)])}, "came", time(6)
            )
        )


def test_get_latest_extract_returns_all_rows_for_latest_date():
    rows = [(day(1).date(),), (day(2).date(),), (day(2).date(),)]
    assert_rows_equal(get_latest_extract(make_df("extract_date date", rows)), rows[1:])
    assert_rows_equal(get_latest_extract(make_df("extract_date date", [])), [])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(make_df("id int", [(1,)])).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(VaultError, match=r"spark\.checkpoint\.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "step")


def test_materialized_deletes_only_its_own_files_on_exit(spark):
    retained_df = materialize(spark.range(3))
    with materialized(spark.range(5)) as temp_df:
        files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        assert temp_df.count() == 5 and all(file.exists() for file in files)
    assert retained_df.count() == 3 and not any(file.parent.exists() for file in files)
