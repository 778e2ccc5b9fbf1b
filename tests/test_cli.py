from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import GHOST_KEY, assert_rows_equal, connect_duckdb, md5
from vaultweave import cli
from vaultweave.sources.table import Table

EXAMPLE_CONFIG_PATH = str(
    Path(__file__).parents[1] / "examples" / "customer_vault.toml"
)


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_loads_and_reads_example_vault(spark, command, data_root, tmp_path, capsys):
    data_dir = data_root / "sf0.001"
    vault_args = ["--model", EXAMPLE_CONFIG_PATH, "--vault", tmp_path / "vault"]
    load_args = ["load", *vault_args, "--sources", data_dir, "--by-day", "extract_date"]
    assert command(*load_args) == 0
    capsys.readouterr()
    assert command(*load_args) == 0
    assert all(
        line.endswith("already loaded") for line in capsys.readouterr().out.splitlines()
    )

    assert (
        command("read", *vault_args, "customer_bs", "--save", tmp_path / "result") == 0
    )
    daily_counts = connect_duckdb(data_dir).sql(
        "select count(distinct c_custkey) from customer_extract group by extract_date order by extract_date desc"
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == daily_counts.fetchall()[0][0]
    )


def test_late_rows_require_backfill_and_stale_snapshot_fails(spark, command, tmp_path):
    def load_day(day, *options):
        customer_df = spark.range(day, day + 1).toDF("c_custkey")
        other_columns = dict.fromkeys(
            ["c_parentkey", "c_name", "c_segment", "c_acctbal"], F.lit(1)
        )
        customer_df.withColumns(other_columns).write.parquet(
            str(tmp_path / str(day) / "customer_extract")
        )
        vault_args = [
            "--model",
            EXAMPLE_CONFIG_PATH,
            "--vault",
            tmp_path / "vault",
            "--sources",
            tmp_path / str(day),
        ]
        return command("load", *vault_args, "--run-time", f"2025-03-0{day}", *options)

    assert load_day(9, "--only", "customer_s", "customer_es") == 0
    assert load_day(1, "--only", "customer_s") == 0
    assert load_day(2, "--only", "customer_s", "--no-high-water-mark") == 0
    assert load_day(3, "--only", "customer_es") == cli.EXIT_FAILED
    keys_df = (
        Table(spark, str(tmp_path / "vault" / "customer_s"))
        .read()
        .select("hk_customer")
    )
    assert_rows_equal(keys_df, [(GHOST_KEY,), (md5(9),), (md5(2),)])


def test_reports_user_error_without_traceback(command, tmp_path, capsys):
    assert (
        command(
            "load",
            "--model",
            EXAMPLE_CONFIG_PATH,
            "--vault",
            tmp_path,
            "--sources",
            tmp_path,
        )
        == cli.EXIT_FAILED
    )
    assert capsys.readouterr().err.startswith("error: no source table customer_extract")


def test_lists_and_runs_jobs_by_name(command, data_root, tmp_path, capsys):
    assert command("jobs") == 0
    assert "sat_first_load\n" in capsys.readouterr().out
    assert (
        command("job", "sat_first_load", data_root / "sf0.001", "--out-dir", tmp_path)
        == 0
    )
    assert "hd_product_s" in capsys.readouterr().out
    assert (tmp_path / "product_s").is_dir()


def test_validates_and_applies_job_parameters(spark, command, data_root, tmp_path):
    job_args = [
        "job",
        "live_keys_per_day",
        data_root / "sf0.001",
        "--save",
        tmp_path / "days",
    ]
    assert command(*job_args, "--set", "typo", "1") == cli.EXIT_FAILED
    assert command(*job_args, "--set", "last_day", "soon") == cli.EXIT_FAILED
    assert command(*job_args, "--set", "last_day", "2024-01-07") == 0
    assert spark.read.parquet(str(tmp_path / "days")).count() == 7
