"""Jobs that ingest the web shop's JSON Lines files and the credit agency's CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultweave.functions import hex_hashes
from vaultweave.jobs.feeds import (
    CREDIT_LINE_FORMAT,
    CREDIT_STAGE,
    WEBSHOP_LINE_FORMAT,
    WEBSHOP_STAGE,
    read_landing_lines,
)
from vaultweave.jobs.steps import resolve_output_dir
from vaultweave.plans.landing import LandingZone
from vaultweave.sources.lines import REJECT_REASON


def landing_json_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the web shop's valid lines, quarantine invalid ones and return the outcome for each line."""
    landing = LandingZone(
        spark, resolve_output_dir(spark, out_dir), WEBSHOP_LINE_FORMAT, WEBSHOP_STAGE
    )
    landing.load_new(read_landing_lines(spark, data_dir, "webshop"), "line_id")
    return _build_line_report(landing, ["email", "newsletter", "city", "language"])


def landing_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the credit agency's valid lines, quarantine invalid ones and return the outcome for each line."""
    landing = LandingZone(
        spark, resolve_output_dir(spark, out_dir), CREDIT_LINE_FORMAT, CREDIT_STAGE
    )
    landing.load_new(read_landing_lines(spark, data_dir, "credit"), "line_id")
    return _build_line_report(landing, ["rating", "credit_limit", "remark"])


def _build_line_report(landing: LandingZone, attributes: list[str]) -> DataFrame:
    rejected_df = landing.quarantine.read().select("line_id", REJECT_REASON)
    report_columns = [
        "line_id",
        "hk_customer",
        "c_custkey",
        "last_updated",
        "dv_source",
        *attributes,
    ]
    accepted_df = landing.staged.read().select(*report_columns)
    return hex_hashes(rejected_df.unionByName(accepted_df, allowMissingColumns=True))
