"""Risk scores from a model trained on vault history, stored in a computed satellite."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import RUN_TIME, Satellite, Stage, VaultModel
from vaultweave.functions import hex_hashes, normalized
from vaultweave.jobs.steps import create_empty_vault, read
from vaultweave.operators.deletion_risk import (
    build_deletion_examples,
    predict_deletion_risk,
)

_RISK_STAGE = Stage(
    name="stg_risk",
    source="risk_scores",
    derived={"last_updated": RUN_TIME, "dv_source": "!risk_model"},
)
_RISK_SATELLITE = Satellite(
    name="customer_risk_s",
    stage="stg_risk",
    key="hk_customer",
    hashdiff="hd_customer_risk_s",
    payload="risk",
)


def deletion_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Predict deletion risk for each customer active at ``cut_off`` and return the scores and labels.

    Customers whose hex hash key ends in 0 to 5 are held out as a test set for evaluation.
    """
    examples = build_deletion_examples(
        read(spark, data_dir, "customer_s"),
        read(spark, data_dir, "customer_es"),
        key="hk_customer",
        cut_off=cut_off,
        traits={
            "is_overdrawn": (F.col("c_acctbal") < 0).eqNullSafe(True),
            "segment": normalized("c_segment"),
        },
    )
    scores = predict_deletion_risk(
        examples,
        key="hk_customer",
        is_test=F.substring(F.hex("hk_customer"), -1, 1) <= "5",
    )
    create_empty_vault(spark, out_dir, VaultModel([_RISK_STAGE, _RISK_SATELLITE])).load(
        {_RISK_STAGE.source: scores}, cut_off
    )
    return hex_hashes(scores.select("hk_customer", "label", "is_test", "risk"))
