import pytest
from pyspark.sql import functions as F

from tests.support import (
    AUDIT_FIELDS,
    GHOST_KEY,
    assert_rows_equal,
    day,
    connect_duckdb,
    make_effectivity_df,
    make_df,
    md5,
)
from vaultweave.jobs.marts.risk import deletion_risk_model
from vaultweave.operators.deletion_risk import (
    build_deletion_examples,
    predict_deletion_risk,
)


def area_under_curve(labeled_scores):
    positives, negatives = (
        [score for label, score in labeled_scores if label == target]
        for target in (1, 0)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))


def test_examples_use_post_cutoff_data_only_for_labels():
    active_key, deleted_after_cutoff, deleted_at_cutoff, created_after_cutoff = map(
        md5, range(4)
    )
    versions = [
        (key, day(1), "crm", "then")
        for key in (
            active_key,
            active_key,
            deleted_after_cutoff,
            deleted_at_cutoff,
            GHOST_KEY,
        )
    ]
    versions += [
        (key, day(11), "crm", "later")
        for key in (deleted_after_cutoff, created_after_cutoff)
    ]
    events = [
        (key, 1, False)
        for key in (
            active_key,
            deleted_after_cutoff,
            deleted_at_cutoff,
            created_after_cutoff,
            GHOST_KEY,
        )
    ] + [(deleted_at_cutoff, 10, True), (deleted_after_cutoff, 11, True)]
    examples_df = build_deletion_examples(
        make_df(f"hk binary, {AUDIT_FIELDS}, segment string", versions),
        make_effectivity_df(*events),
        key="hk",
        cut_off=day(10),
        traits={"segment": F.col("segment")},
    )
    assert_rows_equal(
        examples_df,
        [
            (active_key, 0, "then", 0, 0, False),
            (deleted_after_cutoff, 1, "then", 0, 0, False),
        ],
    )


def test_holdout_labels_do_not_affect_scores():
    def predict_scores(holdout_label):
        rows = [
            (n, holdout_label if n < 20 else int(n % 2 and n % 3 > 0), n % 2)
            for n in range(100)
        ]
        scored_df = predict_deletion_risk(
            make_df("id int, label int, trait int", rows),
            key="id",
            is_test=F.col("id") < 20,
        )
        return [row.risk for row in scored_df.orderBy("id").collect()]

    assert (scores := predict_scores(0)) == pytest.approx(predict_scores(1))
    assert 0 < scores[0] < scores[1] < 1


def test_single_class_training_set_predicts_constant_risk():
    examples_df = make_df(
        "id int, label int, trait string", [(1, 0, "a"), (2, 0, None), (3, 1, "b")]
    )
    assert_rows_equal(
        predict_deletion_risk(examples_df, key="id", is_test=F.col("id") == 3).select(
            "risk"
        ),
        [(0.25,)] * 3,
    )


@pytest.mark.parametrize("data_set", ["sf0.01", "sf0.1"])
def test_model_outperforms_negative_balance_baseline_on_holdout(
    spark, data_root, data_set
):
    balances = connect_duckdb(data_root / data_set).sql(
        """select lower(hex(hk_customer)), arg_max(coalesce(c_acctbal < 0, false), last_updated)
        from customer_s where last_updated <= '2024-07-01' group by all"""
    )
    is_overdrawn = dict(balances.fetchall())
    holdout_rows = (
        deletion_risk_model(spark, str(data_root / data_set)).where("is_test").collect()
    )
    assert {row.hk_customer[-1] for row in holdout_rows} == set("012345")
    baseline_auc = area_under_curve(
        [(row.label, is_overdrawn[row.hk_customer]) for row in holdout_rows]
    )
    assert area_under_curve([(row.label, row.risk) for row in holdout_rows]) > max(
        baseline_auc, 0.5
    )
