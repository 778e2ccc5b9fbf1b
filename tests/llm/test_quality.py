"""Test the compression-based quality classifier, including its held-out accuracy."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan, make_df
from vaultweave.llm import jobs
from vaultweave.llm.quality import fit_compression_model, keep_good, score_quality

# Word lists for generating synthetic high- and low-quality texts.
HIGH_QUALITY_WORDS = "the river runs slowly through a quiet valley and people walk along its banks in spring".split()
SPAM_WORDS = "BUY!!! CHEAP$$$ CLICK>>> FREE### WIN%%% NOW*** HOT+++ DEAL@@@".split()


def sample(words, seed, num_words=60):
    return " ".join(Random(seed).choices(words, k=num_words))


def labels(rows):
    return make_df("doc_id long, quality int", rows)


def examples():
    doc_rows = [
        (doc_id, sample(HIGH_QUALITY_WORDS if doc_id % 2 else SPAM_WORDS, doc_id))
        for doc_id in range(200)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(200)]
    edge_case_rows = [*doc_rows[:9], (200, None), (201, ""), (None, "x")]
    return doc_rows + edge_case_rows, [
        *label_rows,
        (0, 0),
        (200, 1),
        (201, 1),
        (None, 1),
        (5, None),
    ]


@pytest.fixture(scope="module")
def model():
    doc_rows, label_rows = examples()
    return fit_compression_model(
        with_conflicting_columns(documents(doc_rows)),
        with_conflicting_columns(labels(label_rows)),
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = jobs.score_document_quality(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    positive_rates = held_out.groupby("quality").predicted.mean()
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.1
    assert abs(held_out.score.mean() - held_out.quality.mean()) < 0.02
    assert ((held_out.score >= 0.3) == held_out.predicted).all()


def test_fit_ignores_row_order_and_edge_case_rows(model):
    doc_rows, label_rows = examples()
    assert (
        fit_compression_model(
            documents(doc_rows[199::-1]).repartition(7), labels(label_rows[:200])
        )
        == model
    )


def test_training_sample_size_is_bounded():
    doc_rows, label_rows = examples()
    small_model = fit_compression_model(
        documents(doc_rows), labels(label_rows), sample_rows=20, excerpt_chars=50
    )
    assert 0 < sum(map(len, small_model.dictionaries)) <= 20 * 50


def test_handles_edge_case_rows_and_scores_long_texts_in_full(model):
    good_text = sample(HIGH_QUALITY_WORDS, 1000)
    spam_text = sample(SPAM_WORDS, 1000)
    good_rows = [
        (None, good_text),
        (1, good_text),
        (1, good_text),
        (2, f"{spam_text} {sample(HIGH_QUALITY_WORDS, 1, 200_000)}"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            [
                *good_rows,
                (3, None),
                (4, ""),
                (5, spam_text),
                (6, f"{good_text} {sample(SPAM_WORDS, 1, 200_000)}"),
            ]
        )
    )
    assert_rows_equal(keep_good(docs_df, model).select("doc_id", "text"), good_rows)
    assert_conflicting_columns_preserved(keep_good(docs_df, model))
    scored_df = score_quality(docs_df, model)
    assert_conflicting_columns_preserved(scored_df, ["score"])
    assert_rows_equal(
        scored_df.where(F.col("doc_id").isin(3, 4)).select("score", "predicted"),
        [(0.0, 0)] * 2,
    )
    assert score_quality(documents([]), model).count() == 0


def test_compresses_each_text_once(spark, corpus_dir, model):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert [
        get_final_plan(transform(docs_df, model)).count("by_block(")
        for transform in (score_quality, keep_good)
    ] == [1, 1]


def test_empty_or_single_class_training_set_gives_uniform_predictions():
    doc_rows, _ = examples()
    unseen_df = make_numbered_documents(
        [sample(HIGH_QUALITY_WORDS, 1000), sample(SPAM_WORDS, 1000)]
    )
    untrained_model = fit_compression_model(documents([]), labels([]))
    assert_rows_equal(
        score_quality(unseen_df, untrained_model).select("score"), [(0.5,)] * 2
    )
    positive_only_model = fit_compression_model(
        documents(doc_rows), labels([(doc_id, 1) for doc_id in range(200)])
    )
    assert keep_good(unseen_df, positive_only_model).count() == 2
