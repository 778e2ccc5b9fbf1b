"""Test the corpus pipeline stages individually and end to end."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from vaultweave.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents_df(rows):
    return make_df(
        DOCUMENTS_SCHEMA, [(doc_id, text, None, None, None) for doc_id, text in rows]
    )


@pytest.fixture(scope="module")
def tokens(spark, corpus_dir):
    return corpus_pipeline.run(spark, corpus_dir)


@pytest.fixture(scope="module")
def clean_lines(spark, corpus_dir, tokens):
    """Return long lines from documents that passed every stage."""
    retained_rows = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .join(tokens, "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    return [
        line
        for row in retained_rows
        if len(line := max(row.text.split("\n"), key=len)) > 1000
    ]


def test_most_documents_are_retained_once_and_round_trip(tokens):
    rows = tokens.collect()
    assert 600 < len(rows) == len({row.doc_id for row in rows}) < 900
    assert all(row.round_trip and row.n_tokens > 0 for row in rows)


def test_each_stage_removes_expected_documents(spark, corpus_dir, clean_lines):
    first, second, third, fourth = clean_lines[:4]
    benchmark_text = spark.read.parquet(f"{corpus_dir}/benchmark.parquet").first().text
    spam_text = second.upper().replace(" ", "!! ")
    texts = [
        first,
        spam_text,
        first,
        f"{first} indeed",
        f"{third} {benchmark_text}",
        f"{fourth}\n{first}",
    ]
    docs_df, ids_per_stage = make_documents_df(enumerate(texts)), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_per_stage == [[0, 2, 3, 4, 5], [0, 3, 4, 5], [0, 4, 5], [0, 5]]
    assert_rows_equal(
        docs_df,
        [(0, first, None, None, len(first)), (5, fourth, None, None, len(fourth))],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, clean_lines, name, stage
):
    first, second, *others = clean_lines
    docs_df = with_conflicting_columns(
        make_documents_df(
            [
                (None, first),
                (1, second),
                (1, second),
                (2, None),
                (3, ""),
                (4, " ".join(others)),
            ]
        )
    )
    result_df = stage(spark, docs_df, corpus_dir)
    assert result_df.count() == {"quality_classifier": 4, "jaccard_join": 5}.get(
        name, 6
    )
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(result_df)
    assert stage(spark, make_documents_df([]), corpus_dir).count() == 0
