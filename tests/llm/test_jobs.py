"""Test the corpus jobs against reference SQL queries."""

import zlib
from importlib.resources import files

import pytest

from tests.support import assert_matches_sql, connect_duckdb
from vaultweave.llm import jobs


def read_sql(name):
    return (files("vaultweave.llm") / f"{name}.sql").read_text(encoding="utf-8")


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.jaccard_components, "jaccard_components"),
        (jobs.url_verdicts, "url_verdicts"),
        (jobs.maxscore_neighbours, "nearest_by_inner_product"),
    ],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, name):
    assert_matches_sql(job(spark, corpus_dir), read_sql(name), corpus_dir)


def test_word_scores_match_sql_and_lattice_scores_rank_held_out_text_by_quality(
    spark, corpus_dir
):
    conn = connect_duckdb(corpus_dir)
    conn.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["varchar"], "bigint"
    )
    expected = conn.sql(read_sql("word_model_scores")).order("doc_id").fetchall()
    scored_df = jobs.lattice_likelihood(spark, corpus_dir)
    for row, expected_row in zip(
        scored_df.orderBy("doc_id").collect(), expected, strict=True
    ):
        assert row[:5] == expected_row[:5] and row.base_score == pytest.approx(
            expected_row[5], rel=1e-11
        )
    labelled_pdf = (
        scored_df.where("held_out")
        .join(spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id")
        .toPandas()
    )
    mean_token_scores = (
        (labelled_pdf.score / labelled_pdf.n_tokens)
        .groupby(labelled_pdf.quality)
        .mean()
    )
    assert mean_token_scores[0] < mean_token_scores[1] < 0


def test_trees_contain_every_conversation(spark, corpus_dir):
    trees = jobs.conversation_trees(spark, corpus_dir).collect()
    packed_ids = [entry.conv_id for tree in trees for entry in tree.conversations]
    source_rows = (
        spark.read.parquet(f"{corpus_dir}/conversations.parquet")
        .select("conv_id")
        .distinct()
        .collect()
    )
    assert sorted(packed_ids) == sorted(row.conv_id for row in source_rows)


def test_flags_all_exact_benchmark_matches_and_few_other_documents(spark, corpus_dir):
    exact_matches = connect_duckdb(corpus_dir).sql(
        "select doc_id from documents d join benchmark b on contains(d.text, b.text)"
    )
    flags = dict(
        jobs.benchmark_overlaps(spark, corpus_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    matched_ids = {doc_id for (doc_id,) in exact_matches.fetchall()}
    assert (
        matched_ids
        and all(flags[doc_id] for doc_id in matched_ids)
        and sum(flags.values()) < 2 * len(matched_ids)
    )


def test_line_dedup_keeps_each_long_line_exactly_once(spark, corpus_dir):
    def collect_long_lines(docs):
        return [
            line.strip()
            for row in docs.collect()
            for line in row.text.split("\n")
            if len(line.strip()) >= 100
        ]

    source_lines = collect_long_lines(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    assert (
        sorted(collect_long_lines(jobs.winnowed_lines(spark, corpus_dir)))
        == sorted(set(source_lines))
        != sorted(source_lines)
    )
