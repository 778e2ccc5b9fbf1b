"""From raw documents to training tokens, in five stages built on ``vaultweave.llm``.

Each stage takes the session, what the stage before it kept, and the data folder with the labelled documents and
the benchmark. All but the last return the columns that they were given, whatever their names. Every stage
works on whole texts, however long. Ids and other columns may be null, and an empty table stays empty.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import build_session
from vaultweave.llm import jobs
from vaultweave.llm.decontamination import drop_contaminated
from vaultweave.llm.documents import materialize_and_release_shuffles
from vaultweave.llm.jaccard import drop_near_duplicates
from vaultweave.llm.line_runs import drop_repeated_runs
from vaultweave.llm.quality import keep_good
from vaultweave.sources.catalog import Sources


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier, including all null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return keep_good(docs, jobs.train_quality_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of consecutive lines, drop documents emptied as a result, and recompute ``n_chars``.

    The occurrence with the lowest ID is kept, as are null and empty texts. Duplicate rows get identical results.
    """
    return drop_repeated_runs(docs).withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ID per cluster. Null and empty texts are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item, including all their duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, Sources(spark, sf_dir).read("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs and verify that they decode to the original text.

    Returns one row per input row. The token IDs are empty for an empty text and null for a null text.
    """
    return jobs.encode_documents(docs)


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = Sources(spark, sf_dir).read("documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
