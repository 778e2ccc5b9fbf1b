"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm import pieces
from vaultweave.llm.chat_audit import digest_conversations
from vaultweave.llm.chat_trees import pack_conversations, unpack_conversations
from vaultweave.llm.decontamination import flag_contamination
from vaultweave.llm.jaccard import find_similar_documents
from vaultweave.llm.likelihood import fit_lattice_model, score_documents
from vaultweave.llm.line_runs import remove_repeated_runs
from vaultweave.llm.pseudonyms import pseudonymize
from vaultweave.llm.quality import (
    CompressionModel,
    fit_compression_model,
    score_quality,
)
from vaultweave.llm.search import quantize, top_k
from vaultweave.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from vaultweave.llm.vocabulary import Vocabulary
from vaultweave.sources.catalog import Sources

log = logging.getLogger(__name__)

# URL allow and block rules for the crawl.
SITE_RULES = (
    UrlRule.site(ALLOW, "com", "/"),
    UrlRule.site(BLOCK, "example.com", "/en/"),
    UrlRule.site(ALLOW, "www.example.com", "/en/"),
    UrlRule.site(BLOCK, "net", "/es/"),
    UrlRule.site(BLOCK, "net", "/fr/"),
)

# The session config for the pseudonymization key, which Spark redacts from its logs, and a public key for demos.
SECRET_KEY_SETTING = "spark.vaultweave.pseudonymSecret"
DEMO_KEY = "public trial key"


def lattice_likelihood(
    spark: SparkSession, sf_dir: str, model_file: str | None = None
) -> DataFrame:
    """Fit the subword lattice and word-level models on 90% of the documents, then score every document."""
    docs = Sources(spark, sf_dir).read("documents")
    model = fit_lattice_model(
        docs.where(~_is_held_out(10)), Vocabulary.load(model_file)
    )
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def conversation_trees(
    spark: SparkSession, sf_dir: str, model_file: str | None = None
) -> DataFrame:
    """Pack all conversations into prefix trees for training."""
    return pack_conversations(
        Sources(spark, sf_dir).read("conversations"), Vocabulary.load(model_file)
    )


def audit_conversation_trees(
    turns: DataFrame, model_file: str | None = None
) -> DataFrame:
    """Pack and unpack ``turns``, then compute a digest of each conversation for comparison with its source."""
    vocabulary = Vocabulary.load(model_file)
    return digest_conversations(
        unpack_conversations(pack_conversations(turns, vocabulary), vocabulary)
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag and locate near-exact matches of a benchmark item, or of 13 of its words, in every document."""
    sources = Sources(spark, sf_dir)
    flagged = flag_contamination(sources.read("documents"), sources.read("benchmark"))
    return flagged.select(
        "doc_id",
        "contaminated",
        _array_size_or_zero("overlaps").alias("n_items"),
        "overlaps",
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's connected component and link count at 80% Jaccard similarity on five-word shingles."""
    return find_similar_documents(Sources(spark, sf_dir).read("documents"))


def feistel_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize PII in all documents, using the key from the session config ``SECRET_KEY_SETTING``."""
    key = spark.conf.get(SECRET_KEY_SETTING, DEMO_KEY)
    if key == DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_KEY_SETTING
        )
    pseudonymized = pseudonymize(Sources(spark, sf_dir).read("documents"), key.encode())
    return pseudonymized.select(
        "doc_id", "text", _array_size_or_zero("spans").alias("n_replaced"), "spans"
    )


def winnowed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate runs of 2+ lines or 20+ characters, and lines found in 4+ documents, keeping the first occurrence."""
    deduplicated = remove_repeated_runs(Sources(spark, sf_dir).read("documents"))
    return deduplicated.select(
        "doc_id",
        "text",
        _array_size_or_zero("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest site rule matching its URL. Unmatched pages are allowed."""
    classified = classify_urls(Sources(spark, sf_dir).read("pages"), SITE_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def train_quality_model(spark: SparkSession, sf_dir: str) -> CompressionModel:
    """Train the quality classifier on the labels of 80% of the documents."""
    sources = Sources(spark, sf_dir)
    return fit_compression_model(
        sources.read("documents"), sources.read("labels").where(~_is_held_out(5))
    )


def score_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document, and flag those held out from training."""
    scored = score_quality(
        Sources(spark, sf_dir).read("documents"), train_quality_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id", _is_held_out(5).alias("held_out"), "score", "predicted", "margin"
    )


def sentence_pieces(
    spark: SparkSession, sf_dir: str, model_file: str | None = None
) -> DataFrame:
    """Tokenize every document, and check that its token ids decode back to the original text."""
    return encode_documents(Sources(spark, sf_dir).read("documents"), model_file)


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and return each document's ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``."""
    encoded = pieces.encode(docs, Vocabulary.load(model_file))
    return encoded.select(
        "doc_id",
        _array_size_or_zero("token_ids").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def maxscore_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors = (
        Sources(spark, sf_dir)
        .read("embeddings")
        .select("vec_id", quantize(F.col("embedding")).alias("vector"))
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document hashes to the first of ``num_folds`` folds. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(0)


def _array_size_or_zero(array_col: str) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("long")
