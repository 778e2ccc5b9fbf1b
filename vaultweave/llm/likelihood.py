"""Score documents by their marginal probability over all segmentations into a vocabulary's subword pieces.

A text is modelled as a sequence of pieces followed by an end-of-sequence (EOS) token, all drawn independently. Pieces
never cross word boundaries, so a document's lattice chains its word lattices and its log probability is their sum.

The pieces and their initial weights come from the vocabulary, which is never modified. A few expectation-maximisation
(EM) steps then fit the weights to the training texts. As a baseline, each document is also scored
with a smoothed word-level unigram model.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import column
from vaultweave.llm.blocks import (
    EncodedWords,
    iter_blocks,
    make_blockwise_udf,
    lengths_to_offsets,
    configure_arrow_batch_size,
    make_struct_array,
)
from vaultweave.llm.documents import (
    DEFAULT_FIELDS,
    DocumentFields,
    materialize_and_release_shuffles,
)
from vaultweave.llm.lattice import PieceTrie
from vaultweave.llm.vocabulary import UNKNOWN_PENALTY, Vocabulary

# Additive smoothing constant for the word-level model.
SMOOTHING = 0.1

# A word is frequent if its share of tokens exceeds 1 / MAX_FREQUENT_WORDS, which bounds the number of such words.
# Frequent words within the byte limit are broadcast with their counts, so only the remaining words need a join.
MAX_FREQUENT_WORDS = 1 << 20
_MAX_FREQUENT_WORD_BYTES = 32


@dataclass(frozen=True)
class LatticeModel:
    """A fitted model. ``weights`` holds the natural log probabilities of the pieces in ``spellings``, then of EOS.

    ``lexicon`` holds the ``count`` of every training ``word``. ``documents``, ``tokens`` and ``distinct`` count the
    training documents, tokens and distinct tokens, with one EOS token per document.
    """

    spellings: list[bytes]
    weights: np.ndarray
    lexicon: DataFrame
    documents: int
    tokens: int
    distinct: int


def fit_lattice_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    steps: int = 2,
    prior_pieces: float = 1000,
    text_col: str = "text",
) -> LatticeModel:
    """Count the words in ``docs`` and fit the vocabulary's weights to them with ``steps`` EM iterations.

    The vocabulary's weights act as a prior worth ``prior_pieces`` observed pieces, and are unchanged with no steps or
    no documents. Words are split on ASCII whitespace, with A-Z lowercased. Null text is treated as empty, and
    duplicate rows are each counted.
    """
    configure_arrow_batch_size()
    texts = docs.select(column(text_col).cast("string"))
    word_counts = materialize_and_release_shuffles(
        texts.mapInArrow(_count_words, "word string, count long")
        .groupBy("word")
        .agg(_sum_column("count"))
    )
    is_eos = F.col("word").isNull()
    eos_count = F.sum(F.when(is_eos, F.col("count")))
    num_docs, num_tokens, num_distinct = word_counts.agg(
        eos_count, F.sum("count"), F.count("*")
    ).first()
    lexicon = word_counts.where(~is_eos)
    piece_bytes, log_prior = _prior_weights(vocabulary)
    weights = log_prior
    for _ in range(steps):
        expected_counts = np.append(
            _expected_piece_counts(lexicon, piece_bytes, weights[:-1]), num_docs or 0
        )
        weights = np.log(expected_counts + prior_pieces * np.exp(log_prior)) - log(
            expected_counts.sum() + prior_pieces
        )
    return LatticeModel(
        piece_bytes, weights, lexicon, num_docs or 0, num_tokens or 0, num_distinct
    )


def score_documents(
    docs: DataFrame,
    model: LatticeModel,
    fields: DocumentFields = DEFAULT_FIELDS,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    Tokens are the words plus EOS, and are known if seen in training. ``score`` is the text's log10 marginal probability,
    and ``base_score`` is its log10 probability under the word-level model. Null text is treated as empty (EOS only),
    and there is no length limit. Ids may be null or duplicated, other columns are ignored, and empty input returns
    no rows. ``frequent_words`` limits the broadcast size and does not affect the results.
    """
    is_frequent = (F.col("count") > model.tokens / frequent_words) & (
        F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        model.lexicon.where(is_frequent).toArrow()
    )
    piece_bytes = model.spellings
    weights = model.weights
    score_udf = make_blockwise_udf(
        lambda: _BlockScorer(piece_bytes, weights, broadcast_counts.value),
        _BlockScorer.SCHEMA,
    )
    scored = docs.select(
        column(fields.id).alias("id"),
        score_udf(column(fields.text).cast("string")).alias("scored"),
    )
    scored = materialize_and_release_shuffles(
        scored.select("id", "scored.*", F.monotonically_increasing_id().alias("row"))
    )

    rare_word_counts = scored.select("row", F.explode("rare_words").alias("word")).join(
        model.lexicon, "word"
    )
    rare_word_totals = rare_word_counts.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("rare_gain"),
    )
    oov_log_prob = log10(SMOOTHING / (model.tokens + SMOOTHING * (model.distinct + 1)))
    gain = (
        F.col("gain")
        + F.coalesce("rare_gain", F.lit(0))
        + log10(1 + model.documents / SMOOTHING)
    )
    return scored.join(rare_word_totals, "row", "left").select(
        F.col("id").alias(fields.id),
        "n_tokens",
        (
            F.col("known")
            + F.coalesce("rare_known", F.lit(0))
            + min(model.documents, 1)
        ).alias("n_known"),
        (F.col("n_tokens") * oov_log_prob + gain).alias("base_score"),
        "score",
    )


class _BlockScorer:
    """Computes lattice scores for a block of texts, plus the frequent words' contribution to the word-level score.

    ``gain`` is how much higher the ``known`` frequent words score than the same number of out-of-vocabulary words.
    """

    SCHEMA = (
        "n_tokens long, score double, known long, gain double, rare_words array<string>"
    )

    def __init__(
        self, piece_bytes: list[bytes], weights: np.ndarray, frequent_counts: pa.Table
    ) -> None:
        self._trie = PieceTrie(piece_bytes)
        self._weights = weights[:-1]
        self._end_weight = weights[-1]
        self._frequent = frequent_counts["word"].combine_chunks()
        self._gains = np.append(
            np.log10(1 + frequent_counts["count"].to_numpy() / SMOOTHING), 0
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(texts)
        block_scores = [
            lattice.log_likelihoods(self._weights)
            for lattice in self._trie.lattices(words.distinct)
        ]
        log_likelihoods = np.concatenate([[], *block_scores])[words.codes]
        gains = self._gains[
            pc.index_in(words.distinct, self._frequent).fill_null(-1).to_numpy()
        ][words.codes]
        is_rare = gains == 0
        num_words = np.bincount(words.rows, minlength=len(texts))
        num_rare = np.bincount(words.rows[is_rare], minlength=len(texts))
        rare_words = words.distinct.take(words.codes[is_rare])
        return make_struct_array(
            n_tokens=num_words + 1,
            score=(
                np.bincount(words.rows, log_likelihoods, len(texts)) + self._end_weight
            )
            / log(10),
            known=num_words - num_rare,
            gain=np.bincount(words.rows, gains, len(texts)).astype(float),
            rare_words=pa.ListArray.from_arrays(
                pa.array(lengths_to_offsets(num_rare), pa.int32()), rare_words
            ),
        )


def _count_words(batches):
    """Yield the word counts of each block. EOS tokens, one per text, are counted under a null word."""
    for batch in batches:
        for texts in iter_blocks(batch.column(0)):
            words = EncodedWords.of(texts)
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )
            yield pa.record_batch(
                {"word": pa.nulls(1, words.distinct.type), "count": [len(texts)]}
            )


def _prior_weights(vocabulary: Vocabulary) -> tuple[list[bytes], np.ndarray]:
    """Return the pieces' bytes and log probabilities, adding a fallback piece for every byte and a final EOS weight.

    Merge priorities are converted to probabilities using Zipf's law. EOS starts with the highest piece probability.
    """
    scores = {piece.encode(): score for piece, (_, score) in vocabulary.pieces.items()}
    if vocabulary.by_merges:
        scores = {
            piece: -log(rank)
            for rank, piece in enumerate(
                sorted(scores, key=scores.get, reverse=True), start=1
            )
        }
    fallback_score = min(scores.values(), default=0) - UNKNOWN_PENALTY
    scores = {**{bytes([byte]): fallback_score for byte in range(256)}, **scores}
    weights = np.array([*scores.values(), max(scores.values())], float)
    return list(scores), weights - np.logaddexp.reduce(weights)


def _expected_piece_counts(
    lexicon: DataFrame, piece_bytes: list[bytes], weights: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts over the training words (the E-step). Only one total per piece is collected."""

    def count_pieces_in_partition(batches):
        trie = PieceTrie(piece_bytes)
        expected_counts = np.zeros(len(piece_bytes))
        for batch in batches:
            word_counts = batch["count"].to_numpy()
            for lattice in trie.lattices(batch["word"]):
                expected_counts += lattice.expected_uses(
                    weights, word_counts[: len(lattice)]
                )
                word_counts = word_counts[len(lattice) :]
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts > 0],
            }
        )

    totals = (
        lexicon.mapInArrow(count_pieces_in_partition, "piece long, uses double")
        .groupBy("piece")
        .agg(_sum_column("uses"))
        .toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(piece_bytes)
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)
