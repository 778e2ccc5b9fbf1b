"""Test the shared-prefix Viterbi tokenizer against SentencePiece and brute-force segmentation."""

import os
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    TOY_SCORES,
    TOY_VOCABULARY,
    assert_conflicting_columns_preserved,
    documents,
    make_numbered_documents,
    generate_random_text,
    enumerate_segmentations,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan, make_df
from vaultweave.llm import jobs
from vaultweave.llm.pieces import PieceTokenizer, decode, encode
from vaultweave.llm.vocabulary import (
    DEFAULT_MODEL,
    SPACE_MARK,
    UNKNOWN_TEXT,
    Vocabulary,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    " " * 37 + "x",
    "a\n\tb\r\n",
    "<s></s><0x41>",
    "日本語 🙂 ﬁ\x00",
    "aaaaaaaaaaa",
    "=" * 70,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def coder(vocabulary):
    return PieceTokenizer(vocabulary)


def test_corpus_token_ids_match_sentencepiece(spark, corpus_dir, library):
    texts = dict(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    encoded_rows = jobs.sentence_pieces(spark, corpus_dir).collect()
    assert {row.doc_id: row.token_ids for row in encoded_rows} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded_rows
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    strategies.lists(
        strategies.text()
        | strategies.text(" \nabest.-=é")
        | strategies.sampled_from(EDGE_CASE_TEXTS)
    )
)
def test_arbitrary_text_round_trips_and_matches_sentencepiece(coder, library, texts):
    encoded = coder.encode(pa.array(texts, pa.string()))
    assert coder.decode(encoded).to_pylist() == texts
    for text, token_ids in zip(texts, encoded.to_pylist(), strict=True):
        assert SPACE_MARK in text or token_ids == library.encode(text)


def test_unigram_model_selects_highest_scoring_segmentation():
    words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("abc", repeat=length)
    ]
    scores = list(TOY_SCORES.values())
    for word, token_ids in zip(
        words,
        PieceTokenizer(TOY_VOCABULARY).encode(pa.array(words)).to_pylist(),
        strict=True,
    ):
        best_score = max(
            sum(map(TOY_SCORES.get, pieces))
            for pieces in enumerate_segmentations(" " + word, TOY_SCORES)
        )
        assert sum(scores[token_id - 1] for token_id in token_ids) == pytest.approx(
            best_score
        )


def test_unigram_model_file_matches_sentencepiece_best_path(library, tmp_path):
    # The appended bytes override the model type to unigram, so piece scores are summed.
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(library.serialized_model_proto() + b"\x12\x02\x18\x01")
    texts = [
        "internationalization of the hello world",
        "unbelievable, unbelievably\nunbelieved",
        "détente naïve",
    ]
    token_ids = (
        PieceTokenizer(Vocabulary.load(str(model_path)))
        .encode(pa.array(texts))
        .to_pylist()
    )
    unigram_processor = SentencePieceProcessor(model_file=str(model_path))
    assert (
        token_ids
        == [unigram_processor.nbest_encode_as_ids(text, 2)[0] for text in texts]
        != library.encode(texts)
    )


def test_unknown_character_fails_round_trip_without_byte_fallback():
    encoded_df = encode(make_numbered_documents(["ab c", "az"]), TOY_VOCABULARY)
    assert_rows_equal(
        encoded_df.select("doc_id", "round_trip"), [(0, True), (1, False)]
    )


def test_edge_case_rows_round_trip_through_spark(vocabulary):
    long_text = generate_random_text(Random(1), 100_000) + "ab" * 50_000
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, f"a{SPACE_MARK}b", long_text]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = encode(with_conflicting_columns(documents(rows)), vocabulary)
    assert_conflicting_columns_preserved(encoded_df, ["token_ids"])
    assert (
        encoded_df.where("not round_trip or isnull(text) != isnull(token_ids)").count()
        == 0
    )
    assert_rows_equal(
        decode(encoded_df.drop("text"), vocabulary).select("doc_id", "text"), rows
    )
    assert decode(encode(documents([]), vocabulary), vocabulary).count() == 0


def test_decode_handles_control_and_invalid_token_ids(vocabulary):
    tokens_df = make_df(
        "token_ids array<int>",
        [([1, 2],), ([None],), ([-5, 99_999],), ([vocabulary.byte_ids[0xFF]],)],
    )
    unknown = UNKNOWN_TEXT.lstrip()
    assert [row.text for row in decode(tokens_df, vocabulary).collect()] == [
        "",
        unknown,
        unknown + UNKNOWN_TEXT,
        "\ufffd",
    ]


def test_encodes_each_text_once_without_shuffle(spark, corpus_dir):
    plan = get_final_plan(jobs.sentence_pieces(spark, corpus_dir))
    assert plan.count("by_block(") == 1 and "Exchange" not in plan


def test_vocabulary_rejects_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="next"):
        Vocabulary({"of the": (1, -1.5)})
