"""Test lattice likelihood scores against a brute-force enumeration of all segmentations."""

from collections import Counter
from math import exp, log10, prod

import pytest

from tests.llm.corpus import (
    TOY_VOCABULARY,
    documents,
    make_numbered_documents,
    plain_words,
    enumerate_segmentations,
    with_conflicting_columns,
)
from vaultweave.llm.likelihood import fit_lattice_model, score_documents

TRAINING_TEXTS = ["abc ab a", "ABC\tcab\n", "", None, "bc abcabc é", "abc ab a"]
SCORING_TEXTS = [*TRAINING_TEXTS, "unseen É abcabcab", " \x0b\x0c ", "a\u00a0b"]


def get_piece_probabilities(model):
    return dict(zip([*model.spellings, "end"], map(exp, model.weights), strict=True))


def enumerate_lattice_paths(word, piece_probs):
    return [
        (pieces, prod(map(piece_probs.get, pieces)))
        for pieces in enumerate_segmentations(f" {word}".encode(), piece_probs)
    ]


def brute_force_likelihood(text, model):
    piece_probs = get_piece_probabilities(model)
    counts = Counter(
        token
        for training_text in TRAINING_TEXTS
        for token in [*plain_words(training_text), None]
    )
    tokens = [*plain_words(text), None]
    base_score = sum(
        log10((counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
        for token in tokens
    )
    score = log10(piece_probs["end"]) + sum(
        log10(sum(p for _, p in enumerate_lattice_paths(word, piece_probs)))
        for word in tokens[:-1]
    )
    return len(tokens), sum(token in counts for token in tokens), base_score, score


@pytest.fixture(scope="module")
def model():
    return fit_lattice_model(
        with_conflicting_columns(make_numbered_documents(TRAINING_TEXTS)).repartition(
            3
        ),
        TOY_VOCABULARY,
    )


@pytest.mark.parametrize("frequent_words", [1, 8, 1000])
def test_scores_match_brute_force_regardless_of_broadcast_size(model, frequent_words):
    scored_rows = (
        score_documents(
            make_numbered_documents(SCORING_TEXTS), model, frequent_words=frequent_words
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(scored_rows, SCORING_TEXTS, strict=True):
        assert row[1:] == pytest.approx(brute_force_likelihood(text, model))


def test_weights_initialize_from_vocabulary_and_em_step_uses_expected_counts():
    initial_probs = get_piece_probabilities(
        fit_lattice_model(
            make_numbered_documents(TRAINING_TEXTS), TOY_VOCABULARY, steps=0
        )
    )
    assert initial_probs[b"a"] / initial_probs[b"ab"] == pytest.approx(exp(-1.7 + 3.1))
    expected_counts = Counter(
        {piece: 5 * prob for piece, prob in initial_probs.items()}
    )
    expected_counts["end"] += len(TRAINING_TEXTS)
    for word in (word for text in TRAINING_TEXTS for word in plain_words(text)):
        for pieces, p in enumerate_lattice_paths(word, initial_probs):
            for piece in pieces:
                expected_counts[piece] += p / sum(
                    p for _, p in enumerate_lattice_paths(word, initial_probs)
                )
    updated_probs = get_piece_probabilities(
        fit_lattice_model(
            make_numbered_documents(TRAINING_TEXTS),
            TOY_VOCABULARY,
            steps=1,
            prior_pieces=5,
        )
    )
    assert updated_probs == pytest.approx(
        {
            piece: count / expected_counts.total()
            for piece, count in expected_counts.items()
        }
    )


def test_scores_rows_with_null_or_duplicate_ids_independently(model):
    rows = [(None, "abc"), (1, "cab cab"), (1, "cab cab"), (1, None)]
    scored_rows = score_documents(
        with_conflicting_columns(documents(rows)), model, frequent_words=1
    ).collect()
    assert Counter((row.doc_id, row.n_known) for row in scored_rows) == {
        (None, 2): 1,
        (1, 3): 2,
        (1, 1): 1,
    }


def test_very_long_texts_and_words_do_not_underflow(model):
    scored_rows = (
        score_documents(
            make_numbered_documents(["abc " * 300_000, "c" * 20_000]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    eos_score = brute_force_likelihood("", model)[3]
    piece_probs = get_piece_probabilities(model)
    assert scored_rows[0].score == pytest.approx(
        eos_score + 300_000 * (brute_force_likelihood("abc", model)[3] - eos_score)
    )
    assert scored_rows[1].score == pytest.approx(
        eos_score + log10(piece_probs[b" "]) + 20_000 * log10(piece_probs[b"c"])
    )


def test_handles_empty_input(model):
    assert score_documents(documents([]), model).count() == 0
    (row,) = score_documents(
        make_numbered_documents(["a b"]),
        fit_lattice_model(documents([]), TOY_VOCABULARY),
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0
