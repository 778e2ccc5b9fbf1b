"""Synthetic document builders and shared helpers for the brute-force reference implementations."""

import re

from pyspark.sql import functions as F

from tests.support import make_df
from vaultweave.llm.vocabulary import Vocabulary

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "id document row rows size count words seed score host spans numbers overlaps token_ids a.b".split()

# Toy unigram vocabulary with log probabilities. Most words have multiple segmentations.
TOY_SCORES = {
    " ": -2.1,
    "a": -1.7,
    "b": -2.3,
    "c": -3.9,
    " a": -2.9,
    "ab": -3.1,
    "bc": -4.3,
    "abc": -5.7,
    " ab": -6.7,
}
TOY_VOCABULARY = Vocabulary(
    {
        piece: (token_id, score)
        for token_id, (piece, score) in enumerate(TOY_SCORES.items(), 1)
    }
)


def documents(rows):
    return make_df("doc_id long, text string", rows)


def make_numbered_documents(texts):
    return documents(list(enumerate(texts)))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result_df, overwritten_columns=()):
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in overwritten_columns
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {row[name] for row in result_df.collect() for name in preserved_columns} == {
        "mine"
    }


def generate_random_text(rng, num_words):
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(num_words))


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(3)}"
    return " ".join(words)


def plain_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in pieces:
            yield from (
                [text[:end], *rest]
                for rest in enumerate_segmentations(text[end:], pieces)
            )
