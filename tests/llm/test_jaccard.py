"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from random import Random

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_numbered_documents,
    plain_words,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from vaultweave.llm.jaccard import drop_near_duplicates, find_similar_documents
from vaultweave.llm.jaccard_meetings import TilingOptions
from vaultweave.llm.shingles import JaccardThreshold


def brute_force_components(texts, width, percent):
    shingle_sets = [
        (
            {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
            if words
            else set()
        )
        for words in map(plain_words, texts)
    ]
    neighbours = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root_id in range(len(texts)):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(neighbours[doc_id]),
        )
        for doc_id in range(len(texts))
    ]


def make_mixed_corpus():
    """Generate borderline near duplicates, a chain of overlapping texts, exact duplicates, templated texts and boilerplate."""
    rng = Random(4)
    original = generate_random_text(rng, 90)
    template = generate_random_text(rng, 40)
    footer = generate_random_text(rng, 25)
    texts = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(120)]
    chain_words = generate_random_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{template} {generate_random_text(rng, rng.randrange(9))}" for _ in range(40)
    ]
    texts += [
        f"{generate_random_text(rng, rng.randrange(12))}\n{footer}" for _ in range(40)
    ]
    texts += [" ".join(rng.choices("aAbÉé", k=rng.randrange(8))) for _ in range(80)]
    texts += rng.choices(texts, k=40)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "tiling"),
    [
        (5, 80, TilingOptions()),
        (5, 80, TilingOptions(sets=7, bundles=90, orders=4)),
        (2, 55, TilingOptions(sets=40)),
        (3, 100, TilingOptions()),
    ],
)
def test_counts_each_similar_pair_exactly_once(width, percent, tiling):
    texts = make_mixed_corpus()
    result_df = find_similar_documents(
        make_numbered_documents(texts).repartition(4),
        JaccardThreshold(width, percent),
        tiling=tiling,
    )
    assert_rows_equal(result_df, brute_force_components(texts, width, percent))


@pytest.mark.parametrize(("percent", "band"), [(80, 3), (80, 25), (88, 10)])
def test_skipping_intra_component_edges_preserves_connectivity(percent, band):
    texts = make_mixed_corpus()
    deduped_df = drop_near_duplicates(
        make_numbered_documents(texts),
        JaccardThreshold(5, percent),
        tiling=TilingOptions(sets=band),
    )
    assert_rows_equal(
        deduped_df.select("doc_id"),
        {(root_id,) for _, _, root_id, _ in brute_force_components(texts, 5, percent)},
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated():
    words = generate_random_text(Random(5), 104).split()
    long_text = generate_random_text(Random(6), 150_000)
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        long_text,
        f"{long_text} end",
        long_text[: len(long_text) // 2],
    ]
    assert_rows_equal(
        find_similar_documents(make_numbered_documents(texts)),
        brute_force_components(texts, 5, 80),
    )


def test_handles_nulls_empty_texts_and_duplicate_rows():
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (4, "A b"),
        (None, "a\tb"),
        (5, "c"),
        (5, "d"),
        (None, "e"),
    ]
    rows += [(6, "f"), (6, "f")]
    docs = with_conflicting_columns(documents(rows))
    singletons = [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (5, 1, 5, 0),
        (5, 1, 5, 0),
        (None, 1, None, 0),
    ]
    assert_rows_equal(
        find_similar_documents(docs),
        [*singletons, *[(4, 1, 4, 2), (6, 1, 6, 1)] * 2, (None, 1, 4, 2)],
    )
    deduped_df = drop_near_duplicates(docs)
    assert_conflicting_columns_preserved(deduped_df)
    assert_rows_equal(deduped_df.select("doc_id", "text"), rows[:3] + rows[5:-1])


def test_handles_empty_input():
    assert drop_near_duplicates(documents([])).count() == 0
