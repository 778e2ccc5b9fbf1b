"""Test winnowing-based line deduplication against a brute-force search of all runs of consecutive lines."""

from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_numbered_documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, capture_executed_plans
from vaultweave.llm.line_runs import (
    BOILERPLATE_RULE,
    RunRule,
    drop_repeated_runs,
    remove_repeated_runs,
)


def brute_force_line_dedup(texts, rule):
    seen, results = set(), []
    doc_frequencies = Counter(
        line
        for text in texts
        for line in {line.strip(" \t\r") for line in text.split("\n")}
    )
    frequent_runs = {
        (line,)
        for line, count in doc_frequencies.items()
        if rule.min_documents and count >= rule.min_documents
    }
    for text in texts:
        lines = text.split("\n")
        nonblank_lines = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for start in range(len(nonblank_lines)):
            for end in range(start, len(nonblank_lines)):
                run = tuple(line for _, line in nonblank_lines[start : end + 1])
                meets_min_length = (
                    len(run) >= rule.min_lines or sum(map(len, run)) >= rule.min_chars
                )
                if run in seen and (meets_min_length or run in frequent_runs):
                    removed.update(
                        range(nonblank_lines[start][0], nonblank_lines[end][0] + 1)
                    )
                seen.add(run)
        results.append(
            (
                "\n".join(
                    line for line_no, line in enumerate(lines) if line_no not in removed
                ),
                sorted(removed),
            )
        )
    return results


@pytest.mark.parametrize(
    "rule",
    [RunRule(), RunRule(3, 100), RunRule(1, 100), RunRule(4, 12), RunRule(5, 1000)],
)
def test_winnowing_matches_brute_force(rule):
    rng = Random(1)
    lines = [
        "a",
        " a\r",
        "bb",
        "ccc",
        "é" * 7,
        "e" * 60,
        "f" * 45,
        "g" * 100,
        "",
        " \t",
        *map(str, range(4)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(250)]
    actual = (
        remove_repeated_runs(make_numbered_documents(texts).repartition(5), rule)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_lines) for row in actual] == brute_force_line_dedup(
        texts, rule
    )


@pytest.mark.parametrize("rule", [BOILERPLATE_RULE, RunRule(4, 50, 6)])
def test_deduplicates_short_lines_that_meet_document_frequency_threshold(rule):
    rng = Random(2)
    lines = ["", *(str(i) * rng.choice([1, 1, 9]) for i in range(600))]
    weights = [1 / rank for rank in range(1, len(lines) + 1)]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randrange(25))) for _ in range(250)
    ]
    actual = (
        remove_repeated_runs(make_numbered_documents(texts).repartition(5), rule)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_lines) for row in actual] == brute_force_line_dedup(
        texts, rule
    )


@pytest.mark.parametrize(
    ("footer", "holders"),
    [("Top", 30), ("Home\nContact", 2), ("All rights reserved.", 2)],
)
def test_deduplicates_shared_footer_and_leaves_clean_documents_unchanged(
    footer, holders
):
    # Pages and footers are synthetic test data.
    bodies = [generate_random_text(Random(seed), 8) for seed in range(40)]
    texts = [f"{body}\n{footer}" for body in bodies[:holders]] + bodies[holders:]
    assert_rows_equal(
        drop_repeated_runs(make_numbered_documents(texts)),
        list(enumerate([texts[0], *bodies[1:]])),
    )


def test_document_frequency_ignores_duplicate_rows_and_repeats_within_a_document():
    rows = [(1, "Yes\n1\nYes\n2\nYes\n3\nYes"), *[(2, "Yes\n4")] * 4]
    assert_rows_equal(drop_repeated_runs(documents(rows)), rows)


def test_detects_duplicate_run_whose_lines_first_occur_separately():
    texts = ["a\n1\nb\n2\nc", "x\na\nb\nc", "a\nb\nc\ny"]
    assert_rows_equal(
        drop_repeated_runs(make_numbered_documents(texts)),
        [(0, texts[0]), (1, texts[1]), (2, "y")],
    )


def test_deduplicates_passage_over_fifty_words_but_keeps_short_line():
    passage = " ".join("a" * 51)
    deduped_df = drop_repeated_runs(
        make_numbered_documents([f"Home\n1\n{passage}", f"Home\n2\n{passage}", passage])
    )
    assert_rows_equal(deduped_df, [(0, f"Home\n1\n{passage}"), (1, "Home\n2")])


def test_handles_nulls_empty_texts_and_duplicate_rows():
    run = "a\nb\nc"
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (None, run),
        (4, f"{run}\nd"),
        (4, f"{run}\nd"),
        (4, "e"),
        (None, None),
    ]
    assert_rows_equal(
        drop_repeated_runs(documents(rows)), [*rows[:4], (4, "d"), (4, "d"), *rows[6:]]
    )
    assert remove_repeated_runs(documents([])).count() == 0


def test_deduplicates_long_text_without_truncation():
    half = "\n".join(f"{i} {generate_random_text(Random(i), 2)}" for i in range(30_000))
    assert_rows_equal(
        drop_repeated_runs(make_numbered_documents([f"{half}\n{half}\nend"])),
        [(0, f"{half}\nend")],
    )


def test_preserves_extra_columns_and_uses_no_python_udfs(spark):
    docs = with_conflicting_columns(make_numbered_documents(["a\nb\nc", "a\nb\nc\nd"]))
    assert drop_repeated_runs(docs).columns == docs.columns
    plans = capture_executed_plans(
        spark, lambda: assert_conflicting_columns_preserved(remove_repeated_runs(docs))
    )
    assert "xxhash64" in plans and "Python" not in plans and "InArrow" not in plans
