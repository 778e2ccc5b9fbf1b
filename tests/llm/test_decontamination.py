"""Test spaced-seed decontamination against a brute-force comparison of all word windows."""

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_numbered_documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, capture_executed_plans, make_df, settings
from vaultweave import tuning
from vaultweave.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contamination,
)
from vaultweave.llm.sieve import sieve

BENCHMARK_ITEM = generate_random_text(Random(1), 13)


def items(rows):
    return make_df("item_id long, text string", rows)


def brute_force_overlaps(text, item_texts):
    words = re.findall(r"\w+", text.lower())
    overlaps = []
    for item_id, item_words in enumerate(item_text.split() for item_text in item_texts):
        windows = [
            (doc_start, mismatches)
            for doc_start in range(len(words) - 12)
            for item_start in range(len(item_words) - 12)
            if (
                mismatches := sum(
                    words[doc_start + i] != item_words[item_start + i]
                    for i in range(13)
                )
            )
            <= 2
        ]
        if windows:
            overlaps.append(
                (
                    item_id,
                    windows[0][0],
                    windows[-1][0] + 12,
                    min(mismatches for _, mismatches in windows),
                )
            )
    return overlaps


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_overlaps_match_brute_force(broadcast_limit):
    rng = Random(2)
    texts, item_texts = (
        [" ".join(rng.choices("abc", k=30)) for _ in range(count)] for count in (150, 8)
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = (
            flag_contamination(
                make_numbered_documents(texts), items(list(enumerate(item_texts)))
            )
            .orderBy("doc_id")
            .collect()
        )
    assert [list(map(tuple, row.overlaps)) for row in actual] == [
        brute_force_overlaps(text, item_texts) for text in texts
    ]
    assert 10 < sum(row.contaminated for row in actual) < 140


def test_flags_two_substitutions_but_not_three():
    patterns = [*combinations(range(13), 2), *combinations(range(13), 3)]
    words = BENCHMARK_ITEM.split()
    texts = [
        " ".join(
            "other" if i in edit_positions else word for i, word in enumerate(words)
        )
        for edit_positions in patterns
    ]
    flagged_df = flag_contamination(
        make_numbered_documents(texts), items([(1, BENCHMARK_ITEM)])
    ).select("doc_id", "contaminated")
    assert_rows_equal(
        flagged_df,
        [
            (doc_id, len(edit_positions) == 2)
            for doc_id, edit_positions in enumerate(patterns)
        ],
    )


def test_detects_item_at_end_of_long_text_ignoring_case_and_punctuation():
    text = (
        generate_random_text(Random(3), 200_000)
        + "\n"
        + BENCHMARK_ITEM.upper().replace(" ", ",\n")
    )
    (row,) = flag_contamination(
        make_numbered_documents([text]), items([(7, BENCHMARK_ITEM)])
    ).collect()
    assert list(map(tuple, row.overlaps)) == [(7, 200_000, 200_012, 0)]


def test_short_items_need_full_length_match_and_items_below_min_words_are_ignored():
    texts = [
        "z a b c d e f g h z",
        "z a b c d e f g z z",
        "yes no",
        "z a b c d e f z z z",
        "z a b c d e f g",
    ]
    clean_df = drop_contaminated(
        make_numbered_documents(texts), items([(1, "a b c d e f g h"), (2, "yes no")])
    )
    assert_rows_equal(clean_df.select("doc_id"), [(2,), (3,), (4,)])


def test_allowed_substitutions_depend_on_item_length():
    item_texts = {
        num_words: generate_random_text(Random(num_words), num_words)
        for num_words in range(3, 14)
    }
    texts, expected = [], []
    for num_words, item_text in item_texts.items():
        max_substitutions = 2 if num_words == 13 else 1 if num_words >= 7 else 0
        # Generate synthetic copies of the item with up to two substituted words.
        for edit_positions in (
            pattern
            for count in range(3)
            for pattern in combinations(range(num_words), count)
        ):
            texts.append(
                "so "
                + " ".join(
                    "other" if i in edit_positions else word
                    for i, word in enumerate(item_text.split())
                )
            )
            expected.append(
                [(num_words, 1, num_words, len(edit_positions))]
                if len(edit_positions) <= max_substitutions
                else []
            )
    actual = (
        flag_contamination(
            make_numbered_documents(texts), items(list(item_texts.items()))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.overlaps)) for row in actual] == expected


def test_min_words_is_configurable_and_skipped_items_are_logged(caplog):
    docs = make_numbered_documents(["so yes no", "maybe", "yes"])
    benchmark = items([(1, "yes no"), (2, "Maybe"), (3, None)])
    assert_rows_equal(
        drop_contaminated(docs, benchmark, SpacedSeeds(min_words=1)), [(2, "yes")]
    )
    assert "not searched" not in caplog.text
    assert drop_contaminated(docs, benchmark).count() == 3
    assert "2 benchmark items have fewer than 3 words" in caplog.text


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_handles_nulls_empty_input_and_duplicate_rows(broadcast_keys):
    benchmark = items(
        [(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), (2, None), (3, "")]
    )
    clean_rows = [(1, None), (2, ""), (None, "fine"), (4, "fine"), (4, "fine")]
    docs = documents(
        [*clean_rows, (None, BENCHMARK_ITEM), (4, BENCHMARK_ITEM), (4, BENCHMARK_ITEM)]
    )
    with settings({tuning.MAX_BROADCAST_KEYS.setting: broadcast_keys}):
        assert_rows_equal(drop_contaminated(docs, benchmark), clean_rows)
    assert_rows_equal(
        flag_contamination(docs, benchmark).select(F.size("overlaps")),
        [(0,)] * 5 + [(1,)] * 3,
    )
    assert drop_contaminated(docs, items([])).count() == 8
    assert flag_contamination(documents([]), benchmark).count() == 0


def test_preserves_extra_columns_and_uses_no_python_udfs(spark):
    docs = with_conflicting_columns(make_numbered_documents([BENCHMARK_ITEM, "fine"]))
    benchmark = with_conflicting_columns(items([(1, BENCHMARK_ITEM)]))
    assert_conflicting_columns_preserved(drop_contaminated(docs, benchmark))
    plans = capture_executed_plans(
        spark,
        lambda: assert_conflicting_columns_preserved(
            flag_contamination(docs, benchmark), ["overlaps"]
        ),
    )
    assert "xxhash64" in plans and "Python" not in plans and "InArrow" not in plans


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))


def test_sieve_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = sieve(
        spark.range(300_000),
        F.xxhash64("id"),
        spark.range(100_000).select(F.xxhash64("id").alias("hash")),
    )
    assert filtered_df.where("id < 100000").count() == 100_000
    assert filtered_df.where("id >= 100000").count() < 100
