"""Test fuzzy name matching and duplicate scoring. All names and contact details defined here are synthetic."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df
from vaultweave.jobs.marts.same_as import same_as_match_model
from vaultweave.operators import duplicates
from vaultweave.operators.near_names import find_fuzzy_pairs


def is_one_edit_apart(a, b):
    shorter, longer = sorted([a, b], key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def assert_finds_all_pairs(names):
    normalized_names = {
        key: name.strip(" ").upper()
        for key, name in enumerate(names)
        if name and name.strip(" ")
    }
    expected = [
        (left_key, right_key, int(a != b))
        for (left_key, a), (right_key, b) in combinations(normalized_names.items(), 2)
        if a == b or is_one_edit_apart(a, b)
    ]
    df = make_df("id bigint, name string", [*enumerate(names), *enumerate(names[:9])])
    assert_rows_equal(find_fuzzy_pairs(df, key="id", name="name"), expected)


def test_fuzzy_pairs_match_brute_force_comparison():
    rng = random.Random(1)
    names = ["".join(rng.choices("aAbß \t📦", k=rng.randrange(8))) for _ in range(400)]
    assert_finds_all_pairs([None, None, *names])


def test_detects_single_edit_at_any_position_in_long_name():
    name = "".join(random.Random(2).choices("abc", k=3000))
    edits = [("x", 0), ("", 1), ("x", 1)]
    variants = [
        name[:i] + inserted + name[i + delete_count :]
        for i in (0, 999, 1000, 2999)
        for inserted, delete_count in edits
    ]
    assert_finds_all_pairs([name, name + "x", name[:10] + "xx" + name[12:], *variants])


def test_emits_each_pair_once_when_name_frequency_exceeds_tile_size():
    assert_finds_all_pairs(["unknown"] * 300 + ["unknwn"] * 3)


@pytest.fixture(scope="module")
def planted():
    """Return scored pairs, match weights and ground-truth pairs for 1,500 entities, 200 of which have a duplicate.

    Some unrelated entities share a phone number, and about a third of all records share a placeholder name.
    A placeholder contact is similarly common.
    """
    rng = random.Random(3)

    def generate_word():
        return "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3))

    records = [
        (key, f"{generate_word()} {generate_word()}", rng.choice("ABCDEFGH"))
        for key in range(1500)
    ]
    contacts = [(key, f"mail {key}") for key in range(1500)] + [
        (key, f"phone {key // 2}") for key in range(1000, 1200)
    ]
    for key, name, country in records[:200]:
        typo_index = rng.randrange(len(name))
        name_variant = rng.choice(
            [name.upper(), name[:typo_index] + name[typo_index + 1 :]]
        )
        records.append(
            (2000 + key, name_variant, country if rng.random() < 0.9 else None)
        )
        if rng.random() < 0.6:
            contacts.append((2000 + key, f"mail {key}"))
    records += [
        (key, "Walk-in Customer", rng.choice("ABCDEFGH")) for key in range(3000, 3850)
    ]
    records.append((9000, None, None))
    contacts += [(key, "front desk") for key in range(3000, 3850, 2)] + [
        (key, "front desk") for key in range(300, 900)
    ]
    pairs_df, weights = duplicates.score_candidate_pairs(
        make_df("id bigint, name string, country string", records + records[:50]),
        make_df("id bigint, contact string", contacts + [(9999, "mail 1")]),
        key="id",
    )
    return pairs_df.collect(), weights, {(key, 2000 + key) for key in range(200)}


def test_unsupervised_matching_has_high_precision_and_recall(planted):
    pairs, _, true_pairs = planted
    predicted_pairs = {
        (pair.low, pair.high) for pair in pairs if pair.confidence >= 0.5
    }
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(predicted_pairs)


def test_rare_values_have_higher_match_weight_than_common_values(spark, planted):
    def get_weight(field, level, frequency=0.0):
        return (
            spark.range(1)
            .select(planted[1].field_weight(field, F.lit(level), F.lit(frequency)))
            .first()[0]
        )

    same_name = ("name", duplicates.SAME_NAME)
    same_contact = ("contact", duplicates.SAME_CONTACT)
    assert (
        get_weight(*same_name)
        > get_weight("country", duplicates.SAME_COUNTRY)
        > 0
        > get_weight("name", duplicates.NONE)
    )
    assert get_weight("name", duplicates.NEAR_NAME) > get_weight(*same_name, 1 / 3)
    assert get_weight(*same_contact) > get_weight(*same_contact, 1 / 3)


def test_confidence_decreases_smoothly_with_name_frequency():
    rng = random.Random(4)

    def generate_name():
        return " ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(2))

    groups = [(group_size, generate_name()) for group_size in range(2, 31)]
    records = [
        (1000 * group_size + i, name, "A")
        for group_size, name in groups
        for i in range(group_size)
    ]
    background_records = [
        (generate_name(), rng.choice("ABCDEFGH")) for _ in range(2000)
    ]
    records += [
        (100_000 + i, *record)
        for i, record in enumerate(background_records + background_records[:200])
    ]
    empty_contacts_df = make_df("id bigint, contact string", [])
    pairs_df, _ = duplicates.score_candidate_pairs(
        make_df("id bigint, name string, country string", records),
        empty_contacts_df,
        key="id",
    )
    confidences = [
        pair.confidence
        for pair in pairs_df.where("high = low + 1 and low < 100000")
        .orderBy("low")
        .collect()
    ]
    confidence_drops = [
        previous - current for previous, current in pairwise(confidences)
    ]
    assert min(confidences[:4]) > 0.9 and len(confidence_drops) == 28
    assert (
        0 < min(confidence_drops)
        and max(confidence_drops) < 0.2
        and confidence_drops[20 - 2] < 0.02
    )


def test_match_job_assigns_master_keys_and_ingests_newer_extract(
    spark, data_root, tmp_path
):
    initial_dir = tmp_path / "earlier"
    for table in ("customer_extract.parquet", "contact_extract.parquet"):
        extracts_df = spark.read.parquet(str(data_root / "sf0.01" / table))
        extracts_df.where(
            "extract_date = '2025-03-01' and c_custkey % 2 = 0"
        ).write.parquet(str(initial_dir / table))
    initial_count = same_as_match_model(
        spark, str(initial_dir), str(tmp_path / "vault")
    ).count()
    pairs = same_as_match_model(
        spark, str(data_root / "sf0.01"), str(tmp_path / "vault")
    ).collect()
    assert len(pairs) > initial_count and all(pair.confidence >= 0.5 for pair in pairs)
    assignments = {
        (key, pair.master_custkey)
        for pair in pairs
        for key in (pair.left_custkey, pair.right_custkey)
    }
    assert len(dict(assignments)) == len(assignments) and all(
        dict(assignments)[master] == master <= key for key, master in assignments
    )


def test_high_frequency_value_adds_few_candidate_pairs_per_record(planted):
    assert len(planted[0]) < 3 * 2551


@pytest.mark.parametrize("count", [0, 1, 2])
def test_matching_handles_empty_and_tiny_inputs(count):
    records_df = make_df(
        "id bigint, name string, country string",
        [(key, "Same", "A") for key in range(count)],
    )
    pairs_df, _ = duplicates.score_candidate_pairs(
        records_df, make_df("id bigint, contact string", []), key="id"
    )
    assert [0 <= pair.confidence <= 1 for pair in pairs_df.collect()] == [True] * (
        count // 2
    )
