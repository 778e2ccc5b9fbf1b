"""Test that pseudonymization round-trips exactly. All numbers, addresses and keys are synthetic."""

import ipaddress
import re
from datetime import datetime
from random import Random

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from vaultweave.llm import jobs
from vaultweave.llm.feistel import FeistelPermutation
from vaultweave.llm.pseudonyms import pseudonymize, depseudonymize

SECRET_KEY = b"made-up test key"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "192.0.2.17": "ip_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "+1 (202) 555-0143": "phone",
    "+1 202 155 0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "Ada.L-78@mail3.example.com": "email",
    "ada.l-78@mail3.example.com": "email",
}
INVALID = "4111111111111112 DE88370400440532013000 666-45-6789 256.1.1.1 1.2.3.4.5 2023-02-29 v 2.0 x192.0.2.1 @home"


def get_pseudonyms(values, key=SECRET_KEY):
    rows = (
        pseudonymize(make_numbered_documents([f"é {value}." for value in values]), key)
        .orderBy("doc_id")
        .collect()
    )
    return {value: row for value, row in zip(values, rows, strict=True)}


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 256, 1000])
def test_step_is_invertible_permutation_without_fixed_points(size):
    permutation = FeistelPermutation(SECRET_KEY, "test", size)
    permuted = [permutation.step(value, 1) for value in range(size)]
    assert (
        sorted(permuted)
        == [permutation.step(value, -1) for value in permuted]
        == list(range(size))
    )
    assert size == 1 or all(new != old for old, new in enumerate(permuted))


def test_pseudonyms_are_valid_and_preserve_format():
    pseudonyms = {}
    for value, row in get_pseudonyms(PII_SAMPLES).items():
        ((pii_type, start, end, pseudonyms[value]),) = row.spans
        assert (pii_type, row.text[start:end], shape(row.text)) == (
            PII_SAMPLES[value],
            pseudonyms[value],
            shape(f"é {value}."),
        )
        assert pseudonyms[value] != value
    assert passes_luhn(pseudonyms["4111111111111111"])
    iban = pseudonyms["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    ipaddress.ip_address(pseudonyms["192.0.2.17"])


def test_pseudonyms_are_consistent_across_formats():
    pseudonyms = {
        value: row.spans[0].pseudonym
        for value, row in get_pseudonyms(PII_SAMPLES).items()
    }
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202.555.0143"
    ].replace(".", "")
    assert (
        pseudonyms["Ada.L-78@mail3.example.com"].lower()
        == pseudonyms["ada.l-78@mail3.example.com"]
    )
    day = datetime.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["29.02.2024"], pseudonyms["02/29/2024"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_detects_valid_value_overlapping_invalid_candidate():
    (row,) = pseudonymize(
        make_numbered_documents(["2025 4111 1111 1111 1111, BE68 5390 0754 7034 BIC"]),
        SECRET_KEY,
    ).collect()
    assert [tuple(span)[:3] for span in row.spans] == [
        ("card", 5, 24),
        ("iban", 26, 45),
    ]


def test_different_keys_produce_different_pseudonyms():
    default_key_rows = get_pseudonyms(PII_SAMPLES)
    other_key_rows = get_pseudonyms(PII_SAMPLES, b"another made-up key")
    assert all(
        default_key_rows[value].text != other_key_rows[value].text
        for value in PII_SAMPLES
    )


def test_depseudonymize_restores_original_text():
    rng = Random(1)
    texts = [
        " and ".join(rng.choices([*PII_SAMPLES, *INVALID.split()], k=6))
        for _ in range(200)
    ]
    texts += [
        f"{rng.randrange(300)}.{rng.randrange(300)}.7.{rng.randrange(300)}"
        for _ in range(200)
    ]
    assert_rows_equal(
        depseudonymize(
            pseudonymize(make_numbered_documents(texts), SECRET_KEY), SECRET_KEY
        ).drop("spans"),
        list(enumerate(texts)),
    )


def test_invalid_values_and_edge_case_rows_are_unchanged():
    rows = [
        (1, INVALID),
        (2, None),
        (3, ""),
        (None, "9" * 200_000),
        (4, "a." * 100_000 + "@"),
        (5, "x"),
        (5, "x"),
    ]
    result_df = pseudonymize(with_conflicting_columns(documents(rows)), SECRET_KEY)
    assert_conflicting_columns_preserved(result_df, ["spans"])
    assert_rows_equal(result_df.where("size(spans) = 0").select("doc_id", "text"), rows)
    assert pseudonymize(documents([]), SECRET_KEY).count() == 0


def test_detects_pii_at_end_of_long_text():
    (row,) = pseudonymize(
        make_numbered_documents(["word " * 400_000 + "2024-02-29T10:00"]), SECRET_KEY
    ).collect()
    assert [tuple(span)[:3] for span in row.spans] == [("date", 2_000_000, 2_000_010)]


def test_replaces_all_corpus_pii_and_preserves_other_documents(spark, corpus_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    texts = dict(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = jobs.feistel_pseudonyms(spark, corpus_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_replaced for row in rows) > 50
    for row in rows:
        pii_values = [
            value
            for value in pii_pattern.findall(texts[row.doc_id])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_values or row.text == texts[row.doc_id]
