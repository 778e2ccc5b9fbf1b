from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import GHOST_KEY, make_df, md5
from vaultweave import Conventions, MetadataError
from vaultweave.functions import (
    hash_key,
    hashdiff,
    hour_start,
    integer_key,
    micros_between,
    natural_key,
)
from vaultweave.operators.business import business_hub
from vaultweave.operators.staging import stage


def values(df, expression):
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("fields", "text"),
    [
        (("A", "1"), "A-1"),
        ((None, "X"), "-X"),
        (("", "X"), "-X"),
        ((" ", None), " -"),
        (("-", None), "--"),
    ],
)
def test_keys_are_built_without_normalizing_fields(fields, text):
    df = make_df("a string, b string", [fields])
    keys_df = df.select(
        *(key_fn(df, ["a", "b"]) for key_fn in (natural_key, hash_key, integer_key))
    )
    assert tuple(keys_df.first()) == (text, md5(text), int.from_bytes(md5(text)[8:]))


@pytest.mark.parametrize("fields", [(None, None), ("", ""), (None, "")])
def test_null_or_empty_fields_map_to_ghost_key(fields):
    df = make_df("a string, b string", [fields])
    keys_df = df.select(
        hash_key(df, "a"),
        *(key_fn(df, ["a", "b"]) for key_fn in (hash_key, natural_key, integer_key)),
    )
    assert tuple(keys_df.first()) == (
        GHOST_KEY,
        GHOST_KEY,
        "0" * 32,
        int.from_bytes(md5("0" * 32)[8:]),
    )


def test_integer_keys_use_full_unsigned_64_bit_range(spark):
    df = spark.range(50)
    keys = values(df, integer_key(df, "id"))
    assert keys == [int.from_bytes(md5(number)[8:]) for number in range(50)]
    assert max(keys) > 2**63


def test_ghost_key_is_configurable():
    df = make_df("a bigint", [(None,)])
    assert values(df, hash_key(df, "a", Conventions(ghost_key="ff" * 16))) == [
        b"\xff" * 16
    ]


def test_hashdiff_sorts_columns_by_name_and_casts_to_string():
    df = make_df(
        "Z string, m decimal(18,2), a timestamp_ntz, b boolean",
        [(" straße ", Decimal("0.5"), datetime(2025, 3, 9, 2, 30, 0, 250_000), True)],
    )
    expected = [md5("2025-03-09 02:30:00.25||TRUE||0.50||STRASSE")]
    assert values(df, hashdiff(df, ["Z", "m", "a", "b"])) == expected
    assert values(df, hashdiff(df, ["A", "B", "M", "z"])) == expected


def test_hashdiff_treats_null_empty_and_spaces_as_equal_but_preserves_tabs():
    df = make_df("a string", [(None,), ("",), ("  ",), ("\t",)])
    assert values(df, hashdiff(df, "a")) == [md5("^^")] * 3 + [md5("\t")]


def test_hashdiff_options():
    df = make_df("a string, b string, z string", [("x", None, "last")])
    conventions = Conventions(hashdiff_separator=";", hashdiff_null="<null>")
    assert values(df, hashdiff(df, ["a", "b"], case_sensitive=True)) == [md5("x||^^")]
    assert values(df, hashdiff(df, ["a", "b", "z"], exclude="Z")) == [md5("X||^^")]
    assert values(df, hashdiff(df, ["a", "b"], conventions=conventions)) == [
        md5("X;<null>")
    ]
    assert values(df, hash_key(df, ["a", "b"], conventions)) == [md5("x-")]


@pytest.mark.parametrize(
    "options", [{"payload": "a", "exclude": "a"}, {"payload": "missing"}]
)
def test_hashdiff_rejects_empty_payload_or_missing_column(options):
    with pytest.raises(MetadataError):
        hashdiff(make_df("a string", []), **options)


def test_hashdiff_of_binary_and_timestamp_is_independent_of_encoding_and_time_zone():
    df = make_df(
        "raw binary, seen timestamp",
        [(b"\xff\xfe", datetime(2025, 7, 1, 12, tzinfo=UTC))],
    )
    assert values(df, hashdiff(df, ["raw", "seen"])) == [
        md5("FFFE||2025-07-01 12:00:00")
    ]


def test_struct_hashdiffs_match_iff_normalized_fields_match():
    equivalent_groups = [
        [None, (None, None), ("", " ")],
        [("Ulm", "1"), (" ULM", "1 ")],
        [("a||b", "c")],
        [("a", "b||c")],
        [("^^", None)],
        [(None, "^^")],
    ]
    df = make_df(
        "number int, address struct<city: string, zip: string>",
        [
            (group_id, address)
            for group_id, group in enumerate(equivalent_groups)
            for address in group
        ],
    )
    hashed_rows = (
        df.select("number", hashdiff(df, "address").alias("hashdiff"))
        .distinct()
        .collect()
    )
    assert (
        len(hashed_rows)
        == len({row.hashdiff for row in hashed_rows})
        == len(equivalent_groups)
    )


def test_hashdiff_ignores_map_order_but_not_array_order():
    df = make_df(
        "tags map<string, string>, items array<string>",
        [
            ([("a", "x"), ("b", "y")], ["x", "y"]),
            ([("b", "Y "), ("a", "x")], ["y", "x"]),
        ],
    )
    assert len(set(values(df, hashdiff(df, "tags")))) == 1
    assert len(set(values(df, hashdiff(df, "items")))) == 2


def test_time_arithmetic_ignores_daylight_saving():
    df = make_df(
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2025, 3, 9, 2, 30, 0, 1), datetime(2025, 3, 9, 1, 30))],
    )
    result = df.select(F.struct(hour_start("a"), micros_between("a", "b"))).first()[0]
    assert tuple(result) == (datetime(2025, 3, 9, 2), -3_600_000_001)


def test_all_key_types_share_string_format_regardless_of_session_time_zone():
    df = make_df(
        "b binary, t timestamp", [(b"\xff\x01", datetime(2025, 7, 1, 12, tzinfo=UTC))]
    )
    expected_key = "FF01-2025-07-01 12:00:00"
    staged_df = stage(df, hashed={"hk_x": "b, t"}, ghost=False)
    hub_df = business_hub(
        staged_df, None, key="hk_x", natural_key=True, integer_key=True
    )
    assert hub_df.first()[:3] == (
        md5(expected_key),
        expected_key,
        int.from_bytes(md5(expected_key)[8:]),
    )
    assert values(df, natural_key(df, ["coalesce(b)", "coalesce(t)"])) == [expected_key]


def test_hashdiff_sorts_expressions_and_literals_by_source_text():
    df = make_df("p string, q string", [("x", "Y")])
    hashdiff_col = hashdiff(
        df, ["P", "lower(q)", "!Rule 2", "q = 'Y'", "p"], case_sensitive=True
    )
    assert values(df, hashdiff_col) == [md5("Rule 2||y||x||true")]
