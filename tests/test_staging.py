from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import GHOST_KEY, GHOST_TIME, assert_rows_equal, day, make_df, md5
from vaultweave import RUN_TIME, AllExcept, Conventions, MetadataError, Stage
from vaultweave.operators.staging import stage


@pytest.fixture
def source():
    return make_df(
        "Id bigint, Code string, note string",
        [(1, " a", "x"), (1, " a", "x"), (None, None, None)],
    )


def test_stage_keeps_all_rows_and_adds_one_ghost_record(source):
    derived = {"DV_SOURCE": "!crm", "LAST_UPDATED": RUN_TIME}
    staged_df = stage(source, derived=derived, hashed={"HK_X": "id"}, run_time=day(1))
    assert staged_df.columns == [
        "id",
        "code",
        "note",
        "dv_source",
        "last_updated",
        "hk_x",
    ]
    assert_rows_equal(
        staged_df,
        [
            (1, " a", "x", "crm", day(1), md5(1)),
            (1, " a", "x", "crm", day(1), md5(1)),
            (None, None, None, "crm", day(1), GHOST_KEY),
            (None, None, None, "System", GHOST_TIME, GHOST_KEY),
        ],
    )


def test_derived_columns_replace_source_columns_and_hashed_columns_replace_both(source):
    staged_df = stage(
        source,
        derived={"CODE": "upper(trim(code))", "NOTE": "concat(code, note)"},
        hashed={"NOTE": ["code", "note"], "hk_again": "note"},
        ghost=False,
    )
    assert staged_df.columns == ["id", "code", "note", "hk_again"]
    assert tuple(staged_df.first()) == (1, "A", md5("A- ax"), md5(" ax"))


def test_derived_columns_accept_literals_sql_and_column_objects(source):
    derived = {
        "text": "!id",
        "sql": "id + 1",
        "chained": "sql + 1",
        "number": 7,
        "flag": True,
        "ready": F.col("id"),
    }
    staged_df = stage(source, derived=derived, include_source_columns=False)
    assert tuple(staged_df.first()) == ("id", 2, 3, 7, True, 1)


@pytest.mark.parametrize(
    "fields", ["id, code", ["ID", "Code"], ["abs((id))", "code"], AllExcept("NOTE")]
)
def test_equivalent_field_specs_produce_same_hash_key(source, fields):
    staged_df = stage(
        source, hashed={"hk": fields}, include_source_columns=False, ghost=False
    )
    assert_rows_equal(staged_df, [(md5("1- a"),), (md5("1- a"),), (GHOST_KEY,)])


def test_ghost_record_follows_conventions_and_preserves_column_types():
    source_df = make_df(
        "HK_A binary, hd_b string, hd_ready boolean, loaded date, origin string, `odd.name` int",
        [],
    )
    conventions = Conventions(
        "LOADED", "origin", "ff" * 16, datetime(1970, 1, 1), "none"
    )
    staged_df = stage(source_df, conventions=conventions)
    assert [dtype for _, dtype in staged_df.dtypes] == [
        dtype for _, dtype in source_df.dtypes
    ]
    assert_rows_equal(
        staged_df,
        [(b"\xff" * 16, "ff" * 16, None, datetime(1970, 1, 1).date(), "none", None)],
    )


@pytest.mark.parametrize(
    "metadata",
    [
        {"hashed": {"hk": "missing"}},
        {"hashed": {"hk": AllExcept("missing")}},
        {"hashed": {"hk": AllExcept(["id", "code", "note"])}},
        {"derived": {"x": "missing + 1"}},
        {"derived": {"last_updated": RUN_TIME}},
        {"include_source_columns": False},
    ],
)
def test_invalid_metadata_error_includes_stage_name(source, metadata):
    with pytest.raises(MetadataError, match="stg_faulty"):
        Stage(name="stg_faulty", source="any", **metadata).apply(source)


def test_rejects_list_as_derived_column():
    with pytest.raises(MetadataError, match="one constant or expression"):
        stage(make_df("p int, q int", []), derived={"both": ["p", "q"]})
