from itertools import permutations

from tests.support import (
    AUDIT_FIELDS,
    GHOST_KEY,
    GHOST_TIME,
    assert_rows_equal,
    day,
    make_df,
    md5,
)
from vaultweave.operators.hubs import get_new_keys

HUB_SCHEMA = f"hk binary, code string, {AUDIT_FIELDS}"
A, B = md5("a"), md5("b")


def test_inserts_only_new_keys_regardless_of_load_time():
    existing_df = make_df(HUB_SCHEMA, [(A, "a", day(5), "crm")])
    staged_df = make_df(
        HUB_SCHEMA,
        [(A, "a", day(1), "crm"), (B, "b", day(2), "crm"), (B, "b", day(2), "crm")],
    )
    new_keys_df = get_new_keys(staged_df, existing_df, key="hk", columns="code")
    assert_rows_equal(new_keys_df, [(B, "b", day(2), "crm")])
    assert_rows_equal(
        get_new_keys(
            staged_df, existing_df.union(new_keys_df), key="hk", columns="code"
        ),
        [],
    )


def test_keeps_earliest_record_regardless_of_stage_order():
    staged_dfs = [
        make_df(HUB_SCHEMA, [(A, None, day(2), "a")]),
        make_df(HUB_SCHEMA, [(A, None, day(1), "c")]),
        make_df(HUB_SCHEMA, [(A, "z", day(1), "b"), (A, "y", day(1), "b")]),
    ]
    for permuted_dfs in permutations(staged_dfs):
        assert_rows_equal(
            get_new_keys(permuted_dfs, None, key="hk", columns="code"),
            [(A, "y", day(1), "b")],
        )


def test_tie_break_columns_take_precedence_over_stored_columns():
    staged_df = make_df(
        f"{HUB_SCHEMA}, rank int",
        [(A, "a", day(1), "crm", 2), (A, "z", day(1), "crm", None)],
    )
    assert_rows_equal(
        get_new_keys(staged_df, None, key="hk", columns="code", tie_break="rank"),
        [(A, "z", day(1), "crm")],
    )


def test_ghost_key_is_loaded_only_from_ghost_record():
    empty_key_row = (GHOST_KEY, "", day(1), "crm")
    ghost_row = (GHOST_KEY, None, GHOST_TIME, "System")
    assert_rows_equal(
        get_new_keys(
            make_df(HUB_SCHEMA, [empty_key_row]), None, key="hk", columns="code"
        ),
        [],
    )
    assert_rows_equal(
        get_new_keys(
            make_df(HUB_SCHEMA, [empty_key_row, ghost_row]),
            None,
            key="hk",
            columns="code",
        ),
        [ghost_row],
    )
