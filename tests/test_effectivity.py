import random

import pytest

from tests.support import (
    AUDIT_FIELDS,
    EFFECTIVITY_SCHEMA,
    GHOST_KEY,
    END_OF_TIME,
    assert_rows_equal,
    day,
    make_effectivity_df,
    make_df,
    md5,
)
from vaultweave.operators.effectivity import (
    get_effectivity_changes,
    get_active_keys,
    validate_snapshot,
)


def make_snapshot_df(*rows, source="new"):
    return make_df(
        f"hk binary, {AUDIT_FIELDS}",
        [(key, day(load_day), source) for key, load_day in rows],
    )


def test_detects_changes_for_all_key_state_transitions():
    (
        new_key,
        unchanged_key,
        missing_key,
        deleted_key,
        reactivated_key,
        stale_reactivated_key,
    ) = map(md5, range(6))
    existing_df = make_effectivity_df(
        *(
            (key, 2, False)
            for key in (
                unchanged_key,
                missing_key,
                deleted_key,
                reactivated_key,
                stale_reactivated_key,
            )
        ),
        *(
            (key, 5, True)
            for key in (deleted_key, reactivated_key, stale_reactivated_key)
        ),
    )
    staged_df = make_snapshot_df(
        (new_key, 1),
        (unchanged_key, 7),
        (reactivated_key, 6),
        (stale_reactivated_key, 5),
    )
    assert_rows_equal(
        get_effectivity_changes(staged_df, existing_df, key="hk", run_time=day(9)),
        [
            (new_key, day(1), "new", day(1), END_OF_TIME, False),
            (missing_key, day(9), "old", day(2), day(9), True),
            (reactivated_key, day(6), "new", day(6), END_OF_TIME, False),
            (stale_reactivated_key, day(9), "new", day(5), END_OF_TIME, False),
        ],
    )


def test_deletion_start_date_is_load_time_of_active_row():
    existing_df = make_df(
        EFFECTIVITY_SCHEMA, [(md5(1), day(5), "old", day(1), END_OF_TIME, False)]
    )
    changes_df = get_effectivity_changes(
        make_snapshot_df(), existing_df, key="hk", run_time=day(9)
    )
    assert_rows_equal(changes_df, [(md5(1), day(9), "old", day(5), day(9), True)])


def test_multiple_stages_are_treated_as_one_snapshot():
    staged_dfs = [
        make_snapshot_df((md5(1), 4), (md5(2), 3), source="b"),
        make_snapshot_df((md5(2), 3), (md5(2), 4), source="a"),
    ]
    changes_df = get_effectivity_changes(
        staged_dfs, make_effectivity_df((md5(1), 1, False)), key="hk", run_time=day(9)
    )
    assert_rows_equal(changes_df, [(md5(2), day(3), "a", day(3), END_OF_TIME, False)])


def test_ghost_key_is_not_deleted_when_missing_from_stage():
    assert_rows_equal(
        get_effectivity_changes(
            make_snapshot_df(),
            make_effectivity_df((GHOST_KEY, 1, False)),
            key="hk",
            run_time=day(9),
        ),
        [],
    )


def test_supports_composite_keys_with_nulls():
    def make_staged_df(*numbers):
        return make_df(
            f"hk binary, no int, {AUDIT_FIELDS}",
            [(md5(1), number, day(1), "new") for number in numbers],
        )

    existing_df = get_effectivity_changes(
        make_staged_df(1, 2, None), None, key=["hk", "no"], run_time=day(1)
    )
    changes_df = get_effectivity_changes(
        make_staged_df(1, None), existing_df, key=["hk", "no"], run_time=day(2)
    )
    assert_rows_equal(changes_df, [(md5(1), 2, day(2), "new", day(1), day(2), True)])


def test_latest_load_number_breaks_timestamp_ties():
    history_df = make_df(
        "hk string, last_updated timestamp_ntz, is_deleted boolean, dv_load_no int",
        [
            ("gone", day(1), False, 1),
            ("gone", day(1), True, 2),
            ("back", day(1), True, 1),
            ("back", day(1), False, 2),
        ],
    )
    assert_rows_equal(get_active_keys(history_df, "hk"), [("back",)])


def test_active_keys_match_latest_snapshot_without_backdating():
    rng = random.Random(1)
    schema = f"{EFFECTIVITY_SCHEMA}, dv_load_no int"
    rows = []
    for load_no in range(1, 6):
        keys = [md5(number) for number in rng.sample(range(20), 10)]
        staged_df = make_snapshot_df(*((key, rng.randrange(-3, 12)) for key in keys))
        changes_df = get_effectivity_changes(
            staged_df,
            make_df(schema, rows),
            key="hk",
            run_time=day(load_no),
            never_backdate=True,
        )
        rows += [(*row, load_no) for row in changes_df.collect()]
        assert_rows_equal(
            get_active_keys(make_df(schema, rows), "hk"), [(key,) for key in keys]
        )


@pytest.mark.parametrize(
    ("kept", "expected"), [(3, (4, 5, 1, 2, True)), (2, (4, 4, 2, 2, False))]
)
def test_snapshot_is_rejected_only_above_delete_threshold(kept, expected):
    existing_df = make_effectivity_df(
        (GHOST_KEY, 1, False),
        (md5("gone"), 1, True),
        *((md5(n), 1, False) for n in range(4)),
    )
    staged_df = make_snapshot_df(
        *(
            (md5(business_key), 2)
            for business_key in [*range(kept), "gone", "new", "new"]
        )
    )
    assert_rows_equal(
        validate_snapshot(staged_df, existing_df, key="hk", max_delete_share=0.25),
        [expected],
    )
