import random

import pytest

from tests.support import AUDIT_FIELDS, assert_rows_equal, day, make_df
from vaultweave.operators import satellites
from vaultweave.operators.sequence import get_sequential_changes

VERSIONS_SCHEMA = f"hk string, hd string, {AUDIT_FIELDS}"
HASH_COLUMNS = {"key": "hk", "hashdiff": "hd"}


def make_versions_df(*rows):
    return make_df(
        VERSIONS_SCHEMA,
        [(key, hashdiff, day(day_number), "crm") for key, hashdiff, day_number in rows],
    )


def test_initial_load_keeps_all_distinct_rows():
    distinct_rows = [("k", "x", 1), ("k", "y", 1), ("k", "x", 2)]
    assert_rows_equal(
        satellites.get_changed_versions(
            make_versions_df(*distinct_rows, distinct_rows[0]), None, **HASH_COLUMNS
        ),
        make_versions_df(*distinct_rows),
    )


def test_inserts_new_keys_and_newer_rows_that_differ_from_latest_version():
    inserted = [
        ("unseen", "x", 1),
        ("changed", "y", 6),
        ("back to an older state", "old", 6),
    ]
    skipped = [
        ("unchanged", "x", 6),
        ("changed at the same time", "y", 5),
        ("changed but older", "y", 4),
    ]
    existing_keys = [key for key, _, _ in inserted + skipped if key != "unseen"]
    stored_df = make_versions_df(
        *(
            (key, hashdiff, day_number)
            for key in existing_keys
            for hashdiff, day_number in [("old", 2), ("x", 5), ("x", 5)]
        )
    )
    assert_rows_equal(
        satellites.get_changed_versions(
            make_versions_df(*inserted, *inserted, *skipped), stored_df, **HASH_COLUMNS
        ),
        make_versions_df(*inserted),
    )


def test_get_latest_changes_considers_only_latest_row_per_key():
    staged_df = make_versions_df(
        ("changed and back", "y", 6),
        ("changed and back", "x", 7),
        ("new", "x", 1),
        ("new", "y", 2),
    )
    inserts_df = satellites.get_latest_changes(
        staged_df, make_versions_df(("changed and back", "x", 5)), **HASH_COLUMNS
    )
    assert_rows_equal(inserts_df, make_versions_df(("new", "y", 2)))


def test_high_water_mark_also_filters_new_keys():
    staged_df = make_versions_df(("unseen", "x", 5), ("later", "x", 6))
    assert_rows_equal(
        satellites.filter_after_high_water_mark(staged_df, str(day(5))),
        make_versions_df(("later", "x", 6)),
    )


def test_missing_high_water_mark_keeps_all_rows():
    assert_rows_equal(
        satellites.filter_after_high_water_mark(make_versions_df(("k", "x", 1)), None),
        make_versions_df(("k", "x", 1)),
    )


def test_multi_active_changes_handle_every_key_state():
    schema = f"hk string, no string, hd string, {AUDIT_FIELDS}, value string"
    deleted_flags = {
        "unchanged": False,
        "changed": False,
        "changed, old stamp": False,
        "revived": True,
        "revived, old stamp": True,
        "vanished": False,
        "vanished, no flag": None,
        "unchanged, no flag": None,
        "still gone": True,
        None: False,
    }
    stored_df = make_df(
        f"{schema}, is_deleted boolean",
        [
            ("k", subkey, "older", day(1), "old", "older", False)
            for subkey in deleted_flags
        ]
        + [
            ("k", subkey, "x", day(5), "old", "stored", is_deleted)
            for subkey, is_deleted in deleted_flags.items()
        ],
    )
    inserted = [("new", "x", 1), ("changed", "y", 6), ("revived", "x", 6)]
    skipped = [
        ("unchanged", "x", 6),
        ("changed, old stamp", "y", 5),
        ("revived, old stamp", "y", 5),
    ]
    skipped += [("unchanged, no flag", "x", 6), (None, "x", 6)]
    staged_df = make_df(
        schema,
        2
        * [
            ("k", subkey, hashdiff, day(day_number), "new", "staged")
            for subkey, hashdiff, day_number in inserted + skipped
        ],
    )
    assert_rows_equal(
        satellites.get_multi_active_changes(
            staged_df, stored_df, key=["hk", "no"], hashdiff="hd", run_time=day(9)
        ),
        [
            ("k", subkey, hashdiff, day(day_number), "new", "staged", False)
            for subkey, hashdiff, day_number in inserted
        ]
        + [
            ("k", subkey, "x", day(9), "old", "stored", True)
            for subkey in ("vanished", "vanished, no flag")
        ],
    )


def test_tombstone_has_null_for_column_missing_from_stored_row():
    stored_df = make_df(
        f"{VERSIONS_SCHEMA}, no int, is_deleted boolean",
        [("k", "x", day(1), "old", 1, False)],
    )
    staged_df = make_df(f"{VERSIONS_SCHEMA}, no int, added string", [])
    changes_df = satellites.get_multi_active_changes(
        staged_df, stored_df, key=["hk", "no"], hashdiff="hd", run_time=day(2)
    )
    assert_rows_equal(changes_df, [("k", 1, "x", day(2), "old", None, True)])


def generate_change_log(seed):
    """Return changes in arrival order, with late, tied and far-future timestamps. A hot key has about half the rows."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", f"key {rng.randrange(30)}"]),
            rng.choice("xxyz"),
            day(position // 3 + rng.choices([0, -1, -9, 25], [70, 15, 13, 2])[0]),
            "crm",
            position,
        )
        for position in range(240)
    ]


def simulate_sequential_load(changes):
    latest_by_key, inserted = {}, []
    for change in changes:
        key, hashdiff, updated_at, *_ = change
        if key not in latest_by_key or (
            updated_at > latest_by_key[key][0] and hashdiff != latest_by_key[key][1]
        ):
            latest_by_key[key] = updated_at, hashdiff
            inserted.append(change)
    return inserted


@pytest.mark.usefixtures("either_key_plan")
@pytest.mark.parametrize(("seed", "cut"), [(1, 0), (2, 70)])
def test_sequential_load_matches_row_by_row_load(seed, cut):
    schema = f"{VERSIONS_SCHEMA}, position int"
    changes = generate_change_log(seed)
    stored_rows = simulate_sequential_load(changes[:cut])
    batch_df = make_df(schema, (changes[cut:] + changes[cut::4])[::-1])
    inserts_df = get_sequential_changes(
        batch_df,
        make_df(schema, stored_rows) if cut else None,
        sequence="position",
        **HASH_COLUMNS,
    )
    assert_rows_equal(inserts_df, simulate_sequential_load(changes)[len(stored_rows) :])


@pytest.mark.usefixtures("either_key_plan")
@pytest.mark.parametrize("stored_until", [None, day(20)])
def test_backfill_builds_or_extends_history_in_timestamp_order(stored_until):
    schema = f"{VERSIONS_SCHEMA}, position int"
    changes = generate_change_log(3)
    last_by_time_and_key = {(change[2], change[0]): change for change in changes}
    history = simulate_sequential_load(
        change for _, change in sorted(last_by_time_and_key.items())
    )
    stored_rows = [
        change for change in history if stored_until and change[2] <= stored_until
    ]
    inserts_df = satellites.get_history_changes(
        make_df(schema, changes + changes[::4]),
        make_df(schema, stored_rows) if stored_rows else None,
        tie_break="position",
        **HASH_COLUMNS,
    )
    assert_rows_equal(inserts_df, history[len(stored_rows) :])
