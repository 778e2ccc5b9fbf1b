from tests.support import (
    AUDIT_FIELDS,
    GHOST_KEY,
    GHOST_TIME,
    assert_rows_equal,
    day,
    make_effectivity_df,
    make_df,
    md5,
)
from vaultweave.operators.snapshots import build_bridge, build_point_in_time

A, B, C = map(md5, "abc")


def test_pit_rows_start_at_hub_load_time_and_reference_ghost_record_until_first_version():
    hub_df = make_df(
        f"hk binary, {AUDIT_FIELDS}",
        [(A, day(1), "crm"), (B, day(3), "crm"), (GHOST_KEY, GHOST_TIME, "System")],
    )
    satellite_df = make_df(
        f"hk binary, {AUDIT_FIELDS}",
        [(A, day(2), "crm"), (A, day(2), "crm"), (A, day(4), "crm")],
    )
    ghost_ref = (GHOST_KEY, GHOST_TIME)
    version_ref = (A, day(2))
    assert_rows_equal(
        build_point_in_time(
            hub_df,
            {"sat": satellite_df},
            key="hk",
            instants=[day(3), day(1), day(2), day(2)],
        ),
        [
            (A, day(1), *ghost_ref),
            (A, day(2), *version_ref),
            (A, day(3), *version_ref),
            (B, day(3), *ghost_ref),
        ],
    )


def test_bridge_row_requires_all_checked_keys_active_at_snapshot_time():
    link_df = make_df(
        f"hk binary, owner binary, {AUDIT_FIELDS}",
        [(A, B, day(9), "crm"), (C, C, day(1), "crm")],
    )
    effectivity_by_key = {
        "hk": make_effectivity_df((A, 2, False), (A, 5, True), (C, 1, False)),
        "owner": make_effectivity_df(
            (B, 1, False), (B, 3, True), (B, 4, False)
        ).withColumnRenamed("hk", "owner"),
    }
    bridge_df = build_bridge(
        link_df,
        effectivity_by_key,
        key="hk",
        instants=[day(number) for number in range(1, 7)],
    )
    assert_rows_equal(bridge_df, [(day(2), A, B), (day(4), A, B)])
