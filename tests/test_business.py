from tests.support import (
    AUDIT_FIELDS,
    GHOST_KEY,
    assert_rows_equal,
    day,
    make_effectivity_df,
    make_df,
    md5,
)
from vaultweave.operators.business import (
    LinkedHub,
    business_hub,
    business_link,
    business_satellite,
)

A, B, C, D = map(md5, "abcd")


def hub(key, *rows):
    return make_df(
        f"{key} binary, code string, {AUDIT_FIELDS}",
        [(*row, day(1), "hub") for row in rows],
    )


def test_business_hub_uses_only_latest_delete_flag():
    hub_df = hub(
        "hk", (A, "revived"), (B, "deleted"), (C, "never tracked"), (GHOST_KEY, None)
    )
    effectivity_df = make_effectivity_df(
        (A, 1, False),
        (A, 2, True),
        (A, 3, False),
        (A, 3, False),
        (B, 1, False),
        (B, 2, True),
        (GHOST_KEY, 1, False),
    ).union(make_effectivity_df((D, 1, False)))
    current_df = business_hub(hub_df, effectivity_df, key="hk")
    assert_rows_equal(
        current_df, [(A, "revived", day(1), "hub"), (GHOST_KEY, None, day(1), "hub")]
    )


def test_natural_and_integer_key_options_are_independent():
    hub_df = make_df(
        f"hk_item binary, a string, b int, {AUDIT_FIELDS}", [(A, "x", 1, day(1), "hub")]
    )
    effectivity_df = make_effectivity_df((A, 1, False)).withColumnRenamed(
        "hk", "hk_item"
    )
    natural_key_df = business_hub(
        hub_df, effectivity_df, key="HK_ITEM", natural_key=True
    )
    integer_key_df = business_hub(
        hub_df, effectivity_df, key="HK_ITEM", integer_key=True
    )
    assert natural_key_df.columns == [
        "hk_item",
        "nk_item",
        "a",
        "b",
        "last_updated",
        "dv_source",
    ]
    assert integer_key_df.columns == [
        "hk_item",
        "sk_item",
        "a",
        "b",
        "last_updated",
        "dv_source",
    ]
    assert (natural_key_df.first().nk_item, integer_key_df.first().sk_item) == (
        "x-1",
        int.from_bytes(md5("x-1")[8:]),
    )


def test_business_link_requires_active_link_and_keys_and_prefers_first_hub_on_column_conflict():
    hub_keys = {
        "live": (A, B),
        "ghost end": (GHOST_KEY, B),
        "deleted": (A, B),
        "end is gone": (A, D),
        "untracked": (A, B),
    }
    link_df = make_df(
        f"hk binary, hk_x binary, hk_y binary, {AUDIT_FIELDS}",
        [(md5(name), *pair, day(2), "link") for name, pair in hub_keys.items()]
        + [(GHOST_KEY, GHOST_KEY, GHOST_KEY, day(2), "link")],
    )
    tracked_keys = [GHOST_KEY, *(md5(name) for name in hub_keys if name != "untracked")]
    effectivity_df = make_effectivity_df(
        *((key, 1, False) for key in tracked_keys), (md5("deleted"), 2, True)
    )
    hubs = [
        LinkedHub(hub("hk_x", (A, "of x"), (GHOST_KEY, None)), "hk_x"),
        LinkedHub(hub("hk_y", (B, "of y"), (GHOST_KEY, None)), "hk_y"),
    ]
    result_df = business_link(link_df, effectivity_df, hubs, key="hk")
    assert result_df.columns == [
        "hk",
        "hk_x",
        "code",
        "hk_y",
        "last_updated",
        "dv_source",
    ]
    assert_rows_equal(
        result_df,
        [
            (md5("live"), A, "of x", B, day(2), "link"),
            (md5("ghost end"), GHOST_KEY, None, B, day(2), "link"),
        ],
    )


def test_roles_allow_link_to_reference_same_hub_twice():
    people_df = hub("hk_x", (A, "a"), (B, "b"))
    link_df = make_df(
        f"hk binary, child_hk_x binary, parent_hk_x binary, {AUDIT_FIELDS}",
        [(C, A, B, day(2), "link")],
    )
    hubs = [
        LinkedHub(people_df, "hk_x", "child"),
        LinkedHub(people_df, "hk_x", "parent"),
    ]
    result_df = business_link(
        link_df, make_effectivity_df((C, 1, False)), hubs, key="hk"
    )
    assert_rows_equal(result_df.select("child_code", "parent_code"), [("a", "b")])


def test_business_satellite_selects_whole_rows_by_ranking_column():
    parent_df = hub("hk", (A, "a"), (B, "no attributes"), (GHOST_KEY, None))
    satellite_df = make_df(
        f"hk binary, hd binary, {AUDIT_FIELDS}, value string, source_order int",
        [(key, md5(1), day(2), "sat", "first", 9) for key in (A, C, GHOST_KEY)]
        + [(A, md5(2), day(3), "sat", None, 8)],
    )
    by_load_time_df = business_satellite(
        parent_df, satellite_df, key="hk", hashdiff="hd"
    )
    assert by_load_time_df.columns == [
        "hk",
        "code",
        "value",
        "source_order",
        "last_updated",
        "dv_source",
    ]
    assert_rows_equal(by_load_time_df, [(A, "a", None, 8, day(3), "sat")])
    by_source_order_df = business_satellite(
        parent_df, satellite_df, key="hk", hashdiff="hd", rank_by="source_order"
    )
    assert_rows_equal(by_source_order_df, [(A, "a", "first", 9, day(2), "sat")])


def test_multi_active_row_is_included_only_if_latest_delete_flag_is_false():
    satellite_df = make_df(
        f"hk binary, no int, hd binary, {AUDIT_FIELDS}, is_deleted boolean",
        [(A, subkey, md5(1), day(1), "sat", False) for subkey in (1, 2, 3)]
        + [
            (A, subkey, md5(2), day(2), "sat", is_deleted)
            for subkey, is_deleted in [(1, False), (2, True), (3, None)]
        ],
    )
    result_df = business_satellite(
        hub("hk", (A, "a")),
        satellite_df,
        key="hk",
        hashdiff="hd",
        multi_active_key="no",
    )
    assert_rows_equal(result_df, [(A, "a", 1, day(2), "sat")])
