from tests.support import AUDIT_FIELDS, GHOST_KEY, assert_rows_equal, day, make_df, md5
from vaultweave.operators import audit, checks


def test_conflicts_include_case_and_null_differences_but_not_exact_duplicates():
    rows = [("repeat", None)] * 3 + [
        ("spelling", "a"),
        ("spelling", "a"),
        ("spelling", "A"),
    ]
    rows += [("null", None), ("null", "")]
    conflicts_df = checks.find_conflicting_versions(
        make_df("key string, value string", rows), key="key", version="value"
    )
    assert_rows_equal(conflicts_df, [("spelling", 2, 3), ("null", 2, 2)])


def test_detects_key_collisions_from_separators_and_empty_fields():
    df = make_df(
        "a string, b string",
        [("A", "B-1"), ("A", "B-1"), ("A-B", "1"), (None, ""), ("", ""), ("a", "B-1")],
    )
    assert_rows_equal(
        checks.find_key_collisions(df, key="hk", fields=["a", "b"]),
        [
            (md5("A-B-1"), "A", "B-1", 2, 2),
            (md5("A-B-1"), "A-B", "1", 2, 1),
            (GHOST_KEY, None, "", 2, 1),
            (GHOST_KEY, "", "", 2, 1),
        ],
    )


def test_master_key_variant_is_most_frequent_then_smallest():
    df = make_df(
        "code string",
        [(code,) for code in ("a ", "a ", "A", "ß", "SS", "a\t", None, " ")],
    )
    assert_rows_equal(
        checks.find_key_variants(df, key="hk", fields="code").select(
            "code", "master_hk"
        ),
        [("a ", md5("a ")), ("A", md5("a ")), ("ß", md5("SS")), ("SS", md5("SS"))],
    )


def test_reports_orphan_keys_only_in_rule_direction():
    tables = {
        "hub": make_df("hk int", [(1,), (2,)]),
        "satellite": make_df("hk int", [(1,), (3,), (3,)]),
    }
    assert_rows_equal(
        checks.find_orphan_keys(tables, key="hk", rules=[("satellite", "hub")]),
        [("satellite", "hub", 3, 2)],
    )


def test_new_or_changed_rows_at_or_before_high_water_mark_are_late():
    schema = "hk int, last_updated timestamp_ntz, name string"
    stored_df = make_df(schema, [(1, day(3), "a"), (9, day(5), None)])
    late_rows = [
        (2, day(5), None, None, "late_new_key"),
        (1, day(4), "b", day(3), "late_change"),
        (1, day(3), "b", day(3), "stale_stamp"),
    ]
    staged_df = make_df(
        schema,
        2 * [row[:3] for row in late_rows]
        + [(1, day(4), " A"), (9, day(5), ""), (1, day(6), "b")],
    )
    assert_rows_equal(
        checks.find_late_arriving_rows(staged_df, stored_df, key="hk", payload="name"),
        late_rows,
    )


def test_reactivation_is_blocked_at_or_before_tombstone_timestamp():
    stored_rows = [
        (1, day(5), True),
        (2, day(5), None),
        (3, day(1), True),
        (3, day(5), False),
    ]
    staged_rows = [(key, day(day_num)) for key in (1, 2, 3) for day_num in (1, 5, 6)]
    blocked_df = checks.find_blocked_reactivations(
        make_df("hk int, last_updated timestamp_ntz", staged_rows),
        make_df("hk int, last_updated timestamp_ntz, is_deleted boolean", stored_rows),
        key="hk",
    )
    assert_rows_equal(blocked_df, [(1, day(1), day(5)), (1, day(5), day(5))])


def test_reconcile_distinguishes_values_with_same_hashdiff():
    def make_table(**names_by_status):
        rows = [
            (md5(status), status, day(1), "crm", name)
            for status, name in names_by_status.items()
        ]
        return make_df(
            f"hk binary, id string, {AUDIT_FIELDS}, name string",
            [*rows, (GHOST_KEY, None, day(1), "System", None)],
        )

    staged_df = make_table(source_only="a", no_attributes="a", differs="^^", equal=" a")
    hub_df = make_table(vault_only=None, no_attributes=None, differs=None, equal=None)
    satellite_df = make_table(source_only="a", vault_only="a", differs=None, equal="A")
    result = audit.reconcile(
        staged_df, hub_df, satellite_df, key="hk", business_key="id", payload="name"
    ).collect()
    assert len(result) == 5
    assert all(row.status == row.id for row in result)


def test_load_statistics_count_duplicates_and_ignore_null_flags():
    rows = (
        [(1, day(1), "crm", True)] * 2
        + [(1, day(31), "crm", None)] * 2
        + [(2, day(32), "crm", False)]
    )
    assert_rows_equal(
        audit.load_statistics(
            {"t": make_df(f"hk int, {AUDIT_FIELDS}, is_deleted boolean", rows)}
        ),
        [
            ("t", "crm", day(1).date(), 4, 1, 2, 2),
            ("t", "crm", day(32).date(), 1, 1, 0, 0),
        ],
    )
