"""Test the history operators against pure-Python implementations, with and without hot-key slicing."""

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AUDIT_FIELDS,
    GHOST_KEY,
    END_OF_TIME,
    assert_rows_equal,
    day,
    make_df,
    md5,
)
from vaultweave.operators import history
from vaultweave.operators.maintenance import compact_history
from vaultweave.operators.timeline import (
    NextValue,
    PreviousValue,
    RunningCount,
    Timeline,
)

pytestmark = pytest.mark.usefixtures("either_key_plan")

HASH_KEYS = [md5(number) for number in range(12)]
TEXTS = ["a", "a", " A", "b", "", None, "^^"]


def generate_histories(seed, choices):
    """Return time-ordered ``(time, value)`` rows for each key, with most rows skewed to the first two keys."""
    rng = random.Random(seed)
    row_counts = [60, 40] + [rng.randint(1, 5) for _ in HASH_KEYS[2:]]
    return {
        key: [
            (day(offset), rng.choice(choices))
            for offset in sorted(rng.sample(range(80), row_count))
        ]
        for key, row_count in zip(HASH_KEYS, row_counts, strict=True)
    }


def table(histories, column_ddl):
    """Build a DataFrame from the histories, adding duplicate rows and two ghost-key rows."""
    rows = [
        (key, ts, "crm", value)
        for key, events in histories.items()
        for ts, value in events
    ]
    ghost_rows = [(GHOST_KEY, *row[1:]) for row in rows[:2]]
    return make_df(
        f"hk binary, {AUDIT_FIELDS}, {column_ddl}",
        (rows + rows[::3] + ghost_rows)[::-1],
    )


def get_event_as_of(events, as_of):
    return max((event for event in events if event[0] <= as_of), default=None)


def normalize_text(text):
    return (text or "").strip(" ").upper()


def test_timeline_window_columns_span_slices_and_handle_nulls():
    rng = random.Random(1)
    row_counts = {None: 50, 1: 50, 2: 3}
    values_by_key = {
        key: [rng.choice([None] * 9 + [n]) for n in range(row_count)]
        for key, row_count in row_counts.items()
    }
    df = make_df(
        "key int, at int, value int",
        [(key, *row) for key in values_by_key for row in enumerate(values_by_key[key])],
    )
    timeline = Timeline.of(df, "key", "at").with_columns(
        before=PreviousValue(F.col("value")),
        after=NextValue(F.col("at")),
        seen=RunningCount(F.isnotnull("value")),
    )
    expected = []
    for key, values in values_by_key.items():
        for i, value in enumerate(values):
            previous_value = next(
                (item for item in values[:i][::-1] if item is not None), None
            )
            running_count = sum(item is not None for item in values[: i + 1])
            expected.append(
                (
                    key,
                    i,
                    value,
                    previous_value,
                    i + 1 if i + 1 < len(values) else None,
                    running_count,
                )
            )
    assert_rows_equal(timeline.rows, expected)


def test_effectivity_periods():
    states = generate_histories(2, [True, False])
    expected = []
    for key, events in states.items():
        transitions = [
            next(run) for _, run in groupby(events, key=lambda event: event[1])
        ] + [(END_OF_TIME, True)]
        periods = [
            (start, end)
            for (start, is_deleted), (end, _) in pairwise(transitions)
            if not is_deleted
        ]
        expected += [
            (key, period_no, start, end, end == END_OF_TIME)
            for period_no, (start, end) in enumerate(periods, 1)
        ]
    assert_rows_equal(
        history.effectivity_periods(table(states, "is_deleted boolean"), "hk"), expected
    )


def test_daily_key_counts():
    states = generate_histories(3, [True, False])
    transition_counts = Counter(
        (ts, was_deleted, is_deleted)
        for events in states.values()
        for (_, was_deleted), (ts, is_deleted) in pairwise([(None, None), *events])
    )
    expected = []
    for ts in map(day, range(20, 91)):
        active_count = sum(
            (get_event_as_of(events, ts) or (ts, True))[1] is False
            for events in states.values()
        )
        expected.append(
            (
                ts.date(),
                active_count,
                transition_counts[ts, None, False],
                transition_counts[ts, False, True],
                transition_counts[ts, True, False],
            )
        )
    counts_df = history.count_daily_keys(
        table(states, "is_deleted boolean"), "hk", day(20).date(), day(90).date()
    )
    assert_rows_equal(counts_df, expected)


def test_attribute_changes():
    versions = generate_histories(4, TEXTS)
    expected = [
        (key, ts, "name", old, new, normalize_text(old) == normalize_text(new))
        for key, events in versions.items()
        for (_, old), (ts, new) in pairwise(events)
        if old != new
    ]
    assert_rows_equal(
        history.get_attribute_changes(table(versions, "name string"), "hk", "name"),
        expected,
    )


def test_scd2_dimension():
    versions = generate_histories(5, TEXTS)
    states = generate_histories(6, [True, False, False])
    expected = []
    for business_key, key in enumerate(HASH_KEYS[:-1]):
        boundaries = sorted({ts for ts, _ in versions[key] + states[key]})
        for start, end in pairwise([*boundaries, END_OF_TIME]):
            version = get_event_as_of(versions[key], start)
            state = get_event_as_of(states[key], start)
            if version and state and not state[1]:
                expected.append(
                    (key, business_key, start, end, end == END_OF_TIME, version[1])
                )
    hub_df = make_df(
        f"hk binary, id int, {AUDIT_FIELDS}",
        [
            (key, n, day(99), "crm")
            for n, key in enumerate([*HASH_KEYS[:-1], GHOST_KEY])
        ],
    )
    input_dfs = (
        hub_df,
        table(versions, "name string"),
        table(states, "is_deleted boolean"),
    )
    assert_rows_equal(
        history.build_scd2_dimension(*input_dfs, key="hk", payload="name"), expected
    )


def test_join_as_of_preserves_all_facts_with_duplicate_timestamps():
    rng = random.Random(7)
    versions = generate_histories(7, TEXTS)
    join_keys = [HASH_KEYS[0]] * 12 + HASH_KEYS + [GHOST_KEY, md5("unknown"), None]
    facts = [
        (n, rng.choice(join_keys), day(rng.choice([40, rng.randrange(-5, 90)])))
        for n in range(200)
    ]
    joined_df = history.join_as_of(
        make_df("id int, hk binary, at timestamp_ntz", facts),
        table(versions, "name string"),
        key="hk",
        at="at",
        fact_id="id",
        take={"version": "last_updated", "name": "name"},
    )
    assert_rows_equal(
        joined_df,
        [
            (n, key, ts, *(get_event_as_of(versions.get(key, []), ts) or (None, None)))
            for n, key, ts in facts
        ],
    )


def test_compaction_keeps_first_of_consecutive_duplicates_and_is_idempotent():
    versions, expected = generate_histories(8, TEXTS), []
    for key, events in {**versions, GHOST_KEY: versions[HASH_KEYS[0]][:2]}.items():
        runs = (
            list(run)
            for _, run in groupby(events, key=lambda event: normalize_text(event[1]))
        )
        expected += [(key, run[0][0], "crm", run[0][1], len(run)) for run in runs]
    assert_rows_equal(
        compact_history(table(versions, "name string"), key="hk", payload="name"),
        expected,
    )

    compacted_df = make_df(
        f"hk binary, {AUDIT_FIELDS}, name string", [row[:-1] for row in expected]
    )
    assert_rows_equal(
        compact_history(compacted_df, key="hk", payload="name"),
        [(*row[:-1], 1) for row in expected],
    )
