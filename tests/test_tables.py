from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_rows_equal,
    measure_broadcast_bytes,
    day,
    get_final_plan,
    make_df,
    settings,
)
from vaultweave import TableError, tuning
from vaultweave.operators.merge import diff_states, compute_upserts
from vaultweave.sources.keyed_table import KeyedTable
from vaultweave.sources.pruning import build_key_filter, build_range_filter
from vaultweave.sources.snapshot_table import SnapshotTable
from vaultweave.sources.table import Table


def make_ids_df(*ids):
    return make_df("id bigint", [(row_id,) for row_id in ids])


def state(**values):
    return make_df("key string, value int", list(values.items()))


def snapshot_files(directory):
    return {
        file: file.read_bytes() for file in Path(directory).rglob("*") if file.is_file()
    }


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def failing_rows(spark):
    return spark.range(0, 4, 1, 4).selectExpr(
        "if(id < 3, id, raise_error('stop')) as id"
    )


def test_append_is_idempotent_per_load_id_after_reopening(spark, table):
    table.append(make_ids_df(1), "first")
    table.append(make_ids_df(2), "second")
    reopened = Table(spark, table.path)
    reopened.append(make_ids_df(3), "first")
    assert_rows_equal(reopened.history(), [(1, 1), (2, 2)])
    assert_rows_equal(reopened.last_load(), [(2,)])


def test_reader_sees_loads_committed_after_opening(spark, table):
    table.append(make_ids_df(1))
    assert_rows_equal(table.read(), [(1,)])
    Table(spark, table.path).append(make_ids_df(2))
    assert_rows_equal(table.read(), [(1,), (2,)])


def test_read_without_committed_load_raises(table):
    table.write_files(make_ids_df(1))
    with pytest.raises(TableError):
        table.read()


def test_uncommitted_files_are_ignored(table):
    table.append(make_ids_df(1))
    table.write_files(make_ids_df(2), "stopped")
    table.append(make_ids_df(2), "stopped")
    assert_rows_equal(table.read(), [(1,), (2,)])
    assert table.unused_folders() == [f"{table.path}/dv_load_no=2"]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(table, failing_rows, write):
    table.append(make_ids_df(7))
    with pytest.raises(PySparkException):
        write(table, failing_rows)
    assert_rows_equal(table.read(), [(7,)])


def test_schema_evolution_adds_columns_without_rewriting_files(table):
    table.append(make_ids_df(1))
    files_before = snapshot_files(table.path)
    table.append(make_df("name string, ID bigint", [("b", 2)]))
    table.append(make_ids_df(3))
    assert_rows_equal(table.read(), [(1, None), (2, "b"), (3, None)])
    assert files_before.items() <= snapshot_files(table.path).items()


def test_append_rejects_column_type_change(table):
    table.append(make_ids_df(1))
    with pytest.raises(TableError, match="stored as bigint"):
        table.append(make_df("id string", [("1",)]))


def test_rewrite_from_same_table_preserves_load_ids(table):
    table.append(make_ids_df(1), "first")
    table.append(make_ids_df(2), "second")
    table.rewrite(table.history())
    table.append(make_ids_df(1), "first")
    table.append(make_ids_df(2), "second")
    assert [load.load_id for load in table.loads()] == ["first", "second"]
    assert_rows_equal(table.history(), [(1, 3), (2, 4)])
    assert len(table.unused_folders()) == 2
    table.rewrite(table.history().where("false"))
    assert_rows_equal(table.read(), [])


def test_compaction_preserves_rows_and_last_load_id_and_skips_large_loads(spark, table):
    table.append(spark.range(100, 20_000), "large")
    with settings({tuning.MAX_LOADS.setting: 3}):
        for batch_id in (0, 1, 2, 2, 3, 4, 4):
            table.append(make_ids_df(batch_id), f"batch {batch_id}")
            table.fold_small_loads()
            assert len(table.loads()) <= 3
    assert (table.loads()[0].number, table.loads()[0].load_id) == (1, "large")
    assert_rows_equal(table.read(), make_ids_df(*range(5), *range(100, 20_000)))


def test_writes_to_clone_do_not_modify_source(table, tmp_path):
    source_path = str(tmp_path / "origin")
    make_ids_df(1).write.parquet(source_path)
    files_before = snapshot_files(source_path)
    table.clone(source_path)
    table.append(make_ids_df(2))
    assert_rows_equal(table.read(), [(1,), (2,)])
    table.replace(make_ids_df(3))
    assert_rows_equal(table.read(), [(3,)])
    assert snapshot_files(source_path) == files_before


def test_plain_parquet_directory_is_not_treated_as_empty_table(table):
    make_ids_df(1).write.parquet(table.path)
    with pytest.raises(TableError, match="other data"):
        table.append(make_ids_df(2))
    assert table.unused_folders() == []


def test_second_concurrent_writer_to_commit_fails(spark, table):
    class ConflictingTable(Table):
        def write_files(self, *args, **kwargs):
            table.append(make_ids_df(1))
            return super().write_files(*args, **kwargs)

    with pytest.raises(TableError, match="another writer"):
        ConflictingTable(spark, table.path).append(make_ids_df(2))
    assert_rows_equal(table.read(), [(1,)])


@pytest.mark.parametrize(
    ("broadcast_keys", "expected"), [(2, [(1,), (2,)]), (1, [(1,), (2,), (3,)])]
)
def test_large_table_is_pruned_only_when_batch_fits_broadcast_limit(
    table, broadcast_keys, expected
):
    table.append(make_ids_df(1, 2, 3))
    with settings(
        {
            tuning.SMALL_TABLE_BYTES.setting: 0,
            tuning.MAX_BROADCAST_KEYS.setting: broadcast_keys,
        }
    ):
        assert_rows_equal(
            table.history_for(make_ids_df(1, 2), "id").select("id"), expected
        )


@pytest.mark.parametrize("max_loads", [2, 32])
def test_merge_reaches_target_state_and_leaves_no_diff(spark, tmp_path, max_loads):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.replace(state(kept=1, changed=2, deleted=3, emptied=4))
    for target_df in (
        state(kept=1, changed=5, emptied=None, new=6),
        state(deleted=3),
        state(),
        state(kept=1),
    ):
        with settings({tuning.MAX_LOADS.setting: max_loads}):
            table.merge(diff_states(table.read(), target_df, "key"))
        assert_rows_equal(table.read(), target_df)
        assert_rows_equal(diff_states(table.read(), target_df, "key"), [])


def test_diff_states_labels_inserts_updates_and_deletes():
    changes_df = diff_states(
        state(kept=None, changed=2, deleted=3),
        state(kept=None, changed=None, new=6),
        "key",
    )
    assert_rows_equal(
        changes_df,
        [("changed", None, "update"), ("deleted", 3, "delete"), ("new", 6, "insert")],
    )


def test_upserts_keep_latest_row_and_minimum_value():
    schema = "key string, version int, value string, first_seen int"
    stored_df = make_df(
        schema,
        [
            (key, 5, "stored", 5)
            for key in ("newer", "late", "late but early", "untouched")
        ],
    )
    batch_rows = [
        ("newer", 6, None, 9),
        ("late", 4, "x", 9),
        ("late but early", 4, "x", 1),
    ]
    batch_rows += [("new", 2, "b", 8), ("new", 1, "a", 7)]
    assert_rows_equal(
        compute_upserts(
            make_df(schema, batch_rows),
            stored_df,
            key="key",
            rank_by="version",
            least="first_seen",
        ),
        [
            ("newer", 6, None, 5, "update"),
            ("late but early", 5, "stored", 1, "update"),
            ("new", 2, "b", 7, "insert"),
        ],
    )


def test_snapshot_write_overwrites_only_specified_timestamps(spark, tmp_path):
    schema = "as_of timestamp_ntz, value string"
    table = SnapshotTable(spark, str(tmp_path))
    table.write(
        make_df(schema, [(day(1), "a"), (day(2), "b"), (day(3), "c")]),
        [day(1), day(2), day(3)],
    )
    table.write(make_df(schema, [(day(2), "again")]), [day(2)])
    table.write(make_df(schema, []), [day(3)])
    assert_rows_equal(table.read(), [(day(1), "a"), (day(2), "again")])


def test_hot_key_does_not_disable_key_filter(table):
    table.append(make_ids_df(1, 2, 3))
    with settings(
        {tuning.SMALL_TABLE_BYTES.setting: 0, tuning.MAX_BROADCAST_KEYS.setting: 2}
    ):
        assert_rows_equal(
            table.history_for(make_ids_df(*[1] * 50), "id").select("id"), [(1,)]
        )


@pytest.mark.parametrize("batch_keys", [400_000, 1_600_000])
def test_key_filter_broadcast_stays_small_for_large_batch(spark, table, batch_keys):
    def make_keys_df(count):
        return spark.range(count).selectExpr("unhex(md5(string(id))) as hk", "id")

    table.append(make_keys_df(batch_keys + 100_000))
    with settings({tuning.SMALL_TABLE_BYTES.setting: 0}):
        pruned_df = table.history_for(make_keys_df(batch_keys), "hk")
    assert 0 < measure_broadcast_bytes(pruned_df) < 20_000_000
    assert pruned_df.where(pruned_df.id < batch_keys).count() == batch_keys
    assert pruned_df.where(pruned_df.id >= batch_keys).count() < 5000


@pytest.mark.parametrize(
    ("data_type", "value"), [("bigint", None), ("int", 7), ("string", "07")]
)
def test_pruning_keeps_null_keys_and_keys_of_different_type(table, data_type, value):
    table.append(make_ids_df(None, 7, 2**40))
    batch_df = make_df(f"id {data_type}", [(value,)])
    with settings({tuning.SMALL_TABLE_BYTES.setting: 0}):
        pruned_df = table.history_for(batch_df, "id").select("id")
    assert_rows_equal(
        pruned_df.join(batch_df, pruned_df.id.eqNullSafe(batch_df.id), "left_semi"),
        [(value and 7,)],
    )


def test_key_filter_is_consistent_across_key_types(spark):
    key_filter = build_key_filter(spark.range(200_000), "id")
    ids_df = spark.range(199_990, 400_000)
    assert_rows_equal(
        key_filter(ids_df.selectExpr("int(id) as id")), key_filter(ids_df)
    )


def test_locate_by_limits_scan_to_batch_ranges(spark, tmp_path):
    def hash_ids(ids_df):
        return ids_df.selectExpr("xxhash64(id) as key", "nullif(id, 77) as number")

    table = Table(spark, str(tmp_path), locate_by="number")
    table.append(hash_ids(spark.range(100_000)))
    batch_df = hash_ids(make_ids_df(3, 77, *range(99_000, 99_400, 7)))
    with settings(
        {tuning.SMALL_TABLE_BYTES.setting: 0, "spark.sql.maxMetadataStringLength": 5000}
    ):
        pruned_df = table.history_for(batch_df, "key").select("key", "number")
        assert (
            "And(GreaterThanOrEqual(number,3),LessThanOrEqual(number,3))"
            in get_final_plan(pruned_df)
        )
    assert_rows_equal(pruned_df, batch_df)
    assert table.read().where(build_range_filter(batch_df, "number")).count() < 400


@pytest.mark.parametrize(
    ("data_type", "values"),
    [("string", "abcd"), ("timestamp_ntz", list(map(day, range(4))))],
)
def test_range_filter_uses_single_range_for_non_integer_types(data_type, values):
    def make_values_df(column_values):
        return make_df(f"value {data_type}", [(value,) for value in column_values])

    assert_rows_equal(
        make_values_df([*values, None]).where(
            build_range_filter(make_values_df(values[1:3]), "value")
        ),
        make_values_df([*values[1:3], None]),
    )
    assert_rows_equal(
        make_values_df([*values, None]).where(
            build_range_filter(make_values_df([]), "value")
        ),
        [(None,)],
    )


def test_max_value_is_persisted_to_avoid_rescanning_old_loads(spark, table):
    table.append(make_ids_df(5))
    assert table.greatest("id") == "5"
    table.append(make_ids_df(3))
    # Deliberately corrupt the first load so that any attempt to read it fails.
    for file in Path(table.path, table.loads()[0].folder).glob("*.parquet"):
        file.write_text("damaged")
    reopened = Table(spark, table.path)
    assert reopened.greatest("id") == "5"
    reopened.replace(make_ids_df(1))
    assert reopened.greatest("id") == "1"
