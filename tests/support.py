"""Helpers for building small test tables and comparing results."""

import hashlib
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

GHOST_KEY = bytes(16)
GHOST_TIME = datetime(1900, 1, 1)
END_OF_TIME = datetime(9999, 12, 31)

AUDIT_FIELDS = "last_updated timestamp_ntz, dv_source string"
EFFECTIVITY_SCHEMA = f"hk binary, {AUDIT_FIELDS}, start_date timestamp_ntz, end_date timestamp_ntz, is_deleted boolean"


def md5(value):
    return hashlib.md5(str(value).encode()).digest()


def day(number):
    """Return midnight on the given day of January 2025; out-of-range days roll into other months."""
    return datetime(2024, 12, 31) + timedelta(days=number)


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pyarrow.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(schema, rows):
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def make_effectivity_df(*events):
    """Build an effectivity satellite from ``(hash key, day, is_deleted)`` events."""
    return make_df(
        EFFECTIVITY_SCHEMA,
        [
            (key, day(day_num), "old", day(day_num), END_OF_TIME, is_deleted)
            for key, day_num, is_deleted in events
        ],
    )


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset, ignoring order but counting duplicates."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_rows_equal(actual, expected):
    assert to_multiset(actual) == to_multiset(expected)


def get_final_plan(df):
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_broadcast_bytes(df):
    """Run a count on ``df`` and return the total in-memory size of its broadcasts in bytes."""

    def sum_broadcast_bytes(node):
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "BroadcastExchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_broadcast_bytes(children.apply(i)) for i in range(children.size())
        )

    with settings({"spark.sql.adaptive.enabled": False}):
        count_df = df.groupBy().count()
        count_df.collect()
    return sum_broadcast_bytes(count_df._jdf.queryExecution().executedPlan())


def capture_executed_plans(spark, action):
    """Call ``action`` and return the physical plans of all queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    spark.range(1).collect()
    baseline_id = list_executions().last().executionId()
    action()
    execution_ids = range(baseline_id + 1, list_executions().last().executionId() + 1)
    return "\n".join(
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    )


@contextmanager
def settings(values):
    conf = SparkSession.active().conf
    original_values = {name: conf.get(name, None) for name in values}
    for name, value in values.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())
