"""Shared helpers for corpus-wide operators: building document keys and joining results back to the input rows.

Each operator works on its own narrow DataFrame and joins the result back once. The caller's other columns are
therefore shuffled at most once, and their names cannot collide with intermediate columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import tuning
from vaultweave.columns import column
from vaultweave.scratch import materialize, materialized

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class DocumentFields:
    """Names of the document id and text columns."""

    id: str = "doc_id"
    text: str = "text"

    def texts(self, docs: DataFrame) -> DataFrame:
        """Select the ``document`` key and ``text``.

        ``document`` combines the ``id`` with a hash of the text, so it identifies a document even if ids are null or
        duplicated. Keys sort by id with nulls first, and null ids compare equal in joins.
        """
        return docs.select(
            self._key().alias("document"),
            column(self.text).cast("string").alias("text"),
        )

    def annotate(
        self, docs: DataFrame, annotations: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add or replace ``columns`` in ``docs``, using expressions that may reference ``annotations``.

        ``annotations`` must have at most one row per ``document``. It grows with the corpus and may contain arrays,
        so its file size does not bound its broadcast size. A shuffle hash join is used instead, which also avoids
        sorting the texts.
        """
        new_cols = {name.lower(): value.alias(name) for name, value in columns.items()}
        doc_cols = [
            new_cols.pop(name.lower(), _get_quoted_column(docs, name))
            for name in docs.columns
        ]
        return self._join(docs, annotations.hint("shuffle_hash"), "left").select(
            *doc_cols, *new_cols.values()
        )

    def without(self, docs: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose ``document`` key is not in the materialized ``keys``."""
        return self._join(docs, _broadcast_if_small(keys), "left_anti").drop(
            get_unused_column_name(docs)
        )

    def once_each(self, docs: DataFrame, keys: DataFrame) -> DataFrame:
        """Return one row of ``docs`` per ``document`` in the materialized ``keys``: the one whose JSON sorts first."""
        row = F.struct(*map(column, docs.columns))
        grouped_docs = self._join(docs, _broadcast_if_small(keys), "left_semi").groupBy(
            get_unused_column_name(docs)
        )
        return grouped_docs.agg(F.min_by(row, F.to_json(row)).alias("row")).select(
            "row.*"
        )

    def text_of(self, docs: DataFrame) -> Column:
        """Return a reference to the text column of ``docs`` that stays unambiguous after a join."""
        return _get_quoted_column(docs, self.text)

    def _join(self, docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
        """Join on the document key, computing it first so the text is shuffled only if it is needed downstream."""
        join_key = get_unused_column_name(docs)
        return docs.withColumn(join_key, self._key()).join(
            other, F.col(join_key) == other["document"], how
        )

    def _key(self) -> Column:
        """Build the document key. The hash is nullable to match stored keys, avoiding a cast and reshuffle in joins."""
        text = column(self.text)
        return F.struct(
            column(self.id).alias("id"),
            F.when(text.isNotNull(), F.xxhash64(text)).alias("text_hash"),
        )


DEFAULT_FIELDS = DocumentFields()


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and let Spark clean up the upstream shuffle files, which are not read again."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


@contextmanager
def settled(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_and_release_shuffles`, for a large temporary table that is deleted on context exit."""
    with _enable_shuffle_cleanup(rows.sparkSession), materialized(rows) as table:
        yield table


def get_unused_column_name(rows: DataFrame) -> str:
    """Return a column name longer than any in ``rows``, so it cannot collide."""
    return "_" * max(map(len, rows.columns)) + "extra"


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Hint a broadcast join for few keys, otherwise a shuffle hash join. Keys are narrow, so count bounds size."""
    can_broadcast = keys.count() <= tuning.MAX_BROADCAST_KEYS.value(keys.sparkSession)
    return keys.select("document").hint(
        "broadcast" if can_broadcast else "shuffle_hash"
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)


def _get_quoted_column(rows: DataFrame, name: str) -> Column:
    return rows["`" + name.replace("`", "``") + "`"]
