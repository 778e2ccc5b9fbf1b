"""Compute the changes to merge into a current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import ColumnNames, column, columns_except, names
from vaultweave.conventions import ACTION, DELETE, INSERT, UPDATE


def diff_states(stored: DataFrame, desired: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``stored`` into ``desired``. Deletes carry the stored values."""
    row_struct = F.struct(*map(column, columns_except(desired, [key])))
    old, new = F.col("old"), F.col("new")
    action = F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    return (
        stored.select(key, row_struct.alias("old"))
        .join(desired.select(key, row_struct.alias("new")), key, "full")
        .where(~old.eqNullSafe(new))
        .select(key, F.coalesce(new, old).alias("row"), action.alias(ACTION))
        .select(key, "row.*", ACTION)
    )


def compute_upserts(
    batch: DataFrame,
    stored: DataFrame | None,
    *,
    key: str,
    rank_by: ColumnNames,
    least: ColumnNames = (),
) -> DataFrame:
    """Return the upserts that keep the row with the highest ``rank_by`` per key across ``batch`` and ``stored``.

    Columns in ``least`` take the minimum over all of the key's rows instead. The result is unaffected by batch
    order or duplicate rows. Unchanged keys are omitted.
    """
    value_columns = [
        name
        for name in columns_except(batch, [key])
        if name.lower() not in names(least)
    ]
    latest_values = F.max_by(
        F.struct(*map(column, value_columns)), F.struct(*names(rank_by))
    ).alias("_newest")
    min_values = [F.min(name).alias(name) for name in names(least)]
    row_struct = F.struct(*map(column, batch.columns))

    combined = batch.withColumn("_is_stored", F.lit(False))
    if stored is not None:
        combined = combined.unionByName(
            stored.withColumn("_is_stored", F.lit(True)), allowMissingColumns=True
        )
    stored_row = F.first(
        F.when(F.col("_is_stored"), row_struct), ignorenulls=True
    ).alias("_before")
    merged = (
        combined.groupBy(key)
        .agg(latest_values, stored_row, *min_values)
        .select("*", "_newest.*")
    )
    action = F.when(F.isnull("_before"), INSERT).otherwise(UPDATE)
    return merged.where(~row_struct.eqNullSafe(F.col("_before"))).select(
        *map(column, batch.columns), action.alias(ACTION)
    )
