"""Skew-safe window calculations over each key's ordered rows.

A non-skewed key is a single window partition, so a timeline costs one shuffle and one sort regardless of the
calculations applied. A hot key is split into consecutive slices that are processed in parallel. Each slice is
then aggregated to one row, and a second window over these aggregates carries values across slice boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vaultweave.columns import ColumnNames, names
from vaultweave.operators.ranking import latest_per_key
from vaultweave.operators.skew import (
    SLICE,
    UNSLICED,
    assign_range_slices,
    find_hot_keys,
    skew_safe_join,
)


class WindowCalculation(ABC):
    """A window calculation over a timeline that can also be evaluated per slice."""

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Compute the value using only the rows in ``window``."""

    @abstractmethod
    def from_other_slices(self, sort_key: Column, slice_window: WindowSpec) -> Column:
        """Compute the carry-over from other slices by applying ``slice_window`` to per-slice aggregates."""

    def combine(self, local_value: Column, carry_over: Column) -> Column:
        """Combine the slice-local value and the carry-over into the result for the whole key."""
        return F.coalesce(local_value, carry_over)


@dataclass(frozen=True)
class PreviousValue(WindowCalculation):
    """The last non-null ``value`` in the key's preceding rows."""

    value: Column

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def from_other_slices(self, sort_key: Column, slice_window: WindowSpec) -> Column:
        return PreviousValue(
            F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))
        ).within(slice_window)


@dataclass(frozen=True)
class NextValue(WindowCalculation):
    """The ``value`` of the key's next row. ``value`` must never be null."""

    value: Column

    def within(self, window: WindowSpec) -> Column:
        return F.lead(self.value).over(window)

    def from_other_slices(self, sort_key: Column, slice_window: WindowSpec) -> Column:
        return NextValue(F.min_by(self.value, sort_key)).within(slice_window)


@dataclass(frozen=True)
class RunningCount(WindowCalculation):
    """The running count of the key's rows that satisfy ``condition``, including the current row."""

    condition: Column

    def within(self, window: WindowSpec) -> Column:
        return F.count_if(self.condition).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def from_other_slices(self, sort_key: Column, slice_window: WindowSpec) -> Column:
        return F.sum(F.count_if(self.condition)).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_value: Column, carry_over: Column) -> Column:
        return local_value + F.coalesce(carry_over, F.lit(0))


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create instances with :meth:`of`."""

    _rows: DataFrame
    _key: list[str]
    _order: list[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: ColumnNames,
        order_by: ColumnNames,
        prefer: ColumnNames = (),
    ) -> Timeline:
        """Build a timeline sorted by ``order_by``, deduplicating ties by keeping the row with the highest ``prefer``.

        Skew detection scans the keys once up front, so materialize ``df`` if it is expensive to compute.
        """
        key, order_by = names(key), names(order_by)
        tie_break = names(prefer) or order_by
        partition_by = key
        hot_keys = find_hot_keys(df, key)
        if hot_keys:
            # Range partitioning cannot split rows with identical sort keys, so deduplicate before slicing.
            hot_df = latest_per_key(
                df.where(hot_keys.matches), key + order_by, tie_break
            )
            sliced_df = assign_range_slices(
                hot_df, key + order_by, hot_keys.slice_count
            )
            unsliced_df = df.where(~hot_keys.matches).withColumn(SLICE, F.lit(UNSLICED))
            df = unsliced_df.unionByName(sliced_df, allowMissingColumns=True)
            partition_by = [*key, SLICE]
        return cls(
            latest_per_key(
                df.repartition(*partition_by), partition_by + order_by, tie_break
            ),
            key,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self._rows.drop(SLICE)

    def where(self, condition: Column) -> Timeline:
        """Return a timeline filtered by ``condition``."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **calculations: WindowCalculation) -> Timeline:
        """Add a column for each window calculation."""
        is_sliced = SLICE in self._rows.columns
        partition_by = [*self._key, SLICE] if is_sliced else self._key
        window = Window.partitionBy(*partition_by).orderBy(*self._order)
        df = self._rows.withColumns(
            {name: calc.within(window) for name, calc in calculations.items()}
        )
        if is_sliced:
            combined = {
                name: calc.combine(F.col(name), F.col("_carried")[name])
                for name, calc in calculations.items()
            }
            df = (
                skew_safe_join(
                    df, F.broadcast(self._carried(calculations)), partition_by
                )
                .withColumns(combined)
                .drop("_carried")
            )
        return replace(self, _rows=df)

    def _carried(self, calculations: dict[str, WindowCalculation]) -> DataFrame:
        """Compute each slice's carry-over values from the other slices of the same key.

        Only a slice's first and last keys can span other slices, so there are at most two rows per slice.
        """
        sort_key = F.struct(*self._order)
        key_window = Window.partitionBy(*self._key)
        slice_window = key_window.orderBy(SLICE)
        carry_over = F.struct(
            *(
                calc.from_other_slices(sort_key, slice_window).alias(name)
                for name, calc in calculations.items()
            )
        )
        return (
            self._rows.where(F.col(SLICE) != UNSLICED)
            .groupBy(*self._key, SLICE)
            .agg(
                carry_over.alias("_carried"),
                F.count(SLICE).over(key_window).alias("_slice_count"),
            )
            .where("_slice_count > 1")
            .drop("_slice_count")
        )
