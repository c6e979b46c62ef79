"""Running totals and previous-value lookups over arbitrarily large groups.

A plain window sends each group to a single task, or all rows if there is no partition key. This
module first range-partitions the rows into slices of similar size. The window runs within each
slice, and a group's carry-over from earlier slices is computed from per-slice aggregates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from salesmart.runtime import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by non-null ``keys`` and sorted by ``order``, which must have no ties."""

    keys: Sequence[str]
    order: Sequence[Column | str]

    def slice(self, df: DataFrame, slices: int | None = None) -> DataFrame:
        """Range-partition ``df`` and add the slice ID that the other methods require.

        Slice IDs remain valid after filtering. Range boundaries are sampled, so the result is
        materialized to give every consumer the same slices.
        """
        sort_cols = [*self.keys, *self.order]
        partitioned = (
            df.repartitionByRange(slices, *sort_cols)
            if slices
            else df.repartitionByRange(*sort_cols)
        )
        return materialize(
            partitioned.withColumn(SLICE_COLUMN, spark_partition_id()), "slices"
        )

    def running_sums(
        self, sliced: DataFrame, values: Mapping[str, Column]
    ) -> DataFrame:
        """Add an inclusive running sum for each named expression. Values must be non-null."""
        slice_totals = sliced.groupBy(*self.keys, SLICE_COLUMN).agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        carry_over = struct(
            *(F.sum(name).over(self._earlier_slices).alias(name) for name in values)
        )
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {
            name: F.sum(value).over(running_window)
            + coalesce(col("_carried")[name], lit(0))
            for name, value in values.items()
        }
        return (
            self._carry(sliced, slice_totals, carry_over)
            .withColumns(sums)
            .drop("_carried")
        )

    def previous(self, sliced: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the last non-null ``value_col`` strictly before each row. Requires ascending order."""
        sort_key = when(col(value_col).isNotNull(), struct(*self.order))
        last_per_slice = sliced.groupBy(*self.keys, SLICE_COLUMN).agg(
            max_by(value_col, sort_key).alias(value_col)
        )
        last_value = last(value_col, ignorenulls=True)
        preceding_window = self._within_slice.rowsBetween(Window.unboundedPreceding, -1)
        return (
            self._carry(sliced, last_per_slice, last_value.over(self._earlier_slices))
            .withColumn(
                output_col, coalesce(last_value.over(preceding_window), "_carried")
            )
            .drop("_carried")
        )

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    @property
    def _earlier_slices(self) -> WindowSpec:
        by_slice = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        return by_slice.rowsBetween(Window.unboundedPreceding, -1)

    def _carry(
        self, sliced: DataFrame, summary: DataFrame, carry_over: Column
    ) -> DataFrame:
        join_keys = [*self.keys, SLICE_COLUMN]
        has_earlier_slice = count("*").over(self._earlier_slices) > 0
        carry_df = summary.select(
            *join_keys,
            carry_over.alias("_carried"),
            has_earlier_slice.alias("_continues")
        )
        # Only a slice's first group can start in an earlier slice, so at most one row per slice is broadcast.
        return sliced.join(
            broadcast(carry_df.where("_continues").drop("_continues")),
            join_keys,
            "left",
        )
