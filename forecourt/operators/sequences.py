"""Window functions and ordered aggregations that avoid sorting a whole hot key in one task.

Each slice of a group (see `skew`) is processed independently. State needed from other slices,
such as a running total, comes from a summary with one row per slice.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    named_struct,
    row_number,
    sort_array,
    struct,
)

from forecourt.operators.skew import SlicePlan, array_literal, plan_slices

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function over `value` that can be computed from per-slice partial results."""

    value: Column | str

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Evaluate the function over the ordered rows of one slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the per-slice aggregate that other slices need."""

    @abstractmethod
    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from its group's ordered summaries."""

    @abstractmethod
    def result(self, partial: Column, carry: Column) -> Column:
        """Merge a slice's partial result with `carry`, which is null if nothing is carried over."""


class RunningSum(WindowMeasure):
    """Cumulative sum up to and including the current row."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(self, partial: Column, carry: Column) -> Column:
        return coalesce(partial + carry, partial)


class GroupSum(RunningSum):
    """Sum over the whole group."""

    _EVERYTHING = (Window.unboundedPreceding, Window.unboundedFollowing)

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(*self._EVERYTHING))

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return (
            F.sum(summary).over(summary_window.rowsBetween(*self._EVERYTHING)) - summary
        )


class Lag(WindowMeasure):
    """Value from the previous row. A struct wrapper distinguishes a null value from a missing row."""

    def within(self, window: WindowSpec) -> Column:
        return lag(self._boxed()).over(window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self._boxed(), sort_key)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)

    def result(self, partial: Column, carry: Column) -> Column:
        return coalesce(partial, carry)["value"]

    def _boxed(self) -> Column:
        return named_struct(lit("value"), self.value)


class Lead(Lag):
    """Value from the next row."""

    def within(self, window: WindowSpec) -> Column:
        return lead(self._boxed()).over(window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self._boxed(), sort_key)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)


def with_window_measures(
    df: DataFrame, slice_plan: SlicePlan, **measures: WindowMeasure
) -> DataFrame:
    """Add a column per measure, partitioned by `slice_plan.keys` and ordered by `slice_plan.order`.

    Keys must not be null, and the ordering must be unique within a key.
    """
    keys, order_by = slice_plan.keys, slice_plan.order
    if not slice_plan.cuts:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                name: m.result(m.within(group_window), lit(None))
                for name, m in measures.items()
            }
        )

    sliced = df.withColumn(_SLICE_COLUMN, slice_plan.slice_number())
    summaries = (
        sliced.filter(slice_plan.is_hot())
        .groupBy(*keys, _SLICE_COLUMN)
        .agg(
            *(m.summary(struct(*order_by)).alias(name) for name, m in measures.items())
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    carry = struct(
        *(
            m.carried(col(name), summary_window).alias(name)
            for name, m in measures.items()
        )
    )
    # One row per slice of a hot key, so `skew.MAX_SLICES` bounds the broadcast size.
    carry_df = broadcast(
        summaries.select(*keys, _SLICE_COLUMN, carry.alias("_carried"))
    )

    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    results = {
        name: m.result(m.within(slice_window), col("_carried")[name])
        for name, m in measures.items()
    }
    return (
        sliced.join(carry_df, [*keys, _SLICE_COLUMN], "left")
        .withColumns(results)
        .drop(_SLICE_COLUMN, "_carried")
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    after: int = 0,
    row_count: int | None = None,
    min_rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`. The `order_by` values must be unique.

    Numbering depends only on row values, so it is deterministic across task retries. `df` is
    evaluated several times, so persist it if it is expensive to compute.
    """
    slice_plan = plan_slices(df, [], order_by, row_count, min_rows)
    sliced = df.withColumn(_SLICE_COLUMN, slice_plan.slice_number())
    slice_sizes = (
        dict(sliced.groupBy(_SLICE_COLUMN).count().collect()) if slice_plan.cuts else {}
    )
    offsets = accumulate(
        (slice_sizes.get(n, 0) for n in range(len(slice_plan.cuts))), initial=after
    )

    offset = get(array_literal(list(offsets), "bigint"), _SLICE_COLUMN)
    local_row_number = row_number().over(
        Window.partitionBy(_SLICE_COLUMN).orderBy(*order_by)
    )
    return sliced.withColumn(output_column, offset + local_row_number).drop(
        _SLICE_COLUMN
    )


def concat_ordered_by_key(
    df: DataFrame, slice_plan: SlicePlan, text_column: str, separator: str
) -> DataFrame:
    """Concatenate each key's `text_column` values in order. Return one row per key, sorted by key.

    The slices of a hot key are sorted and concatenated in parallel, and the results are then merged.
    The second aggregation shares its shuffle with the sort.
    """
    keys = slice_plan.keys

    def concat_sorted(*sort_columns: str) -> Column:
        sorted_rows = sort_array(collect_list(struct(*sort_columns, text_column)))
        return array_join(sorted_rows[text_column], separator).alias(text_column)

    fragments, order_by = df, slice_plan.order
    if slice_plan.cuts:
        fragments = df.groupBy(
            *keys, slice_plan.slice_number().alias(_SLICE_COLUMN)
        ).agg(concat_sorted(*order_by))
        order_by = [_SLICE_COLUMN]
    return (
        fragments.repartitionByRange(*keys)
        .groupBy(*keys)
        .agg(concat_sorted(*order_by))
        .sortWithinPartitions(*keys)
    )
