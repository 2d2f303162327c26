"""A skew-aware as-of join that avoids joining rows to every version or sorting a hot key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    max_by,
    when,
    xxhash64,
)

from forecourt.llm.corpus import MIN_SLICE_ROWS
from forecourt.operators.sequences import WindowMeasure, with_window_measures
from forecourt.operators.skew import plan_slices

_SIDE, _SPREAD = "_side", "_spread"


class LastNonNull(WindowMeasure):
    """Forward fill: the last non-null value up to and including the current row."""

    def within(self, row_window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(isnotnull(self.value), sort_key))

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(self, within: Column, carried: Column) -> Column:
        return coalesce(within, carried)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    join_keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Add `value_col` from the latest matching version at or before each row, ordered by `order_cols`.

    `strictly_before` excludes versions that tie with the row. The value is null if no version
    matches. `join_keys` and the integer `order_cols` must be non-null and together uniquely identify
    a version. The inputs are unioned and sorted, with hot keys split into slices. Both are scanned
    multiple times, so materialize them first if they are expensive to compute.
    """
    left_df = df.withColumns(
        {_SIDE: lit(-1 if strictly_before else 1), _SPREAD: xxhash64("*")}
    )
    right_df = versions.select(
        *join_keys, *order_cols, value_col, lit(0).alias(_SIDE), lit(0).alias(_SPREAD)
    )
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    slice_plan = plan_slices(
        combined_df, join_keys, [*order_cols, _SIDE, _SPREAD], min_rows=MIN_SLICE_ROWS
    )
    filled_df = with_window_measures(
        combined_df, slice_plan, **{value_col: LastNonNull(value_col)}
    )
    return filled_df.filter(col(_SIDE) != 0).select(*df.columns, value_col)
