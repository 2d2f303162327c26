"""Per-group row selection and aggregation, always using map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from forecourt.operators.joins import lookup_join, materialize_for_size_stats


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _select_row_per_key(df, keys, order_by, max_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    payload = struct(*(column for column in df.columns if column not in keys))
    sort_key = struct(*order_by) if len(order_by) > 1 else order_by[0]
    return (
        df.groupBy(*keys)
        .agg(agg_func(payload, sort_key).alias("_row"))
        .select(*keys, "_row.*")
    )


def find_value_conflicts(
    df: DataFrame, keys: Sequence[str], column: str, order_by: str
) -> DataFrame:
    """Return one row per key with multiple distinct values in `column`, counting null as a value.

    Reports `value_count`, `row_count`, `null_rows`, the `first_value` by `order_by` with its count
    `first_value_rows`, and the mode `commonest_value`, with ties broken by first occurrence.
    """
    per_value = df.groupBy(*keys, column).agg(
        count("*").alias("rows"), F.min(order_by).alias("first_seen")
    )
    per_key = per_value.groupBy(*keys).agg(
        count("*").alias("value_count"),
        F.sum("rows").alias("row_count"),
        F.sum(when(isnull(column), col("rows")).otherwise(0)).alias("null_rows"),
        min_by(column, "first_seen").alias("first_value"),
        min_by("rows", "first_seen").alias("first_value_rows"),
        min_by(column, struct(-col("rows"), "first_seen")).alias("commonest_value"),
    )
    return per_key.filter(col("value_count") > 1)


def lower_median(
    df: DataFrame, keys: Sequence[str], column: str, band_width: int
) -> DataFrame:
    """Compute the exact lower `median` of a decimal or integer column for each key.

    Uses two histogram passes to avoid sorting or collecting a whole group. The first counts rows
    per bucket of width `band_width` to find the median's bucket; the second counts rows per value
    in that bucket. Window size is bounded by the number of buckets or of values per bucket.
    """
    bucketed = df.select(
        *keys,
        column,
        expr(f"CAST(`{column}` AS bigint) div {band_width}").alias("band"),
    )
    bucket_counts = bucketed.groupBy(*keys, "band").count()
    median_rank = shiftright(F.sum("count").over(Window.partitionBy(*keys)) + 1, 1)
    median_bucket = _find_bucket_at_rank(
        bucket_counts.withColumn("rank", median_rank), keys, "band"
    )

    candidates = lookup_join(
        bucketed, materialize_for_size_stats(median_bucket), [*keys, "band"]
    )
    value_counts = candidates.groupBy(*keys, "rank", column).count()
    return _find_bucket_at_rank(value_counts, keys, column).select(
        *keys, col(column).alias("median")
    )


def _find_bucket_at_rank(
    histogram: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return each key's bucket containing row number `rank`, with that row's rank in the bucket."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    preceding_count = F.sum("count").over(window) - col("count")
    return (
        histogram.withColumn("rank", col("rank") - preceding_count)
        .filter(col("rank").between(1, col("count")))
        .select(*keys, order_by, "rank")
    )
