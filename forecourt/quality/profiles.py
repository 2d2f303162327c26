"""Exact column profiling and functional dependency metrics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count_if,
    get,
    isnull,
    length,
    try_divide,
    when,
)

from forecourt.functions.cars import with_car_parts
from forecourt.operators.groups import union_by_name
from forecourt.operators.skew import array_literal, plan_slices, estimate_task_count
from forecourt.schema import RAW_SALES
from forecourt.sources.warehouse import read_table

DESCRIPTIVE_ATTRIBUTES = (
    "brand",
    "model",
    "color",
    "gasoline_consumption",
    "person_name",
    "phone",
    "brand_origin",
)

# Above this distinct count, a column's value pairs rarely repeat within a partition.
HIGH_CARDINALITY_THRESHOLD = 10_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top value frequency and max string length."""
    stack_args = ", ".join(
        f"{i}, CAST(`{name}` AS string)" for i, name in enumerate(df.columns)
    )
    value_counts = (
        df.selectExpr(f"stack({len(df.columns)}, {stack_args}) AS (number, value)")
        .groupBy("number", "value")
        .count()
    )
    count, is_null = col("count"), isnull("value")
    profiles = value_counts.groupBy("number").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(is_null, count)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(when(~is_null, count)).alias("top_count"),
        F.max(length("value")).alias("max_length"),
    )
    count_columns = ["row_count", "null_count", "distinct_count", "top_count"]
    is_string = col("number").isin(
        [i for i, (_, dtype) in enumerate(df.dtypes) if dtype == "string"]
    )
    return _fill_missing_results(profiles, len(df.columns), count_columns).select(
        get(array_literal(df.columns, "string"), "number").alias("column_name"),
        *count_columns,
        when(is_string, col("max_length")).alias("max_length"),
    )


def measure_dependencies(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Measure the functional dependency of each column pair in both directions.

    Null is treated as a regular value. Besides `determinant` and `dependent`, each row has:

    - `group_count`: the number of distinct determinant values;
    - `violating_groups`: how many of those map to more than one dependent value;
    - `violating_rows`: the minimum number of rows to remove for the dependency to hold;
    - `agreement`: the probability that two rows with the same determinant value also share the
      dependent value. Groups are weighted equally, so a hot key such as a fleet buyer cannot dominate.
    """
    directed_pairs = [pair for a, b in pairs for pair in ((a, b), (b, a))]
    pair_counts = union_by_name(_count_value_pairs(df, directed_pairs))

    count, size = col("count"), col("size")
    groups = (
        pair_counts.selectExpr(
            "stack(2, pair, a, pair ^ 1, b) AS (number, value)", "count"
        )
        .groupBy("number", "value")
        .agg(
            F.sum(count).alias("size"),
            F.max(count).alias("majority"),
            F.sum(count * (count - 1.0)).alias("agreeing"),
        )
    )
    metrics = groups.groupBy("number").agg(
        F.count("*").alias("group_count"),
        count_if(size > col("majority")).alias("violating_groups"),
        F.sum(size - col("majority")).alias("violating_rows"),
        avg(try_divide("agreeing", size * (size - 1.0))).alias("agreement"),
    )

    column_names = get(array_literal(directed_pairs, "array<string>"), "number")
    metric_columns = metrics.columns[1:]
    return _fill_missing_results(metrics, len(directed_pairs), metric_columns).select(
        column_names[0].alias("determinant"),
        column_names[1].alias("dependent"),
        *metric_columns,
    )


def _count_value_pairs(
    df: DataFrame, directed_pairs: Sequence[tuple[str, str]]
) -> Iterator[DataFrame]:
    """Yield disjoint DataFrames with the exact `count` of each value pair (`a`, `b`).

    `directed_pairs` lists each column pair followed by its reverse. `pair` is the index of the one
    with the higher-cardinality column first. Estimates only affect the aggregation strategy.
    """
    columns = list(dict.fromkeys(name for name, _ in directed_pairs))
    string_df = df.select(*(col(name).cast("string").alias(name) for name in columns))
    row_count, *estimates = string_df.agg(
        F.count("*"), *map(approx_count_distinct, columns)
    ).first()
    cardinality = dict(zip(columns, estimates))

    low_card_pairs = {}
    high_card_pairs = defaultdict(dict)
    for i, (a, b) in enumerate(directed_pairs[::2]):
        index = 2 * i + (cardinality[a] < cardinality[b])
        key = directed_pairs[index][0]
        (
            high_card_pairs[key]
            if cardinality[key] > HIGH_CARDINALITY_THRESHOLD
            else low_card_pairs
        )[index] = directed_pairs[index]

    if low_card_pairs:
        yield _count_low_cardinality_pairs(string_df, low_card_pairs)
    for column, pairs in high_card_pairs.items():
        unskewed_df = string_df
        slice_plan = plan_slices(
            string_df.select(column), [column], row_count=row_count
        )
        if slice_plan.cuts:
            unskewed_df = string_df.filter(~slice_plan.is_hot())
            yield _count_low_cardinality_pairs(
                string_df.filter(slice_plan.is_hot()), pairs
            )
        yield _count_high_cardinality_pairs(unskewed_df, column, pairs, row_count)


def _count_low_cardinality_pairs(
    string_df: DataFrame, pairs: Mapping[int, tuple[str, str]]
) -> DataFrame:
    """Count value pairs with map-side aggregation, distributing each value's pairs across tasks."""
    columns = dict.fromkeys(name for pair in pairs.values() for name in pair)
    stack_args = ", ".join(f"{index}, `{a}`, `{b}`" for index, (a, b) in pairs.items())
    return (
        string_df.groupBy(*columns)
        .count()
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)", "count")
        .groupBy("pair", "a", "b")
        .agg(F.sum("count").alias("count"))
    )


def _count_high_cardinality_pairs(
    string_df: DataFrame,
    column: str,
    pairs: Mapping[int, tuple[str, str]],
    row_count: int,
) -> DataFrame:
    """Repartition by `column` and count value pairs within each partition, shuffling each row once."""
    stack_args = ", ".join(f"{index}, `{other}`" for index, (_, other) in pairs.items())
    return (
        string_df.repartition(
            estimate_task_count(string_df.sparkSession, row_count * len(pairs)), column
        )
        .selectExpr(
            f"`{column}` AS a", f"stack({len(pairs)}, {stack_args}) AS (pair, b)"
        )
        .groupBy("pair", "a", "b")
        .count()
    )


def _fill_missing_results(
    results: DataFrame, expected_count: int, zero_fill_columns: Sequence[str]
) -> DataFrame:
    """Return a row for each `number` below `expected_count`, even if the input was empty."""
    indices = results.sparkSession.range(expected_count, numPartitions=1)
    indices = indices.select(col("id").cast("int").alias("number"))
    return indices.join(results, "number", "left").fillna(0, list(zero_fill_columns))


def sale_attributes(sales: DataFrame) -> DataFrame:
    """Convert flat sales to first normal form by splitting `auto` into `brand`, `model` and `color`."""
    return with_car_parts(sales).withColumnRenamed("model_name", "model").drop("auto")


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and length for each column of the flat sales.

    All counts are exact. Use them to choose keys, column types and length limits.
    """
    return profile_columns(read_table(spark, data_dir, RAW_SALES))


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies between all descriptive attributes of the flat sales.

    The warehouse assumes that phone determines name, model determines consumption and brand determines
    origin. `violating_rows` counts the rows that break each assumption.
    """
    attributes = sale_attributes(read_table(spark, data_dir, RAW_SALES))
    pairs = list(combinations(DESCRIPTIVE_ATTRIBUTES, 2))
    return measure_dependencies(attributes, pairs).drop("agreement")
