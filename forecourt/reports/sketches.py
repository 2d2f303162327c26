"""Approximate aggregates using fixed-size sketches: one pass over the sales, no shuffle of raw values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
    year,
)

from forecourt.functions import cars, money
from forecourt.schema import RAW_SALES, Field, Table
from forecourt.sources.warehouse import read_table, open_working_copy

BUYER_SKETCHES = Table(
    "buyer_sketches",
    (
        Field("brand", "string"),
        Field("year", "int"),
        Field("sale_count", "bigint"),
        Field("buyer_sketch", "binary"),
    ),
)

# 2^14 HyperLogLog registers: 8 KB at most, with a standard error of 0.8%.
BUYER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
FREQUENT_COLUMNS = ("phone", "person_name", "auto")
# Merge sketches in two stages so that no single task merges one from every input partition.
MERGE_GROUPS = 256


def sketch_buyers(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the distinct phone numbers per brand and year."""
    # Hash the phone number first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("phone"), BUYER_SKETCH_BITS)
    return sales.groupBy(cars.brand().alias("brand"), year("date").alias("year")).agg(
        count("*").alias("sale_count"), sketch.alias("buyer_sketch")
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per brand and year, per brand and overall.

    The sketches may come from any number of loads.
    """
    return sketches.rollup("brand", "year").agg(
        F.sum("sale_count").alias("sale_count"),
        hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers"),
    )


def approx_buyers_by_brand_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches per brand and year, then estimate distinct buyers and rollups from them.

    Distinct counts are not additive, but sketches are mergeable, so new rollups never rescan the
    sales. A null year or brand marks a rollup row.
    """
    sketches = sketch_buyers(read_table(spark, data_dir, RAW_SALES))
    return estimate_buyers(
        open_working_copy(spark, data_dir, output_dir).replace(BUYER_SKETCHES, sketches)
    )


def approx_list_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 5th, 50th and 95th list price percentiles per brand and year.

    Percentiles are robust to outliers from data entry errors. Each is an observed list price.
    """
    quantiles = percentile_approx(
        money.list_price(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, RAW_SALES)
        .filter(money.has_list_price())
        .groupBy(cars.brand().alias("brand"), year("date").alias("year"))
        .agg(
            count("*").alias("sale_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Return the phones, names and cars that appear in at least `share` of the sales.

    Values with a frequency below `share` / 2 are never returned. A frequent-items sketch of m
    entries overcounts by at most 3.5 / m of the rows and never undercounts. With 10 / `share`
    entries, its error stays below 0.35 * `share`.
    """
    sketch_size = math.ceil(10 / share)
    top_k = math.ceil(2 / share)
    values = read_table(spark, data_dir, RAW_SALES).unpivot(
        [], list(FREQUENT_COLUMNS), "column_name", "value"
    )
    partial_sketches = (
        values.withColumn("merge_group", pmod(spark_partition_id(), MERGE_GROUPS))
        .groupBy("column_name", "merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("sketch"),
        )
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k})"
        ).alias("top"),
    )
    return (
        merged.select("column_name", "rows", inline("top"))
        .filter(col("count") >= col("rows") * (0.9 * share))
        .select(
            "column_name",
            col("item").alias("frequent_value"),
            col("count").alias("estimated_sales"),
        )
    )
