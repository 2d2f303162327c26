"""Pre-load checks for sales that the fact load would drop because a brand or color lookup fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    year,
)

from forecourt.functions import cars, money
from forecourt.operators.groups import union_by_name
from forecourt.operators.spelling import with_nearest_name
from forecourt.reports.normalized import aggregate_totals
from forecourt.schema import BRANDS, COLORS, RAW_SALES
from forecourt.snowflake import with_surrogate_key
from forecourt.sources.warehouse import read_tables


def with_lookup_result(
    sales: DataFrame, brands: DataFrame, colors: DataFrame
) -> DataFrame:
    """Add the parsed car fields and record the failed lookup in `unknown`: `brand`, `color`, `both` or null."""
    df = with_surrogate_key(cars.with_car_parts(sales), BRANDS, brands, "brand")
    df = with_surrogate_key(df, COLORS, colors, "color")
    no_brand = isnull("brand_id")
    no_color = isnull("color_id")
    failed_lookup = (
        when(no_brand & no_color, "both")
        .when(no_brand, "brand")
        .when(no_color, "color")
    )
    return df.withColumn("unknown", failed_lookup)


def find_sales_with_failed_lookups(
    sales: DataFrame, brands: DataFrame, colors: DataFrame
) -> DataFrame:
    """Return the rows of `with_lookup_result` where the brand or color lookup failed."""
    return with_lookup_result(sales, brands, colors).filter(isnotnull("unknown"))


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flat sales whose brand or color is missing from the warehouse, and report which lookup failed.

    These sales cannot be loaded as facts until the values are added to the lookup lists, after which
    `backfill_unmatched_sales` loads them.
    """
    unmatched_df = find_sales_with_failed_lookups(
        *read_tables(spark, data_dir, RAW_SALES, BRANDS, COLORS)
    )
    return unmatched_df.select(
        "id", "brand", "color", "price", col("unknown").alias("reason")
    )


def missing_lookup_values(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Return each unknown brand and color with its sales totals and a suggested correction, if any.

    Use this to maintain the lookup lists: a name with a suggestion is probably a typo, and a frequent
    name without one is probably missing from the list.
    """
    sales, brands, colors = read_tables(spark, data_dir, RAW_SALES, BRANDS, COLORS)
    dimensions = {"brand": brands, "color": colors}
    known_names = union_by_name(
        df.select(lit(kind).alias("kind"), "name") for kind, df in dimensions.items()
    )
    raw_names = cars.with_car_parts(sales).unpivot(
        "price", list(dimensions), "kind", "text"
    )
    unknown_names = aggregate_totals(raw_names, "kind", "text").join(
        known_names.withColumnRenamed("name", "text"), ["kind", "text"], "left_anti"
    )
    return with_nearest_name(
        unknown_names, known_names, max_edits, within=["kind"]
    ).withColumnsRenamed({"text": "unknown_name", "name": "suggestion"})


def reconcile_brand_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile flat and warehouse mean prices by brand and year, counting the rows a load drops.

    Each flat sale is counted once, in the first category that applies: unmatched (unknown brand or
    color), rejected (price or discount out of range), or kept.
    """
    sales = with_lookup_result(*read_tables(spark, data_dir, RAW_SALES, BRANDS, COLORS))
    is_matched = isnull("unknown")
    is_valid = is_matched & money.is_in_range()
    return sales.groupBy("brand", year("date").alias("year")).agg(
        count("*").alias("flat_rows"),
        count_if(~is_matched).alias("unmatched_rows"),
        count_if(is_matched & ~is_valid).alias("rejected_rows"),
        count_if(is_valid).alias("kept_rows"),
        money.mean("price").alias("flat_avg_price"),
        money.mean(when(is_valid, col("price"))).alias("kept_avg_price"),
    )
