"""Common sales counts and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    month,
    nullif,
    split_part,
    when,
    year,
)

from forecourt.functions import cars, money
from forecourt.reports.flat import list_price_extremes, merge_price_ranges
from forecourt.reports.normalized import aggregate_totals
from forecourt.schema import FACTS, RAW_SALES
from forecourt.sources.warehouse import read_table


def count_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw sales and those that satisfy the warehouse's price and discount constraints."""
    return read_table(spark, data_dir, RAW_SALES).agg(
        count("*").alias("sale_count"),
        count_if(money.is_in_range()).alias("sales_in_range"),
    )


def count_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of buyer phone numbers and buyer names."""
    return read_table(spark, data_dir, RAW_SALES).agg(
        count_distinct("phone").alias("phones"),
        count_distinct("person_name").alias("names"),
    )


def electric_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct buyers per year, and how many of them bought an electric car."""
    buyers = (
        read_table(spark, data_dir, RAW_SALES)
        .groupBy(year("date").alias("year"), "phone")
        .agg(bool_or(cars.is_electric()).alias("electric"))
    )
    return buyers.groupBy("year").agg(
        count("*").alias("buyers"), count_if("electric").alias("electric_buyers")
    )


def electric_per_fuel_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's ratio of electric to fuel car sales, or null if it has no fuel car sales."""
    electric_count = count_if(cars.is_electric())
    fuel_count = count("gasoline_consumption")
    ratio = electric_count.cast("decimal(19,0)") / nullif(fuel_count, lit(0))
    return (
        read_table(spark, data_dir, RAW_SALES)
        .groupBy(cars.brand().alias("brand"))
        .agg(ratio.cast(money.TOTAL_TYPE).alias("electric_per_fuel_sale"))
    )


def revenue_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count and revenue per reported origin. Null origins form their own group."""
    return aggregate_totals(read_table(spark, data_dir, RAW_SALES), "brand_origin")


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count and revenue per year and month."""
    sales = read_table(spark, data_dir, RAW_SALES)
    return aggregate_totals(
        sales, year("date").alias("year"), month("date").alias("month")
    )


def revenue_by_color_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count and revenue per raw color name and year."""
    sales = read_table(spark, data_dir, RAW_SALES)
    return aggregate_totals(
        sales, cars.color().alias("color"), year("date").alias("year")
    )


def revenue_by_area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count and revenue per phone country code and area code.

    Numbers not formatted like `+1-212-...` get `other` for both codes, so every sale is counted.
    """
    has_codes = col("phone").rlike(r"^\+[0-9]{1,3}-[0-9]{1,5}-[0-9]")
    country_code, area_code = (
        when(has_codes, split_part("phone", lit("-"), lit(part))).otherwise("other")
        for part in (1, 2)
    )
    sales = read_table(spark, data_dir, RAW_SALES)
    return aggregate_totals(
        sales, country_code.alias("country_code"), area_code.alias("area_code")
    )


def customer_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact mean sale price per customer."""
    facts = read_table(spark, data_dir, FACTS)
    return facts.groupBy("customer_id").agg(money.mean("price").alias("avg_price"))


def model_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum pre-discount price per model."""
    facts = read_table(spark, data_dir, FACTS)
    return merge_price_ranges(list_price_extremes(facts, "model_id"), "model_id")
