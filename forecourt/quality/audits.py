"""Audits for flat sales that satisfy the constraints but conflict with each other or the warehouse."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from forecourt.functions.cars import with_car_parts
from forecourt.operators.groups import lower_median, find_value_conflicts
from forecourt.operators.joins import lookup_join, materialize_for_size_stats
from forecourt.schema import BRANDS, COUNTRIES, RAW_SALES
from forecourt.snowflake import brand_countries
from forecourt.sources.warehouse import read_table, read_tables

# This width gives at most one million bands, each with up to 10,000 distinct prices.
PRICE_BAND_WIDTH = 100


def phone_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones with multiple names and count the sales the first-seen name would misattribute.

    The warehouse stores one name per phone, so it merges these households, businesses and typos into
    one customer per phone.
    """
    sales = read_table(spark, data_dir, RAW_SALES)
    return find_value_conflicts(sales, ["phone"], "person_name", "id").select(
        "phone",
        col("value_count").alias("name_count"),
        col("row_count").alias("sale_count"),
        col("first_value").alias("first_seen_name"),
        col("commonest_value").alias("commonest_name"),
        (col("row_count") - col("first_value_rows")).alias("renamed_sales"),
    )


def model_consumption_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models with conflicting fuel consumption, with the first-seen and most frequent values.

    A load takes each model's consumption from its first sale. If that value is null, a gasoline car is
    classified as electric in every report.
    """
    sales = with_car_parts(read_table(spark, data_dir, RAW_SALES))
    return find_value_conflicts(
        sales, ["brand", "model_name"], "gasoline_consumption", "id"
    ).select(
        "brand",
        "model_name",
        "value_count",
        col("row_count").alias("sale_count"),
        col("null_rows").alias("null_sales"),
        col("first_value").alias("first_consumption"),
        col("commonest_value").alias("commonest_consumption"),
    )


def brand_origin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origins that are missing or differ from the brand's stored country, with their date ranges.

    These sales explain discrepancies between the flat and warehouse price ranges by country.
    """
    sales, brands, countries = read_tables(
        spark, data_dir, RAW_SALES, BRANDS, COUNTRIES
    )
    source_origins = (
        with_car_parts(sales)
        .groupBy("brand", "brand_origin")
        .agg(
            count("*").alias("sale_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    stored_countries = brand_countries(brands, countries).withColumnRenamed(
        "country", "stored_country"
    )
    return (
        source_origins.join(stored_countries, "brand")
        .filter(~col("brand_origin").eqNullSafe(col("stored_country")))
        .select(
            "brand",
            "brand_origin",
            "stored_country",
            "sale_count",
            "first_date",
            "last_date",
        )
    )


def price_outliers(spark: SparkSession, data_dir: str, factor: float = 3) -> DataFrame:
    """Find prices more than `factor` times above or below the exact median for the model and sale year.

    A mistyped digit can pass every range check and still distort a report's minimum or maximum.
    Non-positive prices are handled by `check_range`.
    """
    group_keys = ["brand", "model_name", "year"]
    sales = (
        with_car_parts(read_table(spark, data_dir, RAW_SALES))
        .filter(col("price") > 0)
        .select("id", "brand", "model_name", year("date").alias("year"), "price")
    )
    medians = materialize_for_size_stats(
        lower_median(sales, group_keys, "price", PRICE_BAND_WIDTH)
    )
    price = col("price")
    median = col("median")
    max_ratio = lit(Decimal(str(factor)))
    return (
        lookup_join(sales, medians, group_keys)
        .filter((price > median * max_ratio) | (price * max_ratio < median))
        .select(*sales.columns, median.alias("median_price"))
    )
