"""The six standard reports, computed from the normalized warehouse.

They count models and customers rather than descriptions and sales, take a brand's country from
the brand list, and exclude fact rows with no match in a required dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from forecourt.functions import cars, money
from forecourt.functions.phones import USA_PREFIX
from forecourt.operators.joins import is_broadcastable
from forecourt.operators.sequences import concat_ordered_by_key
from forecourt.operators.skew import plan_slices
from forecourt.reports.flat import (
    CAR_SEPARATOR,
    count_by_phone_prefix,
    list_price_extremes,
    mean_price_by_month,
    merge_price_ranges,
)
from forecourt.schema import BRANDS, COUNTRIES, CUSTOMERS, FACTS, MODELS
from forecourt.scratch import materialize
from forecourt.snowflake import join_dimensions
from forecourt.sources.warehouse import read_table, read_tables


def sale_year() -> Column:
    """Return the calendar year of `sale_date`, aliased as `year`."""
    return F.year("sale_date").alias("year")


def aggregate_totals(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `sale_count` and `revenue` per key. Most reports pre-aggregate this way before joining."""
    return facts.groupBy(*keys).agg(
        count("*").alias("sale_count"), money.total("price").alias("revenue")
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up `aggregate_totals` output to a coarser grain."""
    return [
        F.sum("sale_count").alias("sale_count"),
        money.total("revenue").alias("revenue"),
    ]


def electric_model_share(models: DataFrame) -> DataFrame:
    """Return one row with the percentage of electric models, which is null if there are no models."""
    share = money.percentage(count_if(cars.is_electric()), count("*"))
    return models.agg(share.alias("electric_cars_percentage"))


def mean_price_by_brand_and_year(
    facts: DataFrame, models: DataFrame, brands: DataFrame
) -> DataFrame:
    """Return the mean price per brand name and year. Brand ids with the same name are combined."""
    mean_price = money.mean_from_total(F.sum("revenue"), F.sum("sale_count"))
    return (
        join_dimensions(
            aggregate_totals(facts, "model_id", sale_year()), models, brands
        )
        .groupBy("brand", "year")
        .agg(mean_price.alias("avg_price_with_discount"))
        .orderBy("brand", "year")
    )


def cars_by_customer_name(
    facts: DataFrame, models: DataFrame, brands: DataFrame, customers: DataFrame
) -> DataFrame:
    """Concatenate the `<brand> <model>` purchases for each customer name, ordered by sale id."""
    sales = join_dimensions(
        facts.select("sale_id", "customer_id", "model_id"), customers=customers
    )
    sales = sales.select(col("person_name").alias("person"), "sale_id", "model_id")
    if not is_broadcastable(customers):
        # Hot key detection rescans these rows, so materialize them to avoid repeating the shuffle join.
        sales = materialize(sales)
    car = concat("brand", lit(" "), "model_name")
    purchases = join_dimensions(sales, models, brands).select(
        "person", "sale_id", car.alias("cars")
    )
    return concat_ordered_by_key(
        purchases, plan_slices(sales, ["person"], ["sale_id"]), "cars", CAR_SEPARATOR
    )


def price_range_by_country(
    facts: DataFrame, models: DataFrame, brands: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the list price range per brand country, ignoring the origin reported by the outlet."""
    partial_ranges = join_dimensions(
        list_price_extremes(facts, "model_id"), models, brands, countries
    )
    ranges = merge_price_ranges(partial_ranges, "country").withColumnRenamed(
        "country", "brand_origin"
    )
    return ranges.orderBy("brand_origin")


def electric_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of stored models that are electric, including models with no sales."""
    return electric_model_share(read_table(spark, data_dir, MODELS))


def brand_year_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sale price per stored brand and year."""
    return mean_price_by_brand_and_year(
        *read_tables(spark, data_dir, FACTS, MODELS, BRANDS)
    )


def monthly_avg_price(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Return the mean sale price per month of `year`, across all fact rows."""
    return mean_price_by_month(read_table(spark, data_dir, FACTS), year, "sale_date")


def customer_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchased cars per customer name. Customers with the same name share a row."""
    return cars_by_customer_name(
        *read_tables(spark, data_dir, FACTS, MODELS, BRANDS, CUSTOMERS)
    )


def country_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum pre-discount price per brand country."""
    return price_range_by_country(
        *read_tables(spark, data_dir, FACTS, MODELS, BRANDS, COUNTRIES)
    )


def usa_customer_count(
    spark: SparkSession, data_dir: str, prefix: str = USA_PREFIX
) -> DataFrame:
    """Count the stored customers with a US phone number. Each customer is counted once."""
    return count_by_phone_prefix(read_table(spark, data_dir, CUSTOMERS), prefix)
