"""The six standard reports, computed directly from the raw sales table.

They include every landed row and use string values as entered, so their results intentionally
differ from the equivalent reports in `normalized`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, month

from forecourt.functions import cars, money
from forecourt.functions.dates import is_in_year
from forecourt.functions.phones import USA_PREFIX
from forecourt.operators.sequences import concat_ordered_by_key
from forecourt.operators.skew import plan_slices
from forecourt.schema import RAW_SALES
from forecourt.sources.warehouse import read_table

CAR_SEPARATOR = ", "
UNKNOWN_ORIGIN = "Unknown"


def electric_description_share(sales: DataFrame) -> DataFrame:
    """Return the percentage of distinct car descriptions with a null consumption in any sale."""
    descriptions = sales.groupBy("auto").agg(
        bool_or(cars.is_electric()).alias("electric")
    )
    share = money.percentage(count_if("electric"), count("*"))
    return descriptions.agg(share.alias("electric_cars_percentage"))


def mean_price_by_brand_and_year(sales: DataFrame) -> DataFrame:
    """Return the mean price per brand and year. Prices are already net of discount."""
    return (
        sales.groupBy(cars.brand().alias("brand"), F.year("date").alias("year"))
        .agg(money.mean("price").alias("avg_price_with_discount"))
        .orderBy("brand", "year")
    )


def mean_price_by_month(sales: DataFrame, year: int, day: str = "date") -> DataFrame:
    """Return the mean price for each month of `year` that has sales. `day` names the date column."""
    return (
        sales.filter(is_in_year(day, year))
        .groupBy(month(day).alias("month"), F.year(day).alias("year"))
        .agg(money.mean("price").alias("price_avg"))
        .orderBy("month")
    )


def cars_by_buyer(sales: DataFrame) -> DataFrame:
    """Concatenate the car descriptions for each buyer name, ordered by sale id."""
    purchases = sales.select(
        col("person_name").alias("person"), "id", col("auto").alias("cars")
    )
    return concat_ordered_by_key(
        purchases, plan_slices(purchases, ["person"], ["id"]), "cars", CAR_SEPARATOR
    )


def list_price_extremes(sales: DataFrame, key: str) -> DataFrame:
    """Return the maximum and minimum list price per `key` and discount.

    For a given discount the list price increases with the price, so the expensive decimal
    division is only needed for the maximum and minimum prices.
    """
    return (
        sales.filter(money.has_list_price())
        .groupBy(key, "discount")
        .agg(
            money.list_price(F.max("price")).alias("price_max"),
            money.list_price(F.min("price")).alias("price_min"),
        )
    )


def merge_price_ranges(partial_ranges: DataFrame, key: str) -> DataFrame:
    """Aggregate the output of `list_price_extremes` into one price range per `key`."""
    return partial_ranges.groupBy(key).agg(
        F.max("price_max").alias("price_max"), F.min("price_min").alias("price_min")
    )


def price_range_by_origin(sales: DataFrame) -> DataFrame:
    """Return the list price range per origin.

    Null origins are filled after grouping, so they are not merged with a literal `Unknown` origin.
    """
    ranges = merge_price_ranges(
        list_price_extremes(sales, "brand_origin"), "brand_origin"
    )
    return ranges.fillna({"brand_origin": UNKNOWN_ORIGIN}).orderBy("brand_origin")


def count_by_phone_prefix(rows: DataFrame, prefix: str = USA_PREFIX) -> DataFrame:
    """Count the rows whose phone number, exactly as entered, starts with `prefix`."""
    matching = rows.filter(col("phone").startswith(prefix))
    return matching.agg(count("*").alias("persons_from_usa_count"))


def raw_electric_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of distinct car descriptions that are electric.

    Each color counts separately. A description is electric if any of its sales has a null
    consumption. `electric_share` counts models instead.
    """
    return electric_description_share(read_table(spark, data_dir, RAW_SALES))


def raw_brand_year_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sale price per raw brand name and year, including unlisted brands.

    This does not require the warehouse, but every misspelled brand gets its own row.
    `reconcile_brand_year` shows how normalization would change the result.
    """
    return mean_price_by_brand_and_year(read_table(spark, data_dir, RAW_SALES))


def raw_monthly_avg_price(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Return the mean sale price per month of `year`, across all raw sales."""
    return mean_price_by_month(read_table(spark, data_dir, RAW_SALES), year)


def raw_customer_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full list of purchased cars for each buyer name.

    Buyers with the same name share a row, and lists are never truncated. Prefer
    `customer_car_pages` for very long lists.
    """
    return cars_by_buyer(read_table(spark, data_dir, RAW_SALES))


def raw_country_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum pre-discount price per origin reported by the outlets.

    Null origins get their own row labelled `Unknown`, separate from any literal `Unknown` origin.
    """
    return price_range_by_origin(read_table(spark, data_dir, RAW_SALES))


def raw_usa_count(
    spark: SparkSession, data_dir: str, prefix: str = USA_PREFIX
) -> DataFrame:
    """Count the sales with a US phone number. Repeat buyers are counted once per sale."""
    return count_by_phone_prefix(read_table(spark, data_dir, RAW_SALES), prefix)
