"""Row-level extracts for the sales and accounting teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    split,
    trim,
)

from forecourt.functions import cars, money
from forecourt.functions.dates import is_in_year
from forecourt.operators.joins import lookup_join, materialize_for_size_stats
from forecourt.reports.flat import UNKNOWN_ORIGIN
from forecourt.schema import BRANDS, COLORS, COUNTRIES, CUSTOMERS, FACTS, RAW_SALES
from forecourt.snowflake import brand_countries, join_dimensions
from forecourt.sources.warehouse import read_table, read_tables

# Sales extracts


def anonymous_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales without buyer name and phone, for sharing outside the dealership."""
    return read_table(spark, data_dir, RAW_SALES).select(
        "id",
        col("auto").alias("car"),
        cars.is_electric().alias("electric"),
        col("date").alias("sale_date"),
        "price",
    )


def fuel_sales_without_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales of fuel cars with a null country of origin."""
    sales = read_table(spark, data_dir, RAW_SALES)
    return sales.filter(
        isnull("brand_origin") & isnotnull("gasoline_consumption")
    ).select("id", "auto", "gasoline_consumption", "date")


def deep_discounts(
    spark: SparkSession, data_dir: str, year: int = 2022, min_discount: int = 20
) -> DataFrame:
    """Return the paid sales in `year` with a discount of at least `min_discount` percent."""
    is_deep_discount = (
        (col("discount") >= min_discount) & money.has_list_price() & (col("price") > 0)
    )
    sales = read_table(spark, data_dir, RAW_SALES)
    return sales.filter(is_in_year("date", year) & is_deep_discount).select(
        "id", "auto", "price", "discount"
    )


def sales_by_phone_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "+1%"
) -> DataFrame:
    """Return the sales whose phone number matches a LIKE pattern (US numbers by default)."""
    sales = read_table(spark, data_dir, RAW_SALES)
    return sales.filter(col("phone").like(pattern)).select(
        "id", "person_name", "phone", "auto"
    )


def facts_in_color(
    spark: SparkSession, data_dir: str, color: str = "silver"
) -> DataFrame:
    """Return the fact rows for a color name. The result is empty if the name is unknown."""
    facts, colors = read_tables(spark, data_dir, FACTS, COLORS)
    color_id = colors.filter(col("name") == color).agg(F.min("color_id")).scalar()
    return facts.filter(col("color_id") == color_id).select(
        "sale_id", "model_id", "price", "sale_date"
    )


def facts_with_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the fact table to customers to add the buyer's name and phone."""
    facts, customers = read_tables(spark, data_dir, FACTS, CUSTOMERS)
    return join_dimensions(facts, customers=customers).select(
        "sale_id", "person_name", "phone", "price", "sale_date"
    )


def sales_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw sales sorted by origin (nulls last), date and id."""
    sales = read_table(spark, data_dir, RAW_SALES).select(
        "brand_origin", "date", "id", "auto", "price"
    )
    return sales.orderBy(asc_nulls_last("brand_origin"), "date", "id")


def completed_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's origin, falling back to its brand's stored country and then `Unknown`."""
    sales, brands, countries = read_tables(
        spark, data_dir, RAW_SALES, BRANDS, COUNTRIES
    )
    lookup = materialize_for_size_stats(brand_countries(brands, countries))
    origin = coalesce("brand_origin", "country", lit(UNKNOWN_ORIGIN))
    return lookup_join(cars.with_car_parts(sales), lookup, ["brand"], "left").select(
        "id", origin.alias("origin")
    )


def origin_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's customs label, `<brand> (<origin>)`, or null if the origin is null."""
    label = concat(cars.brand(), lit(" ("), "brand_origin", lit(")"))
    return read_table(spark, data_dir, RAW_SALES).select("id", label.alias("label"))


# Prices and payments


def list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's pre-discount price, to the cent."""
    sales = read_table(spark, data_dir, RAW_SALES).filter(money.has_list_price())
    return sales.select(
        "id", "price", "discount", money.list_price().alias("list_price")
    )


def discount_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount amount (list price minus sale price) for each fact row."""
    discount_amount = (money.list_price() - col("price")).cast(money.LIST_PRICE_TYPE)
    facts = read_table(spark, data_dir, FACTS).filter(money.has_list_price())
    return facts.select("sale_id", "price", discount_amount.alias("discount_amount"))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the payment dates and amounts from the fact table and raw sales, keeping duplicates."""
    sales, facts = read_tables(spark, data_dir, RAW_SALES, FACTS)
    return facts.select("sale_date", "price").union(sales.select("date", "price"))


# Buyers


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct name and phone pairs across customers and raw sales."""
    sales, customers = read_tables(spark, data_dir, RAW_SALES, CUSTOMERS)
    contact_columns = ["person_name", "phone"]
    return (
        customers.select(*contact_columns)
        .union(sales.select(*contact_columns))
        .distinct()
    )


def padded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose buyer name has leading or trailing spaces and so groups separately."""
    return (
        read_table(spark, data_dir, RAW_SALES)
        .select("id", "person_name", trim("person_name").alias("trimmed_name"))
        .filter(col("trimmed_name") != col("person_name"))
    )


def customer_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer's name at the first space into given and family names, for mailings."""
    words = split("person_name", " ")
    return read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id",
        words[0].alias("given_name"),
        array_join(F.slice(words, 2, array_size(words)), " ").alias("family_name"),
    )
