"""Reports that parse the car descriptions in the flat sales into brand, model and color."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from forecourt.functions import cars
from forecourt.schema import BRANDS, COLORS, MODELS, RAW_SALES
from forecourt.snowflake import with_surrogate_key
from forecourt.sources.warehouse import read_table, read_tables

# Pre-aggregate by description so that each distinct description is parsed and joined only once.
_SALES_BY_CAR = """
    WITH descriptions AS (SELECT auto, count(*) AS sale_count FROM {sales} GROUP BY auto)
    SELECT b.brand_id, extract_model(d.auto) AS model_name, c.color_id,
           sum(d.sale_count) AS sale_count
    FROM descriptions d
    JOIN {brands} b ON extract_brand(d.auto) = b.name
    JOIN {colors} c ON extract_color(d.auto) = c.name
    GROUP BY ALL
"""


def split_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale's description into brand, model as loaded, color, cleaned model and word count."""
    return read_table(spark, data_dir, RAW_SALES).select(
        "id",
        cars.brand().alias("brand"),
        cars.model_or_null().alias("model_name"),
        cars.color().alias("color"),
        cars.clean_model().alias("clean_model"),
        cars.word_count().alias("piece_count"),
    )


def sale_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's description and parsed brand."""
    return read_table(spark, data_dir, RAW_SALES).select(
        "id", "auto", cars.brand().alias("brand")
    )


def sale_models(
    spark: SparkSession, data_dir: str, strip_comma: bool = False
) -> DataFrame:
    """Return each sale's description and model, as loaded or truncated at the comma if `strip_comma`."""
    model = cars.clean_model() if strip_comma else cars.model_or_null()
    return read_table(spark, data_dir, RAW_SALES).select(
        "id", "auto", model.alias("model_name")
    )


def sale_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's description and parsed color."""
    return read_table(spark, data_dir, RAW_SALES).select(
        "id", "auto", cars.color().alias("color")
    )


def sales_by_car_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the `extract_*` SQL functions, and count sales per known brand, model and color.

    Written in SQL to demonstrate the functions in a select list and in join conditions. A name stored
    under two ids is counted under both.
    """
    cars.register_sql_functions(spark)
    sales, brands, colors = read_tables(spark, data_dir, RAW_SALES, BRANDS, COLORS)
    return spark.sql(_SALES_BY_CAR, sales=sales, brands=brands, colors=colors)


def sale_brand_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the brand id for each flat sale, dropping unmatched sales."""
    sales, brands = read_tables(spark, data_dir, RAW_SALES, BRANDS)
    resolved = with_surrogate_key(cars.with_car_parts(sales), BRANDS, brands, "brand")
    return resolved.filter(isnotnull("brand_id")).select("id", "brand", "brand_id")


def sale_model_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the model id for each flat sale, dropping unmatched sales."""
    sales, brands, models = read_tables(spark, data_dir, RAW_SALES, BRANDS, MODELS)
    sales_with_brand_id = with_surrogate_key(
        cars.with_car_parts(sales), BRANDS, brands, "brand"
    )
    resolved = with_surrogate_key(
        sales_with_brand_id, MODELS, models, "brand_id", "model_name"
    )
    return resolved.filter(isnotnull("model_id")).select(
        "id", "brand_id", "model_name", "model_id"
    )


def model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of brand, model and consumption in the flat sales."""
    sales = cars.with_car_parts(read_table(spark, data_dir, RAW_SALES))
    return sales.select("brand", "model_name", "gasoline_consumption").distinct()


def description_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by description word count. Descriptions with fewer than three words have no model."""
    sales = read_table(spark, data_dir, RAW_SALES)
    return sales.groupBy(cars.word_count().alias("words")).agg(
        count("*").alias("sale_count")
    )
