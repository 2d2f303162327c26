"""Sales reports by brand and model.

Each report pre-aggregates the facts by id before joining and applies window functions only to those
aggregates, so best-selling models cause no skew after the first aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from forecourt.functions import cars, money
from forecourt.functions.dates import month_index, month_start
from forecourt.operators.sequences import with_row_numbers
from forecourt.reports.normalized import sale_year, rollup_aggregates, aggregate_totals
from forecourt.schema import BRANDS, COLORS, COUNTRIES, FACTS, MODELS
from forecourt.snowflake import join_dimensions
from forecourt.sources.warehouse import read_tables


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, distinct buyers and revenue by country, brand and model, with all subtotals.

    `depth` is the number of grouping levels in a row, starting at 0 for the grand total.
    """
    facts, *dimensions = read_tables(spark, data_dir, FACTS, MODELS, BRANDS, COUNTRIES)
    levels = ["country", "brand", "model_name"]
    subtotals = (
        join_dimensions(aggregate_totals(facts, "model_id", "customer_id"), *dimensions)
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            count_distinct("customer_id").alias("customers"),
            *rollup_aggregates(),
        )
    )
    avg_price = money.mean_from_total("revenue", "sale_count").alias("avg_price")
    return subtotals.select(
        "depth", *levels, "sale_count", "customers", "revenue", avg_price
    )


def discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total discount (list price minus price paid) per brand and year.

    Each list price is rounded to the cent before it is summed, as on an invoice.
    """
    facts, models, brands = read_tables(spark, data_dir, FACTS, MODELS, BRANDS)
    model_totals = (
        facts.filter(money.has_list_price())
        .groupBy("model_id", sale_year())
        .agg(
            count("*").alias("sale_count"),
            count_if(col("discount") > 0).alias("discounted_sales"),
            F.sum("price").alias("revenue"),
            F.sum(money.list_price()).alias("list_revenue"),
        )
    )
    return (
        join_dimensions(model_totals, models, brands)
        .groupBy("brand", "year")
        .agg(
            *(F.sum(name).alias(name) for name in ("sale_count", "discounted_sales")),
            *(money.total(name).alias(name) for name in ("revenue", "list_revenue")),
            money.total(col("list_revenue") - col("revenue")).alias("discount_total"),
        )
    )


def top_models(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return each brand's best-selling models per year, breaking ties by revenue, then lowest id.

    Models are ranked by id rather than name, so run `repair_model_names` first if a model is stored
    under multiple ids.
    """
    facts, models, brands = read_tables(spark, data_dir, FACTS, MODELS, BRANDS)
    rank_window = Window.partitionBy("brand", "year").orderBy(
        desc("sale_count"), desc("revenue"), "model_id"
    )
    return (
        join_dimensions(
            aggregate_totals(facts, "model_id", sale_year()), models, brands
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "brand", "year", "place", "model_id", "model_name", "sale_count", "revenue"
        )
    )


def brand_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's monthly average price, rolling 12-month average and year-over-year change.

    Months with no sales between the brand's first and last sale are included.
    """
    facts, models, brands = read_tables(spark, data_dir, FACTS, MODELS, BRANDS)
    model_totals = aggregate_totals(
        facts, "model_id", month_index("sale_date").alias("sold_in")
    )
    brand_totals = (
        join_dimensions(model_totals, models, brands)
        .groupBy("brand", "sold_in")
        .agg(*rollup_aggregates())
    )

    # Fill gaps by exploding each month with sales into itself and the empty months that follow it.
    next_sale_month = lead("sold_in").over(
        Window.partitionBy("brand").orderBy("sold_in")
    )
    has_sales = col("month") == col("sold_in")
    monthly_totals = (
        brand_totals.withColumn("until", coalesce(next_sale_month - 1, "sold_in"))
        .withColumn("month", explode(sequence("sold_in", "until")))
        .withColumn("sale_count", when(has_sales, col("sale_count")).otherwise(0))
        .withColumn("revenue", when(has_sales, col("revenue")))
        .withColumn("avg_price", money.mean_from_total("revenue", "sale_count"))
    )

    brand_window = Window.partitionBy("brand").orderBy("month")
    rolling_window = brand_window.rowsBetween(-11, 0)
    yoy_change = col("avg_price") - lag("avg_price", 12).over(brand_window)
    return monthly_totals.select(
        "brand",
        month_start("month").alias("month_start"),
        "sale_count",
        "avg_price",
        money.mean_from_total(
            F.sum("revenue").over(rolling_window),
            F.sum("sale_count").over(rolling_window),
        ).alias("avg_price_12m"),
        yoy_change.alias("change_on_year"),
    )


def electric_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the electric share of sales and average electric and fuel prices per country and year.

    Unlike `electric_share`, which measures the share of models, this measures the share of cars sold.
    """
    facts, *dimensions = read_tables(spark, data_dir, FACTS, MODELS, BRANDS, COUNTRIES)
    is_electric = cars.is_electric()

    def count_sales_if(condition: Column) -> Column:
        return F.sum(when(condition, col("sale_count")).otherwise(0))

    def avg_price_if(condition: Column) -> Column:
        return money.mean_from_total(
            F.sum(when(condition, col("revenue"))), count_sales_if(condition)
        )

    return (
        join_dimensions(aggregate_totals(facts, "model_id", sale_year()), *dimensions)
        .groupBy("country", "year")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            count_sales_if(is_electric).alias("electric_sales"),
            money.percentage(count_sales_if(is_electric), F.sum("sale_count")).alias(
                "electric_percentage"
            ),
            avg_price_if(is_electric).alias("electric_avg_price"),
            avg_price_if(~is_electric).alias("fuel_avg_price"),
        )
    )


def color_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count in every stored color for each brand with sales.

    Zero counts are included so that inventory planners can see which colors never sell.
    """
    facts, models, brands, colors = read_tables(
        spark, data_dir, FACTS, MODELS, BRANDS, COLORS
    )
    sale_counts = (
        join_dimensions(
            aggregate_totals(facts, "model_id", "color_id"),
            models,
            brands,
            colors=colors,
        )
        .groupBy("brand", "color")
        .agg(F.sum("sale_count").alias("sale_count"))
    )

    # Number the colors to build the brand-color grid with an equi-join, regardless of color count.
    distinct_colors = colors.groupBy(col("name").alias("color")).agg(
        F.min("color_id").alias("color_id")
    )
    color_count = distinct_colors.count()
    numbered_colors = with_row_numbers(
        distinct_colors, ["color_id"], "color_no", row_count=color_count
    )
    return (
        sale_counts.groupBy("brand")
        .agg(F.sum("sale_count").alias("brand_sales"))
        .withColumn("color_no", explode(sequence(lit(1), lit(color_count))))
        .join(numbered_colors, "color_no")
        .join(sale_counts, ["brand", "color"], "left")
        .fillna({"sale_count": 0})
        .withColumn("share_percentage", money.percentage("sale_count", "brand_sales"))
        .select("brand", "color", "sale_count", "share_percentage")
    )
