"""Customer purchase reports. Hot keys, such as a fleet buyer with a third of all sales, are split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    datediff,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from forecourt.functions import money, phones
from forecourt.operators.sequences import Lag, RunningSum, with_window_measures
from forecourt.operators.skew import SlicePlan, plan_slices
from forecourt.reports.flat import CAR_SEPARATOR
from forecourt.reports.normalized import sale_year, rollup_aggregates, aggregate_totals
from forecourt.schema import BRANDS, COUNTRIES, CUSTOMERS, FACTS, MODELS, RAW_SALES
from forecourt.snowflake import join_dimensions
from forecourt.sources.warehouse import read_table, read_tables


def count_brand_transitions(
    facts: DataFrame, models: DataFrame, brands: DataFrame
) -> DataFrame:
    """Count consecutive purchases by `from_brand` (null for a first purchase) and `to_brand`."""
    purchases = join_dimensions(facts, models, brands).select(
        "customer_id", "sale_date", "sale_id", col("brand").alias("to_brand")
    )
    transitions = with_window_measures(
        purchases, _plan_customer_slices(facts), from_brand=Lag("to_brand")
    )
    return transitions.groupBy("from_brand", "to_brand").agg(count("*").alias("moves"))


def _plan_customer_slices(facts: DataFrame) -> SlicePlan:
    return plan_slices(facts, ["customer_id"], ["sale_date", "sale_id"])


def customer_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the customer's purchase number, previous purchase and cumulative spend.

    Purchases are ordered by date, then sale id. Use this to analyze repurchase intervals and which
    models customers buy next.
    """
    facts = read_table(spark, data_dir, FACTS)
    history = with_window_measures(
        facts,
        _plan_customer_slices(facts),
        purchase_no=RunningSum(lit(1)),
        before=Lag(struct("sale_date", "model_id")),
        spent_so_far=RunningSum("price"),
    )
    return history.select(
        "sale_id",
        "customer_id",
        "purchase_no",
        datediff("sale_date", "before.sale_date").alias("days_since_previous"),
        col("before.model_id").alias("previous_model_id"),
        col("spent_so_far").cast(money.TOTAL_TYPE),
    )


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of transitions from each brand to the next brand purchased.

    `moves` counts pairs of consecutive purchases by the same customer. Rows where `from_brand` equals
    `to_brand` measure brand loyalty.
    """
    transitions = count_brand_transitions(
        *read_tables(spark, data_dir, FACTS, MODELS, BRANDS)
    )
    from_brand_total = F.sum("moves").over(Window.partitionBy("from_brand"))
    return transitions.filter(isnotnull("from_brand")).withColumn(
        "share_percentage", money.percentage("moves", from_brand_total)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly retention and revenue for customer cohorts defined by year of first purchase.

    Compare cohorts at the same `years_later` to see whether newer customers have higher retention than
    earlier ones.
    """
    active_years = aggregate_totals(
        read_table(spark, data_dir, FACTS), "customer_id", sale_year()
    )
    # Aggregation leaves at most one row per customer and year, so this window is not skewed.
    cohort_year = F.min("year").over(Window.partitionBy("customer_id"))
    activity = (
        active_years.withColumn("cohort_year", cohort_year)
        .groupBy("cohort_year", (col("year") - col("cohort_year")).alias("years_later"))
        .agg(
            count("*").alias("active_customers"),
            money.total("revenue").alias("revenue"),
        )
    )
    # The whole cohort is active in its first year, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_year"))
    return activity.select(
        "cohort_year",
        "years_later",
        cohort_size.alias("cohort_size"),
        "active_customers",
        money.percentage("active_customers", cohort_size).alias("active_percentage"),
        "revenue",
    )


def sales_by_dial_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, sales and revenue by customer dial code and brand country.

    No address is stored, so the dial code serves as a proxy for customer location.
    """
    facts, customers, *dimensions = read_tables(
        spark, data_dir, FACTS, CUSTOMERS, MODELS, BRANDS, COUNTRIES
    )
    # Pre-aggregate by customer and country to avoid hot join keys and a distinct count of buyers.
    customer_totals = aggregate_totals(
        join_dimensions(facts, *dimensions), "customer_id", "country"
    )
    dial_codes = customers.select("customer_id", phones.dial_code().alias("dial_code"))
    return (
        customer_totals.join(dial_codes, "customer_id")
        .groupBy("dial_code", "country")
        .agg(count("*").alias("customers"), *rollup_aggregates())
    )


def customer_car_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """List the cars for each buyer name in sale id order, in numbered pages of `page_size` cars.

    A string is limited to 2 GB. Use this paginated report when one name's list may exceed that.
    """
    sales = read_table(spark, data_dir, RAW_SALES)
    slice_plan = plan_slices(sales, ["person_name"], ["id"])
    page_no = expr(f"(position - 1) div {int(page_size)} + 1")
    sorted_cars = sort_array(collect_list(struct("id", "auto")))
    return (
        with_window_measures(sales, slice_plan, position=RunningSum(lit(1)))
        .groupBy(col("person_name").alias("person"), page_no.alias("page_no"))
        .agg(
            count("*").alias("car_count"),
            array_join(sorted_cars["auto"], CAR_SEPARATOR).alias("cars"),
        )
        .orderBy("person", "page_no")
    )
