"""Derived tables for downstream teams: the combined sales ledger and the customer name history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from forecourt.functions.cars import with_car_parts
from forecourt.operators.sequences import (
    Lead,
    GroupSum,
    Lag,
    RunningSum,
    with_window_measures,
)
from forecourt.operators.skew import plan_slices
from forecourt.schema import COUNTRIES, FACTS, RAW_SALES, Table
from forecourt.snowflake import denormalize_facts, join_dimensions
from forecourt.sources.warehouse import Warehouse, read_table, open_working_copy

SALES_LEDGER = Table("sales_ledger")
NAME_HISTORY = Table("customer_name_history")

_LEDGER_COLUMNS = (
    "person_name",
    "phone",
    "country",
    "brand",
    "model_name",
    "color",
    "gasoline_consumption",
    "price",
    "sale_date",
    "discount",
)


def build_name_history(sales: DataFrame) -> DataFrame:
    """Return one row per run of a phone's consecutive sales with the same name, sequenced by date and id.

    A version is valid from its first sale until the next version begins (SCD Type 2).
    """
    sales = sales.select("phone", "date", "id", "person_name")
    slice_plan = plan_slices(sales, ["phone"], ["date", "id"])
    one = lit(1)
    run_starts = with_window_measures(
        sales,
        slice_plan,
        position=RunningSum(one),
        phone_sales=GroupSum(one),
        name_before=Lag("person_name"),
    ).filter(~col("person_name").eqNullSafe(col("name_before")))

    runs = with_window_measures(
        run_starts,
        slice_plan,
        version_no=RunningSum(one),
        valid_to=Lead("date"),
        next_start=Lead("position"),
    )
    run_length = coalesce("next_start", col("phone_sales") + 1) - col("position")
    return runs.select(
        "phone",
        "version_no",
        "person_name",
        col("date").alias("valid_from"),
        "valid_to",
        run_length.alias("sale_count"),
    )


def customer_name_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the name history of each phone number, with each name's validity period.

    Reverting to an earlier name creates a new version. The current version has a null `valid_to`.
    """
    versions = build_name_history(read_table(spark, data_dir, RAW_SALES))
    return open_working_copy(spark, data_dir, output_dir).replace(
        NAME_HISTORY, versions
    )


def flatten_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the facts to all five dimensions, dropping facts with a missing dimension row."""
    source = Warehouse(spark, data_dir)
    facts = denormalize_facts(source, source.read(FACTS))
    return join_dimensions(facts, countries=source.read(COUNTRIES)).select(
        "sale_id", *_LEDGER_COLUMNS
    )


def combined_sales_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one wide table that unions the denormalized facts with the raw sales.

    Downstream teams can query every sale in one place without joins. `source` and `row_id` identify
    the original row.
    """
    raw_sales = with_car_parts(
        read_table(spark, data_dir, RAW_SALES)
    ).withColumnsRenamed(
        {"id": "row_id", "date": "sale_date", "brand_origin": "country"}
    )
    warehouse_sales = flatten_warehouse(spark, data_dir).withColumnRenamed(
        "sale_id", "row_id"
    )
    ledger = raw_sales.select(
        lit("flat").alias("source"), "row_id", *_LEDGER_COLUMNS
    ).unionByName(warehouse_sales.withColumn("source", lit("warehouse")))
    return open_working_copy(spark, data_dir, output_dir).replace(SALES_LEDGER, ledger)
