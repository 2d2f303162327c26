"""Fact table loads from raw sales.

Every sale has exactly one outcome: it is stored as a fact, quarantined as unmatched because a dimension
lookup failed, or quarantined as rejected because its price or discount is out of range. When a
sale is reprocessed, the new outcome replaces its earlier quarantine entry.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from forecourt.functions import money
from forecourt.functions.cars import with_car_parts
from forecourt.functions.dates import is_in_year
from forecourt.operators.constraints import build_violation_conditions
from forecourt.operators.sequences import with_row_numbers
from forecourt.plans.load import LoadTransaction, begin_load, get_max_id, refusal
from forecourt.schema import BRANDS, COLORS, CUSTOMERS, FACTS, MODELS, RAW_SALES
from forecourt.snowflake import with_surrogate_key
from forecourt.sources.warehouse import (
    Warehouse,
    read_table,
    read_tables,
    open_working_copy,
)

FACT_LOAD_TABLES = (CUSTOMERS, BRANDS, MODELS, COLORS, FACTS)

_YEAR = "sale_year"


def add_facts(
    load: LoadTransaction, sales: DataFrame, are_new: bool = False
) -> DataFrame:
    """Append a fact for each valid sale, without deduplicating, and return the new facts with `id`.

    Set `are_new` for newly landed sales to skip the lookup of earlier quarantine entries.
    """
    facts = _build_fact_candidates(load, sales, are_new)
    return load.screen_and_store(FACTS, facts, keep=load.warehouse.folders(FACTS))


def rebuild_facts(load: LoadTransaction, sales: DataFrame) -> DataFrame:
    """Overwrite the fact table with facts built from `sales`, and return them with `id`."""
    return load.screen_and_store(FACTS, _build_fact_candidates(load, sales), keep=[])


def partition_facts_by_year(warehouse: Warehouse) -> None:
    """Rewrite any unpartitioned facts into `sale_year=` partitions."""
    folders = warehouse.folders(FACTS)
    unpartitioned = [
        folder for folder in folders if _parse_partition_year(folder) is None
    ]
    if unpartitioned:
        partitioned = [
            folder for folder in folders if _parse_partition_year(folder) is not None
        ]
        facts = warehouse.read(FACTS.with_lineage, unpartitioned).withColumn(
            _YEAR, F.year("sale_date")
        )
        warehouse.replace(FACTS, facts, partitioned, {_YEAR: "*"})


def overwrite_year_partition(
    load: LoadTransaction, sales: DataFrame, year: int
) -> None:
    """Overwrite one year's partition with facts from that year's `sales`. Other partitions are untouched."""
    partition_facts_by_year(load.warehouse)
    other_partitions = [
        folder
        for folder in load.warehouse.folders(FACTS)
        if _parse_partition_year(folder) != year
    ]
    facts = _build_fact_candidates(load, sales.filter(is_in_year("date", year)))
    load.screen_and_store(
        FACTS, facts.withColumn(_YEAR, lit(year)), other_partitions, [_YEAR]
    )


def yearly_totals(facts: DataFrame, **distinct_columns: str) -> DataFrame:
    """Return control totals per year: fact count, distinct counts of the given id columns, and revenue."""
    return facts.groupBy(F.year("sale_date").alias("year")).agg(
        count("*").alias("facts"),
        *(
            count_distinct(column).alias(name)
            for name, column in distinct_columns.items()
        ),
        money.total("price").alias("revenue"),
    )


def with_dimension_ids(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Add each sale's customer, brand, model and color ids, or null where the lookup finds no match."""
    read_keys = warehouse.read_keys
    # Only the customer join may need a shuffle, so run it first while the rows are still narrow.
    df = with_car_parts(
        with_surrogate_key(sales, CUSTOMERS, read_keys(CUSTOMERS), "phone")
    )
    df = with_surrogate_key(df, BRANDS, read_keys(BRANDS), "brand")
    df = with_surrogate_key(df, MODELS, read_keys(MODELS), "brand_id", "model_name")
    return with_surrogate_key(df, COLORS, read_keys(COLORS), "color")


def _build_fact_candidates(
    load: LoadTransaction, sales: DataFrame, are_new: bool = False
) -> DataFrame:
    """Return the fact columns for every sale, with its validation result in `refusal`."""
    warehouse = load.warehouse
    warehouse.create(FACTS)
    if not are_new:
        load.retry(FACTS, sales.select("id"), col("row_id"))

    dimensions = ("customer", "brand", "model", "color")
    unmatched = {f"unknown {name}": isnull(f"{name}_id") for name in dimensions}
    violations = build_violation_conditions(
        map(FACTS.field, ("price", "sale_date", "discount"))
    )
    resolved = with_dimension_ids(warehouse, sales).withColumn("sale_date", col("date"))
    fact_columns = [
        name for name in FACTS.with_lineage.columns if name in resolved.columns
    ]
    return resolved.select(
        *fact_columns,
        refusal(sales.select(*RAW_SALES.columns), "id", violations, unmatched),
    )


def _parse_partition_year(path: str) -> int | None:
    """Return the year from a `sale_year=` partition directory or file path, or None if unpartitioned."""
    match = re.search(rf"/{_YEAR}=(-?\d+)(/[^/]*\.parquet)?$", path)
    return int(match[1]) if match else None


def load_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append the raw sales to the fact table using the existing dimensions, and return the new facts.

    Load customers and models first, or their sales are quarantined as unmatched. Not idempotent: facts
    have no natural key, so a rerun inserts duplicates.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, *FACT_LOAD_TABLES)
    with begin_load(warehouse, strict=strict) as load:
        inserted = add_facts(load, read_table(spark, data_dir, RAW_SALES))
    return inserted.select("id", *FACTS.columns).drop("created_at")


def rewrite_sales_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2022
) -> DataFrame:
    """Rebuild one year of facts from the raw sales, and return control totals for every year.

    The facts are first partitioned by year, so rebuilding a year rewrites only that partition.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, *FACT_LOAD_TABLES)
    partition_facts_by_year(warehouse)
    with begin_load(warehouse) as load:
        overwrite_year_partition(load, read_table(spark, data_dir, RAW_SALES), year)
    return yearly_totals(warehouse.read(FACTS), customers="customer_id")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive `sale_id` values to the raw sales in `id` order, starting after the current maximum.

    Rows are numbered in parallel across slices. Nothing is written.
    """
    sales, facts = read_tables(spark, data_dir, RAW_SALES, FACTS)
    return with_row_numbers(
        sales.select("id"), ["id"], "sale_id", after=get_max_id(facts, FACTS)
    )
