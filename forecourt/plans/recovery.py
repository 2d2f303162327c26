"""Reprocess and summarize quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from forecourt.operators.joins import KeySet, anti_join, materialize_for_size_stats
from forecourt.plans.facts import FACT_LOAD_TABLES, add_facts
from forecourt.plans.load import LoadTransaction, begin_load, read_quarantined_rows
from forecourt.plans.normalize import (
    BUYER_COLUMNS,
    CAR_COLUMNS,
    DEAL_COLUMNS,
    load_dimensions,
)
from forecourt.schema import FACTS, RAW_SALES, QUARANTINE
from forecourt.scratch import materialize
from forecourt.snowflake import denormalize_facts
from forecourt.sources.warehouse import Warehouse, open_working_copy


def retry_unmatched(load: LoadTransaction) -> DataFrame:
    """Retry the sales quarantined as unmatched, and return their new facts.

    Current values are read from the raw sales table. Each fact records its source sale's `id`, so
    sales loaded since they were quarantined are skipped.
    """
    warehouse = load.warehouse
    unmatched = read_quarantined_rows(warehouse, FACTS, RAW_SALES).filter(
        col("status") == "unmatched"
    )
    unmatched_ids = materialize_for_size_stats(unmatched.select("id").distinct())
    pending_ids = anti_join(unmatched_ids, warehouse.read(FACTS.with_lineage), ["id"])
    sales = materialize(KeySet(pending_ids).matching(warehouse.read(RAW_SALES)))
    load_dimensions(load, sales)
    return add_facts(load, sales)


def recover_unmatched_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load previously unmatched sales whose lookups now succeed, and return their facts.

    Run this after extending the lookup lists or correcting sales. Unlike `backfill_unmatched_sales`,
    it uses the quarantine table, so it works regardless of which job updated the lists.
    """
    optional_tables = [QUARANTINE] if Warehouse(spark, data_dir).has(QUARANTINE) else []
    warehouse = open_working_copy(
        spark, data_dir, output_dir, RAW_SALES, *FACT_LOAD_TABLES, *optional_tables
    )
    with begin_load(warehouse) as load:
        warehouse.create(QUARANTINE)
        facts = retry_unmatched(load)
    return denormalize_facts(warehouse, facts).select(
        "id", *BUYER_COLUMNS, *CAR_COLUMNS, *DEAL_COLUMNS
    )


def set_aside_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined row counts and first and last load timestamps by table, status and reason."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.read(QUARANTINE, None if warehouse.has(QUARANTINE) else [])
        .groupBy("table_name", "status", "reason")
        .agg(
            count("*").alias("row_count"),
            F.min("created_at").alias("first_load"),
            F.max("created_at").alias("last_load"),
        )
        .orderBy(desc("row_count"), "table_name", "reason")
    )
