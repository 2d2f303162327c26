"""An end-to-end workflow that seeds, streams into, loads and repairs a warehouse queried by SQL users."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.functions import money
from forecourt.operators.groups import union_by_name
from forecourt.plans.dimensions import seed_warehouse
from forecourt.plans.facts import add_facts
from forecourt.plans.load import begin_load
from forecourt.plans.normalize import load_dimensions
from forecourt.plans.repairs import merge_duplicate_customers
from forecourt.schema import RAW_SALES, STORED_TABLES, Table
from forecourt.scratch import materialize
from forecourt.sources.catalog import Catalog
from forecourt.sources.warehouse import Warehouse, open_working_copy
from forecourt.streaming.loads import stream_land_sales


def query_catalog_totals(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Return a snapshot of each table's row count and total price, queried through the catalog."""

    def query_table_totals(table: Table) -> DataFrame:
        price_expr = "sum(price)" if "price" in table.columns else "NULL"
        return spark.sql(f"""SELECT '{table.name}' AS table_name, count(*) AS row_count,
                       CAST({price_expr} AS {money.TOTAL_TYPE}) AS price_total
                FROM {catalog.name(table)}""")

    return materialize(union_by_name(map(query_table_totals, STORED_TABLES)))


def keep_catalog_current(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Seed, stream into, load and repair a cataloged warehouse; return the catalog totals after each stage.

    Stage 0 registers the tables. Later stages reopen the warehouse, as separate jobs would, and never
    refresh the catalog explicitly. Stage 3 appends all landed sales to the fact table, as `load_sales`
    does, so that table must not already contain any of them.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, *STORED_TABLES)
    catalog = Catalog(warehouse, catalog_prefix)
    root = warehouse.root

    def load_landed_sales() -> None:
        with begin_load(Warehouse(spark, root)) as load:
            sales = load.warehouse.read(RAW_SALES)
            load_dimensions(load, sales)
            add_facts(load, sales)

    stages = (
        catalog.create_tables,
        partial(seed_warehouse, spark, root, root),
        partial(stream_land_sales, spark, data_dir, root),
        load_landed_sales,
        partial(merge_duplicate_customers, spark, root, root),
    )
    stage_totals = []
    for stage_index, run_stage in enumerate(stages):
        run_stage()
        stage_totals.append(
            query_catalog_totals(spark, catalog).select(
                lit(stage_index).alias("stage"), "*"
            )
        )
    return union_by_name(stage_totals)
