"""Two end-to-end workflows that each ingest a feed and write six reports.

Both create any missing catalog tables and return control totals computed from the written output.
Tables are published before reports, so a failed report does not roll back the load or block the
other reports.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, lit

from forecourt.functions import money
from forecourt.operators.groups import union_by_name
from forecourt.plans.dimensions import add_lists
from forecourt.plans.landing import land_lines
from forecourt.plans.load import begin_load
from forecourt.plans.normalize import rebuild_warehouse
from forecourt.reports import flat, normalized
from forecourt.schema import (
    BRANDS,
    COUNTRIES,
    CUSTOMERS,
    FACTS,
    LOOKUP_LISTS,
    MODELS,
    RAW_SALES,
    SALE_FEED,
    STORED_TABLES,
    Table,
)
from forecourt.session import run_concurrently
from forecourt.sources.catalog import Catalog
from forecourt.sources.warehouse import Warehouse, read_tables, open_working_copy

ReportBuilders = Mapping[str, Callable[[], DataFrame]]


def flat_reports(warehouse: Warehouse, year: int) -> ReportBuilders:
    """Return builders for the standard reports on the landing table, keyed by report name."""
    sales = warehouse.read(RAW_SALES)
    return {
        "raw_electric_share": partial(flat.electric_description_share, sales),
        "raw_brand_year_avg_price": partial(flat.mean_price_by_brand_and_year, sales),
        "raw_monthly_avg_price": partial(flat.mean_price_by_month, sales, year),
        "raw_customer_cars": partial(flat.cars_by_buyer, sales),
        "raw_country_price_range": partial(flat.price_range_by_origin, sales),
        "raw_usa_count": partial(flat.count_by_phone_prefix, sales),
    }


def warehouse_reports(warehouse: Warehouse, year: int) -> ReportBuilders:
    """Return builders for the standard reports on the normalized tables, keyed by report name."""
    facts, customers, models, brands, countries = map(
        warehouse.read, (FACTS, CUSTOMERS, MODELS, BRANDS, COUNTRIES)
    )
    car_tables = (facts, models, brands)
    return {
        "electric_share": partial(normalized.electric_model_share, models),
        "brand_year_avg_price": partial(
            normalized.mean_price_by_brand_and_year, *car_tables
        ),
        "monthly_avg_price": partial(
            flat.mean_price_by_month, facts, year, "sale_date"
        ),
        "customer_cars": partial(
            normalized.cars_by_customer_name, *car_tables, customers
        ),
        "country_price_range": partial(
            normalized.price_range_by_country, *car_tables, countries
        ),
        "usa_customer_count": partial(flat.count_by_phone_prefix, customers),
    }


def run_flat_workflow(
    warehouse: Warehouse,
    feed: DataFrame,
    lists: Sequence[DataFrame],
    year: int = 2022,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Ingest `feed` and the lookup lists, then write the flat reports and read them back."""
    with begin_load(warehouse, strict=strict) as load:
        warehouse.create(*STORED_TABLES)
        run_concurrently(
            warehouse.spark,
            partial(land_lines, load, feed),
            partial(add_lists, load, *lists),
        )
    return _write_reports(warehouse, flat_reports(warehouse, year))


def run_warehouse_workflow(
    warehouse: Warehouse,
    feed: DataFrame,
    lists: Sequence[DataFrame],
    year: int = 2022,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Ingest `feed`, normalize all landed sales, then write the warehouse reports and read them back."""
    with begin_load(warehouse, strict=strict) as load:
        land_lines(load, feed)
        rebuild_warehouse(load, warehouse.read(RAW_SALES), lists)
    return _write_reports(warehouse, warehouse_reports(warehouse, year))


def control_totals(warehouse: Warehouse, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each table and report, and sum each report's last column (lengths for strings)."""

    def compute_totals(name: str, df: DataFrame, measure: Column) -> DataFrame:
        return df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            money.total(measure).alias("control_total"),
        )

    def get_control_measure(df: DataFrame) -> Column:
        name, dtype = df.dtypes[-1]
        return length(name) if dtype == "string" else col(name)

    return union_by_name(
        [
            compute_totals(name, df, get_control_measure(df))
            for name, df in reports.items()
        ]
        + [
            compute_totals(table.name, warehouse.read(table), lit(None))
            for table in STORED_TABLES
        ]
    )


def _write_reports(
    warehouse: Warehouse, builders: ReportBuilders
) -> dict[str, DataFrame]:
    """Publish every report that builds successfully, then raise the first error, if any.

    Reading a report's files in filename order preserves its sort order.
    """

    def try_write_report(name: str) -> DataFrame | Exception:
        try:
            return warehouse.replace(Table(name), builders[name]())
        except Exception as exc:
            exc.add_note(
                f"The report {name} was not renewed. The tables are published."
            )
            return exc

    with warehouse.transaction():
        results = run_concurrently(
            warehouse.spark, *(partial(try_write_report, name) for name in builders)
        )
    for result in results:
        if isinstance(result, Exception):
            raise result
    return dict(zip(builders, results, strict=True))


def _run_workflow(
    workflow: Callable[..., dict[str, DataFrame]],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    year: int,
    catalog_prefix: str | None,
    strict: bool,
) -> DataFrame:
    feed, *lists = read_tables(spark, data_dir, SALE_FEED, *LOOKUP_LISTS)
    warehouse = open_working_copy(spark, data_dir, output_dir)
    Catalog(warehouse, catalog_prefix).create_tables()
    return control_totals(warehouse, workflow(warehouse, feed, lists, year, strict))


def run_flat_reporting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2022,
    catalog_prefix: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest a feed and build the six standard reports directly, skipping normalization.

    The lookup lists are also loaded; models, customers and facts are left unchanged. The workflow is
    idempotent: rerunning it with the same input produces the same tables and reports.
    """
    return _run_workflow(
        run_flat_workflow, spark, data_dir, output_dir, year, catalog_prefix, strict
    )


def run_warehouse_reporting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2022,
    catalog_prefix: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest a feed and build the six standard reports from the normalized warehouse.

    The fact table is fully rebuilt from all landed sales. For daily batches into a large warehouse, use
    `load_warehouse_increment`.
    """
    return _run_workflow(
        run_warehouse_workflow,
        spark,
        data_dir,
        output_dir,
        year,
        catalog_prefix,
        strict,
    )
