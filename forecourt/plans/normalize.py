"""End-to-end warehouse loads: full, incremental, backfill and resumable."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from forecourt.plans.dimensions import (
    add_customers,
    add_lists,
    add_models,
    insert_model_candidates,
    extract_model_candidates,
)
from forecourt.plans.facts import (
    FACT_LOAD_TABLES,
    add_facts,
    rebuild_facts,
    yearly_totals,
)
from forecourt.plans.landing import land_lines
from forecourt.plans.load import LoadTransaction, begin_load
from forecourt.quality.lookups import find_sales_with_failed_lookups
from forecourt.schema import (
    BRANDS,
    COLORS,
    COUNTRIES,
    FACTS,
    LOOKUP_LISTS,
    RAW_SALES,
    SALE_FEED,
    SHOP_TABLES,
    STORED_TABLES,
    Table,
)
from forecourt.session import run_concurrently
from forecourt.snowflake import denormalize_facts, join_dimensions
from forecourt.sources.warehouse import (
    Warehouse,
    read_table,
    read_tables,
    open_working_copy,
)

RESUMABLE_STEPS = {"customers": add_customers, "models": add_models, "facts": add_facts}

# Output columns of a denormalized fact.
BUYER_COLUMNS = ("person_name", "phone")
CAR_COLUMNS = ("brand", "model_name", "gasoline_consumption", "color")
DEAL_COLUMNS = ("price", "sale_date", "discount")


class InsertedDimensions(NamedTuple):
    """The dimension rows inserted by a load, as read back from storage."""

    customers: DataFrame
    models: DataFrame


def load_dimensions(
    load: LoadTransaction,
    sales: DataFrame,
    lists: Sequence[DataFrame] = (),
    order: Sequence[str] = ("id",),
) -> InsertedDimensions:
    """Load the country, color and brand lookup `lists`, if given, and the customers and models in `sales`."""
    spark = load.warehouse.spark

    def load_car_dimensions() -> DataFrame:
        candidates = extract_model_candidates(load, sales, order)
        if lists:
            run_concurrently(spark, candidates.count, lambda: add_lists(load, *lists))
        return insert_model_candidates(load, candidates, order)

    return InsertedDimensions(
        *run_concurrently(
            spark, lambda: add_customers(load, sales, order), load_car_dimensions
        )
    )


def rebuild_warehouse(
    load: LoadTransaction, sales: DataFrame, lists: Sequence[DataFrame]
) -> DataFrame:
    """Rebuild the facts from `sales`, and return them. Dimensions are append-only and keep their ids."""
    load_dimensions(load, sales, lists)
    return rebuild_facts(load, sales)


def register_load(warehouse: Warehouse, name: str, source: Warehouse) -> None:
    """Pin the current snapshot of the raw sales in `source` as the input of the load `name`."""
    input_table = _get_input_table(name)
    source_folders = source.folders(RAW_SALES)
    if warehouse.has(input_table) and warehouse.folders(input_table) != source_folders:
        raise ValueError(
            f"the load {name!r} was started on other sales; give this one its own name"
        )
    warehouse.set_folders(input_table, source_folders)


def resume_load(warehouse: Warehouse, name: str, stop_after: str | None = None) -> None:
    """Run the customer, model and fact steps of a registered load, resuming from its last checkpoint.

    Each step's rows and checkpoint are committed atomically, so a crash loses at most one step's
    work and no step is applied twice. `stop_after` pauses the load after the given step, for
    example at the end of a maintenance window.
    """
    if stop_after not in (None, *RESUMABLE_STEPS):
        raise ValueError(f"unknown step {stop_after!r}")
    for step, run_step in RESUMABLE_STEPS.items():
        if f"load/{name}/{step}" not in warehouse.progress:
            with begin_load(warehouse) as load:
                run_step(load, warehouse.read(_get_input_table(name)))
                warehouse.progress[f"load/{name}/{step}"] = 1
        if step == stop_after:
            return
    with warehouse.transaction():
        warehouse.progress[f"load/{name}/finished"] = 1


def _get_input_table(name: str) -> Table:
    return Table(f"load/{name}/input", RAW_SALES.fields)


def normalize_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the six warehouse tables from the raw sales and lookup lists; return denormalized facts.

    If a sale cannot be loaded as a fact, its customer is still loaded, as is its model if the brand
    is known. Running this on an existing warehouse overwrites the facts.
    """
    sales, *lookup_lists = read_tables(spark, data_dir, RAW_SALES, *LOOKUP_LISTS)
    warehouse = open_working_copy(spark, data_dir, output_dir)
    with begin_load(warehouse, strict=strict) as load:
        facts = rebuild_warehouse(load, sales, lookup_lists)
    denormalized = join_dimensions(
        denormalize_facts(warehouse, facts), countries=warehouse.read(COUNTRIES)
    )
    return denormalized.select(*BUYER_COLUMNS, "country", *CAR_COLUMNS, *DEAL_COLUMNS)


def load_warehouse_increment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Land the feed, load only the new sales into the warehouse, and return their facts.

    Landing and normalization share one transaction. Otherwise a crash between them would leave
    raw sales that later runs skip and never load as facts.
    """
    feed, *lookup_lists = read_tables(spark, data_dir, SALE_FEED, *LOOKUP_LISTS)
    warehouse = open_working_copy(spark, data_dir, output_dir, *STORED_TABLES)
    with begin_load(warehouse, strict=strict) as load:
        new_sales = land_lines(load, feed)
        new_dimensions = load_dimensions(load, new_sales, lookup_lists)
        facts = add_facts(load, new_sales, are_new=True)

    def is_new_id(new_rows: DataFrame, id_column: str) -> Column:
        """Flag new ids by comparing with the minimum new id, since new ids exceed all earlier ones."""
        return coalesce(
            col(id_column) >= new_rows.agg(F.min(id_column)).scalar(), lit(False)
        )

    return denormalize_facts(warehouse, facts).select(
        "id",
        "sale_id",
        *BUYER_COLUMNS,
        *CAR_COLUMNS,
        *DEAL_COLUMNS,
        is_new_id(new_dimensions.customers, "customer_id").alias("new_customer"),
        is_new_id(new_dimensions.models, "model_id").alias("new_model"),
    )


def backfill_unmatched_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the lookup lists, backfill sales that failed a brand or color lookup, and return their facts.

    Previously matched sales are assumed to be loaded and are skipped. If another job has already
    loaded the updated lists, no sales are detected for backfill; use `recover_unmatched_sales` instead.
    """
    sales, *lookup_lists = read_tables(spark, data_dir, RAW_SALES, *LOOKUP_LISTS)
    warehouse = open_working_copy(spark, data_dir, output_dir, *SHOP_TABLES)
    unmatched = find_sales_with_failed_lookups(
        sales, warehouse.read(BRANDS), warehouse.read(COLORS)
    )
    with begin_load(warehouse) as load:
        unmatched = load.persist(unmatched.select(*RAW_SALES.columns))
        load_dimensions(load, unmatched, lookup_lists)
        facts = add_facts(load, unmatched)
    return denormalize_facts(warehouse, facts).select(
        "id", "phone", "brand", "model_name", "color", *DEAL_COLUMNS
    )


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "flat_sales",
) -> DataFrame:
    """Load the raw sales in three runs, and return yearly control totals for all facts.

    The load stops after the customers step, and again after the facts step but before it is marked
    finished. Each run reopens the warehouse and relies only on persisted state.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, *FACT_LOAD_TABLES)
    register_load(warehouse, name, Warehouse(spark, data_dir))
    for stop_after in ("customers", "facts", None):
        resume_load(Warehouse(spark, warehouse.root), name, stop_after)
    facts = read_table(spark, warehouse.root, FACTS)
    return yearly_totals(facts, customers="customer_id", models="model_id")
