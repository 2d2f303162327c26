"""Dimension loads: countries, colors and brands from reference lists; customers and models from sales.

Existing rows are never overwritten, and new rows are deduplicated by key, keeping the earliest valid
one. Strings are compared exactly. Unless noted otherwise, each function returns the rows it inserted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from forecourt.functions.cars import with_car_parts
from forecourt.operators.constraints import (
    Violations,
    build_violation_conditions,
    truncate_to_max_length,
    has_any_violation,
)
from forecourt.operators.groups import union_by_name
from forecourt.plans.landing import filter_complete_lines
from forecourt.plans.load import LoadTransaction, begin_load, serialize_record, refusal
from forecourt.schema import (
    BRAND_LIST,
    BRANDS,
    COLOR_LIST,
    COLORS,
    COUNTRIES,
    COUNTRY_LIST,
    CUSTOMERS,
    MODELS,
    RAW_SALES,
    SALE_FEED,
    Field,
    Table,
)
from forecourt.session import run_concurrently
from forecourt.snowflake import with_surrogate_key
from forecourt.sources.literals import create_seed_lists
from forecourt.sources.warehouse import Warehouse, read_table, open_working_copy


def insert_lookup_names(
    load: LoadTransaction, table: Table, entries: DataFrame
) -> DataFrame:
    """Insert new names from a reference list into the country or color dimension."""
    return _insert_list_entries(load, table, entries, entries)


def insert_brands(load: LoadTransaction, entries: DataFrame) -> DataFrame:
    """Insert new brands from the list. Entries with an unknown country are quarantined as unmatched."""
    load.retry(BRANDS, entries.select(serialize_record(entries)), col("record"))
    unknown_country = {"unknown country": isnull("country_id")}
    return _insert_list_entries(
        load, BRANDS, entries, _with_country_id(load, entries), unknown_country
    )


def insert_brands_atomic(load: LoadTransaction, entries: DataFrame) -> DataFrame:
    """Insert the brands only if no entry has a `problem`, and return a per-entry validation report."""
    problem = (
        when(isnull("name"), "null_name")
        .when(
            has_any_violation(build_violation_conditions([BRANDS.field("name")])),
            "long_name",
        )
        .when(isnull("country_id"), "unknown_country")
    )
    report = _with_country_id(load, entries).select(
        "entry_no", "name", "country_id", problem.alias("problem")
    )
    if not report.filter(isnotnull("problem")).isEmpty():
        return report.withColumn("inserted", lit(False))
    inserted = insert_brands(load, entries).select("entry_no", "brand_id")
    return report.join(inserted, "entry_no", "left").select(
        *report.columns, isnotnull("brand_id").alias("inserted")
    )


def add_lists(
    load: LoadTransaction, countries: DataFrame, colors: DataFrame, brands: DataFrame
) -> None:
    """Load all three reference lists. Brands depend on countries; colors load concurrently."""

    def insert_countries_and_brands() -> None:
        insert_lookup_names(load, COUNTRIES, countries)
        insert_brands(load, brands)

    run_concurrently(
        load.warehouse.spark,
        insert_countries_and_brands,
        lambda: insert_lookup_names(load, COLORS, colors),
    )


def add_customers(
    load: LoadTransaction, sales: DataFrame, order: Sequence[str] = ("id",)
) -> DataFrame:
    """Insert one customer per new phone, using the name from its first sale within the length limits."""
    candidates = _deduplicate_candidates(
        load, sales, sales, _get_input_fields(CUSTOMERS), order
    )
    return _insert_valid_rows(load, CUSTOMERS, candidates, order, gather=False)


def add_models(
    load: LoadTransaction, sales: DataFrame, order: Sequence[str] = ("id",)
) -> DataFrame:
    """Insert new models of existing brands, each with the fuel consumption from its first sale.

    Sales of unknown brands are skipped here; the fact load quarantines them.
    """
    return insert_model_candidates(
        load, extract_model_candidates(load, sales, order), order
    )


def extract_model_candidates(
    load: LoadTransaction, sales: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Extract candidate models from sales. This step of `add_models` can run before brands are loaded."""
    fields = [
        Field("brand", "string"),
        *map(MODELS.field, ("model_name", "gasoline_consumption")),
    ]
    return _deduplicate_candidates(load, sales, with_car_parts(sales), fields, order)


def insert_model_candidates(
    load: LoadTransaction, candidates: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Look up each candidate's brand id and insert the new models. This is the second step of `add_models`."""
    models = with_surrogate_key(
        candidates, BRANDS, load.warehouse.read(BRANDS), "brand"
    )
    return _insert_valid_rows(
        load, MODELS, models.filter(isnotnull("brand_id")), order, gather=False
    )


def _with_country_id(load: LoadTransaction, entries: DataFrame) -> DataFrame:
    return with_surrogate_key(
        entries, COUNTRIES, load.warehouse.read(COUNTRIES), "country"
    )


def _get_input_fields(table: Table) -> list[Field]:
    return [
        field
        for field in table.fields
        if field.name not in (table.id_column, "created_at")
    ]


def _deduplicate_candidates(
    load: LoadTransaction,
    sales: DataFrame,
    candidates: DataFrame,
    fields: Sequence[Field],
    order: Sequence[str],
) -> DataFrame:
    """Validate and deduplicate `candidates` (`sales` plus `fields`) in one pass, without sorting.

    Keeps each distinct set of values with its earliest position in `order`, and every rejected sale.
    Do not coalesce the result to one partition, however small it is: a single task would have to
    aggregate every partition that is not yet cached or has been evicted.
    """
    *order_prefix, id_column = order
    group_columns = [*(field.name for field in fields), *order_prefix]
    validated = candidates.select(
        *group_columns,
        id_column,
        refusal(sales, id_column, build_violation_conditions(fields)),
    )
    return load.persist(
        validated.groupBy(*group_columns, "refusal").agg(
            F.min(id_column).alias(id_column)
        )
    )


def _insert_list_entries(
    load: LoadTransaction,
    table: Table,
    entries: DataFrame,
    resolved: DataFrame,
    unmatched: Violations | None = None,
) -> DataFrame:
    rejection = refusal(
        entries,
        "entry_no",
        build_violation_conditions(_get_input_fields(table)),
        unmatched,
    )
    return _insert_valid_rows(
        load, table, resolved.select("*", rejection), ["entry_no"]
    )


def _insert_valid_rows(
    load: LoadTransaction,
    table: Table,
    validated: DataFrame,
    order: Sequence[str],
    gather: bool = True,
) -> DataFrame:
    """Quarantine the invalid rows and insert the valid rows that do not exist yet."""
    fields = _get_input_fields(table)
    valid = load.screen(table, validated).select(
        *(field.name for field in fields), *order
    )
    return load.insert_if_absent(
        table, truncate_to_max_length(valid, fields), *order, gather=gather
    )


def seed_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the built-in seed countries, colors and brands, and return all names in those tables.

    This lets a new dealership load sales before it has its own reference lists. Seeding is idempotent.
    """
    tables = (COUNTRIES, COLORS, BRANDS)
    source = Warehouse(spark, data_dir)
    warehouse = open_working_copy(
        spark, data_dir, output_dir, *filter(source.has, tables)
    )
    with begin_load(warehouse) as load:
        add_lists(load, *create_seed_lists(spark))
    return union_by_name(
        warehouse.read(t).select(lit(t.name).alias("table_name"), "name")
        for t in tables
    )


def load_countries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert the listed countries that are not yet in the warehouse, and return them."""
    with begin_load(
        open_working_copy(spark, data_dir, output_dir, COUNTRIES), loaded_at, strict
    ) as load:
        inserted = insert_lookup_names(
            load, COUNTRIES, read_table(spark, data_dir, COUNTRY_LIST)
        )
    return inserted.select(*COUNTRIES.columns)


def load_colors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert the listed colors that are not yet in the warehouse, and return them."""
    with begin_load(
        open_working_copy(spark, data_dir, output_dir, COLORS), loaded_at, strict
    ) as load:
        inserted = insert_lookup_names(
            load, COLORS, read_table(spark, data_dir, COLOR_LIST)
        )
    return inserted.select(*COLORS.columns)


def load_brands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Insert the listed brands that are new and reference an existing country, and return them.

    An existing brand keeps its country, even if the list now specifies a different one.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, COUNTRIES, BRANDS)
    with begin_load(warehouse, loaded_at) as load:
        inserted = insert_brands(load, read_table(spark, data_dir, BRAND_LIST))
    return inserted.select(*BRANDS.columns)


def load_brands_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the brand list only if every entry is valid, and return each entry's validation result.

    Unlike `load_brands`, this never loads a partial list, and it reports all invalid entries at once.
    """
    with begin_load(
        open_working_copy(spark, data_dir, output_dir, COUNTRIES, BRANDS)
    ) as load:
        return insert_brands_atomic(load, read_table(spark, data_dir, BRAND_LIST))


def load_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert a customer for each new phone number in the raw sales, and return them.

    An existing phone keeps its stored name. A sale whose name or phone is too long is quarantined, and
    the name is taken from that phone's next valid sale.
    """
    with begin_load(
        open_working_copy(spark, data_dir, output_dir, CUSTOMERS), loaded_at, strict
    ) as load:
        inserted = add_customers(load, read_table(spark, data_dir, RAW_SALES))
    return inserted.select(*CUSTOMERS.columns)


def load_car_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert new models of existing brands from the raw sales, and return them."""
    warehouse = open_working_copy(spark, data_dir, output_dir, BRANDS, MODELS)
    with begin_load(warehouse, loaded_at, strict) as load:
        inserted = add_models(load, read_table(spark, data_dir, RAW_SALES))
    return inserted.select(*MODELS.columns)


def load_feed_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new customers ahead of their sales, and return each with its first `line_id`."""
    with begin_load(open_working_copy(spark, data_dir, output_dir, CUSTOMERS)) as load:
        lines = filter_complete_lines(load, read_table(spark, data_dir, SALE_FEED))
        return add_customers(load, lines, ["line_id"]).drop("created_at")


def load_feed_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new models ahead of their sales, and return each with its first `line_id`."""
    with begin_load(
        open_working_copy(spark, data_dir, output_dir, BRANDS, MODELS)
    ) as load:
        lines = filter_complete_lines(load, read_table(spark, data_dir, SALE_FEED))
        return add_models(load, lines, ["line_id"]).drop("created_at")
