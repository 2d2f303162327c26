"""Full-table checks of the schema constraints. Each returns the violations, or no rows for valid data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.functions.cars import with_car_parts
from forecourt.operators import constraints
from forecourt.operators.groups import union_by_name
from forecourt.schema import (
    BRAND_LIST,
    BRANDS,
    COLOR_LIST,
    COLORS,
    COUNTRIES,
    COUNTRY_LIST,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    MODELS,
    RAW_SALES,
    SALE_FEED,
    SALE_TEXTS,
    SHOP_TABLES,
    Table,
)
from forecourt.sources.warehouse import Warehouse, read_table, read_tables


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values in the feed. Duplicate lines are reported once.

    These lines will be rejected at ingestion; `batch_id` identifies the batch to investigate.
    """
    feed = read_table(spark, data_dir, SALE_FEED)
    violations = constraints.find_missing_values(
        feed, RAW_SALES.fields, ["line_id", "batch_id"]
    )
    return violations.select("line_id", "column_name", "batch_id").distinct()


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale ids that would be null or duplicated if the feed were appended without validation.

    A single version indicates harmless redeliveries. Multiple versions indicate conflicting rows for
    an id, so the result depends on which one a load keeps.
    """
    sales, feed = read_tables(spark, data_dir, RAW_SALES, SALE_FEED)
    conflicts = constraints.find_id_conflicts(sales, feed, RAW_SALES)
    return conflicts.withColumnRenamed("inbound_rows", "feed_rows")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all dimension rows with a duplicate natural key.

    Loads resolve a duplicate key to its `first_id`, so new facts never reference the other rows.
    """
    source = Warehouse(spark, data_dir)
    violations = {
        table: constraints.find_duplicate_keys(
            source.read(table), table.natural_key, table.id_column
        )
        for table in DIMENSIONS
    }
    return _union_findings(violations, "first_id", "copies")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the warehouse. Reports that join on them drop the affected rows."""
    tables = dict(
        zip(SHOP_TABLES, read_tables(spark, data_dir, *SHOP_TABLES), strict=True)
    )
    violations = {
        table: constraints.find_orphans(df, table, tables)
        for table, df in tables.items()
        if any(field.parent for field in table.fields)
    }
    return _union_findings(violations, "column_name", "missing_id").select(
        "table_name", "column_name", "row_id", "missing_id"
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices and discounts in the flat sales and facts that violate the fact table's ranges.

    The flat table has no range constraints, so its violations are sales that the fact load will reject.
    Violations in the fact table were written outside that load.
    """
    source = Warehouse(spark, data_dir)
    violations = {
        table: constraints.find_out_of_range_values(
            source.read(table), FACTS.fields, [table.id_column]
        )
        for table in (RAW_SALES, FACTS)
    }
    return _union_findings(violations, "column_name", "bad_value")


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered values that are malformed or overflow their column type.

    `import_text_sales` rejects these rows. The original text is returned so that it can be located and
    corrected.
    """
    text_sales = read_table(spark, data_dir, SALE_TEXTS)
    return constraints.find_cast_errors(text_sales, RAW_SALES.fields, ["line_no"])


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in the flat sales and lookup lists that are too long for their warehouse column.

    Trailing spaces are ignored, since a load truncates them instead of rejecting the row.
    """
    source = Warehouse(spark, data_dir)
    sales = with_car_parts(source.read(RAW_SALES))
    violations = {
        RAW_SALES: constraints.find_length_violations(
            sales, CUSTOMERS.fields + MODELS.fields, ["id"]
        )
    }
    for lookup, table in (
        (COUNTRY_LIST, COUNTRIES),
        (COLOR_LIST, COLORS),
        (BRAND_LIST, BRANDS),
    ):
        violations[lookup] = constraints.find_length_violations(
            source.read(lookup), table.fields, ["entry_no"]
        )
    return _union_findings(violations, "column_name", "text_length", "max_length")


def _union_findings(
    violations: Mapping[Table, DataFrame], *detail_columns: str
) -> DataFrame:
    """Union per-table violations into one DataFrame, with `table_name` and `row_id` as the first columns."""
    return union_by_name(
        df.select(
            lit(table.name).alias("table_name"),
            col(table.id_column).alias("row_id"),
            *detail_columns,
        )
        for table, df in violations.items()
    )
