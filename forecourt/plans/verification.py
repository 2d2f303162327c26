"""Detect data loss in normalization by reconstructing every flat sale from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, struct, when

from forecourt.plans.load import begin_load
from forecourt.plans.normalize import rebuild_warehouse
from forecourt.schema import COUNTRIES, FACTS, LOOKUP_LISTS, RAW_SALES
from forecourt.snowflake import denormalize_facts, join_dimensions
from forecourt.sources.warehouse import Warehouse, read_tables, open_working_copy

_REBUILT_OUTPUT_COLUMNS = {
    "rebuilt_auto": "auto",
    "rebuilt_consumption": "gasoline_consumption",
    "rebuilt_name": "person_name",
    "rebuilt_origin": "brand_origin",
}


def compare_with_warehouse(sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Classify each sale as `lost`, `same` or `changed`, with its changed columns and rebuilt values.

    Facts are joined to sales on the lineage `id`, so otherwise identical sales each match their own fact.
    """
    facts = denormalize_facts(warehouse, warehouse.read(FACTS.with_lineage))
    rebuilt_df = join_dimensions(
        facts, countries=warehouse.read(COUNTRIES)
    ).withColumns(
        {
            "auto": concat_ws(" ", "brand", "model_name", "color"),
            "date": col("sale_date"),
            "brand_origin": col("country"),
        }
    )
    columns = sorted(set(RAW_SALES.columns) - {"id"})
    mismatches = (
        when(~col(name).eqNullSafe(col("rebuilt")[name]), name) for name in columns
    )
    changed_columns = when(isnotnull("rebuilt"), concat_ws(",", *mismatches))
    return sales.join(
        rebuilt_df.select("id", struct(*columns).alias("rebuilt")), "id", "left"
    ).select(
        "id",
        when(changed_columns == "", "same")
        .when(changed_columns != "", "changed")
        .otherwise("lost")
        .alias("outcome"),
        changed_columns.alias("changed_columns"),
        *(
            col("rebuilt")[column].alias(name)
            for name, column in _REBUILT_OUTPUT_COLUMNS.items()
        ),
    )


def verify_normalization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the flat sales, rebuild them from the written tables, and return the differences.

    The warehouse stores one name per phone, one consumption per model and one country per brand, so
    conflicting source values cannot be recovered. Review the result before dropping the flat table.
    """
    sales, *lists = read_tables(spark, data_dir, RAW_SALES, *LOOKUP_LISTS)
    warehouse = open_working_copy(spark, data_dir, output_dir)
    with begin_load(warehouse) as load:
        rebuild_warehouse(load, sales, lists)
    return compare_with_warehouse(sales, warehouse)
