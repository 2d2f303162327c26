"""Register the seven stored tables in the Spark catalog as `raw_data.sales` and `car_shop.*`."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from forecourt.operators.groups import union_by_name
from forecourt.schema import RAW_SALES, STORED_TABLES, Table
from forecourt.sources.warehouse import Warehouse, open_working_copy


class Catalog:
    """Read-only catalog views of a warehouse. `prefix` is prepended to both namespace names.

    The prefix defaults to the warehouse's directory name, so that a trial run does not repoint
    another warehouse's tables in a shared metastore.
    """

    def __init__(self, warehouse: Warehouse, prefix: str | None = None):
        dir_name = re.sub(r"[^A-Za-z0-9]", "_", posixpath.basename(warehouse.root))
        self._warehouse = warehouse
        self._prefix = f"{dir_name}_" if prefix is None else prefix

    def create_tables(self) -> None:
        """Create any missing namespaces and typed tables, preserving existing data.

        Later loads, repairs and micro-batches are visible in the catalog as soon as they are published.
        SQL INSERTs are rejected: use `plans.inserts.insert_rows`, which enforces the constraints.
        """
        self._warehouse.keep_in_catalog(self._prefix)

    def name(self, table: Table) -> str:
        return self._prefix + table.sql_name


def create_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Register the stored tables in the catalog and return the column and row counts of each."""
    catalog = Catalog(
        open_working_copy(spark, data_dir, output_dir, *STORED_TABLES), catalog_prefix
    )
    catalog.create_tables()

    def summarize_table(table: Table) -> DataFrame:
        df = spark.table(catalog.name(table))
        return df.agg(
            lit(table.sql_name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    return union_by_name(map(summarize_table, STORED_TABLES))


def scan_landing_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the full landing table by its qualified catalog name, as a SQL user would."""
    catalog = Catalog(open_working_copy(spark, data_dir, output_dir, RAW_SALES))
    catalog.create_tables()
    return spark.table(catalog.name(RAW_SALES))
