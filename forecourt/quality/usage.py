"""Detect unreferenced dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.operators.groups import union_by_name
from forecourt.schema import BRANDS, COLORS, COUNTRIES, CUSTOMERS, FACTS, MODELS
from forecourt.sources.warehouse import Warehouse

# (dimension, referencing table, label column), with child tables listed before their parents.
_DIMENSION_REFERENCES = (
    (CUSTOMERS, FACTS, "person_name"),
    (COLORS, FACTS, "name"),
    (MODELS, FACTS, "model_name"),
    (BRANDS, MODELS, "name"),
    (COUNTRIES, BRANDS, "name"),
)


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, colors, models, brands and countries that no sale references, even indirectly.

    These rows accumulate because rejected sales still create their customer and model rows.
    """
    warehouse = Warehouse(spark, data_dir)
    used_by_table = {FACTS: warehouse.read(FACTS)}
    unused_dfs = []
    for table, child_table, label_column in _DIMENSION_REFERENCES:
        dimension_df = warehouse.read(table)
        key = table.id_column
        referenced_keys = used_by_table[child_table].select(key).distinct()
        used_by_table[table] = dimension_df.join(referenced_keys, key, "left_semi")
        unused_dfs.append(
            dimension_df.join(referenced_keys, key, "left_anti").select(
                lit(table.name).alias("table_name"),
                col(key).alias("row_id"),
                col(label_column).alias("label"),
            )
        )
    return union_by_name(unused_dfs)
