"""Typed DataFrames built from Python literals: manually entered rows and seed data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forecourt.schema import BRAND_LIST, COLOR_LIST, COUNTRY_LIST, Table

# Seed data for a new dealership: countries, colors and brands (with their country).
SEED_COUNTRIES = ("Germany", "Russia", "South Korea", "USA")
SEED_COLORS = (
    "black",
    "blue",
    "green",
    "grey",
    "orange",
    "pink",
    "purple",
    "red",
    "white",
    "yellow",
)
SEED_BRANDS = (
    ("Audi", "Germany"),
    ("BMW", "Germany"),
    ("Hyundai", "South Korea"),
    ("Kia", "South Korea"),
    ("Lada", "Russia"),
    ("Porsche", "Germany"),
    ("Tesla", "USA"),
)


def create_literal_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the table's schema.

    Values may be None, typed values, or castable strings such as `2022-01-15`.
    """
    string_rows = [
        {
            name: None if v is None else str(v)
            for name, v in zip(table.columns, row, strict=True)
        }
        for row in rows
    ]
    schema = pa.schema([(name, pa.string()) for name in table.columns])
    cast_exprs = (
        f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
        for field in table.fields
    )
    return spark.createDataFrame(pa.Table.from_pylist(string_rows, schema)).selectExpr(
        *cast_exprs
    )


def create_seed_lists(spark: SparkSession) -> list[DataFrame]:
    """Create the country, color and brand lookup lists from the seed data."""
    brands = [(entry_no, *entry) for entry_no, entry in enumerate(SEED_BRANDS, 1)]
    return [
        create_literal_df(spark, COUNTRY_LIST, enumerate(SEED_COUNTRIES, 1)),
        create_literal_df(spark, COLOR_LIST, enumerate(SEED_COLORS, 1)),
        create_literal_df(spark, BRAND_LIST, brands),
    ]
