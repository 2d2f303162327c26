"""Surrogate key lookups and dimension joins for the warehouse's snowflake schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.operators.groups import first_per_key
from forecourt.operators.joins import coalesce_if_small, lookup_join
from forecourt.schema import BRANDS, COLORS, CUSTOMERS, MODELS, Table
from forecourt.sources.warehouse import Warehouse


def with_surrogate_key(
    df: DataFrame, table: Table, dimension: DataFrame, *join_keys: str
) -> DataFrame:
    """Add the id of the `dimension` row whose natural key matches `join_keys`, or null if unmatched.

    Duplicate natural keys resolve to the lowest id, so the join never fans out.
    """
    key_cols = [
        col(name).alias(alias)
        for name, alias in zip(table.natural_key, join_keys, strict=True)
    ]
    ids = (
        coalesce_if_small(dimension)
        .groupBy(*key_cols)
        .agg(F.min(table.id_column).alias(table.id_column))
    )
    return lookup_join(df, ids, join_keys, "left")


def join_dimensions(
    df: DataFrame,
    models: DataFrame | None = None,
    brands: DataFrame | None = None,
    countries: DataFrame | None = None,
    *,
    colors: DataFrame | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Inner join `df` to the given dimensions by foreign key, dropping unmatched rows.

    Adds `model_name`, `gasoline_consumption`, `brand`, `country`, `color`, `person_name` and
    `phone`, depending on which dimensions are passed. Where possible, pre-aggregate the facts by
    `model_id`, so that the joins process thousands of rows instead of billions.
    """
    name = col("name")
    join_specs = (
        (customers, "customer_id", ["person_name", "phone"]),
        (colors, "color_id", [name.alias("color")]),
        (models, "model_id", ["brand_id", "model_name", "gasoline_consumption"]),
        (brands, "brand_id", [name.alias("brand"), "country_id"]),
        (countries, "country_id", [name.alias("country")]),
    )
    for dimension, join_key, columns in join_specs:
        if dimension is not None:
            df = lookup_join(df, dimension.select(join_key, *columns), [join_key])
    return df


def denormalize_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Join `facts` to the customer, color, model and brand dimensions in `warehouse`."""
    models, brands, colors, customers = map(
        warehouse.read, (MODELS, BRANDS, COLORS, CUSTOMERS)
    )
    return join_dimensions(facts, models, brands, colors=colors, customers=customers)


def brand_countries(brands: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the `country` of each `brand` that has one, deduplicating names by lowest brand id."""
    unique_brands = first_per_key(brands, ["name"], ["brand_id"])
    return join_dimensions(unique_brands, countries=countries).select(
        col("name").alias("brand"), "country"
    )
