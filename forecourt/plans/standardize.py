"""Standardize case, whitespace and spelling in car descriptions before loading.

Loads match strings exactly, so `aa Bb, rde` is treated as unmatched and `Aa  bb, red` creates a
separate model. Only safe corrections are applied: at most one edit, and only for unambiguous matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    min_by,
    nullif,
    regexp_replace,
    split_part,
    substr,
    substring_index,
    trim,
    when,
)

from forecourt.operators.joins import lookup_join, materialize_for_size_stats
from forecourt.operators.spelling import match_unambiguous_names
from forecourt.plans.load import begin_load
from forecourt.plans.rewrite import remap_foreign_key
from forecourt.schema import BRANDS, COLORS, MODELS, RAW_SALES, Table
from forecourt.scratch import materialize
from forecourt.snowflake import join_dimensions
from forecourt.sources.warehouse import read_tables, open_working_copy

DESCRIPTION_REPAIRS = Table("description_repairs")


def standardize_descriptions(
    sales: DataFrame, brands: DataFrame, models: DataFrame, colors: DataFrame
) -> DataFrame:
    """Map each distinct `auto` to a standardized `new_auto`, or null if a part is missing or unresolved.

    Model names use the spelling of the brand's oldest matching model, or stay as entered if none matches.
    """
    car, color = (
        _normalize_whitespace(split_part("auto", lit(","), lit(position)))
        for position in (1, 2)
    )
    brand = substring_index(car, " ", 1)
    parts = {"brand": brand, "model": substr(car, length(brand) + 2), "color": color}
    df = descriptions = materialize(sales.select("auto").distinct().withColumns(parts))
    for part, dimension_df in (("brand", brands), ("color", colors)):
        raw_names = (
            descriptions.select(col(part).alias("text"))
            .filter(col("text") != "")
            .distinct()
        )
        name_mapping = materialize_for_size_stats(
            match_unambiguous_names(raw_names, dimension_df.select("name"))
        )
        df = lookup_join(
            df.withColumnRenamed(part, "text"), name_mapping, ["text"], "left"
        )
        df = df.withColumnRenamed("name", part).drop("text")

    spelling = _normalize_whitespace(substring_index("model_name", ",", 1))
    canonical_models = (
        join_dimensions(models, brands=brands)
        .groupBy("brand", lower(spelling).alias("lower_model"))
        .agg(min_by(spelling, "model_id").alias("spelling"))
    )
    model = nullif(coalesce("spelling", "model"), lit(""))
    df = lookup_join(
        df.withColumn("lower_model", lower("model")),
        canonical_models,
        ["brand", "lower_model"],
        "left",
    )
    return df.select(
        "auto", concat("brand", lit(" "), model, lit(", "), "color").alias("new_auto")
    )


def _normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"[ \t\xA0]+", " "))


def standardize_car_descriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the flat sales' descriptions in canonical form and return the outcome for each sale.

    The original description of each repaired sale is saved in the `description_repairs` table.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, RAW_SALES)
    sales = warehouse.read(RAW_SALES).select("id", "auto")
    mapping = materialize(
        standardize_descriptions(
            sales, *read_tables(spark, data_dir, BRANDS, MODELS, COLORS)
        )
    )
    is_repaired = col("new_auto") != col("auto")
    with begin_load(warehouse) as load:
        warehouse.append(
            DESCRIPTION_REPAIRS,
            load.stamp(lookup_join(sales, mapping.filter(is_repaired), ["auto"])),
        )
        remap_foreign_key(
            warehouse, RAW_SALES, mapping.filter(is_repaired), "auto", "new_auto"
        )
    outcome = (
        when(is_repaired, "repaired")
        .when(~is_repaired, "unchanged")
        .otherwise("unresolved")
    )
    return lookup_join(sales, mapping, ["auto"]).select(
        "id",
        "auto",
        coalesce("new_auto", "auto").alias("new_auto"),
        outcome.alias("outcome"),
    )
