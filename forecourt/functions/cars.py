"""Parse car descriptions of the form `<brand> <model words>, <color>`.

U+0020 is the only word delimiter. The model is everything between the first and last space, so
it includes the comma and the first word of a two-word color: `Aa Bb, deep navy` has the model
`Bb, deep`. Stored model names use this format; `clean_model` returns the model name alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    isnull,
    length,
    split,
    substr,
    substring_index,
    trim,
    when,
)

# Define the rules as SQL templates so the DataFrame API and SQL functions share one definition.
_BRAND = "substring_index({auto}, ' ', 1)"
_LAST_WORD = "substring_index({auto}, ' ', -1)"
_MODEL = (
    f"substr({{auto}}, length({_BRAND}) + 2,"
    f" length({{auto}}) - length({_BRAND}) - length({_LAST_WORD}) - 2)"
)
_COLOR = "trim(substring_index(substring_index(concat({auto}, ','), ',', 2), ',', -1))"


def brand(column: str = "auto") -> Column:
    """Extract the text before the first space, or the whole string if it has no spaces."""
    return expr(_BRAND.format(auto=column))


def model(column: str = "auto") -> Column:
    """Extract the text between the first and last space; empty with fewer than two spaces."""
    return expr(_MODEL.format(auto=column))


def model_or_null(column: str = "auto") -> Column:
    """Like `model`, but return null for an empty description."""
    return when(col(column) != "", model(column))


def color(column: str = "auto") -> Column:
    """Extract and trim the second comma-separated field; empty if there is no comma."""
    return expr(_COLOR.format(auto=column))


def clean_model(column: str = "auto") -> Column:
    """Extract the words between the brand and the first comma."""
    brand_and_model = substring_index(column, ",", 1)
    return trim(
        substr(brand_and_model, length(substring_index(brand_and_model, " ", 1)) + 2)
    )


def word_count(column: str = "auto") -> Column:
    """Count space-separated tokens, including empty ones; null for an empty string."""
    return when(col(column) != "", array_size(split(column, " ")))


def is_electric() -> Column:
    """Treat a car as electric if its fuel consumption is null."""
    return isnull("gasoline_consumption")


def with_car_parts(sales: DataFrame, column: str = "auto") -> DataFrame:
    """Add `brand`, `model_name` and `color` columns. Catalyst prunes any that are unused."""
    return sales.withColumns(
        {"brand": brand(column), "model_name": model(column), "color": color(column)}
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Create or replace `extract_brand`, `extract_model` and `extract_color` in the session.

    Catalyst inlines these SQL UDFs, so using one as a join key gives an ordinary equi-join.
    """
    bodies = {
        "extract_brand": _BRAND.format(auto="description"),
        "extract_model": f"if(description = '', NULL, {_MODEL.format(auto='description')})",
        "extract_color": _COLOR.format(auto="description"),
    }
    for name, body in bodies.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(description STRING)"
            f" RETURNS STRING RETURN {body}"
        )
