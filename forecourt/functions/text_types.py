"""Strict casting of manually entered text to declared column types.

A plain cast is too permissive: it accepts `1e3` as a price and `2023-06` as a date. Each value is
therefore validated against a regex for its type before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, trim, when

from forecourt.schema import Field

CAST_ERRORS = ("format", "overflow")

_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "decimal": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _clean_text(field: Field) -> Column:
    """Trim the text and replace an empty string with the field's default, if it has one."""
    text = trim(col(field.name).cast("string"))
    if field.default is None:
        return text
    return when(text == "", str(field.default)).otherwise(text)


def _is_well_formed(field: Field) -> Column:
    pattern = _TYPE_PATTERNS[field.type.partition("(")[0]]
    return _clean_text(field).rlike(rf"\A{pattern}\z")


def cast_field(field: Field) -> Column:
    """Cast the field to its declared type, rounding decimals to scale; null on failure."""
    if field.type == "string":
        return col(field.name)
    return when(_is_well_formed(field), _clean_text(field).try_cast(field.type))


def get_cast_error(field: Field, cast_value: Column) -> Column:
    """Return one of `CAST_ERRORS` where `cast_field` failed on a non-null number or date string."""
    cast_failed = isnotnull(field.name) & cast_value.isNull()
    if field.type == "date":
        return when(cast_failed, "format")
    return when(
        cast_failed, when(_is_well_formed(field), "overflow").otherwise("format")
    )
