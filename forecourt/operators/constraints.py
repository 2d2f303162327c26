"""Schema constraint checks, as column expressions and as queries that return violations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    rtrim,
    struct,
    substring,
    when,
)

from forecourt.functions.text_types import get_cast_error, cast_field
from forecourt.operators.joins import lookup_join, materialize_for_size_stats
from forecourt.schema import Field, Table

# Maps each violation name to a row-level condition that never evaluates to null.
Violations = Mapping[str, Column]


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add missing columns that are optional or have a default. Existing nulls are preserved."""
    existing_columns = df.columns
    return df.withColumns(
        {
            field.name: lit(field.default).cast(field.type)
            for field in table.fields
            if field.name not in existing_columns
            and (field.default is not None or not field.required)
        }
    )


def truncate_to_max_length(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Truncate strings to their maximum length. Valid rows only lose trailing spaces."""
    return df.withColumns(
        {f.name: substring(f.name, 1, f.max_length) for f in fields if f.max_length}
    )


def build_violation_conditions(fields: Iterable[Field]) -> dict[str, Column]:
    """Return a violation condition per field constraint, keyed by a name like `price: missing`."""
    violations = {}
    for field in fields:
        if field.required:
            violations[f"{field.name}: missing"] = isnull(field.name)
        if field.max_length:
            violations[f"{field.name}: too long"] = _is_too_long(field) & isnotnull(
                field.name
            )
        if field.check:
            violations[f"{field.name}: out of range"] = expr(
                f"({field.check}) IS FALSE"
            )
    return violations


def has_any_violation(violations: Violations) -> Column:
    """Return whether the row has any violation. Uses a plain OR for Parquet predicate pushdown."""
    return reduce(or_, violations.values()) if violations else lit(False)


def named(violations: Violations) -> Column:
    """Return the names of the row's violations as a comma-separated string."""
    return concat_ws(
        ", ", *(when(condition, name) for name, condition in violations.items())
    )


def find_missing_values(
    df: DataFrame, fields: Iterable[Field], keep_columns: Sequence[str]
) -> DataFrame:
    """Return `keep_columns` and `column_name` for each null in a required field."""
    return _collect_violations(
        df, keep_columns, {f.name: (isnull(f.name), []) for f in fields if f.required}
    )


def find_out_of_range_values(
    df: DataFrame, fields: Iterable[Field], keep_columns: Sequence[str]
) -> DataFrame:
    """Return `keep_columns`, `column_name` and `bad_value` for each failed check. Nulls pass."""
    checks = {
        f.name: (~expr(f.check), [col(f.name).alias("bad_value")])
        for f in fields
        if f.check
    }
    return _collect_violations(df, keep_columns, checks)


def find_length_violations(
    df: DataFrame, fields: Iterable[Field], keep_columns: Sequence[str]
) -> DataFrame:
    """Return `keep_columns`, `column_name`, `text_length` and `max_length` for each overlong string."""
    checks = {
        field.name: (
            _is_too_long(field),
            [
                _text_length(field).alias("text_length"),
                lit(field.max_length).alias("max_length"),
            ],
        )
        for field in fields
        if field.max_length
    }
    return _collect_violations(df, keep_columns, checks)


def find_cast_errors(
    df: DataFrame, fields: Iterable[Field], keep_columns: Sequence[str]
) -> DataFrame:
    """Return `keep_columns`, `column_name`, `bad_value` and `reason` for each failed cast."""
    cast_errors = {
        f.name: get_cast_error(f, cast_field(f)) for f in fields if f.type != "string"
    }
    checks = {
        name: (error.isNotNull(), [col(name).alias("bad_value"), error.alias("reason")])
        for name, error in cast_errors.items()
    }
    return _collect_violations(df, keep_columns, checks)


def find_id_conflicts(
    stored_df: DataFrame, inbound_df: DataFrame, table: Table
) -> DataFrame:
    """Return the ids that would be null or duplicated if `inbound_df` were appended unchanged.

    Reports each id's `stored_rows` and `inbound_rows` counts and its number of distinct `versions`.
    """
    combined = stored_df.select(
        *table.columns, lit(True).alias("is_stored")
    ).unionByName(inbound_df.select(*table.columns, lit(False).alias("is_stored")))
    version_counts = combined.groupBy(*table.columns).agg(
        count_if("is_stored").alias("stored_rows"),
        count_if(~col("is_stored")).alias("inbound_rows"),
    )
    id_counts = version_counts.groupBy(table.id_column).agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.sum("inbound_rows").alias("inbound_rows"),
        count("*").alias("versions"),
    )
    is_duplicate = col("stored_rows") + col("inbound_rows") > 1
    return id_counts.filter(is_duplicate | isnull(table.id_column))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return rows with a duplicate non-null key, adding its `first_id` and number of `copies`."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min(id_column).alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return lookup_join(df, materialize_for_size_stats(duplicate_keys), keys)


def find_orphans(
    df: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the id, `column_name` and `missing_id` for each orphaned foreign key, in one scan."""
    checks = {}
    for field in (field for field in table.fields if field.parent):
        found_column = f"{field.name}_found"
        parent_ids = parents[field.parent].select(
            col(field.parent.id_column).alias(field.name), lit(True).alias(found_column)
        )
        df = lookup_join(df, parent_ids, [field.name], "left")
        is_orphan = isnotnull(field.name) & isnull(found_column)
        checks[field.name] = (is_orphan, [col(field.name).alias("missing_id")])
    return _collect_violations(df, [table.id_column], checks)


def _text_length(field: Field) -> Column:
    """Return the length without trailing spaces, as excess spaces are truncated, not rejected."""
    return length(rtrim(field.name))


def _is_too_long(field: Field) -> Column:
    return _text_length(field) > field.max_length


def _collect_violations(
    df: DataFrame,
    keep_columns: Sequence[str],
    checks: Mapping[str, tuple[Column, list[Column]]],
) -> DataFrame:
    """Return one row per input row and failed check. Checks are (failure condition, details) pairs."""
    violations = [
        when(failed, struct(lit(name).alias("column_name"), *details))
        for name, (failed, details) in checks.items()
    ]
    return (
        df.filter(reduce(or_, (failed for failed, _ in checks.values())))
        .select(*keep_columns, inline(array(*violations)))
        .filter(isnotnull("column_name"))
    )
