"""Insert rows into any warehouse table using a subset of its columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from forecourt.operators.constraints import (
    Violations,
    build_violation_conditions,
    truncate_to_max_length,
    has_any_violation,
)
from forecourt.operators.groups import first_per_key, union_by_name
from forecourt.operators.joins import anti_join, lookup_join
from forecourt.plans.facts import FACT_LOAD_TABLES, with_dimension_ids
from forecourt.plans.load import LoadTransaction, begin_load, refusal
from forecourt.schema import CUSTOMERS, FACTS, SALE_FEED, Table
from forecourt.scratch import materialize
from forecourt.sources.warehouse import read_table, open_working_copy

# Outcome label for each violation type, in order of precedence.
_OUTCOMES = {
    "missing": "null_value",
    "too long": "too_long",
    "out of range": "out_of_range",
    "no parent": "no_parent",
}


def insert_rows(
    load: LoadTransaction, table: Table, df: DataFrame, order_column: str
) -> DataFrame:
    """Append `df`, which has a unique numeric `order_column` and any of the table's columns, by name.

    Omitted id, load timestamp and defaulted columns are filled in; explicit nulls stay null.
    Rows that violate a constraint, reference a missing parent, or duplicate the key of an existing
    or earlier row are quarantined. Returns each row's `order_column` and `outcome`, plus the stored
    values of `inserted` rows.
    """
    if unknown_columns := set(df.columns) - {order_column, *table.columns}:
        raise ValueError(
            f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    warehouse = load.warehouse
    input_columns = df.columns
    warehouse.create(table)
    fields = [
        f
        for f in table.fields
        if f.name in input_columns or f.name not in (table.id_column, "created_at")
    ]
    typed_columns = (
        (col(f.name) if f.name in input_columns else lit(f.default))
        .cast(f.type)
        .alias(f.name)
        for f in fields
    )
    incoming = resolved = df.select(order_column, *typed_columns)

    violations = build_violation_conditions(fields)
    for field in (field for field in fields if field.parent):
        parent_id = col(field.parent.id_column)
        match_column = f"stored_{field.name}"
        parents = warehouse.read(field.parent).select(
            parent_id.alias(field.name), parent_id.alias(match_column)
        )
        resolved = lookup_join(resolved, parents, [field.name], "left")
        violations[f"{field.name}: no parent"] = isnotnull(field.name) & isnull(
            match_column
        )
    checked = load.persist(
        resolved.select(
            *incoming.columns,
            _outcome(violations),
            refusal(incoming, order_column, violations),
        )
    )

    valid_rows = new_rows = truncate_to_max_length(
        load.screen(table, checked), fields
    ).drop("outcome")
    for key in filter(
        None,
        [table.natural_key, table.id_column in input_columns and [table.id_column]],
    ):
        new_rows = anti_join(
            first_per_key(new_rows, key, [order_column]),
            warehouse.read_keys(table),
            key,
        )
    inserted = load.append(table, new_rows, order_column).select(
        order_column, *table.columns
    )
    conflicts = valid_rows.join(
        inserted.select(order_column), order_column, "left_anti"
    )
    load.screen(
        table,
        conflicts.select(refusal(incoming, order_column, {"key is taken": lit(True)})),
    )

    outcome = coalesce(
        "outcome", when(isnull(table.id_column), "conflict").otherwise("inserted")
    )
    return (
        checked.select(order_column, "outcome")
        .join(inserted, order_column, "left")
        .withColumn("outcome", outcome)
    )


def _outcome(violations: Violations) -> Column:
    def has_violation(kind: str) -> Column:
        return has_any_violation(
            {
                name: condition
                for name, condition in violations.items()
                if name.endswith(kind)
            }
        )

    return coalesce(
        *(when(has_violation(kind), label) for kind, label in _OUTCOMES.items())
    ).alias("outcome")


def insert_named_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert each feed sale directly into the customer and fact tables, and return all outcomes.

    The first line of each sale is passed as is, even if incomplete, so validation is left to the
    table constraints. Sales without a discount omit that column and get its default.
    """
    feed = read_table(spark, data_dir, SALE_FEED).filter(isnotnull("id"))
    sales = materialize(first_per_key(feed, ["id"], ["line_id"]))
    warehouse = open_working_copy(spark, data_dir, output_dir, *FACT_LOAD_TABLES)
    with begin_load(warehouse, loaded_at, strict) as load:
        outcomes = [
            (
                CUSTOMERS,
                insert_rows(
                    load, CUSTOMERS, sales.select("id", "phone", "person_name"), "id"
                ),
            )
        ]
        facts = with_dimension_ids(warehouse, sales).select(
            "id",
            col("date").alias("sale_date"),
            "price",
            "discount",
            "color_id",
            "model_id",
            "customer_id",
        )
        for fact_subset in (
            facts.filter(isnotnull("discount")),
            facts.filter(isnull("discount")).drop("discount"),
        ):
            outcomes.append((FACTS, insert_rows(load, FACTS, fact_subset, "id")))
        report = union_by_name(
            df.withColumns(
                {"table_name": lit(table.name), "row_id": col(table.id_column)}
            )
            for table, df in outcomes
        )
        return materialize(
            report.select(
                "table_name", "id", "outcome", "row_id", "discount", "created_at"
            )
        )
