"""Ingest sales into the raw sales table from typed feed lines, manually entered text or CSV files.

The raw table enforces only required columns and unique ids. The first complete line for each id
is inserted, and existing rows are never updated. Ranges and lengths are validated downstream,
during the warehouse load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from forecourt.functions.text_types import CAST_ERRORS, get_cast_error, cast_field
from forecourt.operators.constraints import (
    Violations,
    build_violation_conditions,
    has_any_violation,
    with_defaults,
)
from forecourt.operators.joins import lookup_join
from forecourt.plans.load import LoadTransaction, begin_load, refusal, parse_record
from forecourt.schema import RAW_SALES, SALE_FEED, SALE_TEXTS, Table
from forecourt.scratch import materialize, new_scratch_path
from forecourt.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv, write_csv
from forecourt.sources.warehouse import read_table, open_working_copy

BATCH_LOG = Table("batch_log")
FEED_ARCHIVE = replace(SALE_FEED, name="feed_archive")
LANDING_SNAPSHOTS = Table("landing_snapshots")


def is_complete() -> Column:
    """Return a condition that is true when a line has all required sale values."""
    return ~has_any_violation(_missing_value_checks())


def _missing_value_checks() -> dict[str, Column]:
    return build_violation_conditions(RAW_SALES.fields)


def filter_complete_lines(load: LoadTransaction, lines: DataFrame) -> DataFrame:
    """Return the complete feed lines and quarantine the rest."""
    checked = with_defaults(lines, RAW_SALES).select(
        "*", refusal(lines, "line_id", _missing_value_checks())
    )
    return load.screen(RAW_SALES, checked, has_copies=True)


def land_lines(load: LoadTransaction, lines: DataFrame) -> DataFrame:
    """Land typed feed lines, and return the new sales with their `line_id`."""
    return _insert_raw_sales(load, filter_complete_lines(load, lines), ["line_id"])


def land_text_sales(load: LoadTransaction, text_sales: DataFrame) -> DataFrame:
    """Cast and land manually entered sales, and return the new sales with their `line_no`.

    The discount defaults to 0 if it is an empty string or the column is missing.
    """
    typed_values = struct(
        *(cast_field(field).alias(field.name) for field in RAW_SALES.fields)
    )
    cast_violations = {
        f"{field.name}: {kind}": get_cast_error(
            field, col("typed")[field.name]
        ).eqNullSafe(kind)
        for field in RAW_SALES.fields
        for kind in CAST_ERRORS
        if field.type != "string"
    }
    parsed = with_defaults(text_sales, RAW_SALES).withColumn("typed", typed_values)
    checked = parsed.select(
        "line_no",
        "typed.*",
        refusal(text_sales, "line_no", _missing_value_checks() | cast_violations),
    )
    return _insert_raw_sales(
        load, load.screen(RAW_SALES, load.persist(checked)), ["line_no"]
    )


def land_csv(load: LoadTransaction, csv_dir: str) -> DataFrame:
    """Land feed lines from a directory of CSV files, and return the new sales."""
    lines = load.persist(read_csv(load.warehouse.spark, SALE_FEED, csv_dir))
    is_corrupt = isnotnull(CORRUPT_RECORD_COLUMN)
    null_checks = (
        build_violation_conditions([SALE_FEED.field("line_id")])
        | _missing_value_checks()
    )
    violations = {"unreadable line": is_corrupt} | {
        name: check & ~is_corrupt for name, check in null_checks.items()
    }
    checked = lines.select("*", refusal(lines, "line_id", violations))
    return _insert_raw_sales(
        load, load.screen(RAW_SALES, checked, has_copies=True), ["line_id"]
    )


def land_valid_batches(
    load: LoadTransaction, lines: DataFrame, extra_violations: Violations | None = None
) -> tuple[DataFrame, DataFrame]:
    """Land batches with no incomplete lines or `extra_violations`, and quarantine the other batches.

    Returns each batch's `line_count`, `bad_lines` and `accepted`, and the new sales with their batch.
    Batches are validated independently, so taking each id from its first accepted batch is
    equivalent to processing them sequentially and avoids a loop.
    """
    load.retry(RAW_SALES, lines.select("line_id"), parse_record(SALE_FEED)["line_id"])
    violations = {**_missing_value_checks(), **(extra_violations or {})}
    distinct_lines = lines.select(
        "batch_id", "line_id", has_any_violation(violations).alias("bad")
    ).distinct()
    batch_stats = materialize(
        distinct_lines.groupBy("batch_id").agg(
            count("*").alias("line_count"),
            count_if("bad").alias("bad_lines"),
            (~bool_or("bad")).alias("accepted"),
        )
    )
    rejected_ids = batch_stats.filter(~col("accepted")).select("batch_id")
    reasons = refusal(
        lines.select(*SALE_FEED.columns),
        "line_id",
        {"batch refused": lit(True)} | violations,
    )
    load.screen(
        RAW_SALES,
        lookup_join(lines, rejected_ids, ["batch_id"], "left_semi").select(reasons),
        has_copies=True,
    )
    return batch_stats, _insert_raw_sales(
        load,
        lookup_join(lines, rejected_ids, ["batch_id"], "left_anti"),
        ["batch_id", "line_id"],
    )


def land_complete_batches(load: LoadTransaction, lines: DataFrame) -> DataFrame:
    """Land only batches with no incomplete lines; log and return the outcome of every batch."""
    return log_batches(load, *land_valid_batches(load, lines))


def log_batches(
    load: LoadTransaction, batch_stats: DataFrame, new_sales: DataFrame
) -> DataFrame:
    """Append the batch outcomes from `land_valid_batches` to `BATCH_LOG`, and return them."""
    inserted_count = coalesce("count", lit(0))
    outcomes = batch_stats.join(
        new_sales.groupBy("batch_id").count(), "batch_id", "left"
    ).select(
        *batch_stats.columns,
        inserted_count.alias("inserted"),
        when(col("accepted"), col("line_count") - inserted_count)
        .otherwise(0)
        .alias("skipped"),
    )
    return load.warehouse.append(BATCH_LOG, load.stamp(outcomes)).drop("created_at")


def _insert_raw_sales(
    load: LoadTransaction, sales: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    return load.insert_if_absent(
        RAW_SALES, sales.select(*RAW_SALES.columns, *order_by), *order_by
    )


def load_raw_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Land the feed in the raw sales table, and return the full table with an `is_new` flag.

    Existing ids are skipped even if their values differ, so reloading a feed is idempotent.
    Use `upsert_sale_corrections` if resent rows should overwrite existing ones.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, RAW_SALES)
    existing_sales = warehouse.read(RAW_SALES)
    with begin_load(warehouse, strict=strict) as load:
        new_sales = land_lines(load, read_table(spark, data_dir, SALE_FEED))
    return existing_sales.withColumn("is_new", lit(False)).unionByName(
        new_sales.select(*RAW_SALES.columns, lit(True).alias("is_new"))
    )


def load_raw_batches_atomic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land each feed batch atomically, and return the outcome of every batch.

    Use this for outlets that resend entire batches. A rejected batch is quarantined in full,
    including its valid lines.
    """
    with begin_load(open_working_copy(spark, data_dir, output_dir, RAW_SALES)) as load:
        return land_complete_batches(load, read_table(spark, data_dir, SALE_FEED))


def import_text_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Land valid manually entered sales in the output's raw sales table, and return that table.

    Decimals are rounded to their column's scale. Rows with malformed or oversized values are
    quarantined with their original text. Of the remaining rows, the first line per id is inserted.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir)
    with begin_load(warehouse, strict=strict) as load:
        land_text_sales(load, read_table(spark, data_dir, SALE_TEXTS))
    return warehouse.read(RAW_SALES)


def load_raw_sales_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Land a directory of CSV files in the output's raw sales table, and return that table.

    If `csv_dir` is omitted, the feed is first exported to CSV to simulate files sent by an outlet.
    """
    if csv_dir is None:
        csv_dir = new_scratch_path(spark, "csv")
        write_csv(read_table(spark, data_dir, SALE_FEED), SALE_FEED, csv_dir)
    warehouse = open_working_copy(spark, data_dir, output_dir)
    with begin_load(warehouse) as load:
        land_csv(load, csv_dir)
    return warehouse.read(RAW_SALES)


def archive_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed as is, including duplicate and incomplete lines, to the archive; return the archive."""
    warehouse = open_working_copy(spark, data_dir, output_dir)
    warehouse.append(FEED_ARCHIVE, read_table(spark, data_dir, SALE_FEED))
    return warehouse.read(FEED_ARCHIVE)


def snapshot_landing_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append and return an audit snapshot of the raw sales, tagged with the load timestamp."""
    with begin_load(open_working_copy(spark, data_dir, output_dir), loaded_at) as load:
        sales = read_table(spark, data_dir, RAW_SALES)
        return load.warehouse.append(LANDING_SNAPSHOTS, load.stamp(sales))
