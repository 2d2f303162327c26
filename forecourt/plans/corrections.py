"""Upserts of sale corrections into the flat table, and incremental refresh of a stored summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
)

from forecourt.functions import cars, money
from forecourt.operators.groups import last_per_key, union_by_name
from forecourt.operators.joins import prefilter_by_keys
from forecourt.plans.landing import filter_complete_lines
from forecourt.plans.load import LoadTransaction, begin_load
from forecourt.plans.rewrite import delete_rows
from forecourt.schema import RAW_SALES, SALE_FEED, Field, Table
from forecourt.sources.warehouse import Warehouse, read_table, open_working_copy

BRAND_YEAR_SUMMARY = Table(
    "brand_year_summary",
    (
        Field("brand", "string"),
        Field("year", "int"),
        Field("sale_count", "bigint"),
        Field("revenue", money.TOTAL_TYPE),
        Field("avg_price", money.PRICE_TYPE),
    ),
)

_SUMMARY_INPUT_COLUMNS = ["id", "auto", "date", "price"]

# The sales included in the summary: a snapshot of the flat table's files at build time, with one
# row per id, plus a change log of all later refreshes.
SUMMARIZED_SALES = Table(
    "summarized_sales", tuple(map(RAW_SALES.field, _SUMMARY_INPUT_COLUMNS))
)
SUMMARIZED_CHANGES = Table(
    "summarized_changes",
    (*SUMMARIZED_SALES.fields, Field("refresh_no", "bigint")),
    sorted_by="id",
)


def upsert_corrections(load: LoadTransaction, feed_df: DataFrame) -> DataFrame:
    """Upsert the latest complete feed line for each id, and return the inserted or updated sales.

    `replaced` holds the previous version of the row, and is null for inserts.
    """
    warehouse = load.warehouse
    latest = _get_latest_versions(load, feed_df, RAW_SALES.columns)
    changes = load.persist(
        _detect_changes(
            latest, prefilter_by_keys(warehouse.read(RAW_SALES), latest, ["id"])
        )
    )
    if changes.count() == 0:
        return changes.limit(0)
    delete_rows(
        warehouse, RAW_SALES, changes.filter(isnotnull("replaced")).select("id")
    )
    return warehouse.append(RAW_SALES, changes)


def build_summary(warehouse: Warehouse, source: Warehouse) -> None:
    """Store count, revenue and mean price per brand and year of all flat sales in `source`."""
    with warehouse.transaction():
        warehouse.set_folders(SUMMARIZED_SALES, source.folders(RAW_SALES))
        warehouse.set_folders(SUMMARIZED_CHANGES, [])
        warehouse.replace(
            BRAND_YEAR_SUMMARY,
            _aggregate_deltas(_to_summary_deltas(source.read(RAW_SALES), 1)),
        )


def refresh_summary(load: LoadTransaction, feed_df: DataFrame) -> DataFrame:
    """Add new and corrected sales, subtract their previous versions, and return the updated summary.

    Only the changes and the summary are written. The summary tracks which sales it includes, so
    it stays correct whether or not the same feed is also applied to the flat table.
    """
    warehouse = load.warehouse
    latest = _get_latest_versions(load, feed_df, _SUMMARY_INPUT_COLUMNS)
    snapshot, change_log = (
        prefilter_by_keys(warehouse.read(table), latest, ["id"])
        for table in (SUMMARIZED_SALES, SUMMARIZED_CHANGES)
    )
    latest_logged = last_per_key(change_log, ["id"], ["refresh_no"])

    refresh_no = warehouse.progress["summary_refreshes"] = (
        warehouse.progress.get("summary_refreshes", 0) + 1
    )
    changes = _detect_changes(latest, latest_logged, snapshot).withColumn(
        "refresh_no", lit(refresh_no)
    )
    changes = warehouse.append(SUMMARIZED_CHANGES, load.persist(changes))
    replaced = changes.filter(isnotnull("replaced")).select("replaced.*")
    deltas = union_by_name(
        [
            warehouse.read(BRAND_YEAR_SUMMARY),
            _to_summary_deltas(changes, 1),
            _to_summary_deltas(replaced, -1),
        ]
    )
    return warehouse.replace(BRAND_YEAR_SUMMARY, _aggregate_deltas(deltas))


def _get_latest_versions(
    load: LoadTransaction, feed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return last_per_key(
        filter_complete_lines(load, feed_df).select(*columns, "line_id"),
        ["id"],
        ["line_id"],
    )


def _detect_changes(latest: DataFrame, *stored_dfs: DataFrame) -> DataFrame:
    """Return the new or changed sales in `latest`, with any previous version in `replaced`.

    Each of `stored_dfs` must have one row per id. The first to contain an id takes precedence.
    """
    sale = struct(*latest.drop("line_id").columns)
    joined = latest
    version_columns = [f"version_{n}" for n in range(len(stored_dfs))]
    for stored_df, version_column in zip(stored_dfs, version_columns):
        joined = joined.join(
            stored_df.select("id", sale.alias(version_column)), "id", "left"
        )
    joined = joined.select(
        *latest.columns, coalesce(*version_columns).alias("replaced")
    )
    return joined.filter(~sale.eqNullSafe(col("replaced")))


def _to_summary_deltas(sales: DataFrame, sign: int) -> DataFrame:
    return sales.select(
        cars.brand().alias("brand"),
        year("date").alias("year"),
        lit(sign).alias("sale_count"),
        (col("price") if sign > 0 else -col("price")).alias("revenue"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("brand", "year")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            money.total("revenue").alias("revenue"),
        )
        .filter(col("sale_count") > 0)
        .withColumn("avg_price", money.mean_from_total("revenue", "sale_count"))
    )


def upsert_sale_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest feed line per id into the flat table, and return all rows with an `outcome`.

    A correction replaces the whole row, nulls included. Readers see the old table until the new one
    is complete.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, RAW_SALES)
    with begin_load(warehouse) as load:
        changes = upsert_corrections(load, read_table(spark, data_dir, SALE_FEED))
    outcome = when(isnull("replaced"), "inserted").otherwise("updated")
    # Any changes are in the table's last folder, so unchanged rows can be found without a join.
    folders = warehouse.folders(RAW_SALES)
    unchanged = warehouse.read(
        RAW_SALES, folders if changes.isEmpty() else folders[:-1]
    )
    return union_by_name(
        [
            unchanged.withColumn("outcome", lit("unchanged")),
            changes.select(*RAW_SALES.columns, outcome.alias("outcome")),
        ]
    )


def refresh_brand_year_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the brand and year summary from the feed, building it first if needed.

    A correction may move a sale to another brand or year. Groups with no remaining sales are removed.
    """
    source = Warehouse(spark, data_dir)
    warehouse = open_working_copy(spark, data_dir, output_dir)
    if not warehouse.has(BRAND_YEAR_SUMMARY):
        build_summary(warehouse, source)
    with begin_load(warehouse) as load:
        return refresh_summary(load, source.read(SALE_FEED))
