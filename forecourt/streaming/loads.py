"""Streaming loads. Each micro-batch runs as a regular load, so batch and streaming share the same rules.

Sales are deduplicated against the ids in the landing table, so a resend is skipped however late it
arrives, without keeping years of ids in a state store. Lines must arrive in `line_id` order across
batches, because a landed sale is never updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.constraints import build_violation_conditions
from forecourt.plans.facts import FACT_LOAD_TABLES, add_facts
from forecourt.plans.landing import land_lines
from forecourt.plans.load import begin_load, refusal
from forecourt.plans.normalize import (
    BUYER_COLUMNS,
    CAR_COLUMNS,
    DEAL_COLUMNS,
    load_dimensions,
)
from forecourt.schema import (
    BRANDS,
    COLORS,
    CUSTOMERS,
    FACTS,
    MODELS,
    RAW_SALES,
    QUARANTINE,
    Table,
)
from forecourt.snowflake import denormalize_facts
from forecourt.sources.warehouse import Warehouse, open_working_copy
from forecourt.streaming.feed import (
    AVAILABLE_NOW,
    Trigger,
    process_available_feed,
    get_last_batch_id,
    start_stream,
    stream_id,
)

_LANDING, _NORMALIZING = "landing", "normalizing"


def start_landing(
    warehouse: Warehouse, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that ingests `lines` into the landing table."""

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        with begin_load(
            warehouse, stream=stream_id(warehouse, _LANDING), stream_batch=batch_id
        ) as load:
            land_lines(load, batch_df)

    return start_stream(
        lines, warehouse, _LANDING, land_batch, trigger, [RAW_SALES, QUARANTINE]
    )


def start_normalizing(
    warehouse: Warehouse, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that lands `lines` and loads the customers, models and facts of the new sales.

    A sale whose buyer violates the customer constraints is quarantined up front. Otherwise, whether
    it became a fact would depend on its batch also containing a later sale with the same phone.
    """
    if not (warehouse.has(BRANDS) and warehouse.has(COLORS)):
        raise ValueError(f"load the brand and color lists into {warehouse.root} first")

    def normalize_batch(batch_df: DataFrame, batch_id: int) -> None:
        with begin_load(
            warehouse, stream=stream_id(warehouse, _NORMALIZING), stream_batch=batch_id
        ) as load:
            landed = land_lines(load, batch_df)
            violations = build_violation_conditions(map(CUSTOMERS.field, BUYER_COLUMNS))
            sales = load.screen(
                FACTS, landed.select("*", refusal(landed, "id", violations))
            )
            load_dimensions(load, sales, order=["line_id"])
            add_facts(load, sales, are_new=True)

    tables = [RAW_SALES, CUSTOMERS, MODELS, FACTS, QUARANTINE]
    return start_stream(
        lines, warehouse, _NORMALIZING, normalize_batch, trigger, tables
    )


def _read_streamed_rows(
    warehouse: Warehouse, source: Warehouse, name: str, table: Table
) -> DataFrame:
    """Read the rows that the stream `name` has added to `table` since the `source` snapshot.

    Filters on the lineage columns, because compaction merges rows from many loads into one folder.
    """
    last_batch_id = (
        get_last_batch_id(source, name) if source.root == warehouse.root else -1
    )
    new_folders = sorted(set(warehouse.folders(table)) - set(source.folders(table)))
    df = warehouse.read(table.with_lineage, new_folders)
    return df.filter(
        (col("stream") == stream_id(warehouse, name))
        & (col("stream_batch") > last_batch_id)
    )


def stream_land_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = 2,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the feed into the landing table, each sale exactly once, and return the new sales."""
    source = Warehouse(spark, data_dir)
    warehouse = open_working_copy(spark, data_dir, output_dir, RAW_SALES)
    process_available_feed(warehouse, start_landing, data_dir, inbox, portions)
    return _read_streamed_rows(warehouse, source, _LANDING, RAW_SALES).select(
        *RAW_SALES.columns
    )


def stream_normalize_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = 2,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the feed into customers, models and facts, and return the new facts denormalized."""
    source = Warehouse(spark, data_dir)
    warehouse = open_working_copy(spark, data_dir, output_dir, *FACT_LOAD_TABLES)
    process_available_feed(warehouse, start_normalizing, data_dir, inbox, portions)
    facts = denormalize_facts(
        warehouse, _read_streamed_rows(warehouse, source, _NORMALIZING, FACTS)
    )
    return facts.select("id", *BUYER_COLUMNS, *CAR_COLUMNS, *DEAL_COLUMNS)
