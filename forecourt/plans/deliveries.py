"""Atomic batch loads: each batch is loaded in full or rejected, and a rejected batch is retried in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from forecourt.functions import cars
from forecourt.operators.constraints import build_violation_conditions
from forecourt.operators.groups import last_per_key, union_by_name
from forecourt.operators.joins import lookup_join, materialize_for_size_stats
from forecourt.plans.facts import FACT_LOAD_TABLES, add_facts
from forecourt.plans.landing import (
    BATCH_LOG,
    land_valid_batches,
    land_complete_batches,
    log_batches,
)
from forecourt.plans.load import (
    LoadTransaction,
    begin_load,
    read_quarantine_entries,
    parse_record,
)
from forecourt.plans.normalize import BUYER_COLUMNS, load_dimensions
from forecourt.schema import (
    CUSTOMERS,
    FACTS,
    MODELS,
    RAW_SALES,
    SALE_FEED,
    SALE_FIXES,
    Table,
)
from forecourt.scratch import materialize
from forecourt.sources.warehouse import read_table, read_tables, open_working_copy

DELIVERY_LOG = Table("delivery_log")

_WAREHOUSE_FIELDS = (
    *map(CUSTOMERS.field, BUYER_COLUMNS),
    MODELS.field("model_name"),
    *map(FACTS.field, ("price", "discount")),
)


def load_valid_batches(load: LoadTransaction, lines: DataFrame) -> DataFrame:
    """Land and normalize the batches that satisfy all table constraints, and log every batch's outcome.

    Every accepted line can be stored, so a batch never depends on a customer or model from a later one.
    All batches are therefore loaded together, and each new row is attributed to the first batch containing it.
    """
    lines_with_model = lines.withColumn("model_name", cars.model())
    batches, landed = land_valid_batches(
        load, lines_with_model, build_violation_conditions(_WAREHOUSE_FIELDS)
    )
    dimensions = load_dimensions(load, landed, order=["batch_id", "id"])
    facts = add_facts(load, landed, are_new=True)
    inserted = {
        "landed": landed,
        "new_customers": dimensions.customers,
        "new_models": dimensions.models,
        "new_facts": landed.join(facts, "id", "left_semi"),
    }
    indicators = union_by_name(
        df.select("batch_id", lit(1).alias(name)) for name, df in inserted.items()
    )
    counts = indicators.groupBy("batch_id").agg(
        *(count(name).alias(name) for name in inserted)
    )
    outcomes = batches.join(counts, "batch_id", "left").fillna(0, list(inserted))
    return load.warehouse.append(DELIVERY_LOG, load.stamp(outcomes)).drop("created_at")


def apply_line_fixes(lines: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply each line's latest non-null fix per sale column, and flag changed lines in `mended`."""
    columns = RAW_SALES.columns
    latest_values = (
        max_by(name, when(isnotnull(name), col("fix_id"))).alias(name)
        for name in columns
    )
    merged_fixes = fixes.groupBy("line_id").agg(struct(*latest_values).alias("fix"))
    values = {name: coalesce(f"fix.{name}", name) for name in columns}
    is_changed = ~struct(
        *(value.alias(name) for name, value in values.items())
    ).eqNullSafe(struct(*columns))
    return (
        lookup_join(lines, merged_fixes, ["line_id"], "left")
        .withColumns({**values, "mended": is_changed})
        .drop("fix")
    )


def retry_rejected_batches(load: LoadTransaction, fixes: DataFrame) -> DataFrame:
    """Apply fixes to the batches still rejected by `land_complete_batches` and retry them with the same rules.

    Reads the lines from quarantine, so the original feed is not needed. Returns every retried line
    after applying the fixes, with its `mended` flag and `outcome`.
    """
    batch_status = (
        load.warehouse.read(BATCH_LOG)
        .groupBy("batch_id")
        .agg(bool_or("accepted").alias("accepted"))
    )
    rejected_batches = materialize_for_size_stats(
        batch_status.filter(~col("accepted")).select("batch_id")
    )
    quarantined = read_quarantine_entries(load.warehouse, RAW_SALES).withColumn(
        "line", parse_record(SALE_FEED)
    )
    versions = lookup_join(
        quarantined.select("line.*", "created_at"),
        rejected_batches,
        ["batch_id"],
        "left_semi",
    )
    latest_lines = last_per_key(versions, ["line_id"], ["created_at"])

    lines = materialize(
        apply_line_fixes(latest_lines.select(*SALE_FEED.columns), fixes)
    )
    batches, landed = land_valid_batches(load, lines)
    log_batches(load, batches, landed)
    outcome = when(~col("accepted"), "refused").otherwise(
        coalesce("outcome", lit("skipped"))
    )
    return (
        lookup_join(lines, batches, ["batch_id"])
        .join(
            landed.select("line_id", lit("inserted").alias("outcome")),
            "line_id",
            "left",
        )
        .select(
            "line_id",
            "batch_id",
            *RAW_SALES.columns,
            "mended",
            outcome.alias("outcome"),
        )
    )


def load_deliveries_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each batch into the warehouse atomically, and return the inserted row counts per batch.

    A single line with a missing required value, an overlong string or an out-of-range value excludes
    its batch from every table. A sale with an unknown brand or color does not reject its batch: it
    lands and is quarantined as unmatched.
    """
    with begin_load(
        open_working_copy(spark, data_dir, output_dir, RAW_SALES, *FACT_LOAD_TABLES)
    ) as load:
        return load_valid_batches(load, read_table(spark, data_dir, SALE_FEED))


def resend_refused_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the senders' fixes to rejected batches, retry them, and return their lines.

    Feed batches not yet in the output's batch log are first landed atomically. Rerun as more fixes
    arrive; only batches that are still rejected are retried.
    """
    feed, fixes = read_tables(spark, data_dir, SALE_FEED, SALE_FIXES)
    warehouse = open_working_copy(spark, data_dir, output_dir, RAW_SALES)
    if warehouse.has(BATCH_LOG):
        feed = lookup_join(
            feed,
            warehouse.read(BATCH_LOG).select("batch_id"),
            ["batch_id"],
            "left_anti",
        )
    with begin_load(warehouse) as load:
        land_complete_batches(load, feed)
    with begin_load(warehouse) as load:
        return retry_rejected_batches(load, fixes)
