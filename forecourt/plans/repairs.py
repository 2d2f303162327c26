"""Data repairs for a populated warehouse. Each repair logs its changes in the same transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    substring_index,
    trim,
    when,
)

from forecourt.functions import phones
from forecourt.operators.constraints import find_duplicate_keys
from forecourt.operators.joins import lookup_join, materialize_for_size_stats
from forecourt.plans.load import LoadTransaction, begin_load
from forecourt.plans.rewrite import delete_rows, remap_foreign_key
from forecourt.schema import CUSTOMERS, FACTS, MODELS, Table
from forecourt.session import run_concurrently
from forecourt.sources.warehouse import open_working_copy

REMOVED_FACTS = Table("removed_facts")
CUSTOMER_MERGES = Table("customer_merges")
MODEL_REPAIRS = Table("model_repairs")

_FACT_DEDUP_COLUMNS = [
    "customer_id",
    "model_id",
    "color_id",
    "price",
    "sale_date",
    "discount",
]


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Return facts that duplicate one from an earlier load, with the original's id as `kept_sale_id`.

    Identical facts within one load are treated as separate sales. Facts without a load timestamp
    are ignored.
    """
    timestamped_facts = facts.filter(isnotnull("created_at"))
    duplicate_groups = (
        timestamped_facts.groupBy(*_FACT_DEDUP_COLUMNS)
        .agg(
            F.min(struct("created_at", "sale_id")).alias("first"),
            F.max("created_at").alias("last_load"),
        )
        .filter(col("last_load") > col("first.created_at"))
    )
    return (
        lookup_join(
            timestamped_facts,
            materialize_for_size_stats(duplicate_groups),
            _FACT_DEDUP_COLUMNS,
        )
        .filter(col("created_at") > col("first.created_at"))
        .select(*facts.columns, col("first.sale_id").alias("kept_sale_id"))
    )


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return duplicate customers by normalized phone, with the earliest id as `kept_customer_id`."""
    normalized = customers.withColumn("number", phones.normalize_phone()).filter(
        col("number") != ""
    )
    return (
        find_duplicate_keys(normalized, ["number"], "customer_id")
        .filter(col("customer_id") != col("first_id"))
        .select(
            "customer_id",
            "person_name",
            "phone",
            col("first_id").alias("kept_customer_id"),
        )
    )


def plan_model_repairs(models: DataFrame) -> DataFrame:
    """Return each model with its `clean_name` and the surviving `kept_model_id` for that brand and name."""
    cleaned = models.withColumn(
        "clean_name", trim(substring_index("model_name", ",", 1))
    )
    dedup_key = ["brand_id", "clean_name"]
    survivors = cleaned.groupBy(*dedup_key).agg(
        F.min("model_id").alias("kept_model_id")
    )
    return lookup_join(cleaned, survivors, dedup_key).select(
        "model_id", "brand_id", "model_name", "clean_name", "kept_model_id"
    )


def _log_id_remaps(
    load: LoadTransaction,
    log_table: Table,
    remaps: DataFrame,
    old_column: str,
    new_column: str,
) -> DataFrame:
    """Append `remaps` to `log_table`, with the number of facts remapped from each old id to its new id."""
    fact_counts = load.warehouse.read(FACTS).groupBy(old_column).count()
    moved_count = coalesce(
        when(col(old_column) != col(new_column), col("count")), lit(0)
    )
    log_entries = remaps.join(fact_counts, old_column, "left").select(
        *remaps.columns, moved_count.alias("moved_facts")
    )
    return load.warehouse.append(log_table, load.stamp(log_entries))


def _store_key_aliases(
    load: LoadTransaction, table: Table, replaced_rows: DataFrame, kept_id_column: str
) -> None:
    """Store aliases so later loads resolve the natural keys of `replaced_rows` to the surviving ids."""
    aliases = replaced_rows.select(
        col(kept_id_column).alias(table.id_column), *table.natural_key
    )
    load.warehouse.append(table.aliases, aliases)


def remove_repeated_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete duplicate facts created by an accidental rerun of a load, and return them.

    The full rows are archived in `REMOVED_FACTS`, so they can be restored if deleted by mistake.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, FACTS)
    with begin_load(warehouse) as load:
        load.reserve_ids(FACTS)
        duplicates = find_duplicate_facts(warehouse.read(FACTS.with_lineage))
        archived = warehouse.append(REMOVED_FACTS, duplicates.hint("rebalance"))
        delete_rows(warehouse, FACTS, archived.select("sale_id"))
    return archived.select("sale_id", "kept_sale_id", "price")


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge customers with the same normalized phone, remap their facts, and return the id mapping.

    The customer with the oldest id is kept unchanged. Phones without digits are never merged. Later
    sales that use a merged phone format resolve to the surviving customer.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, CUSTOMERS, FACTS)
    id_columns = ("customer_id", "kept_customer_id")
    with begin_load(warehouse) as load:
        load.reserve_ids(CUSTOMERS)
        duplicates = find_duplicate_customers(warehouse.read(CUSTOMERS))
        merges = _log_id_remaps(load, CUSTOMER_MERGES, duplicates, *id_columns)
        run_concurrently(
            spark,
            lambda: remap_foreign_key(warehouse, FACTS, merges, *id_columns),
            lambda: delete_rows(warehouse, CUSTOMERS, merges.select("customer_id")),
            lambda: _store_key_aliases(load, CUSTOMERS, merges, "kept_customer_id"),
        )
    return merges.select(*id_columns, "moved_facts")


def repair_model_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Strip the comma and color suffix from model names, merge duplicates, and return the mapping.

    The same model is often stored twice, e.g. as `Bb,` and `Bb, deep`, which splits its sales. Later
    loads resolve the old names to the repaired models, but still insert new model names uncleaned.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, MODELS, FACTS)
    id_columns = ("model_id", "kept_model_id")
    is_survivor = col("model_id") == col("kept_model_id")
    with begin_load(warehouse) as load:
        load.reserve_ids(MODELS)
        models = warehouse.read(MODELS)
        repairs = _log_id_remaps(
            load, MODEL_REPAIRS, plan_model_repairs(models), *id_columns
        )
        new_names = repairs.filter(is_survivor).select(
            "model_id", col("clean_name").alias("model_name")
        )
        run_concurrently(
            spark,
            lambda: remap_foreign_key(
                warehouse, FACTS, repairs.filter(~is_survivor), *id_columns
            ),
            lambda: warehouse.replace(
                MODELS, models.drop("model_name").join(new_names, "model_id")
            ),
            lambda: _store_key_aliases(
                load,
                MODELS,
                repairs.filter("model_name <> clean_name"),
                "kept_model_id",
            ),
        )
    return repairs.select("model_id", "clean_name", "kept_model_id", "moved_facts")
