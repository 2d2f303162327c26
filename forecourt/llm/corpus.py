"""Corpus table access and helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, crc32, lit, transform

# Rows that contain or represent text are expensive, so hot keys are split starting at this row count.
MIN_SLICE_ROWS = 100

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    If referenced directly inside a lambda, `value` would be re-evaluated for every array element.
    """
    return transform(array(value), func)[0]


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to `fold`, based on the CRC32 of its ID. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def select_documents_with_id(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from documents with a non-null ID."""
    return documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each job.

    Intended for steps that write their output to the shared directory. Without it, shuffle files
    from all steps accumulate until the JVM runs garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
