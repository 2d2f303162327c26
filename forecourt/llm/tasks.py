"""Running array code in Spark's tasks, on portions of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.arrays import byte_lengths, sizes_to_offsets, portions, runs_of

# The text that a task works on at a time. Its working memory is a small multiple of this, or of
# the longest single text.
SUB_BATCH_BYTES = 4 << 20
# Spark holds several copies of a batch outside its heap, so batches are kept to two portions.
BATCH_BYTES = 7 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray]


def map_partitions(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Turn each partition's batches into rows, which `work` yields as the columns of `schema`."""
    _prepare_workers(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def as_batch(columns: Columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(columns), fields.names).cast(fields)

    @wraps(work, assigned=["__name__"])
    def typed(batches: Batches) -> Batches:
        yield from map(as_batch, work(batches))
        # A worker lives on, and its two allocators would each keep the most that any task has needed.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return rows.mapInArrow(typed, schema)


def map_sub_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    max_bytes: int = SUB_BATCH_BYTES,
) -> DataFrame:
    """Like `map_partitions`, but `work` gets one portion of rows, cut by the size of `text`."""

    @wraps(work, assigned=["__name__"])
    def each(batches: Batches) -> Iterator[Columns]:
        for portion in iter_sub_batches(batches, "text", max_bytes):
            yield from work(portion)

    return map_partitions(rows, each, schema)


def map_values(
    values: Column | str, work: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """A column that `work` computes from a batch of values at a time."""
    _prepare_workers(SparkSession.active())
    return arrow_udf(work, result_type)(values)


def map_texts(
    texts: Column | str, work: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """A column that `work` computes from a portion of texts at a time."""

    def each(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                work(batch[part])
                for part in portions(byte_lengths(batch), SUB_BATCH_BYTES)
            ]
        )

    each.__name__ = work.__name__
    return map_values(texts, each, result_type)


def iter_sub_batches(batches: Batches, column: str, max_bytes: int) -> Batches:
    for batch in batches:
        for part in portions(byte_lengths(batch[column]), max_bytes):
            yield batch[part]


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Regroup batches that are sorted by non-null `keys`, so that none ends within a group.

    Unlike `applyInArrow`, this hands over many small groups at once. The caller bounds their size.
    """
    waiting, waiting_key = [], None
    for batch in filter(len, batches):
        columns = [batch[key].to_numpy() for key in keys]
        last_key = [column[-1] for column in columns]
        last_start = runs_of(*columns)[0][-1]
        if last_key != waiting_key:
            if waiting or last_start:
                yield pa.concat_batches([*waiting, batch[:last_start]])
            waiting, waiting_key = [], last_key
        waiting.append(batch[last_start:])
    if waiting:
        yield pa.concat_batches(waiting)


def sum_matrices(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """The sum of the matrices that `work` yields in all partitions.

    Each task adds up its own and Spark adds up the tasks' by line, so just one matrix is collected.
    """
    cells = [f"cell_{n}" for n in range(shape[1])]

    @wraps(work, assigned=["__name__"])
    def subtotal(batches: Batches) -> Iterator[Columns]:
        matrix = sum(work(batches), np.zeros(shape))
        lines = np.flatnonzero(matrix.any(axis=1))
        yield [lines, *matrix[lines].T]

    subtotals = map_partitions(
        rows, subtotal, ", ".join(["line int", *(f"{cell} double" for cell in cells)])
    )
    sums = (
        subtotals.groupBy("line")
        .agg(*(F.sum(cell).alias(cell) for cell in cells))
        .toArrow()
    )
    total = np.zeros(shape)
    total[sums["line"].to_numpy()] = np.column_stack(
        [sums[cell].to_numpy() for cell in cells]
    )
    return total


def build_list_array(values: pa.Array, rows: np.ndarray, row_count: int) -> pa.Array:
    """An array column that gives each row its values. `rows` says whose each is, and is sorted."""
    offsets = sizes_to_offsets(np.bincount(rows, minlength=row_count))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _prepare_workers(spark: SparkSession) -> None:
    """Bound the session's Arrow batches unless it says otherwise, and let workers find the library.

    The latter is for local runs from a checkout. A cluster gets the library by `--py-files`.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    context = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path
        for path in context.environment.get("PYTHONPATH", "").split(os.pathsep)
        if path
    ]
    if context.master.startswith("local") and root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
