"""Hot key detection and range partitioning into ordered slices.

Sampling only determines the slice boundaries. Every row is processed, so poorly chosen
boundaries affect load balancing but never the results.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    from_json,
    get,
    lit,
    pmod,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

# Groups below this many rows are never worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.forecourt.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

# Target rows per task for aggregations and sorts that set their own parallelism.
TASK_ROWS_SETTING = "spark.forecourt.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

SLICES_PER_PARTITION = 4
SAMPLE_ROWS_PER_SLICE = 16
# Caps the collected sample at about half a million short tuples, regardless of input size.
MAX_SLICES = 32_768


@dataclass(frozen=True)
class SlicePlan:
    """A plan for splitting the groups of `keys`, each sorted by `order`, into similarly sized slices.

    `cuts` holds the slice boundaries. Each is a sampled row's key hash followed by its `order`
    values. Groups smaller than one slice have no boundaries.
    """

    keys: Sequence[str]
    order: Sequence[str]
    position: Sequence[Column]
    cuts: Sequence[tuple[int, ...]]

    def slice_count(self) -> Column:
        """Return the slice count for the row's key, using a hash table built from array literals.

        A map would need a linear scan and would prevent Spark from reusing identical subplans.
        """
        boundary_counts = Counter(boundary[0] for boundary in self.cuts)
        buckets = [[] for _ in range(len(boundary_counts) + 1)]
        for key_hash in boundary_counts:
            buckets[key_hash % len(buckets)].append(key_hash)
        # `array_position` returns 0 for a missing key, so index 0 holds the default of one slice.
        slice_counts = [
            [1, *(boundary_counts[key_hash] + 1 for key_hash in bucket)]
            for bucket in buckets
        ]

        row_key_hash = self.position[0]
        bucket_index = pmod(row_key_hash, len(buckets)).cast("int")
        slot = array_position(
            get(array_literal(buckets, "array<bigint>"), bucket_index), row_key_hash
        )
        return get(
            get(array_literal(slice_counts, "array<int>"), bucket_index),
            slot.cast("int"),
        )

    def is_hot(self) -> Column:
        return self.slice_count() > 1

    def slice_number(self) -> Column:
        """Return a slice index that increases with `order` within a hot key, or -1 for other keys.

        The index is the number of boundaries at or before the row, found by binary search.
        """
        boundaries = array_literal(self.cuts, "array<bigint>")
        sort_key = array(*self.position)
        strides = [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            can_advance = try_element_at(boundaries, index + stride) <= sort_key
            return when(can_advance, index + stride).otherwise(index)

        slice_index = aggregate(array_literal(strides, "int"), lit(0), advance)
        return (
            when(self.is_hot(), slice_index).otherwise(-1) if self.keys else slice_index
        )


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    row_count: int | None = None,
    min_rows: int | None = None,
) -> SlicePlan:
    """Sample `df` to choose slice boundaries for hot keys. Without `keys`, all rows are one group.

    `order_by` must name non-null integer or date columns. The plan also applies to any other
    DataFrame with those columns, such as one derived from `df`. `min_rows` overrides the session's
    minimum slice size, for rows that are large or expensive to process.
    """
    dtypes = dict(df.dtypes)
    # Cast so that equal keys hash identically in a DataFrame that stores them in a wider type.
    key_hash = xxhash64(lit(0), *(col(key).try_cast(dtypes[key]) for key in keys))
    sort_key = [
        key_hash,
        *(unix_date(c) if dtypes[c] == "date" else col(c) for c in order_by),
    ]

    row_count = df.count() if row_count is None else row_count
    slice_count = _target_slice_count(df, row_count, min_rows)
    if slice_count < 2:
        return SlicePlan(keys, order_by, sort_key, [])

    step = SAMPLE_ROWS_PER_SLICE
    sample = df.sample(min(1.0, slice_count * step / row_count), seed=0).select(
        *sort_key
    )
    samples_by_key = groupby(sorted(map(tuple, sample.collect())), key=itemgetter(0))
    boundaries = [
        boundary
        for _, key_samples in samples_by_key
        for boundary in list(key_samples)[step::step]
    ]
    return SlicePlan(keys, order_by, sort_key, boundaries)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to aggregate or sort `row_count` rows.

    Spark sizes tasks by compressed bytes, a poor predictor of memory use when rows are narrow or
    have yet to be exploded. Work that needs more than one task is spread over all cores.
    """
    task_count = (
        row_count // int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))) + 1
    )
    return (
        max(task_count, spark.sparkContext.defaultParallelism) if task_count > 1 else 1
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string rather than element by element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _target_slice_count(df: DataFrame, row_count: int, min_rows: int | None) -> int:
    conf = df.sparkSession.conf
    min_rows = min_rows or int(
        conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    return min(
        row_count // min_rows, shuffle_partitions * SLICES_PER_PARTITION, MAX_SLICES
    )
