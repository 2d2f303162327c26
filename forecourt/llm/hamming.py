"""Link 64-bit fingerprints that are within a given Hamming distance.

Each fingerprint is indexed in one bucket per part of a `pigeonhole.SearchPlan`, and probes the
buckets within its thresholds. Skewed buckets are split into tiles of bounded size. Verified pairs
are never shuffled: each task reduces them to a spanning forest with the same connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from forecourt.llm.arrays import portions, concat_ranges, runs_of
from forecourt.llm.pigeonhole import (
    FINGERPRINT_BITS,
    PIECE_BITS,
    SearchPlan,
    unpack_bits,
    group_bits,
    choose_part_count,
    split_part,
    extract_part_values,
)
from forecourt.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_group,
    map_partitions,
    sum_matrices,
)
from forecourt.operators.joins import lookup_join
from forecourt.scratch import materialize

# Approximate maximum number of indexed fingerprints per tile. The same limit applies to probes.
TILE_SIDE = 512
PAIRS_PER_BATCH = 1 << 20


def find_spanning_edges(
    df: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return edges (`id`, `other_id`) with the same connected components as all pairs within `max_distance` bits.

    `df` must have a unique `id` and a long `fingerprint`, both non-null. It is scanned multiple times.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    broadcast_plan = df.sparkSession.sparkContext.broadcast(
        plan_search(df, max_distance)
    )

    def emit_bucket_entries(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            ids = batch["id"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            for is_probe, row_indices, buckets in broadcast_plan.value.buckets(
                fingerprints
            ):
                yield [
                    buckets,
                    np.full(len(row_indices), is_probe),
                    ids[row_indices],
                    fingerprints[row_indices],
                ]

    def verify_candidates(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, ["bucket", "tile"]):
            yield _build_spanning_forest(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns),
                max_distance,
            )

    entries = map_partitions(
        df,
        emit_bucket_entries,
        "bucket long, is_probe boolean, id long, fingerprint long",
    )
    tiled_entries = _assign_tiles(entries, tile_side).select(
        "bucket", "tile", "is_probe", "id", "fingerprint"
    )
    sorted_entries = tiled_entries.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "id"
    )
    return map_partitions(sorted_entries, verify_candidates, "id long, other_id long")


def plan_search(df: DataFrame, max_distance: int) -> SearchPlan:
    """Build a search plan by grouping bits and computing per-piece histograms over all fingerprints."""
    fingerprints = df.select("fingerprint")
    count = df.count()

    def count_bit_pairs(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            bits = unpack_bits(batch["fingerprint"].to_numpy()).astype(float)
            yield bits.T @ bits

    parts = group_bits(
        sum_matrices(
            fingerprints, count_bit_pairs, (FINGERPRINT_BITS, FINGERPRINT_BITS)
        ),
        count,
        choose_part_count(count, max_distance),
    )
    pieces = [piece for part in parts for piece in split_part(part)]

    def count_values(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            bits = unpack_bits(batch["fingerprint"].to_numpy())
            yield np.column_stack(
                [
                    np.bincount(extract_part_values(bits, p), minlength=1 << PIECE_BITS)
                    for p in pieces
                ]
            )

    histograms = sum_matrices(
        fingerprints, count_values, (1 << PIECE_BITS, len(pieces))
    )
    return SearchPlan.of(max_distance, count, parts, dict(zip(pieces, histograms.T)))


def _assign_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Add a `tile` column that splits each skewed bucket into a grid.

    Each indexed entry is replicated across one grid row, and each probe across one grid column.
    """
    grid_sizes = entries.groupBy("bucket").agg(
        ceil(count_if(~col("is_probe")) / tile_side).alias("lines"),
        ceil(count_if("is_probe") / tile_side).alias("columns"),
    )
    skewed_buckets = materialize(
        grid_sizes.filter(greatest("lines", "columns") > 1).hint("rebalance")
    )
    num_rows, num_cols = (
        greatest(dimension, lit(1)) for dimension in ("lines", "columns")
    )

    def get_tile_id(grid_row: Column, grid_col: Column) -> Column:
        return grid_row % num_rows * num_cols + grid_col % num_cols

    salt = shiftrightunsigned(xxhash64("id"), 1)
    replica = col("copy")
    return (
        lookup_join(entries, skewed_buckets, ["bucket"], "left")
        .withColumn(
            "copy",
            explode(
                sequence(lit(1), when(col("is_probe"), num_rows).otherwise(num_cols))
            ),
        )
        .withColumn(
            "tile",
            when(col("is_probe"), get_tile_id(replica, salt)).otherwise(
                get_tile_id(salt, replica)
            ),
        )
    )


def _build_spanning_forest(
    buckets: np.ndarray,
    tiles: np.ndarray,
    is_probe: np.ndarray,
    ids: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> Columns:
    """Compare each probe with earlier indexed rows in its tile, and link each ID to its component's minimum ID."""
    indexed_rows = np.flatnonzero(~is_probe)
    probe_rows = np.flatnonzero(is_probe)
    starts = np.searchsorted(
        indexed_rows, np.repeat(*runs_of(buckets, tiles))[probe_rows]
    )
    counts = np.searchsorted(indexed_rows, probe_rows) - starts
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    bits = fingerprints.view(np.uint64)
    for chunk in portions(counts, PAIRS_PER_BATCH):
        left = np.repeat(probe_rows[chunk], counts[chunk])
        right = indexed_rows[concat_ranges(starts[chunk], counts[chunk])]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_components(roots, nodes[left[is_match]], nodes[right[is_match]])
    non_roots = np.flatnonzero(roots != np.arange(len(unique_ids)))
    return [unique_ids[non_roots], unique_ids[roots[non_roots]]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and return each node's root, the lowest node in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
