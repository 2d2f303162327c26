"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Concatenating all texts and chunking at a fixed size splits many documents that would have fit, and
padding each document wastes the rest of its sequence. Instead, the whole corpus is bin-packed with a
single best-two-fit plan. The plan needs only a histogram of piece lengths, and each piece is assigned
a slot based on its rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from forecourt.llm.arrays import (
    sizes_to_offsets,
    find_segment_ids,
    offsets_to_segment_ids,
    concat_ranges,
    buffers_to_texts,
)
from forecourt.llm.best_two_fit import plan_bins
from forecourt.llm.corpus import MIN_SLICE_ROWS
from forecourt.llm.tasks import (
    SUB_BATCH_BYTES,
    Batches,
    Columns,
    iter_sub_batches,
    map_partitions,
    map_values,
)
from forecourt.llm.tokenizing import TextEncoder
from forecourt.operators.sequences import with_row_numbers
from forecourt.scratch import materialize

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the ids into pieces of `capacity` tokens.

    The first piece holds the remainder. Returns `doc_id`, `piece` (zero-based), `start` (token offset),
    `length` and `ids` (little-endian 32-bit integers). A null or empty text produces only the end id.
    Rows with a null or duplicate `doc_id` are processed like any other.

    The tokenizer is read once and broadcast. It defaults to `TOKENIZER_FILE` in the directory given
    by the TOKENIZER_DIR environment variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize(batches: Batches) -> Iterator[Columns]:
        encoder = TextEncoder(tokenizer_broadcast.value)
        for batch in iter_sub_batches(batches, "text", SUB_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(_TOKEN_ID_DTYPE)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            rows = offsets_to_segment_ids(sizes_to_offsets(piece_counts))
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            id_bytes = buffers_to_texts(
                ids, sizes_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
            )
            yield [
                batch["doc_id"].take(rows),
                piece_indices,
                ends - lengths,
                lengths,
                id_bytes,
            ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(documents.select("doc_id", "text"), tokenize, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` in that sequence, overwriting them if present.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal `length` are assigned slots
    in `doc_id`, `piece` order, and duplicate rows each get their own slot. Raises ValueError if a
    length is not between 1 and `capacity`.
    """
    sort_keys = {
        "length": col("length"),
        "doc_id": coalesce("doc_id", lit(0)),
        "piece": col("piece"),
    }
    key_columns = (
        column.cast("long").alias(name) for name, column in sort_keys.items()
    )
    keyed = materialize(pieces.select(*key_columns, struct("*").alias("row")))

    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in keyed.groupBy(length_or_zero).count().collect():
        length_counts[length] = count
    if length_counts[0]:
        raise ValueError(
            f"{length_counts[0]} pieces have no length from 1 to {capacity}"
        )
    slots_broadcast = pieces.sparkSession.sparkContext.broadcast(
        _plan_slots(length_counts)
    )

    def assign_slots(ranks: pa.Array) -> pa.Array:
        first_ranks, first_sequence_ids, offsets = slots_broadcast.value
        slots = find_segment_ids(first_ranks, ranks.to_numpy())
        sequence_ids = first_sequence_ids[slots] + ranks.to_numpy() - first_ranks[slots]
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[slots]], ["sequence_id", "offset"]
        )

    ranked = with_row_numbers(
        keyed, list(sort_keys), "rank", -1, int(length_counts.sum()), MIN_SLICE_ROWS
    )
    assigned = ranked.select(
        "row",
        map_values("rank", assign_slots, "sequence_id long, offset long").alias(
            "place"
        ),
    )
    row = assigned.row.withField("sequence_id", assigned.place.sequence_id).withField(
        "offset", assigned.place.offset
    )
    return assigned.select(inline(array(row)))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated `ids` and the piece `lengths` for each `sequence_id`.

    The ids use the same encoding as `tokenize_and_chunk`. The lengths give a trainer the attention
    mask boundaries. Each aggregation group holds at most one sequence.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(pieces["ids"], lit(b""), lambda acc, piece: concat(acc, piece))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["length"].alias("lengths")
    )


def _plan_slots(length_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first piece rank, first sequence id and offset of each slot in each packing pattern."""
    slots, next_sequence_id = [], 0
    for lengths, repeats in plan_bins(length_counts):
        slots += [
            (length, next_sequence_id, offset, repeats)
            for length, offset in zip(lengths, sizes_to_offsets(lengths))
        ]
        next_sequence_id += repeats
    _, first_sequence_ids, offsets, repeats = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    return sizes_to_offsets(repeats), first_sequence_ids, offsets
