"""Detect benchmark text in training documents to prevent test set leakage.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for every suffix of every benchmark item. Document text is never shuffled for this.
The benchmark is broadcast in blocks of bounded size, with one corpus scan per block.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Null text has
no words, and an item without words matches nothing. Benchmark items are deduplicated. Positions
are zero-based word offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    flatten,
    floor,
    greatest,
    isnotnull,
    lit,
    min_by,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from forecourt.llm.arrays import (
    mark_run_starts,
    find_segment_ids,
    offsets_to_segment_ids,
    lookup_indices,
    concat_ranges,
)
from forecourt.llm.suffix_array import END_MARK, GAP, SuffixArray
from forecourt.llm.tasks import Columns, build_list_array, map_sub_batches
from forecourt.llm.words import PUNCTUATION, split_words
from forecourt.operators.groups import union_by_name
from forecourt.operators.sequences import RunningSum, with_window_measures
from forecourt.operators.skew import plan_slices
from forecourt.scratch import materialize

WINDOW_WORDS = 10
# Size limit for a benchmark block, which can be exceeded by at most one item.
BLOCK_BYTES = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `text_hash`, `n_words`, `matches` and matched word count `n_hit`.

    A match is a maximal document span (`start`, `end`, `item_id`) covered by an item's word n-grams,
    or by the whole item if it has fewer than `ngram_size` words.
    `longest` is the longest exact match among them (`length`, `start`, `item_id`, `item_start`), with
    ties going to the earliest, or null if there are no matches.
    Rows with the same ID and text count as one document. Null is a valid document or item ID.
    """

    def find_document_matches(shard: _CorpusShard, block: _BenchmarkBlock) -> Columns:
        occurrences = _find_occurrences(shard.index, block, ngram_size)
        keys = [
            shard.rows["doc_id"],
            shard.rows["text_hash"],
            np.diff(shard.offsets) - 1,
        ]
        return [
            *keys,
            _merge_match_spans(shard, block, occurrences),
            _longest_match_per_document(shard, block, occurrences),
        ]

    schema = """doc_id long, text_hash long, n_words long,
        matches array<struct<start long, end long, item_id long>>,
        longest struct<length long, start long, item_id long, item_start long>"""
    sort_key = col("longest").withField("length", -col("longest.length"))
    return (
        _search_corpus(documents, benchmark, block_bytes, find_document_matches, schema)
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            sort_array(flatten(collect_set("matches"))).alias("matches"),
            min_by("longest", sort_key).alias("longest"),
        )
        .withColumn("n_hit", _count_covered_words(col("matches")))
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which `find_contamination` finds a match, leaving other rows unchanged."""
    contaminated = find_contamination(documents, benchmark, ngram_size).filter(
        size("matches") > 0
    )
    contaminated_keys = materialize(contaminated.select("doc_id", "text_hash"))
    join_condition = documents.doc_id.eqNullSafe(contaminated_keys.doc_id) & (
        xxhash64(documents.text) == contaminated_keys.text_hash
    )
    return documents.join(contaminated_keys, join_condition, "left_anti")


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match in the corpus for every suffix of every benchmark item.

    Returns `item_id`, `item_start`, the `length` in words, and the match location (`doc_id`,
    `doc_start`), taking the lowest on ties. Suffixes whose first word is not in the corpus are omitted,
    and documents with a null ID are skipped. Useful for choosing an `ngram_size` for a benchmark.
    """

    def find_longest_in_shard(shard: _CorpusShard, block: _BenchmarkBlock) -> Columns:
        lengths, lows, highs = np.zeros((3, len(block.symbols)), np.int64)
        for length, starts, low, high in shard.index.narrow(block.symbols):
            lengths[starts], lows[starts], highs[starts] = length, low, high
        starts = np.flatnonzero(lengths)
        bounds, inverse_indices = np.unique(
            np.column_stack([lows, highs])[starts], axis=0, return_inverse=True
        )
        positions = np.minimum.reduceat(
            np.append(shard.index.order, 0), bounds.ravel()
        )[::2][inverse_indices]
        item_indices = find_segment_ids(block.offsets, starts)
        row_indices = find_segment_ids(shard.offsets, positions)
        suffix_columns = [
            block.item_ids.take(item_indices),
            starts - block.offsets[item_indices],
            lengths[starts],
        ]
        return [
            *suffix_columns,
            shard.rows["doc_id"].take(row_indices),
            positions - shard.offsets[row_indices],
        ]

    schema = "item_id long, item_start long, length long, doc_id long, doc_start long"
    matches = _search_corpus(
        documents.filter(isnotnull("doc_id")),
        benchmark,
        block_bytes,
        find_longest_in_shard,
        schema,
    )
    longest_match = min_by(
        struct("length", "doc_id", "doc_start"),
        struct(-col("length"), "doc_id", "doc_start"),
    )
    return (
        matches.groupBy("item_id", "item_start")
        .agg(longest_match.alias("best"))
        .select("item_id", "item_start", "best.*")
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items, encoded as one-based word IDs with `END_MARK` after each item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> _BenchmarkBlock:
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words, offsets = split_words(items["text"].combine_chunks(), PUNCTUATION)
        encoded = words.dictionary_encode()
        symbols = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], END_MARK)
        return cls(
            items["item_id"].combine_chunks(),
            encoded.dictionary,
            symbols,
            _offsets_with_sentinels(offsets),
        )


@dataclass(frozen=True)
class _CorpusShard:
    """A shard of documents sorted by ID. Document ends and out-of-vocabulary words are encoded as `GAP`."""

    rows: pa.RecordBatch
    index: SuffixArray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, vocabulary: pa.Array) -> _CorpusShard:
        batch = batch.sort_by("doc_id")
        words, offsets = split_words(batch["text"], PUNCTUATION)
        symbols = np.insert(lookup_indices(words, vocabulary) + 1, offsets[1:], GAP)
        return cls(batch, SuffixArray(symbols), _offsets_with_sentinels(offsets))


def _offsets_with_sentinels(offsets: np.ndarray) -> np.ndarray:
    return offsets + np.arange(len(offsets))


def _search_corpus(
    documents: DataFrame,
    benchmark: DataFrame,
    block_bytes: int,
    match_func: Callable[[_CorpusShard, _BenchmarkBlock], Columns],
    schema: str,
) -> DataFrame:
    """Apply `match_func` to every pair of corpus shard and benchmark block, and union the results."""
    texts = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")

    def search_for_block(block: _BenchmarkBlock) -> DataFrame:
        broadcast_block = documents.sparkSession.sparkContext.broadcast(block)

        def search_shard(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield match_func(
                _CorpusShard.of(batch, broadcast_block.value.vocabulary),
                broadcast_block.value,
            )

        return map_sub_batches(texts, search_shard, schema)

    return union_by_name(
        map(search_for_block, _iter_benchmark_blocks(benchmark, block_bytes))
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield the benchmark in blocks, or a single empty block if it has no items."""
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter(col("text") != "")
        .distinct()
    )
    items = items.withColumn("place", xxhash64("item_id", "text"))
    running_size_df = with_window_measures(
        items,
        plan_slices(items, [], ["place"]),
        size=RunningSum(octet_length("text") + 8),
    )
    blocks_df = materialize(
        running_size_df.select(
            "item_id", "text", floor(col("size") / block_bytes).alias("block")
        )
    )
    for block_id in [
        row.block for row in blocks_df.select("block").distinct().collect()
    ] or [0]:
        yield _BenchmarkBlock.of(blocks_df.filter(col("block") == block_id).toArrow())


class _Occurrences(NamedTuple):
    """Occurrences of benchmark n-grams in a shard, sorted by item and start position."""

    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Length of the longest exact match with any item at each start, and its offset in the block.
    reaches: np.ndarray
    sources: np.ndarray


def _find_occurrences(
    index: SuffixArray, block: _BenchmarkBlock, ngram_size: int
) -> _Occurrences:
    position_to_item = offsets_to_segment_ids(block.offsets)
    min_lengths = np.minimum(np.diff(block.offsets) - 1, ngram_size)
    chunks, (match_lengths, block_positions) = [np.empty((2, 0), np.int64)], np.zeros(
        (2, len(index.symbols)), np.int64
    )
    for length, starts, low, high in index.narrow(block.symbols):
        # Deduplicate n-grams repeated within an item so each occurrence is listed once.
        ngrams = np.stack([position_to_item[starts], low, high - low])[
            :, min_lengths[position_to_item[starts]] == length
        ]
        item_indices, range_starts, counts = np.unique(ngrams, axis=1)
        chunks.append(
            np.stack(
                [
                    np.repeat(item_indices, counts),
                    index.order[concat_ranges(range_starts, counts)],
                ]
            )
        )

        eligible_indices = np.flatnonzero(
            min_lengths[position_to_item[starts]] <= length
        )
        unique_indices = eligible_indices[
            np.unique(low[eligible_indices], return_index=True)[1]
        ]
        counts = high[unique_indices] - low[unique_indices]
        positions = index.order[concat_ranges(low[unique_indices], counts)]
        match_lengths[positions], block_positions[positions] = length, np.repeat(
            starts[unique_indices], counts
        )

    occurrences = np.hstack(chunks)
    item_indices, starts = occurrences[:, np.lexsort(occurrences[::-1])]
    return _Occurrences(
        item_indices,
        starts,
        starts + min_lengths[item_indices],
        match_lengths[starts],
        block_positions[starts],
    )


def _merge_match_spans(
    shard: _CorpusShard, block: _BenchmarkBlock, occurrences: _Occurrences
) -> pa.Array:
    """Merge each item's overlapping or adjacent occurrences into spans, grouped by document."""
    is_span_start = mark_run_starts(occurrences.items) | (
        occurrences.starts > np.roll(occurrences.ends, 1)
    )
    spans = np.stack(
        [
            occurrences.starts[is_span_start],
            occurrences.ends[np.roll(is_span_start, -1)],
            occurrences.items[is_span_start],
        ]
    )
    starts, ends, item_indices = spans[:, np.argsort(spans[0])]
    row_indices = find_segment_ids(shard.offsets, starts)
    fields = [
        starts - shard.offsets[row_indices],
        ends - shard.offsets[row_indices],
        block.item_ids.take(item_indices),
    ]
    return build_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end", "item_id"]),
        row_indices,
        len(shard.rows),
    )


def _longest_match_per_document(
    shard: _CorpusShard, block: _BenchmarkBlock, occurrences: _Occurrences
) -> pa.Array:
    """Return each document's longest exact match, or null if it has none."""
    row_indices = find_segment_ids(shard.offsets, occurrences.starts)
    sort_order = np.lexsort((occurrences.starts, -occurrences.reaches))
    item_indices = find_segment_ids(block.offsets, occurrences.sources)
    fields = {
        "length": occurrences.reaches,
        "start": occurrences.starts - shard.offsets[row_indices],
        "item_id": block.item_ids.take(item_indices),
        "item_start": occurrences.sources - block.offsets[item_indices],
    }
    longest_indices = pc.index_in(
        np.arange(len(shard.rows)), value_set=pa.array(row_indices[sort_order])
    )
    return (
        pa.StructArray.from_arrays(list(fields.values()), list(fields))
        .take(sort_order)
        .take(longest_indices)
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of `spans`, which must be sorted."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        word_count = acc.words + max_end - greatest(acc.reach, span.start)
        return struct(word_count.alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("words"), zero.alias("reach")), add_span
    ).words
