"""Exact substring deduplication: remove passages seen in an earlier document or earlier in the same one.

Finding repeated windows does not require a full suffix array: suffixes only need to be sorted up to
the window length, and the remaining ties are exactly the repeats. This is an MSD radix sort that
prunes a suffix as soon as it is the only one in its bucket.

1. The first digit is the window's anchor (see `windows`). Dozens of adjacent windows share an anchor
   and form one row without text, so this pass shuffles less than the corpus and prunes most of it.
2. The remaining suffixes are joined to their bytes and repartitioned by anchor.
3. Within a partition, each further pass sorts on eight bytes. Equality depends only on the bytes.

Hot anchors that would skew a task are detected by sampling. Their windows skip the first pass and
are distributed individually. This changes where they are compared, but not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)

from forecourt.llm.arrays import (
    texts_to_buffers,
    mark_run_starts,
    sizes_to_offsets,
    find_segment_ids,
    portions,
    concat_ranges,
    runs_of,
    buffers_to_texts,
)
from forecourt.llm.corpus import (
    evaluate_once,
    select_documents_with_id,
    releasing_shuffles,
    text_or_empty,
)
from forecourt.llm.tasks import (
    Batches,
    Columns,
    iter_sub_batches,
    map_partitions,
    map_sub_batches,
)
from forecourt.llm.windows import DIGIT_BYTES, iter_anchored_runs, find_equal_windows
from forecourt.operators.skew import SLICES_PER_PARTITION
from forecourt.scratch import materialize

WINDOW_BYTES = 100
HOT_ANCHOR_SAMPLE_FRACTION = 0.02
MIN_HOT_ANCHOR_SAMPLES = 16
# A bucket with this many runs takes about 200 MB to sort, so it is hot regardless of partition size.
MAX_BUCKET_RUNS = 100_000
# Caps the collected and broadcast anchors at 8 MB. Any additional hot bucket is sorted without splitting.
MAX_HOT_ANCHORS = 1 << 20
# Bytes of run content that a task copies or sorts at a time.
RUN_BYTES = 2 << 20

_RUN_COLUMNS = ["doc_id", "start", "count"]
_RUN_SCHEMA = "doc_id long, start int, count int"


def find_repeated_spans(
    documents: DataFrame,
    length: int = WINDOW_BYTES,
    sample_fraction: float = HOT_ANCHOR_SAMPLE_FRACTION,
) -> DataFrame:
    """Return `doc_id` and sorted `spans` (`start`, `end`, in UTF-8 bytes) for documents with repeats.

    A span is a maximal range covered by `length`-byte substrings that also occur earlier, either in
    a document with a lower id or at a lower offset in the same one. Substrings may overlap but never
    cross document boundaries. Rows that share an id count as one document, not as duplicates of each
    other. Rows with a null id and texts that are null or shorter than `length` are ignored.
    """
    if length < DIGIT_BYTES:
        raise ValueError(f"a window must have at least {DIGIT_BYTES} bytes")
    texts = select_documents_with_id(documents)
    with releasing_shuffles(documents.sparkSession):
        hot_anchors = _find_hot_anchors(texts, length, sample_fraction)
        candidates = materialize(
            _find_candidate_runs(_build_anchored_runs(texts, length, hot_anchors))
        )
        repeats = _find_repeated_windows(
            _attach_run_content(texts.join(candidates, "doc_id"), length), length
        )
        return materialize(_merge_into_spans(repeats, length))


def split_on_repeats(documents: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """Return each row as a `document` struct, with its repeated `spans` and the remaining `pieces`.

    Pieces are split at byte offsets, so they may start or end inside a multi-byte character. A null
    text produces one empty piece.
    """
    content = text_or_empty().cast("binary").alias("content")
    packed = documents.select(
        "doc_id", struct("*").withField("text", isnull("text")).alias("row"), content
    )
    joined = packed.join(find_repeated_spans(documents, length), "doc_id", "left")

    spans = coalesce("spans", array())
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length("content"))

    def slice_between_spans(text_bytes: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    pieces = evaluate_once(col("content"), slice_between_spans)
    # The text is shuffled only once, as bytes.
    document = col("row").withField(
        "text", when(~col("row.text"), col("content").cast("string"))
    )
    return joined.select(
        document.alias("document"), spans.alias("spans"), pieces.alias("pieces")
    )


def remove_repeats(documents: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """Remove repeated spans from `text`, leaving all other columns unchanged.

    A character partially covered by a span is removed entirely. Rows left empty by the removal are dropped.
    """

    def trim_partial_characters(piece: Column) -> Column:
        return coalesce(
            try_validate_utf8(piece),
            btrim(make_valid_utf8(piece), lit("\N{REPLACEMENT CHARACTER}")),
        )

    is_unchanged = size("spans") == 0
    text = when(is_unchanged, col("document.text")).otherwise(
        array_join(transform("pieces", trim_partial_characters), "")
    )
    rewritten = array(col("document").withField("text", text))
    return split_on_repeats(documents, length).select(
        inline(F.filter(rewritten, lambda row: is_unchanged | (row.text != "")))
    )


def _build_anchored_runs(
    texts: DataFrame, length: int, hot_anchors: np.ndarray
) -> DataFrame:
    """Return each run of windows with its anchor. Hot anchors get synthetic keys to avoid skew."""
    hot_anchors_broadcast = texts.sparkSession.sparkContext.broadcast(hot_anchors)

    def find_runs(batch: pa.RecordBatch) -> Iterator[Columns]:
        doc_ids = batch["doc_id"].to_numpy()
        if blocks := list(iter_anchored_runs(*texts_to_buffers(batch["text"]), length)):
            anchors, rows, starts, counts, recurs = map(np.concatenate, zip(*blocks))
            is_hot = np.isin(anchors, hot_anchors_broadcast.value)
            anchors = np.where(is_hot, (doc_ids[rows] << 32) + starts, anchors)
            yield [doc_ids[rows], starts, counts, anchors, recurs, is_hot]

    return map_sub_batches(
        texts,
        find_runs,
        f"{_RUN_SCHEMA}, anchor long, recurs boolean, is_crowded boolean",
    )


def _find_hot_anchors(
    texts: DataFrame, length: int, sample_fraction: float
) -> np.ndarray:
    """Find anchors that would each take up a large fraction of a partition or of a task's memory."""
    sample = texts.sample(sample_fraction, seed=0)
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchor_counts = materialize(
        _build_anchored_runs(sample, length, np.empty(0, np.int64))
        .groupBy("anchor")
        .count()
    )
    total_runs = anchor_counts.agg(F.sum("count")).first()[0] or 0
    threshold = min(
        total_runs / (num_partitions * SLICES_PER_PARTITION),
        MAX_BUCKET_RUNS * sample_fraction,
    )
    hot_anchors = anchor_counts.filter(
        col("count") >= max(threshold, MIN_HOT_ANCHOR_SAMPLES)
    )
    return (
        hot_anchors.orderBy(desc("count"))
        .limit(MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _find_candidate_runs(runs: DataFrame) -> DataFrame:
    """Collect each document's runs whose anchor is shared, recurring or hot."""
    is_shared = count("*").over(Window.partitionBy("anchor")) > 1
    run = struct(
        "start", "count", when(~col("is_crowded"), col("anchor")).alias("anchor")
    )
    return (
        runs.withColumn("is_shared", is_shared)
        .filter(col("is_shared") | col("recurs") | col("is_crowded"))
        .groupBy("doc_id")
        .agg(collect_list(run).alias("runs"))
    )


def _attach_run_content(documents: DataFrame, length: int) -> DataFrame:
    """Return each candidate run with its `bucket` and `content`.

    Duplicates within a batch are resolved map-side: all but the first are emitted with null content.
    """

    def attach_bytes(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = texts_to_buffers(batch["text"])
        located_runs = _locate_runs(batch, offsets, length)
        for chunk in portions(located_runs["count"] + length, RUN_BYTES):
            unique_runs, contents, repeats = _split_duplicate_runs(
                data, located_runs[chunk], length
            )
            is_regular = unique_runs["is_crowded"] == 0
            yield repeats
            yield [
                *(unique_runs[name][is_regular] for name in (*_RUN_COLUMNS, "anchor")),
                contents.filter(is_regular),
            ]

            hot_runs = unique_runs[~is_regular]
            for hot_chunk in portions(hot_runs["count"] * length, 4 * RUN_BYTES):
                windows, contents, repeats = _split_duplicate_runs(
                    data, _expand_runs_to_windows(hot_runs[hot_chunk]), length
                )
                yield repeats
                yield [
                    *(windows[name] for name in _RUN_COLUMNS),
                    pa.nulls(len(windows)),
                    contents,
                ]

    runs = map_sub_batches(
        documents, attach_bytes, f"{_RUN_SCHEMA}, anchor long, content binary"
    )
    fallback_bucket = when(isnull("content"), col("doc_id")).otherwise(
        xxhash64("content")
    )
    return runs.select(
        *_RUN_COLUMNS, coalesce("anchor", fallback_bucket).alias("bucket"), "content"
    )


def _locate_runs(batch: pa.RecordBatch, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a batch's runs as records in corpus order, with `place` as the byte offset in the batch."""
    rows = batch["runs"].value_parent_indices().to_numpy()
    starts, counts, anchors = batch["runs"].flatten().flatten()
    runs = np.empty(
        len(rows),
        [(name, np.int64) for name in (*_RUN_COLUMNS, "place", "anchor", "is_crowded")],
    )
    runs["doc_id"], runs["start"], runs["count"] = (
        batch["doc_id"].take(rows),
        starts,
        counts,
    )
    runs["place"] = offsets[rows] + runs["start"]
    runs["anchor"], runs["is_crowded"] = anchors.fill_null(0), anchors.is_null()
    # A run can only be out of bounds when rows with different texts share an id.
    runs = runs[runs["place"] + runs["count"] + length - 1 <= offsets[rows + 1]]
    return runs[np.lexsort((runs["start"], runs["doc_id"]))]


def _expand_runs_to_windows(runs: np.ndarray) -> np.ndarray:
    windows = np.repeat(runs, runs["count"])
    windows["start"], windows["place"] = (
        concat_ranges(runs[name], runs["count"]) for name in ("start", "place")
    )
    windows["count"] = 1
    return windows


def _split_duplicate_runs(
    data: np.ndarray, runs: np.ndarray, length: int
) -> tuple[np.ndarray, pa.Array, Columns]:
    """Return the first run per content, those contents, and the duplicates. Expects corpus order."""
    sizes = runs["count"] + length - 1
    if (sizes == length).all():
        run_bytes = np.lib.stride_tricks.sliding_window_view(data, length)[
            runs["place"]
        ].ravel()
    else:
        run_bytes = data[concat_ranges(runs["place"], sizes)]
    contents = buffers_to_texts(run_bytes, sizes_to_offsets(sizes))
    first_indices, is_repeat = _deduplicate_contents(
        contents, runs["doc_id"], runs["start"]
    )
    repeats = _merge_adjacent_runs(*(runs[name][is_repeat] for name in _RUN_COLUMNS))
    nulls = pa.nulls(len(repeats[0]))
    return runs[first_indices], contents.take(first_indices), [*repeats, nulls, nulls]


def _deduplicate_contents(
    contents: pa.Array, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index per distinct content, and a mask of duplicates at other positions."""
    codes = contents.dictionary_encode().indices.to_numpy()
    first_indices = np.unique(codes, return_index=True)[1]
    return first_indices, (doc_ids != doc_ids[first_indices][codes]) | (
        starts != starts[first_indices][codes]
    )


def _merge_adjacent_runs(
    doc_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Columns:
    """Merge contiguous runs within each document. Expects corpus order."""
    group_starts = np.flatnonzero(
        mark_run_starts(doc_ids) | (starts != np.roll(starts + counts, 1))
    )
    return [
        doc_ids[group_starts],
        starts[group_starts],
        np.add.reduceat(counts, group_starts),
    ]


def _find_repeated_windows(candidates: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows that duplicate an earlier window."""

    def radix_sort(batches: Batches) -> Iterator[Columns]:
        # A batch's last bucket may continue in the next batch, so carry it over after deduplication.
        carryover = []
        for batch in iter_sub_batches(batches, "content", RUN_BYTES):
            yield batch.filter(batch["content"].is_null()).select(_RUN_COLUMNS).columns
            if len(runs := pa.concat_batches([*carryover, batch.drop_null()])):
                first_indices, is_repeat = _deduplicate_contents(
                    runs["content"], runs["doc_id"].to_numpy(), runs["start"].to_numpy()
                )
                yield runs.select(_RUN_COLUMNS).filter(is_repeat).columns
                runs = runs.take(first_indices)
                last_bucket_start = runs_of(runs["bucket"].to_numpy())[0][-1]
                if last_bucket_start:
                    yield _find_repeats_in_buckets(runs[:last_bucket_start], length)
                carryover = [runs[last_bucket_start:]]
        yield from (_find_repeats_in_buckets(runs, length) for runs in carryover)

    sorted_runs = candidates.repartition("bucket").sortWithinPartitions(
        "bucket", "doc_id", "start"
    )
    return map_partitions(sorted_runs, radix_sort, _RUN_SCHEMA)


def _find_repeats_in_buckets(runs: pa.RecordBatch, length: int) -> Columns:
    """Find the windows that duplicate an earlier one. `runs` must contain complete buckets."""
    doc_ids, starts, counts, buckets = (
        runs[name].to_numpy() for name in (*_RUN_COLUMNS, "bucket")
    )
    data, offsets = texts_to_buffers(runs["content"])
    suffixes, is_group_start = find_equal_windows(
        data,
        concat_ranges(offsets[:-1], counts),
        mark_run_starts(np.repeat(buckets, counts)),
        length,
    )
    rows = find_segment_ids(offsets, suffixes)
    doc_ids = doc_ids[rows]
    starts = starts[rows] + suffixes - offsets[rows]
    first_indices = np.repeat(*runs_of(np.cumsum(is_group_start)))
    repeat_indices = np.flatnonzero(
        (doc_ids != doc_ids[first_indices]) | (starts != starts[first_indices])
    )
    repeat_indices = repeat_indices[np.argsort(suffixes[repeat_indices])]
    return _merge_adjacent_runs(
        doc_ids[repeat_indices], starts[repeat_indices], np.ones_like(repeat_indices)
    )


def _merge_into_spans(repeats: DataFrame, length: int) -> DataFrame:
    """Merge overlapping or adjacent repeated windows into spans for each document."""
    intervals = repeats.select(
        "doc_id", "start", (col("start") + col("count") + (length - 1)).alias("end")
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", col("start") > prev_max_end)
        .withColumn(
            "span",
            count_if("opens").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
