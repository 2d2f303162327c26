"""Document fingerprinting with closed syncmers, using only built-in Spark expressions.

A k-mer is k consecutive words. It is a closed syncmer, and is used as an anchor, if its s-mer
(s consecutive words) with the lowest hash is the first or last. Selection depends only on the k-mer,
so a passage has the same anchors in every text that contains it. Any k - s consecutive k-mers
include an anchor, so texts that share 2k - s - 1 consecutive words share one. The method is from
Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers" (2021).

Words are delimited by whitespace and compared exactly. Long words are split, and in scripts written
without spaces each character is a word. Texts are padded at both ends, so even a single word has
an anchor. Null, empty and blank texts have none. Each row is processed independently and in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.corpus import evaluate_once

KMER_WORDS, INNER_WORDS = 5, 2
# Number of bits of each anchor's hash that are kept in a fingerprint.
FINGERPRINT_BITS = 32

# Thai and Lao, and kana through the CJK Unified Ideographs.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
_WORD = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,24}}|\S"


def anchors(text: Column | str, k: int = KMER_WORDS, s: int = INNER_WORDS) -> Column:
    """Return a text's anchors in order, each with its `hash` and the `position` of its first word.

    Positions are zero-based, and negative for anchors that start in the padding.
    """
    return _extract_syncmers(
        text,
        k,
        s,
        lambda position, kmer: struct(position.alias("position"), kmer.alias("hash")),
    )


def fingerprint(
    text: Column | str, k: int = KMER_WORDS, s: int = INNER_WORDS
) -> Column:
    """Return a text's anchor hashes in order, as a space-separated hexadecimal string."""
    hex_hashes = _extract_syncmers(
        text,
        k,
        s,
        lambda _, kmer: F.hex(shiftrightunsigned(kmer, 64 - FINGERPRINT_BITS)),
    )
    return array_join(hex_hashes, " ")


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity, from 0 to 1, of two fingerprints' anchor sets.

    A text without anchors scores 1 against another such text, and 0 against any other.
    """

    def jaccard(pair: Column) -> Column:
        return size(array_intersect(pair[0], pair[1])) / size(
            array_union(pair[0], pair[1])
        )

    return evaluate_once(array(split(left, " "), split(right, " ")), jaccard)


def align_passages(
    pairs: DataFrame, k: int = KMER_WORDS, s: int = INNER_WORDS
) -> DataFrame:
    """Find the passages shared by `text` and `other_text` for each `pair_id`.

    Equal anchors are matched in order of occurrence, and overlapping or adjacent matches with the
    same shift are merged into a passage. Returns its start position in each text (`start`,
    `other_start`), its length in `words`, and `n_anchors`. Duplicate rows count once, and a pair
    with a null or empty text has no passages.
    """

    def explode_anchors(text_col: str, position_col: str) -> DataFrame:
        with_anchors = pairs.select(
            "pair_id",
            size(_words(text_col)).alias("size"),
            anchors(text_col, k, s).alias("anchors"),
        )
        exploded = with_anchors.select("pair_id", "size", inline("anchors")).distinct()
        occurrence = row_number().over(
            Window.partitionBy("pair_id", "hash").orderBy("position")
        )
        join_key = struct("pair_id", "hash", occurrence.alias("turn"))
        return exploded.select(
            join_key.alias("key"),
            col("position").alias(position_col),
            col("size").alias(f"{text_col}_size"),
        )

    matches = explode_anchors("text", "position").join(
        explode_anchors("other_text", "other_position"), "key"
    )
    with_shift = matches.select(
        "*", "key.pair_id", (col("other_position") - col("position")).alias("shift")
    )
    shift_window = Window.partitionBy("pair_id", "shift").orderBy("position")
    is_passage_start = coalesce(
        col("position") - lag("position").over(shift_window) > k, lit(True)
    )
    start = greatest(F.min("position"), lit(0))
    return (
        with_shift.withColumn("opens", is_passage_start)
        .withColumn("passage", count_if("opens").over(shift_window))
        .groupBy("pair_id", "shift", "passage")
        .agg(
            start.alias("start"),
            (start + col("shift")).alias("other_start"),
            (least(F.max("position") + k, F.max("text_size")) - start).alias("words"),
            count("*").alias("n_anchors"),
        )
        .drop("shift", "passage")
    )


def _words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)


def _extract_syncmers(
    text: Column | str,
    k: int,
    s: int,
    build_element: Callable[[Column, Column], Column],
) -> Column:
    """Return an array with `build_element(position, hash)` for each closed syncmer."""
    if not 0 < s < k:
        raise ValueError(
            "the inner length must be at least 1, and less than that of a k-mer"
        )

    def hash_at(words: Column, start: Column, length: int) -> Column:
        return xxhash64(
            *(
                get(words, start + offset if offset else start)
                for offset in range(length)
            )
        )

    def find_syncmer_starts(smer_hashes: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            hashes = [
                get(smer_hashes, start + offset if offset else start)
                for offset in range(k - s + 1)
            ]
            return least(hashes[0], hashes[-1]) == least(*hashes)

        return F.filter(
            sequence(lit(0), size(smer_hashes) - (k - s + 1)), is_closed_syncmer
        )

    def extract_from_padded(words: Column) -> Column:
        smer_hashes = transform(
            sequence(lit(0), size(words) - s), lambda start: hash_at(words, start, s)
        )
        starts = when(
            size(words) > 2 * (k - 1), evaluate_once(smer_hashes, find_syncmer_starts)
        ).otherwise(array())
        return transform(
            starts,
            lambda start: build_element(start - (k - 1), hash_at(words, start, k)),
        )

    padding = array_repeat(lit(0).cast("long"), k - 1)
    return evaluate_once(
        concat(padding, transform(_words(text), lambda word: xxhash64(word)), padding),
        extract_from_padded,
    )
