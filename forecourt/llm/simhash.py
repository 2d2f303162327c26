"""Near-duplicate removal, so that a model does not see and memorise the same text many times.

Similar texts get 64-bit SimHash fingerprints with a small Hamming distance. Identical fingerprints
are aggregated first, so a group of duplicates costs no more to search than a single text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from forecourt.llm.arrays import texts_to_buffers, sizes_to_offsets, concat_ranges
from forecourt.llm.corpus import select_documents_with_id
from forecourt.llm.hamming import find_spanning_edges
from forecourt.llm.pigeonhole import FINGERPRINT_BITS
from forecourt.llm.tasks import map_texts
from forecourt.llm.words import split_words
from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup_join
from forecourt.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (a long) and `component_id`, its component's lowest id.

    All fingerprints within a Hamming distance of `max_distance` are connected; the search is exact.
    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows each get
    the same result. Rows with a null id are dropped.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(compute_fingerprints(texts, shingle_words).view(np.int64))

    fingerprint = map_texts("text", simhash, "long").alias("fingerprint")
    doc_fingerprints = materialize(
        select_documents_with_id(documents).select("doc_id", fingerprint)
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    roots = connected_components(
        find_spanning_edges(nodes, max_distance)
    ).withColumnRenamed("node", "id")
    groups = nodes.join(roots, "id", "left").select(
        "fingerprint", coalesce("root", "id").alias("component_id")
    )
    return lookup_join(doc_fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the rows with the lowest id in each near-duplicate group, and those with a null id."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    duplicates = materialize(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return documents.join(
        duplicates, documents.doc_id == duplicates.doc_id, "left_anti"
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Texts are split on whitespace and ASCII letters are lowercased. A shingle is `shingle_words`
    consecutive words joined by single spaces, or all the words of a shorter text. Repeated
    shingles count once per occurrence.
    """
    words, offsets = split_words(texts)
    data, word_starts = texts_to_buffers(pc.binary_join_element_wise(words, "", " "))
    word_counts = np.diff(offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.minimum(word_counts - widths + 1, word_counts)
    first_words = concat_ranges(offsets[:-1], shingle_counts)
    bounds = zip(
        word_starts[first_words].data,
        (word_starts[first_words + np.repeat(widths, shingle_counts)] - 1).data,
    )
    buffer = data.tobytes()
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[a:b], HASH_SEED) for a, b in bounds),
        np.uint64,
        len(first_words),
    )

    nonempty_rows = np.flatnonzero(shingle_counts)
    starts = sizes_to_offsets(shingle_counts)[nonempty_rows]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(FINGERPRINT_BITS, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[nonempty_rows] |= (
            2 * bit_counts > shingle_counts[nonempty_rows]
        ).astype(np.uint64) << bit
    return fingerprints
