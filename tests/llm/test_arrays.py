"""Test the array helpers against plain Python, using sliced arrays like those that tasks receive."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.arrays import portions
from forecourt.llm.tasks import rebatch_by_group
from forecourt.llm.words import PUNCTUATION, WHITE_SPACE, split_words
from tests.llm.support import tokenize_words

PATTERNS = {
    WHITE_SPACE: r"[^\x20\x09-\x0D]+",
    PUNCTUATION: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(" \t\n\x0b\x00\x1c\x85\xa0aZÉ_.9文")),
    st.sampled_from(list(PATTERNS)),
)
def test_split_words_matches_regex_tokenization(texts, separators):
    words, offsets = split_words(
        pa.array(["before", *texts, "after"])[1:-1], separators
    )
    actual = [words[start:end].to_pylist() for start, end in pairwise(offsets)]
    assert actual == [tokenize_words(text, PATTERNS[separators]) for text in texts]


@given(st.lists(st.integers(0, 15)))
def test_portions_cover_all_items_within_size_limit(sizes):
    chunks = [sizes[chunk_slice] for chunk_slice in portions(np.array(sizes, int), 10)]
    assert sum(chunks, []) == sizes and all(
        len(chunk) == 1 or sum(chunk) <= 10 for chunk in chunks
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 4)).map(sorted), st.integers(1, 5))
def test_rebatch_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(iter(batches), ["key"])
    ]
    assert sum(rebatched, []) == keys and all(
        a[-1] != b[0] for a, b in pairwise(rebatched)
    )
