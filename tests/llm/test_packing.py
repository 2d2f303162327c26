"""Test that token IDs match the reference tokenizer and that sequence packing round-trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from forecourt.llm.best_two_fit import plan_bins
from forecourt.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from forecourt.llm.queries import packed_pieces
from forecourt.llm.tokenizing import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    stored_rows,
    create_df,
    with_conflicting_columns,
)
from tests.support import collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0　aZé7'.文🙂",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def pack_into_bins(sizes, capacity):
    counts = np.bincount(np.array(sizes, int), minlength=capacity + 1)
    return [
        bin_items for bin_items, num_bins in plan_bins(counts) for _ in range(num_bins)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    encoder = TextEncoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            list(text_token_ids)
            for text_token_ids in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_swapping_smallest_item_for_pair_reduces_bin_count():
    # Greedy packing alone produces [5, 4], [4, 3, 2] and [2].
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_plan_matches_sequential_bin_packing(sizes):
    remaining, expected = sorted(sizes, reverse=True), []
    while remaining:
        bin_items = []
        for size in list(remaining):
            if sum(bin_items) + size <= 20:
                bin_items.append(size)
                remaining.remove(size)
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if bin_items[-1] < sum(pair) <= 20 - sum(bin_items[:-1])
        ]
        if pairs and len(bin_items) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, bin_items.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            bin_items += pair
        expected.append(bin_items)
    assert sorted(pack_into_bins(sizes, 20)) == sorted(expected)


def test_packed_sequences_round_trip_to_document_tokens(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(1, 8000),
        *["same text"] * 400,
    ]
    documents = [*enumerate(texts), (3, "x"), (None, "no id")]
    chunks_df = with_conflicting_columns(
        tokenize_and_chunk(create_documents_df(spark, documents), capacity=16)
    )
    packed_df = pack_pieces(chunks_df.withColumn("offset", lit("old")), capacity=16)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 16
    )

    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.piece == 0 or (row.length, row.start) == (
            16,
            len(actual[row.doc_id]),
        )
        actual[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    for doc_id, text in documents:
        expected[doc_id] += ids_of(text)
    assert actual == expected and sum(map(len, sequences.values())) == sum(
        map(len, expected.values())
    )


def test_handles_empty_table_and_rejects_invalid_chunk_lengths(spark):
    assert pack_pieces(tokenize_and_chunk(create_documents_df(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_df(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            capacity=8,
        )


def test_packs_stored_documents_with_high_utilization(spark, medium_dir, ids_of):
    token_ids_by_doc = {
        n: np.array(ids_of(text), "<u4")
        for n, text in stored_rows(medium_dir, "documents", "doc_id", "text")
    }
    sequence_lengths = Counter()
    for doc_id, _, start, length, checksum, sequence_id, offset in collect_rows(
        packed_pieces(spark, medium_dir).sort("offset")
    ):
        assert (
            checksum == zlib.crc32(token_ids_by_doc[doc_id][start : start + length])
            and offset == sequence_lengths[sequence_id]
        )
        sequence_lengths[sequence_id] += length
    assert (
        sequence_lengths.total() == sum(map(len, token_ids_by_doc.values()))
        and max(sequence_lengths.values()) == 1024
    )
    assert len(sequence_lengths) < 1.02 * sequence_lengths.total() / 1024
