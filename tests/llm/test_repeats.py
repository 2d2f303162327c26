"""Test repeated span detection against a brute-force reference that tracks every earlier window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.queries import repeated_bytes
from forecourt.llm.repeats import remove_repeats, find_repeated_spans
from forecourt.llm.windows import find_equal_windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    stored_rows,
)
from tests.support import collect_rows


def compute_expected_spans(documents, length) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(documents):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                covered[start : start + length] = b"x" * length
            seen.add(window)
        spans[doc_id] = [run.span() for run in re.finditer(b"x+", covered)]
    return spans


@given(st.text("ab", min_size=20, max_size=200), st.integers(8, 20))
def test_radix_sort_groups_equal_windows_in_stable_order(text, length):
    starts = np.arange(len(text) - length + 1)
    suffixes, is_group_start = find_equal_windows(
        np.frombuffer(text.encode(), np.uint8), starts, starts == 0, length
    )
    groups = defaultdict(list)
    for start in starts:
        groups[text[start : start + length]].append(start)
    expected = [group for _, group in sorted(groups.items()) if len(group) > 1]
    assert [
        list(group) for group in np.split(suffixes, np.flatnonzero(is_group_start))[1:]
    ] == expected


@pytest.mark.parametrize(
    ("length", "sample_share"), [(100, 0.0), (100, 1.0), (13, 1.0)]
)
def test_spans_are_exact_with_and_without_hot_anchor_detection(
    big_spark, length, sample_share
):
    rng = random.Random(length)
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(n, rng.randrange(30))} {passage[rng.randrange(40) :]} {generate_text(-n, 9)}"
        for n in range(1, 120)
    ]
    window = "".join(rng.choices("klmnopqrs", k=length))
    texts += [
        *EDGE_CASE_TEXTS,
        window,
        window[1:],
        f"<{window}>",
        window[:7],
        window[7:],
        "é" * 70,
        "z" * (length + 1),
    ]
    texts += [
        "".join(rng.choices("tuvwxy", k=period)) * (length // period + 2)
        for period in range(2, 90, 3)
    ]
    texts += [
        "".join(rng.choices("01", k=3000)),
        generate_text(500, 20_000) * 2,
        "-" * 70_000,
    ]
    documents = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    spans_df = find_repeated_spans(
        create_documents_df(big_spark, documents + documents[::9]), length, sample_share
    )
    actual = {
        row.doc_id: [tuple(span) for span in row.spans] for row in spans_df.collect()
    }
    assert actual == {
        doc_id: spans
        for doc_id, spans in compute_expected_spans(documents, length).items()
        if spans
    }


def test_remove_repeats_preserves_character_boundaries_and_columns(spark):
    passage = generate_text(1, 40)
    rows = [
        (1, f"ä{passage}é"),
        (2, f"aŤ{passage}èz"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, passage),
    ]
    documents_df = create_documents_df(
        spark, [*rows, rows[0], (6, "short"), (6, generate_text(2, 30) * 2)]
    )
    deduplicated_df = remove_repeats(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    actual = [
        row for row in collect_rows(deduplicated_df, "doc_id", "text") if row[0] != 6
    ]
    assert sorted(actual, key=str) == [
        rows[0],
        rows[0],
        (2, "az"),
        (4, None),
        (5, ""),
        (None, passage),
    ]


def test_finds_many_spans_in_text_larger_than_one_chunk(spark):
    passage = generate_text(1, 25)
    markers = [
        hashlib.sha256(bytes(str(n), "ascii")).hexdigest() for n in range(25_000)
    ]
    documents = [
        (1, passage),
        (2, passage.join(markers)),
        (3, f"{markers[7]}{passage}{markers[8]}!"),
    ]
    spans = {
        row.doc_id: row.spans
        for row in find_repeated_spans(
            create_documents_df(spark, documents).coalesce(1)
        ).collect()
    }
    size = len(passage.encode())
    assert (
        spans.keys() == {2, 3}
        and spans[3] == [(0, size + 128)]
        and len(spans[2]) == len(markers) - 1
    )
    assert all(
        start <= n * (size + 64) + 64 and end >= (n + 1) * (size + 64)
        for n, (start, end) in enumerate(spans[2])
    )


def test_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()


def test_repeated_bytes_matches_reference_on_stored_documents(spark, medium_dir):
    documents = stored_rows(medium_dir, "documents", "doc_id", "text")
    spans_by_doc = compute_expected_spans(documents, 100)
    expected = []
    for doc_id, text in documents:
        remaining = bytearray(text.encode())
        spans = spans_by_doc[doc_id]
        size = len(remaining)
        for start, end in reversed(spans):
            del remaining[start:end]
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert sorted(collect_rows(repeated_bytes(spark, medium_dir))) == sorted(expected)
