"""Test syncmer anchors against a reference implementation, and the similarity and alignment built on them."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from forecourt.llm.syncmers import (
    align_passages,
    anchors,
    fingerprint,
    jaccard_similarity,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_rows


def chained_hash(values: list[int]) -> int:
    """Reproduce Spark's xxhash64 over multiple longs, using each hash as the seed for the next value."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value.to_bytes(8, "little"), state)
    return state - (state >> 63 << 64)


def compute_expected_anchors(words: list[str], k: int, s: int) -> list[dict]:
    padded = (
        [0] * (k - 1)
        + [xxh64_intdigest(word.encode(), 42) for word in words]
        + [0] * (k - 1)
    )
    expected = []
    for start in range(len(words) + k - 1 if words else 0):
        kmer = padded[start : start + k]
        smer_hashes = [chained_hash(kmer[n : n + s]) for n in range(k - s + 1)]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            expected.append({"position": start - (k - 1), "hash": chained_hash(kmer)})
    return expected


@pytest.mark.parametrize(("k", "s"), [(5, 2), (9, 3)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, k, s):
    cases = {
        None: [],
        "": [],
        " \n": [],
        "x": ["x"],
        "a" * 30 + " 文字": ["a" * 24, "a" * 6, "文", "字"],
    }
    cases |= {
        text: text.split()
        for text in [generate_text(1, 3), generate_text(2, 20_000), "la " * 40]
    }
    df = create_documents_df(spark, enumerate(cases)).select(
        "text", anchors("text", k, s), fingerprint("text", k, s)
    )
    for text, actual_anchors, hex_fingerprint in collect_rows(df):
        assert actual_anchors == compute_expected_anchors(cases[text], k, s)
        assert hex_fingerprint == " ".join(
            f"{anchor['hash'] % 2**64 >> 32:X}" for anchor in actual_anchors
        )
        assert all(
            b["position"] - a["position"] <= k - s
            for a, b in zip(actual_anchors, actual_anchors[1:])
        )
        assert bool(actual_anchors) == bool(cases[text])
    assert not any(
        node in get_query_plan(df) for node in ("EvalPython", "MapIn", "Exchange")
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    a = generate_text(1, 600)
    b = generate_text(2, 300)
    c = generate_text(3, 300)
    pairs = [
        (a, a),
        (a, a.replace(" ", "\n ")),
        (None, ""),
        (f"{a} {b}", f"{c} {a}"),
        (a, b),
        ("", a),
        ("x", "y"),
    ]
    df = create_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, first string, second string",
    )
    scores = sorted(
        collect_rows(
            df.select(
                "n", jaccard_similarity(fingerprint("first"), fingerprint("second"))
            )
        )
    )
    assert [score for _, score in scores] == [
        1,
        1,
        1,
        pytest.approx(0.5, abs=0.05),
        0,
        0,
        0,
    ]


def test_aligns_reordered_passages(spark):
    a, b = generate_text(1, 50), generate_text(2, 80)
    reordered = (1, f"{a} {generate_text(3, 20)} {b}", f"{b} {generate_text(4, 7)} {a}")
    pairs_df = create_df(
        spark,
        [reordered, reordered, (2, a, b), (3, None, a)],
        "pair_id int, text string, other_text string",
    )
    first, second = sorted(align_passages(with_conflicting_columns(pairs_df)).collect())
    assert (
        first.pair_id,
        first.other_start - first.start,
        second.other_start - second.start,
    ) == (1, 87, -70)
    assert first.start <= 2 and 46 <= first.words <= 50 and 76 <= second.words <= 80
    assert align_passages(pairs_df.filter(lit(False))).isEmpty()
