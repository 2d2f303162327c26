"""Test SimHash fingerprints against a reference implementation, and groups against an all-pairs comparison."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from forecourt.llm.hamming import find_spanning_edges
from forecourt.llm.pigeonhole import (
    SearchPlan,
    allocate_thresholds,
    unpack_bits,
    group_bits,
    choose_part_count,
    split_part,
    extract_part_values,
)
from forecourt.llm.queries import simhash_groups
from forecourt.llm.simhash import find_near_duplicate_groups, remove_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    stored_rows,
    create_df,
    tokenize_words,
)
from tests.support import collect_rows


def plain_fingerprint(text) -> int:
    words = tokenize_words(text)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 4, 0) + bool(words))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    ).tolist()


def compute_component_roots(node_count, edges):
    parents = list(range(node_count))

    def find_root(node):
        return node if parents[node] == node else find_root(parents[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(node_count)]


def generate_skewed_fingerprints() -> np.ndarray:
    """Generate random walks with low variance in the lowest 20 bits and steps near the Hamming threshold."""
    rng, fingerprints = np.random.default_rng(0), []
    for n in range(3000):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 7), replace=False)
        )
        fingerprints.append(
            fingerprints[-1] ^ flip_mask if n % 3 else int(rng.integers(1 << 44)) << 20
        )
    return np.array(fingerprints, np.uint64)


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(1).random((30, 3, 6))
    candidates = [levels for levels in product(range(6), repeat=3) if sum(levels) == 5]
    for cost, thresholds in zip(costs, allocate_thresholds(costs)):
        assert tuple(thresholds + 1) == min(
            candidates, key=lambda levels: cost[range(3), levels].sum()
        )


def test_correlated_bits_share_a_part():
    rng = np.random.default_rng(2)
    bits = (
        np.tile(rng.random((4000, 4)) < 0.5, 16) ^ (rng.random((4000, 64)) < 0.2)
    ).astype(float)
    assert sorted(map(sorted, group_bits(bits.T @ bits, 4000, 4))) == [
        list(range(n, 64, 4)) for n in range(4)
    ]


def test_part_count_decreases_with_corpus_size():
    assert [choose_part_count(size, 4) for size in (0, 10**6, 10**8, 10**11)] == [
        5,
        5,
        3,
        2,
    ]


@pytest.mark.parametrize("parts", [2, 3, 5])
def test_every_near_duplicate_pair_shares_a_bucket(parts):
    fingerprints = generate_skewed_fingerprints()
    bits = unpack_bits(fingerprints)
    groups = group_bits(bits.T.astype(float) @ bits, len(fingerprints), parts)
    counts = {
        subpart: np.bincount(extract_part_values(bits, subpart), minlength=2048)
        for g in groups
        for subpart in split_part(g)
    }
    # Simulate 1,000 times as many fingerprints with the same distribution.
    plan = SearchPlan.of(
        4,
        1000 * len(fingerprints),
        groups,
        {subpart: 1000 * n for subpart, n in counts.items()},
    )
    thresholds = plan.thresholds(bits)
    assert ((thresholds + 1).sum(axis=1) == 5).all() and len(
        np.unique(thresholds, axis=0)
    ) > 1

    entries = {is_probe: [set() for _ in fingerprints] for is_probe in (False, True)}
    for is_probe, rows, buckets in plan.buckets(fingerprints):
        for row, bucket in zip(rows.tolist(), buckets.tolist()):
            entries[is_probe][row].add(bucket)
    assert all(
        entries[False][low] & entries[True][high]
        for low, high in find_near_duplicate_pairs(fingerprints)
    )


def test_tiled_bucket_edges_yield_same_components_as_all_pairs(big_spark):
    values = generate_skewed_fingerprints()
    fingerprints_df = create_df(
        big_spark,
        enumerate(values.view(np.int64).tolist()),
        "id long, fingerprint long",
    )
    edges = collect_rows(find_spanning_edges(fingerprints_df, 4, tile_side=100))
    assert compute_component_roots(len(values), edges) == compute_component_roots(
        len(values), find_near_duplicate_pairs(values)
    )


def test_handles_edge_cases_and_large_duplicate_group(spark):
    long_text = generate_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} end",
        "TWO\n words",
        *[generate_text(2, 50)] * 300,
        generate_text(3, 50),
    ]
    df = create_documents_df(
        spark, [*enumerate(texts), (0, None), (9, texts[9]), (None, "x")]
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = list(
        zip(
            range(len(texts)),
            fingerprints,
            compute_component_roots(
                len(texts), find_near_duplicate_pairs(fingerprints)
            ),
        )
    )
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in collect_rows(find_near_duplicate_groups(df))
    ]
    assert sorted(actual) == sorted([*expected, expected[0], expected[9]])

    deduplicated_df = remove_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [
        doc_id for (doc_id,) in collect_rows(deduplicated_df.sort("doc_id"), "doc_id")
    ] == [None, 0, 0, 3, 4, 5, 6, 7, 10, 310]


def test_empty_table(spark):
    assert remove_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_simhash_groups_match_reference_on_stored_documents(spark, medium_dir):
    ids, texts = zip(*sorted(stored_rows(medium_dir, "documents", "doc_id", "text")))
    fingerprints = list(map(plain_fingerprint, texts))
    roots = compute_component_roots(len(ids), find_near_duplicate_pairs(fingerprints))
    expected = [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(ids, fingerprints, roots)
    ]
    assert sorted(collect_rows(simhash_groups(spark, medium_dir))) == expected
