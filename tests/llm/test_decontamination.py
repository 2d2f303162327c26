"""Test suffix-array matching against a brute-force search on synthetic benchmarks."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.decontamination import (
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from forecourt.llm.queries import benchmark_overlap
from forecourt.llm.suffix_array import SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    stored_rows,
    create_df,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import collect_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, "item_id long, text string")
    )


def compute_expected_contamination(documents, items, ngram_size):
    """Yield each document's ID, word count, matched word count and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text, WORD_PATTERN)
        for start in range(max(len(words) - ngram_size, 0) + bool(words)):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    for doc_id, text in documents:
        words = tokenize_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), matched_item_ids


def generate_small_vocab_text(rng, num_words):
    return "".join(
        rng.choice(["a", "B", "é", "7"]) + rng.choice([" ", ", ", "_", "\n"])
        for _ in range(num_words)
    )


@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffixes_are_sorted_up_to_separator(values):
    symbols = [*values, 0]
    suffixes = [
        symbols[start : symbols.index(0, start)]
        for start in SuffixArray(np.array(symbols)).order
    ]
    assert suffixes == sorted(
        symbols[n : symbols.index(0, n)] for n, value in enumerate(values) if value
    )


def test_contamination_matches_brute_force_across_blocks(big_spark):
    rng = random.Random(4)
    items = [
        (n, generate_small_vocab_text(rng, rng.choice([4, 5, 6, 12])))
        for n in range(14)
    ]
    items += [
        items[0],
        (1, "two Words"),
        (None, "x"),
        (20, None),
        (21, "?!"),
        (22, "z " * 300),
    ]
    texts = [
        *(generate_small_vocab_text(rng, rng.randrange(200)) for _ in range(40)),
        *EDGE_CASE_TEXTS,
        "z " * 100_000,
        "two",
        "words",
    ]
    documents = list(enumerate(texts))
    contamination_df = find_contamination(
        create_documents_df(big_spark, documents * 2),
        create_benchmark_df(big_spark, items),
        6,
        400,
    )
    actual = [
        (r.doc_id, r.n_words, r.n_hit, {match.item_id for match in r.matches})
        for r in contamination_df.collect()
    ]
    assert sorted(actual) == list(compute_expected_contamination(documents, items, 6))


def test_finds_longest_match_for_each_suffix(spark):
    rng = random.Random(5)
    items = [(n, generate_small_vocab_text(rng, 9) + "unseen a") for n in range(4)]
    documents = [(n, generate_small_vocab_text(rng, 60)) for n in range(9, 0, -1)]
    first_occurrences = {}
    for doc_id, text in sorted(documents):
        words = tokenize_words(text, WORD_PATTERN)
        for start in range(len(words)):
            for end in range(start + 1, len(words) + 1):
                first_occurrences.setdefault(
                    tuple(words[start:end]), (end - start, doc_id, start)
                )
    expected = []
    for item_id, text in items:
        words = tuple(tokenize_words(text, WORD_PATTERN))
        for start in range(len(words)):
            if candidates := [
                first_occurrences[words[start:end]]
                for end in range(12)
                if words[start:end] in first_occurrences
            ]:
                expected.append((item_id, start, *max(candidates)))
    matches_df = find_longest_matches(
        create_documents_df(spark, [*documents, (None, "unseen"), (10, None)]),
        create_benchmark_df(spark, items),
    )
    assert sorted(collect_rows(matches_df)) == expected


def test_removes_only_rows_with_full_ngram_match(spark):
    item_words = generate_text(1, 30).split()
    contaminated_text = f"{generate_text(2, 5)} {' '.join(item_words[3:15])}"
    near_miss = " ".join(item_words[:9])
    docs_df = create_documents_df(
        spark,
        [
            (1, contaminated_text),
            (1, "clean"),
            (None, contaminated_text),
            (None, near_miss),
            (2, None),
            (2, None),
        ],
    )
    benchmark_df = create_benchmark_df(spark, [(7, " ".join(item_words))])
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(collect_rows(clean_df, "doc_id", "text"), key=str) == [
        (1, "clean"),
        (2, None),
        (2, None),
        (None, near_miss),
    ]
    contamination_df = find_contamination(docs_df, benchmark_df).filter(
        "n_hit > 0 AND doc_id = 1"
    )
    assert collect_rows(contamination_df, "matches") == [
        ([{"start": 5, "end": 17, "item_id": 7}],)
    ]
    assert collect_rows(contamination_df.select("longest.*")) == [(12, 5, 7, 3)]


def test_empty_tables(spark):
    assert (
        remove_contaminated(
            create_documents_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
    ).isEmpty()


def test_benchmark_overlap_matches_brute_force_on_stored_documents(spark, medium_dir):
    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    documents = stored_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (*doc_stats, len(item_ids), hash_item_ids(item_ids), bool(item_ids))
        for *doc_stats, item_ids in compute_expected_contamination(
            documents, stored_rows(medium_dir, "benchmark", "item_id", "text"), 10
        )
    ]
    assert any(row[-1] for row in expected)
    rows = collect_rows(benchmark_overlap(spark, medium_dir))
    assert sorted(row[:6] for row in rows) == sorted(expected)
    assert all(10 <= row[6] <= row[2] if row[2] else row[6] is None for row in rows)
