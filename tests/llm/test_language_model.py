"""Test the HMM recursions against brute-force path enumeration, and scores against direct token counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.arrays import sizes_to_offsets
from forecourt.llm.language_model import score_documents, train_language_model
from forecourt.llm.markov import HiddenMarkovModel
from forecourt.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    stored_rows,
    tokenize_words,
)
from tests.support import collect_rows

SEQUENCES = [[1, 0, 3], [2], [3, 3, 0, 1, 2], [0, 1]]
SYMBOLS = np.concatenate(SEQUENCES)
OFFSETS = sizes_to_offsets([len(s) for s in SEQUENCES])


@pytest.fixture
def chain() -> HiddenMarkovModel:
    sample_dirichlet = np.random.default_rng(3).dirichlet
    return HiddenMarkovModel(
        sample_dirichlet([1] * 3),
        sample_dirichlet([1] * 3, 3),
        sample_dirichlet([1] * 4, 3),
    )


def compute_path_probabilities(chain, sequence) -> dict[tuple, float]:
    return {
        path: chain.start[path[0]]
        * math.prod(chain.transitions[transition] for transition in pairwise(path))
        * math.prod(chain.emissions[path, sequence])
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_recursion_sums_over_all_paths(chain):
    expected = [
        math.log10(sum(compute_path_probabilities(chain, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert chain.log10_likelihoods(SYMBOLS, OFFSETS) == pytest.approx(
        expected, abs=1e-12
    )


def test_expected_counts_are_weighted_by_path_posteriors(chain):
    expected = np.zeros(chain.counts_shape)
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(chain, sequence)
        for path, prob in path_probs.items():
            indices = [
                *zip(sequence, path),
                *((4 + a, b) for a, b in pairwise(path)),
                (-1, path[0]),
            ]
            np.add.at(expected, tuple(zip(*indices)), prob / sum(path_probs.values()))
    assert chain.expected_counts(SYMBOLS, OFFSETS, segment=9) == pytest.approx(
        expected, abs=1e-5
    )
    segmented_counts = chain.expected_counts(SYMBOLS, OFFSETS, segment=2)
    assert segmented_counts[:4].sum(axis=1) == pytest.approx(
        np.bincount(SYMBOLS), abs=1e-5
    )
    assert segmented_counts[-1].sum() == pytest.approx(len(SEQUENCES), abs=1e-5)


@pytest.mark.parametrize("segment", [1, 2, 7, 256])
def test_expected_counts_are_independent_of_segment_size(chain, segment):
    offsets = sizes_to_offsets([3, 700, 1, 256, 257, 14])
    symbols = np.random.default_rng(5).integers(4, size=offsets[-1])
    unsegmented_counts = chain.expected_counts(symbols, offsets, segment=700)
    assert chain.expected_counts(symbols, offsets, segment) == pytest.approx(
        unsegmented_counts, rel=1e-4
    )


@pytest.mark.parametrize("bound", [10, 70_000])
def test_max_own_symbols_is_configurable(spark, bound):
    docs_df = create_documents_df(
        spark, enumerate([" ".join(f"w{n}" for n in range(70_000))] * 5)
    )
    model = train_language_model(
        docs_df, 1, passes=1, max_own_symbols=bound, segment_tokens=100
    )
    assert model.vocabulary.own_symbols == bound
    assert model.chain.emissions[0, -bound:] == pytest.approx(1 / 70_001, rel=0.01)


def compute_unigram_stats(text, counts: Counter) -> tuple:
    tokens = [*tokenize_words(text), ""]
    smoothed_total = counts.total() + len(counts) + 1
    return (
        len(tokens),
        sum(t in counts for t in tokens),
        sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens),
    )


def test_edge_case_scores_match_reference_with_rare_word_join(big_spark):
    train_texts = [*(generate_text(n % 7, 30 + n) for n in range(40)), *EDGE_CASE_TEXTS]
    eval_documents = [
        *enumerate(
            [
                *train_texts[:3],
                *EDGE_CASE_TEXTS,
                generate_text(99, 10),
                generate_text(1, 30_000),
            ]
        ),
        (0, "again"),
        (None, "x"),
    ]
    model = train_language_model(
        create_documents_df(big_spark, enumerate(train_texts)),
        3,
        passes=2,
        max_vocabulary=150,
    )
    assert 0 < len(model.vocabulary.words) <= 150 < model.rare_words.count()

    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), ""]
    )
    class_totals = Counter()
    for symbol, count in zip(
        model.vocabulary.symbols(pa.array(list(counts))), counts.values()
    ):
        class_totals[symbol] += count + 1
    dedicated_tokens = {
        "",
        *model.vocabulary.words[: model.vocabulary.own_symbols].to_pylist(),
    }

    def compute_expected_score(text):
        tokens = [*tokenize_words(text), ""]
        state_probs = model.chain.start
        log_likelihood = 0.0
        for token, symbol in zip(tokens, model.vocabulary.symbols(pa.array(tokens))):
            in_class_prob = (
                1
                if token in dedicated_tokens
                else (counts[token] + 1) / (class_totals[symbol] + 1)
            )
            joint = state_probs * model.chain.emissions[:, symbol] * in_class_prob
            state_probs = joint / joint.sum() @ model.chain.transitions
            log_likelihood = log_likelihood + math.log10(joint.sum())
        return log_likelihood

    def sort_key(row):
        return str(row[:2])

    actual = sorted(
        collect_rows(
            score_documents(create_documents_df(big_spark, eval_documents), model)
        ),
        key=sort_key,
    )
    expected = sorted(
        (
            (doc_id, *compute_unigram_stats(text, counts), compute_expected_score(text))
            for doc_id, text in eval_documents
        ),
        key=sort_key,
    )
    assert actual == [pytest.approx(row, abs=1e-5) for row in expected]


def test_empty_tables(spark):
    model = train_language_model(create_documents_df(spark, []), passes=1)
    ((_, n_tokens, n_known, base_score, score),) = collect_rows(
        score_documents(create_documents_df(spark, [(1, "a")]), model)
    )
    assert (n_tokens, n_known, base_score) == (2, 0, 0) and -10 < score < 0
    assert score_documents(create_documents_df(spark, []), model).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    texts = dict(stored_rows(medium_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in [*tokenize_words(texts[doc_id]), ""]
    )
    rows = language_model_scores(spark, medium_dir).collect()
    assert len(rows) == len(texts) and {row.train_tokens for row in rows} == {
        counts.total()
    }
    held_out_rows = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    for row in held_out_rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            compute_unigram_stats(texts[row.doc_id], counts)
        )
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.2 * sum(
        row.n_tokens for row in held_out_rows
    )
