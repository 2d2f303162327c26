"""Test functional dependency profiling on high-cardinality columns."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random
from statistics import mean

import pytest

from forecourt.operators.skew import MIN_SLICE_ROWS_SETTING, TASK_ROWS_SETTING
from forecourt.quality.profiles import measure_dependencies
from tests.metrics import measured
from tests.support import create_df_from_columns, collect_rows


def counted(determinants: list, dependents: list) -> tuple:
    groups = defaultdict(Counter)
    for determinant, dependent in zip(determinants, dependents):
        groups[determinant][dependent] += 1
    counts = [list(group.values()) for group in groups.values()]
    agreements = [
        sum(n * (n - 1) for n in freqs) / (sum(freqs) * (sum(freqs) - 1))
        for freqs in counts
        if sum(freqs) > 1
    ]
    violations = [sum(freqs) - max(freqs) for freqs in counts]
    return (
        len(counts),
        sum(map(bool, violations)),
        sum(violations),
        pytest.approx(mean(agreements)),
    )


def test_rows_are_not_shuffled_once_per_column_pair(spark):
    session = spark.newSession()
    rng = Random(3)
    row_count = 80_000
    session.conf.set(MIN_SLICE_ROWS_SETTING, 1000)
    session.conf.set(TASK_ROWS_SETTING, 50_000)
    columns = {
        name: [rng.randrange(12) or None for _ in range(row_count)]
        for name in ("shelf", "till")
    }
    columns["card"] = [
        rng.randrange(14_000) if n % 5 else rng.choice([None, 0])
        for n in range(row_count)
    ]
    columns |= {
        name: [rng.randrange(12) for _ in range(row_count)]
        for name in ("hour", "month")
    }
    df = create_df_from_columns(session, **columns).localCheckpoint()
    with measured(session) as metrics:
        actual = collect_rows(measure_dependencies(df, list(combinations(columns, 2))))
    expected = [
        (a, b, *counted(columns[a], columns[b]))
        for a, b in sorted(permutations(columns, 2))
    ]
    assert sorted(actual) == expected
    assert sum(metrics.rows_sent) < 4 * row_count
