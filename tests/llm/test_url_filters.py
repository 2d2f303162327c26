"""Test URL classification against a replay of the filter list history. All hosts and lists are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from forecourt.llm.as_of import as_of_join
from forecourt.llm.url_filters import (
    ACTIONS,
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import get_query_plan, collect_rows

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day(offset):
    return (
        None
        if offset is None
        else datetime(2020, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def create_entries_df(spark, rows):
    return create_df(
        spark, [(*row[:3], day(row[3]), day(row[4])) for row in rows], ENTRIES_SCHEMA
    )


def create_captures_df(spark, rows):
    return with_conflicting_columns(
        create_df(
            spark,
            [(n, url, day(fetched_at)) for n, url, fetched_at in rows],
            CAPTURES_SCHEMA,
        )
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "Bad.Test", "block", 1, None),
        ("a", "bad.test", "block", 1, 2),
        ("a", "bad.test", "remove", 5, None),
        ("a", "bad.test", "remove", 7, None),
        ("a", "http://*.bad.test/", "block", 7, 9),
        (None, "bad.test/ok/", "ALLOW", 3, None),
        ("a", "late.test", "block", 4, 4),
        ("a", None, "block", 1, None),
        ("a", "/path", "block", 1, None),
        ("a", "x.test", None, 1, None),
        ("a", "x.test", "unheard of", 1, None),
        ("a", "x.test", "block", None, None),
    ]
    assert sorted(
        collect_rows(
            build_validity_intervals(
                with_conflicting_columns(create_entries_df(spark, entries * 2))
            )
        )
    ) == [
        ("", "bad.test/ok", "allow", day(3), None),
        ("a", "bad.test", "block", day(1), day(5)),
        ("a", "bad.test", "block", day(7), day(9)),
    ]


def test_handles_boundaries_edge_case_urls_and_duplicate_captures(spark):
    entries_df = create_entries_df(
        spark,
        [("a", "bad.test", "block", 1, 5), ("b", "bad.test/ok", "allow", 3, None)],
    )
    cases = [
        ("http://bad.test", 0, False),
        ("http://bad.test", 1, True),
        ("http://bad.test", 5, False),
        (" HTTPS://me:pw@WWW.Bad.Test.:8080/x?y=/ok#z", 4, True),
        ("bad.test:80/okay", 4, True),
        ("http://bad.test/ok/page", 2, True),
        ("http://m.bad.test//ok?x", 3, False),
        ("http://notbad.test/bad.test", 2, False),
        ("http://bad.test@good.test/", 2, False),
        ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 2, True),
        ("http://bad.test", None, False),
        ("", 2, False),
        (None, 2, False),
    ]
    captures_df = create_captures_df(
        spark,
        [(n, url, fetched_at) for n, (url, fetched_at, _) in enumerate(cases)] * 2,
    )
    classified_df = classify_captures(
        captures_df.withColumn("verdict", lit(1)), entries_df
    )
    assert classified_df.columns == [*captures_df.columns, "verdict"]
    expected = [(n, blocked) for n, (_, _, blocked) in enumerate(cases)] * 2
    assert sorted(
        collect_rows(classified_df.select("page_id", "verdict.blocked"))
    ) == sorted(expected)
    allowed_df = drop_blocked(captures_df, entries_df)
    assert allowed_df.columns == captures_df.columns
    assert sorted(collect_rows(allowed_df, "page_id")) == sorted(
        (n,) for n, blocked in expected if not blocked
    )


def test_classification_matches_replay_with_hot_host(big_spark):
    rng = random.Random(1)
    patterns = ["hot.test", "a.hot.test", "hot.test/p", "hot.test/p/q", "cold.test"]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            listed_at,
            rng.choice([None, listed_at + 9]),
        )
        for listed_at in rng.choices(range(100), k=80)
    ]
    host_paths = [
        ("hot.test", "/p/q"),
        ("a.hot.test", "/p"),
        ("hot.test", "/z"),
        ("cold.test", "/p"),
    ]
    captures = [(n, *rng.choice(host_paths), rng.randrange(110)) for n in range(900)]

    def replay_entries(host, path, fetched_at):
        latest = {}
        for entry in sorted(
            entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] is None)
        ):
            domain, _, prefix = entry[1].partition("/")
            if (
                entry[3] <= fetched_at
                and f".{host}".endswith(f".{domain}")
                and path.startswith(f"/{prefix}")
            ):
                latest[entry[:2]] = (
                    len(domain),
                    len(entry[1]),
                    entry[2],
                    entry[0],
                    entry[4] or fetched_at + 1,
                )
        active = [
            entry
            for entry in latest.values()
            if entry[2] != "remove" and fetched_at < entry[4]
        ]
        return (len(active), *max(active)[2:4]) if active else (0, None, None)

    captures_df = create_captures_df(
        big_spark,
        [
            (n, f"https://{host}{path}/{n}", fetched_at)
            for n, host, path, fetched_at in captures
        ],
    )
    classified_df = classify_captures(
        captures_df, create_entries_df(big_spark, entries)
    ).select("page_id", "verdict.*")
    assert sorted(
        collect_rows(classified_df, "page_id", "n_active", "action", "list_name")
    ) == [(n, *replay_entries(*capture)) for n, *capture in captures]


def test_empty_tables(spark):
    single_row_df = create_captures_df(spark, [(None, "http://a.test", 1)])
    empty_df = create_captures_df(spark, [])
    assert (
        drop_blocked(
            single_row_df, create_entries_df(spark, []).drop("expires_at")
        ).count()
        == 1
    )
    assert classify_captures(
        empty_df, create_entries_df(spark, [("a", "a.test", "block", 0, None)])
    ).isEmpty()


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_forward_fills_across_hot_key_slices(spark, strictly_before):
    versions = [("hot", ts, f"v{ts}") for ts in (5, 6, 250)]
    rows = [("hot", n % 300) for n in range(1500)] + [("other", 9)]
    joined_df = as_of_join(
        create_df(spark, rows, "key string, at long"),
        create_df(spark, versions, "key string, at long, value string"),
        ["key"],
        ["at"],
        "value",
        strictly_before,
    )

    def get_latest_value(key, as_of):
        return [
            None,
            *(
                value
                for k, ts, value in versions
                if k == key and ts <= as_of - strictly_before
            ),
        ][-1]

    assert "_slice" in get_query_plan(joined_df)
    assert sorted(collect_rows(joined_df), key=str) == sorted(
        ((*row, get_latest_value(*row)) for row in rows), key=str
    )
