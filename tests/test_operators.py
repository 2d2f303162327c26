"""Tests that operators match brute-force results and distribute hot keys across partitions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from functools import cache
from itertools import accumulate, product
from random import Random
from statistics import median_low

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from forecourt.operators.components import connected_components
from forecourt.operators.groups import first_per_key, last_per_key, lower_median
from forecourt.operators.joins import (
    anti_join,
    is_broadcastable,
    lookup_join,
    prefilter_by_keys,
)
from forecourt.operators.sequences import (
    Lead,
    GroupSum,
    Lag,
    RunningSum,
    concat_ordered_by_key,
    with_row_numbers,
    with_window_measures,
)
from forecourt.operators.skew import plan_slices
from forecourt.operators.spelling import with_nearest_name
from tests.support import (
    assert_same_rows,
    create_df_from_columns,
    get_query_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return skewed (key, day, id, amount, label) rows: one key has about half, and half of those share a day."""
    rng = Random(1)
    ids = {-(2**63), 2**63 - 1, *(rng.randint(-(2**62), 2**62) for _ in range(3000))}
    return [
        (
            rng.choice(["hot", "hot", "", str(rng.randrange(300))]),
            date(2022, 1, 1) + timedelta(rng.choice([0, rng.randrange(-400, 400)])),
            event_id,
            rng.randrange(-50, 100),
            rng.choice([None, "", "a", "b"]),
        )
        for event_id in ids
    ]


def create_events_df(session, events):
    return create_df_from_columns(
        session, **dict(zip(("key", "day", "id", "amount", "label"), zip(*events)))
    )


def group_events_by_key(events) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for event in sorted(events, key=lambda event: event[:3]):
        groups[event[0]].append(event)
    return groups


def test_slices_preserve_order_and_have_bounded_size(big_spark, events):
    df = create_events_df(big_spark, events)
    slice_plan = plan_slices(df, ["key"], ["day", "id"])
    sliced_rows = sorted(
        collect_rows(df.select("key", "day", "id", slice_plan.slice_number()))
    )
    slices = [(key, slice_number) for key, _, _, slice_number in sliced_rows]
    assert slices == sorted(slices)
    assert max(Counter(slices).values()) < len(events) / 12


@pytest.mark.parametrize("session", ["spark", "big_spark"])
def test_window_measures_match_brute_force(request, session, events):
    df = create_events_df(request.getfixturevalue(session), events)
    slice_plan = plan_slices(df, ["key"], ["day", "id"])
    assert bool(slice_plan.cuts) == (session == "big_spark")
    measures = {
        "so_far": RunningSum("amount"),
        "in_all": GroupSum("amount"),
        "before": Lag("label"),
        "after": Lead("label"),
    }

    expected = set()
    for group in group_events_by_key(events).values():
        _, _, ids, amounts, labels = zip(*group)
        totals = [sum(amounts)] * len(ids)
        expected |= set(
            zip(ids, accumulate(amounts), totals, (None, *labels), (*labels[1:], None))
        )
    actual = collect_rows(
        with_window_measures(df, slice_plan, **measures), "id", *measures
    )
    assert len(actual) == len(events) and set(actual) == expected


@pytest.mark.parametrize("session", ["spark", "big_spark"])
def test_rows_are_numbered_without_gaps(request, session, events):
    df = create_events_df(request.getfixturevalue(session), events)
    numbered_df = with_row_numbers(df, ["id"], "number", after=2**40)
    ids = sorted(event[2] for event in events)
    assert sorted(collect_rows(numbered_df, "number", "id")) == list(
        enumerate(ids, 2**40 + 1)
    )


@pytest.mark.parametrize("session", ["spark", "big_spark"])
def test_ordered_concat_preserves_value_order_and_sorts_by_key(
    request, session, events
):
    labelled = [event for event in events if event[4] is not None]
    df = create_events_df(request.getfixturevalue(session), labelled)
    concatenated_df = concat_ordered_by_key(
        df, plan_slices(df, ["key"], ["day", "id"]), "label", "|"
    )
    expected = [
        (key, "|".join(event[4] for event in group))
        for key, group in group_events_by_key(labelled).items()
    ]
    assert collect_rows(concatenated_df) == expected


def test_first_and_last_per_key_return_complete_rows(spark, events):
    df = create_events_df(spark, events)
    groups = group_events_by_key(events).values()
    assert set(collect_rows(first_per_key(df, ["key"], ["day", "id"]))) == {
        group[0] for group in groups
    }
    assert set(collect_rows(last_per_key(df, ["key"], ["day", "id"]))) == {
        group[-1] for group in groups
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(big_spark, how):
    keys = [1] * 400 + [2] * 200 + [None] * 200 + list(range(3, 200))
    skewed_df = create_df_from_columns(big_spark, key=pa.array(keys, pa.int32()))
    dim_df = create_df_from_columns(
        big_spark, key=[1, None, 2**40, *range(50, 250)]
    ).withColumn("value", F.hash("key"))
    joined_df = lookup_join(skewed_df, dim_df, ["key"], how)
    assert "_salt" in get_query_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(dim_df, "key", how))


def test_salting_distributes_identical_rows_across_partitions(big_spark):
    session = big_spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    skewed_df = session.range(0, 900_000, 1, 32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(skewed_df, session.range(900_000).toDF("key"), ["key"])
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 900_000 and max(partition_sizes) < 300_000


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_small_batch_prefilters_large_table_before_shuffle(spark):
    stored_df = spark.range(5_000_000)
    batch_df = spark.range(4_999_998, 5_000_002)
    assert is_broadcastable(batch_df) and not is_broadcastable(stored_df)
    new_rows_df = anti_join(batch_df, stored_df, ["id"])
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(new_rows_df)
    assert sorted(collect_rows(new_rows_df)) == [(5_000_000,), (5_000_001,)]


def test_small_batch_id_range_is_pushed_down_to_scan(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    session.range(10_000).write.parquet(str(tmp_path / "stored"))
    stored_df = session.read.parquet(str(tmp_path / "stored"))
    assert "GreaterThanOrEqual(id,9998)" in get_query_plan(
        anti_join(session.range(9998, 10_002), stored_df, ["id"])
    )
    assert anti_join(session.range(0), stored_df, ["id"]).isEmpty()


def test_non_broadcastable_batch_prefilters_table_before_shuffle(big_spark, tmp_path):
    big_spark.range(1_000_000).write.parquet(str(tmp_path / "stored"))
    stored_df = big_spark.read.parquet(str(tmp_path / "stored"))
    batch_df = big_spark.range(0, 400_000, 100).union(
        big_spark.range(600_000, 1_000_100, 100)
    )
    filtered_df = prefilter_by_keys(stored_df, batch_df, ["id"])
    assert 8000 <= filtered_df.count() < 10_000
    assert "GreaterThanOrEqual(id,600000)" in get_query_plan(
        filtered_df
    ) and "SortMergeJoin" not in get_query_plan(filtered_df)
    assert collect_rows(anti_join(batch_df, stored_df, ["id"])) == [(1_000_000,)]


def test_small_lookup_prefilters_large_table_before_aggregation(spark):
    lookup_df = spark.range(5_000_000).groupBy("id").count()
    joined_df = lookup_join(
        spark.range(4_999_999, 5_000_001), lookup_df, ["id"], "left"
    )
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", get_query_plan(joined_df), re.M)
    assert plan_nodes.index("BroadcastHashJoin") < plan_nodes.index("HashAggregate")
    assert sorted(collect_rows(joined_df)) == [(4_999_999, 1), (5_000_000, None)]


@pytest.mark.parametrize("session", ["spark", "big_spark"])
def test_lower_median_is_exact(request, session):
    rng = Random(2)
    groups = {
        size: [
            Decimal(rng.choice([0, 9999, 10000, rng.randrange(-40000, 40000)])) / 100
            for _ in range(size)
        ]
        for size in (*range(1, 30), 1000, 1001)
    }
    keys, prices = zip(
        *((key, price) for key, group in groups.items() for price in group)
    )
    prices = pa.array(prices, pa.decimal128(10, 2))
    df = create_df_from_columns(
        request.getfixturevalue(session), key=keys, price=prices
    )
    actual = collect_rows(lower_median(df, ["key"], "price", band_width=100))
    assert sorted(actual) == [(key, median_low(group)) for key, group in groups.items()]


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = Random(3).sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    components_df = connected_components(
        create_df_from_columns(spark, **dict(zip("ab", zip(*edges))))
    )
    expected = (
        dict.fromkeys(range(1001, 1300), 1000)
        | dict.fromkeys([*range(501, 800), 900], 500)
        | {3: 2}
    )
    assert sorted(collect_rows(components_df)) == sorted(expected.items())


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_nearest_name_matches_brute_force(spark, max_edits):
    texts = [
        "".join(text) for length in range(8) for text in product("aБ𠬽", repeat=length)
    ]
    known_names = ["б", "A𠬽aб", "a𠬽aБ", "𠬽𠬽бaб", "бббaa𠬽a", "aaaaaaaaa"]

    def find_nearest_name(text: str) -> str | None:
        distance, name = min(
            (edits(text.lower(), name.lower()), name) for name in known_names
        )
        return name if distance <= max_edits else None

    result_df = with_nearest_name(
        create_df_from_columns(spark, text=texts),
        create_df_from_columns(spark, name=known_names),
        max_edits,
    )
    assert dict(collect_rows(result_df)) == {
        text: find_nearest_name(text) for text in texts
    }
