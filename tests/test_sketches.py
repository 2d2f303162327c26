"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from forecourt.functions.expected_sql import LIST_PRICE, PARSED_SALES
from forecourt.reports import sketches
from forecourt.schema import RAW_SALES
from forecourt.sources.warehouse import read_table
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_buyer_estimates_are_within_five_percent(spark, tables):
    sql = f"""SELECT brand, year(date), count(*), count(DISTINCT phone)
              FROM {PARSED_SALES} GROUP BY ROLLUP (1, 2) HAVING count(*) > 0"""
    exact_counts = {row[:3]: row[3] for row in collect_rows(run_sql(tables, sql))}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(sketches.approx_buyers_by_brand_year(spark, tables))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=1)


def test_buyer_sketches_from_separate_loads_are_mergeable(spark, awkward_dir):
    sales_df = read_table(spark, awkward_dir, RAW_SALES)
    first_df, second_df = (
        sketches.sketch_buyers(sales_df.filter(predicate))
        for predicate in ("id < 200", "id >= 200")
    )
    full_df = sketches.sketch_buyers(sales_df)
    assert_same_rows(
        sketches.estimate_buyers(first_df.union(second_df)),
        sketches.estimate_buyers(full_df),
    )


def test_quantiles_are_observed_list_prices_within_rank_tolerance(spark, tables):
    sql = f"SELECT brand, year(date), list_sort(list({LIST_PRICE})) FROM {PARSED_SALES} GROUP BY ALL"
    prices_by_group = {
        (brand, year): prices
        for brand, year, prices in collect_rows(run_sql(tables, sql))
    }
    actual = collect_rows(sketches.approx_list_price_quantiles(spark, tables))
    assert len(actual) == len(prices_by_group)
    for brand, year, count, *quantiles in actual:
        prices = prices_by_group[brand, year]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip(
            sketches.QUANTILES.values(), quantiles, strict=True
        ):
            lo_rank = bisect_left(prices, price)
            hi_rank = bisect_right(prices, price)
            assert (
                lo_rank < hi_rank
                and lo_rank / count <= probability + 0.01
                and hi_rank / count >= probability - 0.01
            )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, tables
):
    sql = """SELECT column_name, value, count(*)
             FROM (UNPIVOT raw_sales ON phone, person_name, auto INTO NAME column_name VALUE value)
             GROUP BY ALL"""
    exact_counts = {row[:2]: row[2] for row in collect_rows(run_sql(tables, sql))}
    sale_count = sum(exact_counts.values()) / 3
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(sketches.approx_frequent_values(spark, tables))
    }
    assert {
        value for value, count in exact_counts.items() if count >= sale_count / 1000
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert (
            exact_counts[value]
            >= sale_count / 2000
            >= abs(estimate - exact_counts[value])
        )
