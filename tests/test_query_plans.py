"""Tests for physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import inspect
import re

import pytest

from forecourt.jobs import JOBS
from forecourt.operators.constraints import build_violation_conditions
from forecourt.plans.facts import assign_surrogate_keys
from forecourt.plans.load import refusal
from forecourt.reports import flat, listings, normalized
from forecourt.schema import RAW_SALES, SALE_FEED
from forecourt.sources.warehouse import read_table
from tests.support import expected_sql, get_query_plan, collect_rows, run_sql

READ_ONLY_JOBS = [assign_surrogate_keys] + [
    job
    for job in JOBS.values()
    if re.search(
        r"\.(reports\.\w+|checks|audits|lookups|profiles|usage)$", job.__module__
    )
    and "output_dir" not in inspect.signature(job).parameters
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plan_has_no_python_udfs_cross_joins_or_unpartitioned_windows(
    spark, small_dir, job
):
    plan = get_query_plan(job(spark, small_dir))
    assert not re.search("EvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[\w#]+ (ASC|DESC))", plan
    )


@pytest.mark.parametrize(
    "name", ["brand_year_avg_price", "check_foreign_key", "color_mix"]
)
def test_no_broadcast_above_size_threshold(big_spark, small_dir, name):
    assert "Broadcast" not in get_query_plan(JOBS[name](big_spark, small_dir))


@pytest.mark.parametrize(
    "job, pushed, columns",
    [
        (
            flat.raw_monthly_avg_price,
            "GreaterThanOrEqual(date,2022-01-01)",
            ["price", "date"],
        ),
        (
            normalized.monthly_avg_price,
            "LessThanOrEqual(sale_date,2022-12-31)",
            ["price", "sale_date"],
        ),
        (flat.raw_usa_count, "StringStartsWith(phone,+1)", ["phone"]),
        (normalized.usa_customer_count, "StringStartsWith(phone,+1)", ["phone"]),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, job, pushed, columns
):
    plan = get_query_plan(job(spark, small_dir))
    assert pushed in re.search("PushedFilters: (.*)", plan)[1]
    assert re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1]) == columns


@pytest.mark.parametrize(
    "side, pushed", [("IS NULL", "IsNotNull(phone)"), ("IS NOT NULL", "IsNull(phone)")]
)
def test_valid_and_rejected_row_filters_are_pushed_down(spark, small_dir, side, pushed):
    feed_df = read_table(spark, small_dir, SALE_FEED)
    validated_df = feed_df.select(
        "*", refusal(feed_df, "line_id", build_violation_conditions(RAW_SALES.fields))
    )
    assert (
        pushed
        in re.search(
            "PushedFilters: (.*)",
            get_query_plan(validated_df.filter(f"refusal {side}")),
        )[1]
    )


def test_facts_are_aggregated_before_join(spark, small_dir):
    nodes = re.findall(
        r"^\(\d+\) (\w+)",
        get_query_plan(normalized.brand_year_avg_price(spark, small_dir)),
        re.M,
    )
    assert nodes.index("HashAggregate") < nodes.index("BroadcastHashJoin")


@pytest.mark.parametrize(
    "job, key",
    [
        (flat.raw_brand_year_avg_price, ["brand", "year"]),
        (flat.raw_monthly_avg_price, ["month"]),
        (flat.raw_customer_cars, ["person"]),
        (flat.raw_country_price_range, ["brand_origin"]),
        (normalized.brand_year_avg_price, ["brand", "year"]),
        (normalized.monthly_avg_price, ["month"]),
        (normalized.customer_cars, ["person"]),
        (normalized.country_price_range, ["brand_origin"]),
        (listings.sales_register, ["id"]),
    ],
)
def test_report_sort_order_matches_reference_sql(spark, large_dir, job, key):
    assert collect_rows(job(spark, large_dir), *key) == collect_rows(
        run_sql(large_dir, expected_sql(job)), *key
    )
