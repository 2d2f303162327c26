"""End-to-end tests that run ten sales through both workflows and compare against hand-calculated reports."""

from __future__ import annotations

import pytest

from forecourt.functions.cars import register_sql_functions
from forecourt.plans.workflows import run_flat_workflow, run_warehouse_workflow
from forecourt.schema import SALE_FEED, STORED_TABLES
from forecourt.sources.catalog import Catalog
from forecourt.sources.literals import create_literal_df, create_seed_lists
from forecourt.sources.warehouse import Warehouse
from tests.support import line, collect_rows

# Sample sales, one per line; an empty field is null. Customer names and phone numbers are synthetic.
SALES_TEXT = """\
1|Tesla Model X, red||71164.60|2019-02-20|John Smith|+1-555-123-4567|0|USA
2|BMW F80, blue|8.3|45032.40|2022-10-04|Maria Garcia|+1-555-234-5678|0|Germany
3|Tesla Model Y, grey||53533.13|2022-07-24|David Brown|+1-555-345-6789|0|USA
4|Audi A3, blue|5.7|26491.50|2022-03-15|Emma Wilson|+49-155-123456|0|Germany
5|Hyundai Elantra, red|5.0|42584.06|2022-05-29|James Miller|+82-10-1234-5678|0|South Korea
6|Lada Vesta, grey|7.3|11243.44|2022-01-15|Ivan Petrov|+7-916-123-4567|20|Russia
7|Tesla Model 3, white||42102.70|2022-08-30|Sarah Johnson|+1-555-456-7890|5|USA
8|Kia Rio, black|3.1|21674.40|2022-11-08|Kim Lee|+82-10-2345-6789|0|South Korea
9|Porsche 911, green|12.0|106219.60|2022-12-09|Thomas Weber|+49-155-234567|0|
10|Lada Samara, pink|7.8|9902.40|2022-02-28|Olga Ivanova|+7-916-234-5678|0|Russia
"""
SALES = [
    tuple(value or None for value in text.split("|"))
    for text in SALES_TEXT.splitlines()
]

BRAND_YEAR_PRICES = [
    "Audi|2022|26491.50",
    "BMW|2022|45032.40",
    "Hyundai|2022|42584.06",
    "Kia|2022|21674.40",
    "Lada|2022|10572.92",
    "Porsche|2022|106219.60",
    "Tesla|2019|71164.60",
    "Tesla|2022|47817.92",
]
MONTHLY_PRICES = [
    "1|2022|11243.44",
    "2|2022|9902.40",
    "3|2022|26491.50",
    "5|2022|42584.06",
    "7|2022|53533.13",
    "8|2022|42102.70",
    "10|2022|45032.40",
    "11|2022|21674.40",
    "12|2022|106219.60",
]
SHARED_RANGES = [
    "Russia|14054.30|9902.40",
    "South Korea|42584.06|21674.40",
    "USA|71164.60|44318.63",
]

EXPECTED = {
    "raw_electric_share": ["30.00"],
    "electric_share": ["30.00"],
    "raw_brand_year_avg_price": BRAND_YEAR_PRICES,
    "brand_year_avg_price": BRAND_YEAR_PRICES,
    "raw_monthly_avg_price": MONTHLY_PRICES,
    "monthly_avg_price": MONTHLY_PRICES,
    "raw_customer_cars": sorted(f"{row[5]}|{row[1]}" for row in SALES),
    # Stored model names keep their trailing comma.
    "customer_cars": sorted(f"{row[5]}|{row[1].partition(',')[0]}," for row in SALES),
    # The Porsche sale has a null origin, but the brand lookup table provides its country.
    "raw_country_price_range": [
        "Germany|45032.40|26491.50",
        *SHARED_RANGES,
        "Unknown|106219.60|106219.60",
    ],
    "country_price_range": ["Germany|106219.60|26491.50", *SHARED_RANGES],
    "raw_usa_count": ["4"],
    "usa_customer_count": ["4"],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    return Warehouse(spark, tmp_path_factory.mktemp("example"))


def run_both_workflows(
    warehouse: Warehouse, sales: list[tuple]
) -> dict[str, list[str]]:
    feed_df = create_literal_df(
        warehouse.spark, SALE_FEED, (line(n, row) for n, row in enumerate(sales))
    )
    seeds = create_seed_lists(warehouse.spark)
    report_dfs = run_flat_workflow(warehouse, feed_df, seeds) | run_warehouse_workflow(
        warehouse, feed_df, seeds
    )
    return {
        name: ["|".join(map(str, row)) for row in collect_rows(df)]
        for name, df in report_dfs.items()
    }


@pytest.fixture(scope="module")
def reports(warehouse) -> dict[str, list[str]]:
    return run_both_workflows(warehouse, SALES)


@pytest.mark.parametrize("name", EXPECTED)
def test_written_report_has_expected_rows_in_order(reports, name):
    assert reports[name] == EXPECTED[name]


def test_raw_and_normalized_reports_differ_for_repeat_customer_and_second_color(
    spark, out
):
    new_sale = (
        "11",
        "BMW F80, red",
        "8.3",
        "10",
        "2022-10-05",
        "John Smith",
        "+1-555-123-4567",
        "0",
        "Unknown",
    )
    reports = run_both_workflows(Warehouse(spark, out), [*SALES, new_sale])
    assert (reports["raw_electric_share"], reports["electric_share"]) == (
        ["27.27"],
        ["30.00"],
    )
    assert (reports["raw_usa_count"], reports["usa_customer_count"]) == (["5"], ["4"])
    assert "John Smith|Tesla Model X, red, BMW F80, red" in reports["raw_customer_cars"]
    assert "John Smith|Tesla Model X,, BMW F80," in reports["customer_cars"]
    assert (
        sum(row.startswith("Unknown") for row in reports["raw_country_price_range"])
        == 2
    )


def test_second_workflow_does_not_duplicate_loaded_rows(warehouse, reports):
    row_counts = {
        table.sql_name: warehouse.read(table).count() for table in STORED_TABLES
    }
    assert row_counts == dict.fromkeys(row_counts, 10) | {
        "car_shop.countries": 4,
        "car_shop.brands": 7,
    }


def test_tables_are_queryable_in_sql_by_unprefixed_names(spark, warehouse, reports):
    Catalog(warehouse, prefix="").create_tables()
    register_sql_functions(spark)
    korean_models_df = spark.sql("""
        SELECT extract_model(auto) FROM raw_data.sales
        JOIN car_shop.brands ON extract_brand(auto) = brands.name
        JOIN car_shop.countries USING (country_id)
        WHERE countries.name = 'South Korea' ORDER BY 1""")
    assert collect_rows(korean_models_df) == [("Elantra,",), ("Rio,",)]
