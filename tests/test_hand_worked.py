"""Test analyses, data quality checks and audits on small synthetic tables against hand-computed results.

The rows cover ties, nulls, half-cent rounding and boundary values.
"""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

from forecourt.jobs import JOBS
from forecourt.schema import (
    BRANDS,
    COLOR_LIST,
    COLORS,
    COUNTRIES,
    CUSTOMERS,
    FACTS,
    MODELS,
    RAW_SALES,
    SALE_FEED,
    SALE_TEXTS,
)
from tests.support import line, collect_rows, sale, write_tables


def stored(*rows: tuple) -> list[tuple]:
    return [(*row, None) for row in rows]


SAMPLE_TABLES = {
    COUNTRIES: stored((1, "North"), (2, "South")),
    BRANDS: stored((1, "Aa", 1), (2, "Bb", 1), (3, "Cc", 2)),
    MODELS: stored(
        (1, 1, "E,", None), (2, 1, "F,", 5), (3, 2, "G,", 5), (4, 3, "H,", 5)
    ),
    COLORS: stored((1, "red"), (2, "teal"), (3, "grey")),
    CUSTOMERS: stored(
        (1, "Ann", "+1234"), (2, "Bo", "+49-5"), (3, "Cy", "+4951"), (4, "Di", "")
    ),
    # Sale, customer, model and color IDs, then price, date and discount. Model 9 is an orphaned foreign key.
    FACTS: stored(
        (1, 1, 1, 1, "10.00", "2021-01-31", 0),
        (2, 1, 2, 1, "10.01", "2021-01-31", 60),
        (3, 1, 3, 2, "30.00", "2022-01-01", 0),
        (4, 2, 1, 2, "20.00", "2022-01-01", 20),
        (5, 3, 2, 1, "20.00", "2022-01-15", 0),
        (6, 2, 9, 1, "5.00", "2021-12-31", 0),
    ),
}

EXPECTED_SAMPLE_RESULTS = {
    "revenue_rollup": [
        (3, "North", "Aa", "E,", 2, 2, 30, 15),
        (3, "North", "Aa", "F,", 2, 2, 30.01, 15.01),
        (3, "North", "Bb", "G,", 1, 1, 30, 30),
        (2, "North", "Aa", None, 4, 3, 60.01, 15),
        (2, "North", "Bb", None, 1, 1, 30, 30),
        (1, "North", None, None, 5, 3, 90.01, 18),
        (0, None, None, None, 5, 3, 90.01, 18),
    ],
    "discount_cost": [
        ("Aa", 2021, 2, 1, 20.01, 35.03, 15.02),
        ("Aa", 2022, 2, 1, 40, 45, 5),
        ("Bb", 2022, 1, 0, 30, 30, 0),
    ],
    "top_models": [
        ("Aa", 2021, 1, 2, "F,", 1, 10.01),
        ("Aa", 2021, 2, 1, "E,", 1, 10),
        ("Aa", 2022, 1, 1, "E,", 1, 20),
        ("Aa", 2022, 2, 2, "F,", 1, 20),
        ("Bb", 2022, 1, 3, "G,", 1, 30),
    ],
    "brand_monthly_trend": [
        ("Aa", "2021-01-01", 2, 10.01, 10.01, None),
        *(
            ("Aa", f"2021-{month:02}-01", 0, None, 10.01, None)
            for month in range(2, 13)
        ),
        ("Aa", "2022-01-01", 2, 20, 20, 9.99),
        ("Bb", "2022-01-01", 1, 30, 30, None),
    ],
    "electric_sales_share": [
        ("North", 2021, 2, 1, 50, 10, 10.01),
        ("North", 2022, 3, 1, 33.33, 20, 25),
    ],
    "color_mix": [
        *[("Aa", "red", 3, 75), ("Aa", "teal", 1, 25), ("Aa", "grey", 0, 0)],
        *[("Bb", "red", 0, 0), ("Bb", "teal", 1, 100), ("Bb", "grey", 0, 0)],
    ],
    "customer_purchase_history": [
        *[(1, 1, 1, None, None, 10), (2, 1, 2, 0, 1, 20.01), (3, 1, 3, 335, 2, 50.01)],
        *[(6, 2, 1, None, None, 5), (4, 2, 2, 1, 9, 25), (5, 3, 1, None, None, 20)],
    ],
    "brand_switching": [("Aa", "Aa", 1, 50), ("Aa", "Bb", 1, 50)],
    "cohort_retention": [
        (2021, 0, 2, 2, 100, 25.01),
        (2021, 1, 2, 2, 100, 50),
        (2022, 0, 1, 1, 100, 20),
    ],
    "sales_by_dial_code": [
        ("+1", "North", 1, 3, 50.01),
        ("+49", "North", 1, 1, 20),
        ("other", "North", 1, 1, 20),
    ],
    "unused_dimension_rows": [
        *[
            ("shop_customers", 4, "Di"),
            ("shop_colors", 3, "grey"),
            ("shop_models", 4, "H,"),
        ],
        *[("shop_brands", 3, "Cc"), ("shop_countries", 2, "South")],
    ],
}

TABLES_WITH_TYPOS = {
    **SAMPLE_TABLES,
    RAW_SALES: [
        sale(1, "Aa E,  red , used", price="0.01"),
        sale(2, "Aa E, RED", price="0.01"),
        sale(3, "Aa E, red", price="0"),
        sale(4, "Aa E, red", price="0.04"),
        sale(5, "Ab"),
    ],
}

CASES = {
    **{name: (SAMPLE_TABLES, rows) for name, rows in EXPECTED_SAMPLE_RESULTS.items()},
    "check_not_null": (
        {
            SALE_FEED: [
                line(1, sale(None, "", discount=None, gasoline_consumption=None), 7)
            ]
            * 2
        },
        [(1, "id", 7), (1, "discount", 7)],
    ),
    "check_primary_key": (
        {
            RAW_SALES: [sale(1), sale(2), sale(3)],
            SALE_FEED: [
                line(1, sale(1)),
                line(1, sale(1)),
                line(2, sale(2, brand_origin="")),
                line(3, sale(None)),
            ],
        },
        [(1, 1, 2, 1), (2, 1, 1, 2), (None, 0, 1, 1)],
    ),
    "check_unique": (
        {
            COLORS: stored((7, ""), (4, ""), (1, "red"), (2, "Red")),
            MODELS: stored((1, 1, "E", 5), (2, 2, "E", 5)),
        },
        [("shop_colors", 4, 4, 2), ("shop_colors", 7, 4, 2)],
    ),
    "check_foreign_key": (
        {**SAMPLE_TABLES, BRANDS: stored((1, "Aa", 1), (3, "Cc", 8))},
        [
            ("shop_brands", "country_id", 3, 8),
            ("shop_models", "brand_id", 3, 2),
            ("shop_sales", "model_id", 6, 9),
        ],
    ),
    "check_range": (
        {
            RAW_SALES: [
                *(
                    sale(n, price=price)
                    for n, price in enumerate(["0.01", "9999999.99", "10000000"])
                ),
                sale(3, price="0", discount="-0.1"),
            ]
        },
        [
            ("raw_sales", 2, "price", 10_000_000),
            ("raw_sales", 3, "price", 0),
            ("raw_sales", 3, "discount", -0.1),
        ],
    ),
    "check_column_types": (
        {
            SALE_TEXTS: [
                (1, *sale(" 007 ", price=".5", discount="", date="2020-02-29")),
                (2, *sale(None, price="", discount="99.95", date="2021-02-29")),
            ]
        },
        [
            (2, "price", "", "format"),
            (2, "discount", "99.95", "overflow"),
            (2, "date", "2021-02-29", "format"),
        ],
    ),
    "check_max_length": (
        {
            RAW_SALES: [sale(1, person_name="𠬽" * 100 + "  ", phone="7" * 50 + "\t")],
            COLOR_LIST: [(1, None), (2, "c" * 30), (3, " " + "c" * 30)],
        },
        [("raw_sales", 1, "phone", 51, 50), ("color_list", 3, "name", 31, 30)],
    ),
    "unmatched_sales": (
        TABLES_WITH_TYPOS,
        [(2, "Aa", "RED", 0.01, "color"), (5, "Ab", "", 100, "both")],
    ),
    "missing_lookup_values": (
        TABLES_WITH_TYPOS,
        [
            ("brand", "Ab", 1, 100, "Aa"),
            ("color", "RED", 1, 0.01, "red"),
            ("color", "", 1, 100, None),
        ],
    ),
    "reconcile_brand_year": (
        TABLES_WITH_TYPOS,
        [("Aa", 2022, 4, 1, 1, 2, 0.02, 0.03), ("Ab", 2022, 1, 1, 0, 0, 100, None)],
    ),
    "phone_name_conflicts": (
        {
            RAW_SALES: [
                *(
                    sale(n, phone="", person_name=name)
                    for n, name in enumerate("azAAz")
                ),
                sale(9),
            ]
        },
        [("", 3, 5, "a", "z", 4)],
    ),
    "model_consumption_conflicts": (
        {
            RAW_SALES: [
                *(
                    sale(n, gasoline_consumption=c)
                    for n, c in enumerate([7, None, 5, 5, None])
                ),
                sale(9, "Z"),
            ],
        },
        [("Aa", "Bb,", 3, 5, 2, 7, None)],
    ),
    "brand_origin_audit": (
        {
            **SAMPLE_TABLES,
            RAW_SALES: [
                *(
                    sale(n, brand_origin=origin)
                    for n, origin in enumerate(["North", "north", None])
                ),
                sale(3, date="2020-02-29"),
                sale(4, "Zz E, red"),
            ],
        },
        [
            ("Aa", "north", "North", 1, "2022-01-15", "2022-01-15"),
            ("Aa", None, "North", 2, "2020-02-29", "2022-01-15"),
        ],
    ),
    "price_outliers": (
        {
            RAW_SALES: [
                sale(n, price=p)
                for n, p in enumerate(["0", "9.99", "10", "30", "40", "90", "90.01"])
            ]
        },
        [(1, "Aa", "Bb,", 2022, 9.99, 30), (6, "Aa", "Bb,", 2022, 90.01, 30)],
    ),
    "profile_raw_columns": (
        {
            RAW_SALES: [
                sale(1),
                sale(2, "", gasoline_consumption=None),
                sale(3, person_name="𠬽" * 7),
            ]
        },
        [
            *[
                ("id", 3, 0, 3, 1, None),
                ("auto", 3, 0, 2, 2, 10),
                ("gasoline_consumption", 3, 1, 1, 2, None),
            ],
            *[
                ("price", 3, 0, 1, 3, None),
                ("date", 3, 0, 1, 3, None),
                ("person_name", 3, 0, 2, 2, 7),
            ],
            *[
                ("phone", 3, 0, 1, 3, 11),
                ("discount", 3, 0, 1, 3, None),
                ("brand_origin", 3, 3, 0, 0, None),
            ],
        ],
    ),
    "buyer_identity_groups": (
        {
            RAW_SALES: [
                sale(n, phone=buyer[0], person_name=buyer[1:])
                for n, buyer in enumerate(
                    ["3b", "1a", "2a", "2b", "3", "4", "4c", "xa", "xc"]
                )
            ]
        },
        [("1", 0, 3, 5), ("2", 0, 3, 5), ("3", 0, 3, 5), ("4", 5, 1, 2)],
    ),
    "revenue_by_area_code": (
        {
            RAW_SALES: [
                sale(n, phone=phone)
                for n, phone in enumerate(
                    ["+1-014-4874", "+1-014-0 x2", "+1 (014) 034-4874", "034-4874", ""]
                )
            ]
        },
        [("+1", "014", 2, 200), ("other", "other", 3, 300)],
    ),
    "customer_car_pages": (
        {RAW_SALES: [sale(-n, str(n), person_name="") for n in range(101)]},
        [("", 1, 100, ", ".join(map(str, range(100, 0, -1)))), ("", 2, 1, "0")],
    ),
}


def plain(value):
    return (
        float(value)
        if isinstance(value, Decimal)
        else str(value) if isinstance(value, date) else value
    )


def test_jobs_match_hand_computed_results(spark, tmp_path, check_each):
    def assert_job_output(job_name: str) -> None:
        tables, expected = CASES[job_name]
        rows = collect_rows(
            JOBS[job_name](spark, write_tables(tmp_path / job_name, tables))
        )
        assert Counter(tuple(map(plain, row)) for row in rows) == Counter(expected)

    check_each(assert_job_output, CASES)


def test_functional_dependencies_report_minimum_rows_to_remove(spark, tmp_path):
    sales = [
        sale(n, phone=p, brand_origin=o)
        for n, (p, o) in enumerate(zip("1112", [None, None, "x", "y"]))
    ]
    rows = collect_rows(
        JOBS["functional_dependencies"](
            spark, write_tables(tmp_path, {RAW_SALES: sales})
        )
    )
    metrics = {row[:2]: row[2:] for row in rows}
    assert len(metrics) == 42
    assert (metrics["phone", "brand_origin"], metrics["brand_origin", "phone"]) == (
        (2, 1, 1),
        (3, 0, 0),
    )
