"""Test column expressions against plain Python reference implementations."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forecourt.functions import cars, dates, money, names, phones
from forecourt.functions.text_types import get_cast_error, cast_field
from forecourt.schema import RAW_SALES
from tests.support import create_df_from_columns, collect_rows

# All strings of up to six characters drawn from an ASCII letter, a non-BMP letter, space, comma and tab.
DESCRIPTIONS = [
    "".join(text) for length in range(7) for text in product("a𠬽 ,\t", repeat=length)
]


def parse_expected_description(auto: str) -> tuple:
    words, fields = auto.split(" "), auto.split(",")
    model = " ".join(words[1:-1]) if auto else None
    return words[0], model, fields[1].strip(" ") if len(fields) > 1 else ""


def round_to_cents(value: Fraction) -> Decimal:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value >= 0 else -cents) / 100


def test_description_parsing_matches_reference(spark):
    columns = (
        cars.brand(),
        cars.model_or_null(),
        cars.color(),
        cars.clean_model(),
        cars.word_count(),
    )
    for auto, *actual, clean_model, word_count in collect_rows(
        create_df_from_columns(spark, auto=DESCRIPTIONS).select("auto", *columns)
    ):
        assert tuple(actual) == parse_expected_description(auto)
        assert clean_model == auto.partition(",")[0].partition(" ")[2].strip(" ")
        assert word_count == (auto.count(" ") + 1 if auto else None)


def test_sql_functions_match_reference_and_registration_is_idempotent(spark):
    cars.register_sql_functions(spark)
    cars.register_sql_functions(spark)
    result_df = spark.sql(
        "SELECT auto, extract_brand(auto), extract_model(auto), extract_color(auto) FROM {sales}",
        sales=create_df_from_columns(spark, auto=[None, *DESCRIPTIONS]),
    )
    for auto, *parts in collect_rows(result_df):
        assert tuple(parts) == (
            (None,) * 3 if auto is None else parse_expected_description(auto)
        )


def test_mean_avoids_double_rounding(spark):
    # The true mean is 0.00499975, which `round(avg(price), 2)` turns into 0.01.
    prices_df = spark.range(20_001).selectExpr(
        "CAST(if(id < 10000, 0.01, 0) AS decimal(10,2)) AS price"
    )
    assert prices_df.agg(money.mean("price")).first()[0] == Decimal("0.00")


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(10**10) + 1, 10**10 - 1), min_size=1, max_size=6))
def test_means_and_list_prices_are_exact(spark, cents):
    prices = [Decimal(amount) / 100 for amount in cents]
    sales_df = spark.createDataFrame(
        pa.table({"price": pa.array(prices, pa.decimal128(10, 2))})
    )
    assert sales_df.agg(money.mean("price")).first()[0] == round_to_cents(
        Fraction(sum(cents), 100 * len(cents))
    )

    discounted_df = sales_df.selectExpr(
        "price", "explode(sequence(-999, 999)) AS tenths"
    ).selectExpr("price", "CAST(tenths * 0.1 AS decimal(3,1)) AS discount")
    for price, discount, actual in collect_rows(
        discounted_df.select("*", money.list_price())
    ):
        assert actual == round_to_cents(
            Fraction(price) / (1 - Fraction(discount) / 100)
        )


def test_division_by_zero_returns_null(spark):
    zero_divisor_df = spark.sql("SELECT 5.00 AS price, 100 AS discount, 0L AS none")
    columns = (
        money.list_price(),
        money.percentage("none", "none"),
        money.mean_from_total("price", "none"),
    )
    assert collect_rows(zero_divisor_df.select(*columns)) == [(None, None, None)]


def test_percentage_rounds_half_up(spark):
    shares_df = create_df_from_columns(
        spark, part=[1, 1, 2, 10**17], whole=[800, 3, 3, 10**17]
    )
    actual = {
        str(share)
        for (share,) in collect_rows(
            shares_df.select(money.percentage("part", "whole"))
        )
    }
    assert actual == {"0.13", "33.33", "66.67", "100.00"}


def test_month_index_round_trips_to_month_start(spark):
    days = [date(1, 1, 1), date(1582, 10, 10), date(2020, 2, 29), date(9999, 12, 31)]
    month_starts_df = create_df_from_columns(spark, day=days).select(
        "day", dates.month_start(dates.month_index("day"))
    )
    assert dict(collect_rows(month_starts_df)) == {
        day: day.replace(day=1) for day in days
    }


def test_normalizes_phones_and_extracts_dial_codes(spark):
    # Synthetic phone numbers.
    expected = {
        "+1 (000) 12 x34": ("100012", "+1"),
        "+1000": ("1000", "+1"),
        "+49-0X1": ("490", "+49"),
        "+292": ("292", "+292"),
        "+2920": ("2920", "other"),
        " +1-0": ("10", "other"),
        "+٤٩": ("", "other"),
        "": ("", "other"),
    }
    result_df = create_df_from_columns(spark, phone=list(expected)).select(
        "phone", phones.normalize_phone(), phones.dial_code()
    )
    assert {phone: tuple(rest) for phone, *rest in collect_rows(result_df)} == expected


def test_name_variants_normalize_to_same_value(spark):
    # Variants of a synthetic name.
    variants = ["Zoë d'Arn", "ZOË  DARN", " d’Arn, zoe", "Ｚｏｅ\tdarn"]
    normalized_df = create_df_from_columns(spark, name=variants).select(
        names.sort_words(names.normalize_name("name"))
    )
    assert set(collect_rows(normalized_df)) == {("darn zoe",)}


@pytest.mark.parametrize(
    "column, outcomes",
    [
        (
            "id",
            {
                " +007 ": 7,
                "7.0": "format",
                "7\n": "format",
                "": "format",
                str(2**63): "overflow",
            },
        ),
        (
            "price",
            {
                "1.005": Decimal("1.01"),
                "-.005": Decimal("-0.01"),
                "1e2": "format",
                "５": "format",
            },
        ),
        (
            "discount",
            {"": 0, " ": 0, None: None, "99.94": Decimal("99.9"), "99.95": "overflow"},
        ),
        (
            "date",
            {"0001-01-01 ": date.min, "0000-01-01": "format", "2021-02-29": "format"},
        ),
    ],
)
def test_casts_strings_and_reports_cast_errors(spark, column, outcomes):
    field = RAW_SALES.field(column)
    input_df = create_df_from_columns(spark, **{column: list(outcomes)})
    rows = collect_rows(
        input_df.select(
            col(column), cast_field(field), get_cast_error(field, cast_field(field))
        )
    )
    assert {text: error or value for text, value, error in rows} == outcomes
