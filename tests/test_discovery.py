"""Test buyer-to-customer record linkage and normalized schema proposals."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from forecourt.operators.skew import TASK_ROWS_SETTING
from forecourt.quality.identity import match_buyers
from forecourt.quality.schema_proposal import propose_normalized_schema, propose_schema
from forecourt.schema import CUSTOMERS, RAW_SALES
from forecourt.sources.warehouse import read_table
from tests.metrics import measured
from tests.support import (
    create_df_from_columns,
    create_table_df,
    collect_rows,
    run_sql,
    sale,
)

# Synthetic names and phone numbers, with deliberate misspellings.
STORED_CUSTOMERS = [
    (1, "Zoë Marlin", "+1-000-1234"),
    (2, "Tom Marlin", "+1-000-1234"),
    (3, "Ana Kest", "+2-000-5678"),
    (4, "Ana Kest", "+3-999-0000"),
    (5, "ZOE MARLIN", "+1 000 1234"),
    (6, "", ""),
]
EXPECTED_LINKS = {
    ("ZOE MARLIN", "+1 000 1234"): (5, "exact", 1),
    ("marlin,  Zoë", "+1 (000) 1234 x9"): (1, "respelled", 2),
    ("Tom Mralin", "+1-000-1234"): (2, "name_typo", 1),
    ("Aom Marlin", "+1-000-1234"): (2, "name_typo", 1),
    ("Ana Kest", "+2-000-5687"): (3, "number_typo", 1),
    ("Someone Else", "+20005678"): (3, "number_only", 1),
    ("x" * 4000, "+20005678"): (3, "number_only", 1),
    ("tom marlin", "not given"): (2, "name_only", 1),
    ("Ana Kest", "not given"): (None, None, None),
    ("Tom Marlin", "+7-555-5555"): (None, None, None),
    ("", "not given"): (None, None, None),
}


@pytest.mark.parametrize("session", ["spark", "big_spark"])
def test_matches_each_buyer_by_highest_priority_rule(request, session):
    session = request.getfixturevalue(session)
    sales = [
        sale(n, person_name=name, phone=phone)
        for n, (name, phone) in enumerate([*EXPECTED_LINKS, *EXPECTED_LINKS])
    ]
    customers_df = create_table_df(
        session, CUSTOMERS, [(*row, None) for row in STORED_CUSTOMERS]
    )
    matches = collect_rows(
        match_buyers(create_table_df(session, RAW_SALES, sales), customers_df)
    )
    assert (
        len(matches) == len(EXPECTED_LINKS)
        and {row[:2]: row[4:7] for row in matches} == EXPECTED_LINKS
    )
    assert {(row[4], *row[7:]) for row in matches} <= {
        *STORED_CUSTOMERS,
        (None, None, None),
    }


def test_matches_customers_with_corrupted_names_and_phones(spark, small_dir):
    rng = Random(5)

    def drop_random_char(text: str) -> str:
        index = rng.randrange(len(text))
        return text[:index] + text[index + 1 :]

    def corrupt_customer(name: str, phone: str) -> dict[str, str]:
        name = ", ".join(reversed(name.upper().split()))
        phone = phone.replace("-", ".")
        if rng.random() < 0.5:
            return {"person_name": drop_random_char(name), "phone": phone}
        return {"person_name": name, "phone": drop_random_char(phone)}

    sql = """SELECT customer_id, person_name, phone
             FROM shop_customers WHERE person_name <> '' AND phone LIKE '+%'"""
    sales = [
        sale(n, **corrupt_customer(name, phone))
        for n, name, phone in collect_rows(run_sql(small_dir, sql))
    ]
    matches_df = match_buyers(
        create_table_df(spark, RAW_SALES, sales),
        read_table(spark, small_dir, CUSTOMERS),
    )
    assert matches_df.filter("customer_id = first_sale_id").count() > 0.95 * len(sales)


def layout(proposal_df) -> dict[str, set[str]]:
    """Map each table to its columns, prefixing primary key columns with `*` and parent tables with `>`."""
    tables = defaultdict(set)
    for table, column, is_key_column, parent, *_ in collect_rows(proposal_df):
        tables[table].add(
            "*" * is_key_column + column + (f">{parent}" if parent else "")
        )
    return tables


def test_infers_snowflake_schema_from_noisy_data(spark):
    rng = Random(6)
    towns = [rng.randrange(60) for _ in range(3000)]
    df = create_df_from_columns(
        spark,
        ticket=list(range(3000)),
        town=towns,
        county=[
            town // 3 if rng.random() > 0.01 else rng.randrange(20) for town in towns
        ],
        state=[town // 15 or None for town in towns],
        amount=[rng.randrange(50) for _ in towns],
        currency=["coin"] * 3000,
        refunded=[rng.random() < 0.02 for _ in towns],
    )
    assert layout(propose_schema(df)) == {
        "dim_county": {"*county", "state"},
        "dim_town": {"*town", "county>dim_county"},
        "facts": {"*ticket", "town>dim_town", "amount", "currency", "refunded"},
    }


def test_normalizes_raw_sales_into_brand_model_and_customer_dimensions(
    spark, large_dir
):
    assert layout(propose_normalized_schema(spark, large_dir)) == {
        "dim_brand": {"*brand", "brand_origin"},
        "dim_model": {"*brand>dim_brand", "*model", "gasoline_consumption"},
        "dim_phone": {"*phone", "person_name"},
        "facts": {
            *["*id", "brand>dim_model", "model>dim_model", "phone>dim_phone"],
            *["color", "price", "date", "discount"],
        },
    }


def test_aggregation_of_large_input_partition_is_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, 3000)
    tickets_df = session.range(20_000, numPartitions=2)
    df = tickets_df.selectExpr(
        "id AS ticket", "id % 60 AS town", "id % 60 div 3 AS county"
    )
    with measured(session) as metrics:
        proposal = layout(propose_schema(df))
    assert proposal == {
        "dim_town": {"*town", "county"},
        "facts": {"*ticket", "town>dim_town"},
    }
    # Only the scan, which does no aggregation, may write more shuffle records than the limit.
    assert (
        max(
            rows_written
            for rows_written, peak_memory in zip(metrics.rows_sent, metrics.peak_memory)
            if peak_memory
        )
        <= 3000
    )
