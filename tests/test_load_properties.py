"""Property-based tests comparing set-based loads with a row-by-row reference implementation."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.plans.dimensions import add_customers
from forecourt.plans.landing import land_lines, land_complete_batches
from forecourt.plans.load import begin_load
from forecourt.schema import CUSTOMERS, RAW_SALES, SALE_FEED
from forecourt.sources.warehouse import Warehouse
from tests.support import create_table_df, line, collect_rows, sale

# Synthetic feed lines in arrival order: (batch ID, sale ID, name, phone). Any field may have duplicates.
FEED_LINES = st.lists(
    st.tuples(
        st.integers(0, 5),
        st.integers(-4, 8),
        st.sampled_from(["Ann", "ann", "", "n" * 101]),
        st.sampled_from(["+1", "+1 ", "", "+2", "+3", None]),
    ),
    min_size=12,
    max_size=30,
)
FEW_EXAMPLES = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def create_feed_df(spark, lines: list[tuple]):
    rows = [
        line(line_id, sale(sale_id, person_name=name, phone=phone), batch_id)
        for line_id, (batch_id, sale_id, name, phone) in enumerate(lines)
    ]
    return create_table_df(spark, SALE_FEED, reversed(rows))


@FEW_EXAMPLES
@given(FEED_LINES)
def test_landing_complete_batches_matches_sequential_processing(
    spark, tmp_path_factory, lines
):
    expected_sales, expected_log = {}, []
    for batch_id in sorted({batch_id for batch_id, *_ in lines}):
        batch, count_before = [
            sale_row for line_batch_id, *sale_row in lines if line_batch_id == batch_id
        ], len(expected_sales)
        accepted = all(phone is not None for *_, phone in batch)
        for sale_row in batch if accepted else ():
            expected_sales.setdefault(sale_row[0], tuple(sale_row))
        expected_log.append((batch_id, accepted, len(expected_sales) - count_before))

    warehouse = Warehouse(spark, tmp_path_factory.mktemp("batches"))
    with begin_load(warehouse) as load:
        log_df = land_complete_batches(load, create_feed_df(spark, lines))
    assert (
        sorted(collect_rows(log_df, "batch_id", "accepted", "inserted")) == expected_log
    )
    assert sorted(
        collect_rows(warehouse.read(RAW_SALES), "id", "person_name", "phone")
    ) == sorted(expected_sales.values())


@FEW_EXAMPLES
@given(FEED_LINES)
def test_incremental_load_adds_customers_without_changing_existing_rows(
    spark, tmp_path_factory, lines
):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("customers"))
    landed_sales, name_by_phone, customers = {}, {}, []
    for feed_lines in (lines[:4], lines):
        existing_ids = set(landed_sales)
        for _, sale_id, name, phone in feed_lines:
            if phone is not None:
                landed_sales.setdefault(sale_id, (name, phone))
        for name, phone in (
            landed_sales[sale_id]
            for sale_id in sorted(landed_sales.keys() - existing_ids)
        ):
            if len(name) <= 100:
                name_by_phone.setdefault(phone, name)

        with begin_load(warehouse) as load:
            add_customers(load, land_lines(load, create_feed_df(spark, feed_lines)))
        previous_customers, customers = customers, sorted(
            collect_rows(warehouse.read(CUSTOMERS))
        )
        assert customers[: len(previous_customers)] == previous_customers
        assert [(phone, name) for _, name, phone, _ in customers] == list(
            name_by_phone.items()
        )
