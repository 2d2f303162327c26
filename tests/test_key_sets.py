"""Test filtering rows by key without shuffling them."""

from __future__ import annotations

from collections import Counter

import pytest

from forecourt.operators import joins
from forecourt.plans.facts import load_sales
from forecourt.plans.recovery import recover_unmatched_sales
from forecourt.schema import BRANDS, COLORS, RAW_SALES, RESOLVED_ROWS, QUARANTINE
from forecourt.sources.warehouse import read_table
from tests.metrics import PADDING_BYTES, generate_padding, measured
from tests.support import create_df_from_columns, collect_rows, sale, write_tables


@pytest.mark.parametrize(
    "session, words",
    [("spark", 100), ("big_spark", 100), ("big_spark", 2)],
    ids=["broadcast", "bitmap", "overfull bloom filter"],
)
def test_key_set_filtering_is_exact_for_every_strategy(
    request, monkeypatch, session, words
):
    session = request.getfixturevalue(session)
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    keys = [-(2**63), -65, -1, 63, 63, 64, 2**63 - 1, *range(0, 200, 7)]
    ids = [None, None, -(2**63), 63, 2**63 - 2, 2**63 - 1, *range(-70, 210)]
    key_set = joins.KeySet(create_df_from_columns(session, id=[*keys, None]))
    df = create_df_from_columns(session, id=ids)
    assert Counter(collect_rows(key_set.matching(df))) == Counter(
        (n,) for n in ids if n in keys
    )
    assert Counter(collect_rows(key_set.others(df))) == Counter(
        (n,) for n in ids if n not in keys
    )


def test_quarantine_and_recovery_shuffle_sales_only_for_customer_lookup(
    spark, tmp_path
):
    sales = [
        sale(n, "Aa Bb, red" if n else "Aa Bb, teal", brand_origin=generate_padding(n))
        for n in range(300)
    ]
    tables = {
        RAW_SALES: sales,
        BRANDS: [(1, "Aa", 1, None)],
        COLORS: [(1, "red", None)],
    }
    data_dir = write_tables(tmp_path, tables)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    with measured(session) as task_metrics:
        load_sales(session, data_dir, data_dir)
        recovered = collect_rows(
            recover_unmatched_sales(session, data_dir, data_dir), "id"
        )
    assert sorted(recovered) == [(n,) for n in range(1, 300)]
    assert sorted(
        collect_rows(read_table(session, data_dir, RESOLVED_ROWS), "row_id")
    ) == [(n,) for n in range(300)]
    assert collect_rows(
        read_table(session, data_dir, QUARANTINE), "row_id", "reason"
    ) == [(0, "unknown color")]
    assert sum(task_metrics.bytes_sent) < 2.5 * len(sales) * PADDING_BYTES
