"""Streams give the batch result however the feed is cut, in any order, and across crashes."""

from __future__ import annotations

import os
import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import IllegalArgumentException, StreamingQueryException

from forecourt.jobs import JOBS
from forecourt.plans.landing import load_raw_sales
from forecourt.schema import FACTS, RAW_SALES, SALE_FEED
from forecourt.sources.warehouse import Warehouse, read_table
from forecourt.streaming import loads, reports, totals
from forecourt.streaming.feed import read_feed
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    expected_sql,
    line,
    collect_rows,
    run_sql,
    sale,
    write_tables,
)


class StreamHarness:
    """Delivers files to an inbox, and runs a stream over it from what is stored alone."""

    def __init__(self, spark, folder: Path, start):
        self.spark, self.start = spark, start
        self.inbox = folder / "inbox"
        self.root = folder / "warehouse"
        self.inbox.mkdir()

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.root)

    def deliver(self, *lines: tuple, days_old: int = 0) -> None:
        file = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(SALE_FEED, lines), file)
        os.utime(file, (time.time(), time.time() - days_old * 86400))
        self.run()

    def run(self) -> None:
        self.start(
            self.warehouse, read_feed(self.spark, str(self.inbox))
        ).awaitTermination()


def test_shuffled_deliveries_give_the_batch_result(
    spark, awkward_dir, tmp_path, check_each
):
    shuffled = generate_edge_case_tables()[SALE_FEED]

    def check(job) -> None:
        inbox = tmp_path / job.__name__ / "inbox"
        root = tmp_path / job.__name__ / "warehouse"
        inbox.mkdir(parents=True)
        for delivery in range(3):
            pq.write_table(
                create_arrow_table(SALE_FEED, shuffled[delivery::3]),
                inbox / f"{delivery}.parquet",
            )
            result = job(spark, awkward_dir, str(root), inbox=str(inbox))
        assert_same_rows(result, run_sql(awkward_dir, expected_sql(job)))

    check_each(
        check, [job for job in JOBS.values() if job.__module__ == reports.__name__]
    )


def test_large_totals_take_increments_and_drop_an_emptied_group(
    big_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(totals, "MAX_INCREMENTS", 3)
    outlet = StreamHarness(big_spark, tmp_path, reports.start_customer_totals)

    def state() -> tuple:
        warehouse = outlet.warehouse
        counts = collect_rows(
            reports.CUSTOMER_TOTALS.read(warehouse), "phone", "sale_count"
        )
        return sorted(counts), len(warehouse.folders(reports.CUSTOMER_TOTALS.table))

    outlet.deliver(
        line(30, sale(1, phone="a")),
        line(31, sale(2, phone="b")),
        line(32, sale(3, phone="c")),
    )
    outlet.deliver(line(20, sale(1, phone="b")), line(40, sale(3, phone="b")))
    assert state() == ([("b", 2), ("c", 1)], 2)
    outlet.deliver(line(10, sale(1, phone="c")))
    assert state() == ([("b", 1), ("c", 2)], 3)
    outlet.deliver(line(50, sale(4, phone="a")))
    assert state() == ([("a", 1), ("b", 1), ("c", 2)], 1)


@pytest.mark.parametrize("published", [False, True])
def test_a_crash_around_publishing_neither_loses_nor_doubles_a_batch(
    spark, tmp_path, monkeypatch, published
):
    outlet = StreamHarness(spark, tmp_path, reports.start_brand_year_prices)
    outlet.deliver(line(1, sale(1, price="10")))
    publish = Warehouse._publish

    def crash(warehouse: Warehouse) -> None:
        if published:
            publish(warehouse)
        raise ConnectionError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_publish", crash)
        outlet.deliver(line(2, sale(2, price="20")))
    outlet.deliver(line(3, sale(2, price="99")), line(4, sale(3, price="60")))
    assert collect_rows(reports.BRAND_YEAR_PRICES.read(outlet.warehouse)) == [
        ("Aa", 2022, 3, 90, 30)
    ]


def test_totals_survive_a_restart_on_a_host_whose_clock_is_behind(
    spark, tmp_path, monkeypatch
):
    outlet = StreamHarness(spark, tmp_path, reports.start_brand_year_prices)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(totals.RunningTotals, "add", None)
        outlet.deliver(line(10, sale(1, price="10")), line(20, sale(2, price="99")))
    # The unfinished batch is run again with the time in its checkpoint: make that the year 2100.
    (offsets,) = outlet.root.glob("_checkpoints/*/offsets/0")
    offsets.write_text(
        re.sub(
            r'"batchTimestampMs":\d+',
            '"batchTimestampMs":4102444800000',
            offsets.read_text(),
        )
    )
    offsets.with_name(".0.crc").unlink(missing_ok=True)
    outlet.run()
    outlet.deliver(line(30, sale(1, price="77")), line(15, sale(2, price="20")))
    assert collect_rows(reports.BRAND_YEAR_PRICES.read(outlet.warehouse)) == [
        ("Aa", 2022, 2, 30, 15)
    ]


def test_compaction_does_not_pass_off_earlier_loads_as_streamed(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("forecourt.streaming.feed.BATCHES_PER_COMPACTION", 2)
    source = write_tables(
        tmp_path / "source", {SALE_FEED: [line(2, sale(2)), line(3, sale(3))]}
    )
    load_raw_sales(
        spark,
        write_tables(tmp_path / "earlier", {SALE_FEED: [line(1, sale(1))]}),
        source,
    )
    assert sorted(
        collect_rows(loads.stream_land_sales(spark, source, out, portions=2), "id")
    ) == [(2,), (3,)]
    assert len(Warehouse(spark, out).folders(RAW_SALES)) == 1


def test_a_backlog_can_be_worked_off_in_bounded_batches(spark, tmp_path):
    outlet = StreamHarness(spark, tmp_path, loads.start_landing)
    for number in (1, 2):
        pq.write_table(
            create_arrow_table(SALE_FEED, [line(number, sale(number))]),
            outlet.inbox / f"{number}.parquet",
        )
    lines = read_feed(spark, str(outlet.inbox), max_batch_bytes=1)
    loads.start_landing(outlet.warehouse, lines).awaitTermination()
    assert sorted(
        collect_rows(outlet.warehouse.read(RAW_SALES.with_lineage), "stream_batch")
    ) == [(0,), (1,)]


@pytest.mark.parametrize("portions", [1, 4])
def test_normalizing_depends_on_neither_cuts_nor_compaction(
    spark, awkward_dir, out, monkeypatch, portions
):
    monkeypatch.setattr("forecourt.streaming.feed.BATCHES_PER_COMPACTION", 3)
    facts = loads.stream_normalize_sales(spark, awkward_dir, out, portions)
    assert_same_rows(
        facts, run_sql(awkward_dir, expected_sql(loads.stream_normalize_sales))
    )
    assert len(Warehouse(spark, out).folders(FACTS)) == 2


def test_normalizing_does_not_start_without_brands_and_colors(spark, tmp_path):
    with pytest.raises(ValueError, match="brand and color lists"):
        StreamHarness(spark, tmp_path, loads.start_normalizing).run()


def test_a_warehouse_takes_one_stream_at_a_time(spark, tmp_path, out):
    warehouse = Warehouse(spark, out)
    lines = read_feed(spark, str(tmp_path))
    running = loads.start_landing(warehouse, lines, {"processingTime": "1 hour"})
    try:
        with pytest.raises(IllegalArgumentException, match="already active"):
            reports.start_feed_quality(warehouse, lines)
    finally:
        running.stop()


def test_a_stream_does_not_start_over_without_its_checkpoint(spark, tmp_path, out):
    warehouse = Warehouse(spark, out)
    warehouse.progress["stream/landing"] = 5
    with pytest.raises(FileNotFoundError, match="_checkpoints/landing"):
        loads.start_landing(warehouse, read_feed(spark, str(tmp_path)))


def test_a_delivery_that_was_held_up_for_a_year_still_lands(spark, tmp_path):
    outlet = StreamHarness(spark, tmp_path, loads.start_landing)
    outlet.deliver(line(1, sale(1)))
    outlet.deliver(line(2, sale(2)), days_old=365)
    assert outlet.warehouse.read(RAW_SALES).count() == 2


def test_replaying_an_archive_again_adds_nothing_but_a_later_one_does(
    spark, tmp_path, out
):
    first = write_tables(tmp_path / "first", {SALE_FEED: [line(1, sale(1))]})
    later = write_tables(
        tmp_path / "later", {SALE_FEED: [line(2, sale(1, price="7")), line(3, sale(2))]}
    )
    for feed, landed in (
        (first, [(1, 100)]),
        (first, [(1, 100)]),
        (later, [(1, 100), (2, 100)]),
    ):
        assert (
            sorted(
                collect_rows(
                    loads.stream_land_sales(spark, feed, out, 1), "id", "price"
                )
            )
            == landed
        )
        assert (
            sorted(collect_rows(read_table(spark, out, RAW_SALES), "id", "price"))
            == landed
        )
