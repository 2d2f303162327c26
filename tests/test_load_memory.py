"""Test that peak task memory during a load does not scale with the number of shuffle partitions."""

from __future__ import annotations

import pytest

from forecourt.jobs import JOBS
from forecourt.plans import normalize
from forecourt.plans.facts import rebuild_facts
from forecourt.schema import BRAND_LIST, COLOR_LIST, COUNTRY_LIST, RAW_SALES, SALE_FEED
from tests.metrics import PADDING_BYTES, generate_padding, measured
from tests.support import (
    assert_same_rows,
    expected_sql,
    line,
    run_sql,
    sale,
    write_tables,
)

PARTITIONS = 40

# Expected output row count for each job.
LOADS = {
    "load_warehouse_increment": 1,
    "backfill_unmatched_sales": 1,
    "normalize_warehouse": 1,
    "run_warehouse_reporting": 13,
    "verify_normalization": 1,
}

LOADS_WITH_SQL = [
    "backfill_unmatched_sales",
    "normalize_warehouse",
    "run_warehouse_reporting",
    "verify_normalization",
]

REBUILDS = [
    "normalize_warehouse",
    "run_warehouse_reporting",
    "verify_normalization",
]


@pytest.fixture
def varied_dir(tmp_path) -> str:
    """Write synthetic sales with enough distinct models and phones to populate every shuffle partition."""
    sales = [
        sale(n, f"Aa B{n}, red", phone=f"+1-000-{n:04}") for n in range(10 * PARTITIONS)
    ]
    tables = {
        RAW_SALES: sales,
        SALE_FEED: [line(n, row) for n, row in enumerate(sales)],
        COUNTRY_LIST: [(1, "Nowhere")],
        COLOR_LIST: [(1, "red")],
        BRAND_LIST: [(1, "Aa", "Nowhere")],
    }
    return write_tables(tmp_path, tables)


def assert_correct_with_bounded_memory(session, job_name: str, data_dir: str) -> None:
    session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    with measured(session) as task_metrics:
        result = JOBS[job_name](session, data_dir).toArrow()
    assert_same_rows(result, run_sql(data_dir, expected_sql(JOBS[job_name])))
    page_size_bytes = session._jsc.sc().env().memoryManager().pageSizeBytes()
    assert max(task_metrics.peak_memory) < PARTITIONS / 2 * page_size_bytes


@pytest.mark.parametrize("name", LOADS)
def test_join_memory_per_task_does_not_scale_with_shuffle_partitions(
    spark, tmp_path, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    tables = {
        RAW_SALES: [sale(1)],
        SALE_FEED: [line(1, sale(2))],
        COUNTRY_LIST: [(1, "Nowhere")],
        COLOR_LIST: [(1, "red")],
        BRAND_LIST: [(1, "Aa", "Nowhere")],
    }
    with measured(session) as task_metrics:
        assert (
            JOBS[name](session, write_tables(tmp_path, tables)).count() == LOADS[name]
        )
    # A broadcast table uses at least one memory page, regardless of its row count.
    page_size_bytes = spark._jsc.sc().env().memoryManager().pageSizeBytes()
    assert max(task_metrics.peak_memory) < PARTITIONS / 2 * page_size_bytes


@pytest.mark.parametrize("name", LOADS_WITH_SQL)
def test_models_stay_distributed_when_size_estimate_drops_after_brand_join(
    spark, tmp_path, name
):
    # Synthetic model names over the length limit. Each is held twice: as the name and in its sale record.
    rejected_sales = [sale(n, f"Aa {generate_padding(n)}, red") for n in range(2, 26)]
    sales = [sale(1), *rejected_sales]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", len(rejected_sales) * PADDING_BYTES
    )
    tables = {
        RAW_SALES: sales,
        SALE_FEED: [line(n, row) for n, row in enumerate(sales)],
        COUNTRY_LIST: [(1, "Nowhere")],
        COLOR_LIST: [(1, "red")],
        BRAND_LIST: [(1, "Aa", "Nowhere")],
    }
    data_dir = write_tables(tmp_path, tables)
    with measured(session) as task_metrics:
        result = JOBS[name](session, data_dir).toArrow()
    assert_same_rows(result, run_sql(data_dir, expected_sql(JOBS[name])))
    page_size_bytes = spark._jsc.sc().env().memoryManager().pageSizeBytes()
    assert max(task_metrics.peak_memory) < PARTITIONS / 2 * page_size_bytes


@pytest.mark.parametrize("name", REBUILDS)
def test_task_memory_is_bounded_after_cached_blocks_are_lost(
    spark, varied_dir, monkeypatch, name
):
    existing_rdd_ids = set(spark._jsc.getPersistentRDDs())
    evicted_rdd_ids = set()

    def evict_blocks_and_rebuild(load, sales):
        evicted_rdd_ids.update(set(spark._jsc.getPersistentRDDs()) - existing_rdd_ids)
        for rdd_id in evicted_rdd_ids:
            spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return rebuild_facts(load, sales)

    monkeypatch.setattr(normalize, "rebuild_facts", evict_blocks_and_rebuild)
    assert_correct_with_bounded_memory(spark.newSession(), name, varied_dir)
    assert evicted_rdd_ids


@pytest.mark.parametrize("name", REBUILDS)
def test_task_memory_is_bounded_with_aqe_disabled(spark, varied_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    assert_correct_with_bounded_memory(session, name, varied_dir)
