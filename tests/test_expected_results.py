"""Every job against the SQL that states its result, on ordinary, awkward and empty tables.

The awkward tables are run in the session that treats them as huge. A job without SQL is only
required to finish here; other tests check what it returns.
"""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from forecourt.jobs import JOBS
from tests.support import CONCURRENT_CASES, assert_same_rows, expected_sql, run_sql

SESSION_FIXTURE_BY_DATASET = {
    "small_dir": "spark",
    "awkward_dir": "big_spark",
    "empty_dir": "spark",
}
# Ids of new facts, which SQL cannot foretell. The tests of the loads check that they are new and unique.
NONDETERMINISTIC_ID_COLUMNS = {
    "load_sales": ["sale_id"],
    "load_warehouse_increment": ["sale_id"],
    "insert_named_columns": ["row_id"],
}


@pytest.fixture(scope="module")
def results(request):
    """Start the selected cases, a few at a time."""

    def run(job, session, folder):
        is_stamped = "loaded_at" in inspect.signature(job).parameters
        options = {"loaded_at": datetime(2024, 1, 2)} if is_stamped else {}
        return (
            job(session, folder, **options)
            .toArrow()
            .drop_columns(NONDETERMINISTIC_ID_COLUMNS.get(job.__name__, []))
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(CONCURRENT_CASES)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run,
            JOBS[case["name"]],
            request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[case["tables"]]),
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
def test_job_returns_what_its_sql_states(request, results, tables, name):
    actual = results[name, tables].result()
    if sql := expected_sql(JOBS[name]):
        assert_same_rows(actual, run_sql(request.getfixturevalue(tables), sql))
