"""Tests that each job with reference SQL matches it in three dataset and session configurations."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from lapledger import scratch
from lapledger.catalog import discover_jobs
from lapledger.sql_statements import has_statement
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_job_matches_sql,
    assert_plan_can_scale,
)

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_statement(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]

SETTINGS_BY_SOURCE = {
    "sample_source": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
    "awkward_source": LARGE_DATA_SETTINGS,
    "empty_source": {},
}


@pytest.fixture(scope="module", autouse=True)
def intermediate_plans_can_scale() -> Iterator[None]:
    """Check the plan of every intermediate snapshot for scalability, not just the final result."""
    original_snapshot = scratch.snapshot

    def snapshot_with_plan_check(df, **metrics):
        assert_plan_can_scale(df)
        return original_snapshot(df, **metrics)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "snapshot", snapshot_with_plan_check)
        yield


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons in a thread pool, since a small job leaves most cores idle."""
    sessions = {}
    for source, settings in SETTINGS_BY_SOURCE.items():
        sessions[source] = spark.newSession()
        for key, value in settings.items():
            sessions[source].conf.set(key, value)

    def submit(source: str, name: str) -> Future:
        folder = request.getfixturevalue(source)
        return pool.submit(assert_job_matches_sql, sessions[source], JOBS[name], folder)

    pool = ThreadPoolExecutor(max_workers=4)
    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    yield {item.name: submit(**item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", SETTINGS_BY_SOURCE)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, comparisons, source, name):
    comparisons[request.node.name].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_tables(spark, empty_source, name):
    assert JOBS[name](spark, empty_source).collect() == []
