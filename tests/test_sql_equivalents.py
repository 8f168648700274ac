"""Test that each job with a reference DuckDB query returns the same result as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from dockflow.catalog import JOBS
from dockflow.operators.groups import GROUP_LIMIT_SETTING
from dockflow.plans.sql import get_sql_path
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_path(job).exists()]
PARAMETERS = {name: inspect.signature(job).parameters for name, job in JOBS.items()}
TABLE_JOBS = [name for name in JOBS if "folder" not in PARAMETERS[name]]
SIZE_CHECKED_JOBS = [
    "station_flow_flags",
    "listed_route_overruns",
    "station_dictionary",
    "station_pair_tours",
    "station_islands",
    "colocated_station_sites",
]
REQUIRED_ARGS = {
    "select_trips": {
        "week": 47,
        "week_of": date(2020, 12, 28),
        "day": 2,
        "on_date": date(2020, 12, 2),
        "hour": 16,
    },
    **{
        name: {"origin": date(2021, 1, 11)}
        for name in JOBS
        if "origin" in PARAMETERS[name]
    },
}


@pytest.fixture(scope="module")
def running(request, spark):
    """Submit the selected test cases' jobs and yield their futures, keyed by (name, tables).

    Jobs run concurrently because a single job leaves most cores idle on tables this small.
    """

    def run_job(name, data):
        return JOBS[name](spark, data, **REQUIRED_ARGS.get(name, {})).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, running, name, tables):
    assert_matches_sql(
        running[name, tables].result(), JOBS[name], request.getfixturevalue(tables)
    )


@pytest.mark.parametrize("name", SIZE_CHECKED_JOBS)
def test_job_matches_reference_sql_when_group_limit_is_exceeded(spark, odd, name):
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "2")
    assert_matches_sql(JOBS[name](session, odd).toArrow(), JOBS[name], odd)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_returns_empty_result_for_empty_tables(running, name, tables):
    assert running[name, tables].result().num_rows == 0
