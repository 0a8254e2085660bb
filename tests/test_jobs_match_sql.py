"""Tests that every job with an exact result matches its reference SQL run in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, query, settings, collect_tuples
from tillroll.jobs import all_jobs
from tillroll.statements import has_statement, load_statement

JOBS = all_jobs()


@pytest.fixture(scope="module", params=["medium", "awkward", "skewed", "empty"])
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def results(spark, request, folder):
    """Yield a future for each selected job's rows, keyed by job name.

    Jobs run concurrently because they spend most of their time waiting when tables are small.
    Automatic broadcast joins are disabled for the skewed dataset to simulate cluster-scale tables.
    """
    data_dir = request.getfixturevalue(folder)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"] for params in selected_params if params["folder"] == folder
    ]
    overrides = (
        {"spark.sql.autoBroadcastJoinThreshold": "-1"} if folder == "skewed" else {}
    )
    with settings(spark, overrides), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda job: collect_tuples(job(spark, data_dir)), JOBS[name]
            )
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(request, folder, results, name):
    rows = results[name].result()
    assert rows or folder == "empty"
    if has_statement(name):
        assert_same_rows(
            rows, query(request.getfixturevalue(folder), load_statement(name))
        )
    elif folder == "empty":
        assert not rows
