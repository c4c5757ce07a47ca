"""Compare every job that has a SQL equivalent against DuckDB, row by row, on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketflow.plans import (
    evaluation_sql,
    feedback_sql,
    insights_sql,
    live_sql,
    preparation_sql,
    recommending_sql,
)
from basketflow.plans.catalog import JOBS
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    collect_rows,
    run_sql,
    sample_dir,
    settings,
)

SQL_STATEMENTS = {
    name.lower(): sql
    for module in (
        live_sql,
        preparation_sql,
        evaluation_sql,
        feedback_sql,
        recommending_sql,
        insights_sql,
    )
    for name, sql in vars(module).items()
    if name.isupper() and name.lower() in JOBS
}
FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, awkward_dir, empty_dir):
    """Return the data directory and a future for each job. Small jobs are mostly idle, so they run concurrently."""
    data_dir = {
        "sample": sample_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]

    def run_job(job):
        result_df = JOBS[job](spark, data_dir)
        return (
            collect_rows(result_df),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with settings(
        spark, LARGE_TABLE_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(5) as pool:
        return data_dir, {job: pool.submit(run_job, job) for job in SQL_STATEMENTS}


@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_job_matches_sql_without_cross_joins_or_python_udfs(runs, job):
    data_dir, futures = runs
    rows, plan = futures[job].result()
    assert_same_rows(rows, run_sql(SQL_STATEMENTS[job], data_dir))
    assert [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan] == []
