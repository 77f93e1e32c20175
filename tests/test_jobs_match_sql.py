"""Test each job that has an equivalent SQL query against DuckDB's result for that query."""

import pytest

from tableguard.jobs import discover_jobs, equivalent_sql
from tests.support.compare import assert_same_rows, run_duckdb
from tests.support.plans import (
    SINGLE_PARTITION_PATTERN,
    CROSS_JOIN_PATTERN,
    PYTHON_EXEC_PATTERN,
    plan_of,
    find_plan_operators,
)

pytestmark = pytest.mark.parametrize(
    "job", list(filter(equivalent_sql, discover_jobs().values()))
)


def test_job_matches_its_sql(source, write_plans, finished, job):
    result_df, _ = finished(job)
    expected_columns, expected_rows = run_duckdb(source, equivalent_sql(job))
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    write_plans, finished, job
):
    plans = [plan_of(finished(job)[0]), *write_plans[job.__name__]]
    assert not find_plan_operators(
        plans, CROSS_JOIN_PATTERN, SINGLE_PARTITION_PATTERN, PYTHON_EXEC_PATTERN
    )
