"""Helpers for inspecting physical plans for operators that do not scale."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

CROSS_JOIN_PATTERN = "CartesianProduct|NestedLoopJoin"
SINGLE_PARTITION_PATTERN = r"Coalesce 1\b"
PYTHON_EXEC_PATTERN = "Python|InPandas|InArrow"


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan before adaptive query execution."""
    return rows._jdf.queryExecution().sparkPlan().toString()


def get_executed_plan(rows: DataFrame) -> str:
    """Return the executed plan, which is final only after the DataFrame has been collected."""
    return rows._jdf.queryExecution().executedPlan().toString()


def find_plan_operators(plans: Iterable[str], *patterns: str) -> set[str]:
    """Return the distinct matches of the given regex patterns across the plans."""
    return {
        operator for plan in plans for operator in re.findall("|".join(patterns), plan)
    }
