"""Compute the rows written by accepted procedure calls."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tableguard.operators.constraints import Tables
from tableguard.operators.joins import lookup_join
from tableguard.operators.merging import latest
from tableguard.operators.narrowing import narrow
from tableguard.operators.running import (
    estimate_max_group_size,
    last_value,
    running,
    last_value_or_default,
)
from tableguard.sources.scratch import materialize
from tableguard.staffing.logs import is_call
from tableguard.staffing.model import ASSIGNMENT, CATALOG, DEPARTMENT, EMPLOYEE

# The procedures that set each employee column.
_PROCEDURES_BY_EMPLOYEE_COLUMN = {
    "emp_name": {"create_employee"},
    "weekly_hours": {"create_employee", "set_weekly_hours"},
    "dept_id": {"create_employee", "add_department"},
    "salary": {"create_employee", "set_salary"},
}
_EMPLOYEE_WRITE_PROCEDURES = set().union(*_PROCEDURES_BY_EMPLOYEE_COLUMN.values())
_ASSIGNMENT_WRITE_PROCEDURES = {"add_assignment", "set_assignment_hours"}


@dataclass(frozen=True)
class CallEffects:
    """The final version of each written row, by table, and the rows for ``salary_alert``.

    Tables that the procedures never write are omitted. ``alerts`` is None if no procedure sets a
    salary.
    """

    writes: dict[str, DataFrame]
    alerts: DataFrame | None


def compute_call_effects(
    tables: Tables,
    accepted_calls: DataFrame,
    procedures: Collection[str],
    alert_salary: int,
) -> CallEffects:
    """Compute the table writes and salary alerts for accepted calls to the given procedures."""
    writes, alerts = {}, None
    if _EMPLOYEE_WRITE_PROCEDURES.intersection(procedures):
        versions = _build_employee_versions(tables, accepted_calls, procedures)
        writes["employee"] = latest(versions.drop("proc_name"), ["emp_id"], "seq")
        if salary_procedures := _PROCEDURES_BY_EMPLOYEE_COLUMN["salary"].intersection(
            procedures
        ):
            high_salaries = versions.where(
                is_call(*salary_procedures) & (col("salary") > alert_salary)
            )
            alerts = high_salaries.select(*EMPLOYEE.names)
    if "add_department" in procedures:
        writes["department"] = accepted_calls.where(is_call("add_department")).select(
            *DEPARTMENT.names
        )
    if _ASSIGNMENT_WRITE_PROCEDURES.intersection(procedures):
        writes["work_assignment"] = get_latest_assignments(accepted_calls)
    return CallEffects(writes, alerts)


def get_latest_assignments(accepted_calls: DataFrame) -> DataFrame:
    """Return the latest version of each added or updated assignment, with its call's ``seq``."""
    assignments = accepted_calls.where(is_call(*_ASSIGNMENT_WRITE_PROCEDURES)).select(
        "seq", *ASSIGNMENT.names
    )
    return latest(assignments, CATALOG.keys["work_assignment"], "seq")


def _build_employee_versions(
    tables: Tables, accepted_calls: DataFrame, procedures: Collection[str]
) -> DataFrame:
    """Return the version of the employee row after each call that writes it."""
    write_procedures = _EMPLOYEE_WRITE_PROCEDURES.intersection(procedures)
    target_emp_id = when(is_call("add_department"), col("head_id")).otherwise(
        col("emp_id")
    )
    calls = accepted_calls.where(is_call(*write_procedures)).withColumn(
        "emp_id", target_emp_id
    )
    tables = narrow(tables, ["employee"], calls, "emp_id")
    aggregates = {
        name: last_value(name, "seq", where=is_call(*column_procedures))
        for name, column_procedures in _PROCEDURES_BY_EMPLOYEE_COLUMN.items()
    }
    if len(write_procedures) > 1:
        row_bound = estimate_max_group_size(calls, ["emp_id"])
        calls = running(
            calls,
            ["emp_id"],
            ["seq"],
            inclusive=True,
            row_bound=row_bound,
            **aggregates,
        )
    else:
        # With a single procedure, each call overwrites every column that earlier calls set.
        calls = calls.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )

    stored = tables["employee"].select("emp_id", struct(*aggregates).alias("stored"))
    columns = (
        last_value_or_default(name, col("stored")[name])
        .cast(EMPLOYEE[name].dataType)
        .alias(name)
        for name in aggregates
    )
    versions = lookup_join(calls, stored, "emp_id").select(
        "seq", "proc_name", "emp_id", *columns
    )
    # Materialize to avoid recomputing the window each time the new table or the alerts read it.
    return materialize(versions) if len(write_procedures) > 1 else versions
