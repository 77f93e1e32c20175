"""Validate all rules together for statements and transactions that may span several tables.

Each statement or transaction (a scope) is applied to the stored tables in isolation, and only its
final state is validated.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from tableguard import reasons
from tableguard.operators.constraints import Tables
from tableguard.operators.dangling import find_final_fk_violations
from tableguard.operators.drafts import StagedTable
from tableguard.operators.joins import add_match_flag, lookup_join, semi_join, stack
from tableguard.operators.merging import DELETED, compute_net_writes
from tableguard.operators.narrowing import narrow
from tableguard.sources.scratch import materialize
from tableguard.staffing import errors
from tableguard.staffing.guards import find_owners_over_quota
from tableguard.staffing.logs import is_op
from tableguard.staffing.model import CATALOG, Limits
from tableguard.staffing.pay import HEAD_JOIN_KEYS

Drafts = Mapping[str, StagedTable]


def get_latest_changes(log: DataFrame, scope: str) -> DataFrame:
    """Materialize the latest change per scope and row, keeping only the columns the rules need.

    Dropping the name and array columns lets Spark use hash aggregation instead of sort aggregation.
    """
    flags = {
        "inserts": is_op("insert"),
        "lowers_salary": expr("new_row.salary < old_row.salary"),
        "lengthens_week": expr("new_row.weekly_hours > old_row.weekly_hours"),
    }
    for name in ("salary", "weekly_hours", "lead_id"):
        updates_column = array_contains("set_columns", name) & ~is_op("delete")
        flags[f"sets_{name}"] = is_op("insert") | updates_column
    rows = log.where(CATALOG.is_known_table() & ~CATALOG.has_null_key()).select(
        *(scope, "change_id", "table_name", "op", *CATALOG.id_columns),
        *("new_row.weekly_hours", "new_row.salary", "new_row.hours"),
        *(value.alias(name) for name, value in flags.items()),
        CATALOG.row_id().alias("row_id"),
    )
    return materialize(
        compute_net_writes(rows, [scope, "table_name", "row_id"]).drop("op")
    )


def statement_violations(
    tables: Tables, writes: DataFrame, limits: Limits
) -> DataFrame:
    """Return the ``stmt_id``, ``reason`` and ``code`` of every guard violation in each statement.

    ``writes`` is the output of ``get_latest_changes``, scoped by statement.
    """
    staged_tables = _build_drafts(tables, writes, "stmt_id")
    employees = staged_tables["employee"]
    projects = staged_tables["project"]
    links = staged_tables["dept_project"]
    salary_writes = employees.writes.where("sets_salary")
    capacity_writes = employees.writes.where("sets_weekly_hours")
    assignment_writes = staged_tables["work_assignment"].written.where(
        "NOT inserts OR hours IS NOT NULL"
    )
    over_capacity_code = when(
        col("inserts"), errors.GUARD_CODES[reasons.OVER_CAPACITY]
    ).otherwise(errors.OVER_CAPACITY_ON_UPDATE)
    load_checks = [
        errors.with_guard_error(
            assignment_writes, reasons.OVER_CAPACITY, over_capacity_code
        ),
        errors.with_guard_error(capacity_writes, reasons.CAPACITY_BELOW_LOAD),
    ]
    load_checks = stack(
        df.select("stmt_id", "emp_id", "reason", "code") for df in load_checks
    )
    violation_dfs = [
        errors.with_guard_error(
            salary_writes.where("lowers_salary"), reasons.SALARY_DECREASE
        ),
        errors.with_guard_error(
            capacity_writes.where("lengthens_week"), reasons.HOURS_INCREASE
        ),
        errors.with_guard_error(
            _find_removed_role_holders(staged_tables), reasons.STILL_REFERENCED
        ),
        load_checks.distinct().join(
            _find_overloaded_employees(staged_tables, load_checks),
            ["stmt_id", "emp_id"],
        ),
        find_owners_over_quota(
            projects, projects.writes.where("sets_lead_id"), limits.lead_quota, "count"
        ),
        find_owners_over_quota(links, links.written, limits.department_quota, "count"),
        _find_outearned_heads(staged_tables, salary_writes),
    ]
    violations = stack(df.select("stmt_id", "reason", "code") for df in violation_dfs)
    return violations.groupBy("stmt_id", "reason").agg(F.max("code").alias("code"))


def transaction_failures(
    tables: Tables, writes: DataFrame, limits: Limits
) -> DataFrame:
    """Return the ``txn_id`` and highest-precedence ``reason`` of each rejected transaction.

    ``writes`` is the output of ``get_latest_changes``, scoped by transaction.
    """
    staged_tables = _build_drafts(tables, writes, "txn_id")
    employees = staged_tables["employee"]
    projects = staged_tables["project"]
    links = staged_tables["dept_project"]
    affected_employees = stack(
        staged_tables[name].written.select("txn_id", "emp_id")
        for name in ("employee", "work_assignment")
    )
    over_week_limit = employees.written.where(limits.week_limit.fails())
    failure_dfs = [
        over_week_limit.withColumn("reason", lit(reasons.CHECK_FAILED)),
        find_final_fk_violations(CATALOG, tables, writes, "txn_id"),
        errors.with_guard_error(
            _find_overloaded_employees(staged_tables, affected_employees),
            reasons.OVER_CAPACITY,
        ),
        find_owners_over_quota(projects, projects.written, limits.lead_quota, "count"),
        find_owners_over_quota(links, links.written, limits.department_quota, "count"),
    ]
    first_reason = min_by("reason", errors.precedence(col("reason")))
    failures = stack(df.select("txn_id", "reason") for df in failure_dfs)
    return failures.groupBy("txn_id").agg(first_reason.alias("reason"))


def cascaded_deletes(tables: Tables, writes: DataFrame) -> DataFrame:
    """Return the stored child rows removed by cascading the deletes in ``writes``.

    Each row appears once, with the ``change_id`` and ``stmt_id`` of the first delete to remove it.
    """
    deletes = writes.where(DELETED)
    first_delete = F.min(struct("change_id", "stmt_id")).alias("cause")
    child_deletes = []
    for fk in CATALOG.foreign_keys:
        if fk.cascades:
            parents = deletes.where(col("table_name") == fk.parent).groupBy(
                fk.parent_column
            )
            parents = parents.agg(first_delete).join(
                tables[fk.parent], fk.parent_column, "left_semi"
            )
            children = tables[fk.table].select(
                lit(fk.table).alias("table_name"), *CATALOG.keys[fk.table]
            )
            child_deletes.append(lookup_join(children, parents, fk.on, "inner"))
    return (
        stack(child_deletes)
        .groupBy("table_name", *CATALOG.key_columns)
        .agg(F.min("cause").alias("cause"))
        .select(
            "cause.*", "table_name", lit("delete").alias("op"), *CATALOG.key_columns
        )
    )


def _build_drafts(tables: Tables, writes: DataFrame, scope: str) -> Drafts:
    # Assignments are only needed to compute the load of employees referenced by a write.
    tables = narrow(tables, ["work_assignment"], writes, "emp_id")

    def get_table_writes(name: str) -> DataFrame:
        return writes.where(col("table_name") == name)

    return {
        name: StagedTable(tables[name], get_table_writes(name), key, scope)
        for name, key in CATALOG.keys.items()
    }


def _find_overloaded_employees(
    staged_tables: Drafts, candidates: DataFrame
) -> DataFrame:
    """Return the scopes and employees in ``candidates`` whose final load exceeds weekly hours."""
    loads = staged_tables["work_assignment"].totals(
        candidates, "emp_id", col("hours"), "load"
    )
    return (
        staged_tables["employee"]
        .with_column(loads, "weekly_hours")
        .where("load > weekly_hours")
    )


def _count_roles(table: StagedTable, role_col: str, employees: DataFrame) -> DataFrame:
    """Count the ``roles`` that each employee holds in the table after each scope's writes."""
    lookup_keys = employees.select(table.scope, col("emp_id").alias(role_col))
    return table.counts(lookup_keys, role_col, "roles").withColumnRenamed(
        role_col, "emp_id"
    )


def _find_removed_role_holders(staged_tables: Drafts) -> DataFrame:
    """Return stored employees deleted while still referenced as a department head or project lead."""
    employees = staged_tables["employee"]
    deleted = semi_join(
        employees.writes.where(DELETED), employees.stored, "emp_id", unique=True
    )
    head_counts = _count_roles(staged_tables["department"], "head_id", deleted)
    return head_counts.union(
        _count_roles(staged_tables["project"], "lead_id", deleted)
    ).where("roles > 0")


def _find_outearned_heads(staged_tables: Drafts, candidates: DataFrame) -> DataFrame:
    """Return the scopes that leave a department head earning no more than a colleague.

    Only the departments in ``candidates`` are checked.
    """
    employees = _with_head_flag(staged_tables["employee"], staged_tables["department"])
    group_keys = [employees.scope, "dept_id"]
    paid_heads = employees.totals(
        candidates, "dept_id", expr("heads AND salary IS NOT NULL"), "paid"
    )

    # Every salaried head violates the rule unless they out-earn everyone else in the department.
    head_and_staff_groups = candidates.withColumn("heads", explode(lit([True, False])))
    top_earning_heads = (
        employees.top_two(head_and_staff_groups, ["dept_id", "heads"], "salary")
        .groupBy(*group_keys)
        .agg(
            expr("max(if(heads, top, NULL)) AS best_head"),
            expr("max(if(heads, runner_up, top)) AS best_other"),
        )
        .where("best_other IS NULL OR best_other < best_head")
    )
    violation_counts = (
        stack([paid_heads, top_earning_heads.withColumn("paid", lit(-1))])
        .groupBy(employees.scope)
        .agg(F.sum("paid").alias("heads"))
        .where("heads > 0")
    )
    return errors.with_guard_error(
        violation_counts, reasons.HEAD_OUTEARNED, errors.head_pay_code(col("heads"))
    )


def _with_head_flag(employees: StagedTable, departments: StagedTable) -> StagedTable:
    """Add a ``heads`` flag to the staged employee table.

    Employees who become or stop being a department head are treated as updated rows.
    """
    join_keys = [employees.scope, "emp_id"]
    affected_heads = stack([departments.written, departments.replaced]).select(
        employees.scope, col("head_id").alias("emp_id")
    )
    heads_without_writes = affected_heads.distinct().join(
        employees.writes, join_keys, "left_anti"
    )
    implicit_writes = lookup_join(
        heads_without_writes, employees.stored, "emp_id", "inner"
    )
    writes = stack([employees.writes, implicit_writes.withColumn(DELETED, lit(False))])
    flagged_writes = writes.join(
        _count_roles(departments, "head_id", writes), join_keys
    )
    flagged_writes = flagged_writes.withColumn("heads", col("roles") > 0)
    return replace(
        employees,
        stored=add_match_flag(
            employees.stored, departments.stored, HEAD_JOIN_KEYS, "heads"
        ),
        writes=materialize(
            flagged_writes.select(*join_keys, DELETED, "dept_id", "salary", "heads")
        ),
    )
