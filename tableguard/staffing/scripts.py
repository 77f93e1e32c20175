"""Statement-level staffing triggers, fired by bulk statements on the stored tables.

Each trigger validates the state after the whole statement, limited to the affected groups.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tableguard import reasons
from tableguard.operators.constraints import CountLimit
from tableguard.operators.joins import lookup_join, semi_join, stack
from tableguard.operators.transactions import (
    ROW_COLUMN,
    StatementEffect,
    RuleViolation,
    TransactionResult,
    RuleSet,
)
from tableguard.sources.scratch import materialize_and_count
from tableguard.staffing import errors, pay
from tableguard.staffing.model import (
    CAPACITY,
    CATALOG,
    HOURS_WIDTHS,
    NAME_WIDTHS,
    Limits,
)

_IS_SALARY_DECREASE = "new_row.salary < old_row.salary"


def build_rule_set(limits: Limits) -> RuleSet:
    """Build the key, column width and check constraints and triggers for the staffing tables."""
    return RuleSet(
        CATALOG,
        row_rules=(*HOURS_WIDTHS, *NAME_WIDTHS, limits.week_limit),
        triggers=(
            _check_monotonic_columns,
            _check_role_holder_deletes,
            _check_capacity,
            partial(_check_quota, limits.lead_quota),
            partial(_check_quota, limits.department_quota),
            _check_head_pay,
        ),
        precedence=tuple(errors.REASON_MESSAGES),
    )


def alerts(result: TransactionResult, threshold: int) -> DataFrame | None:
    """Return the employee row for each committed salary write above ``threshold``.

    Return None if the transaction committed no salary writes.
    """
    salary_writes = [
        effect.new for effect in result.effects if effect.sets("employee", "salary")
    ]
    if not (result.committed and salary_writes):
        return None
    return stack(salary_writes).where(col("salary") > threshold).drop(ROW_COLUMN)


def _check_monotonic_columns(effect: StatementEffect) -> Iterator[RuleViolation]:
    if effect.op == "update" and effect.sets("employee", "salary"):
        yield _build_guard_violation(
            "salary_never_falls",
            reasons.SALARY_DECREASE,
            effect.rows.where(_IS_SALARY_DECREASE),
        )
    if effect.op == "update" and effect.sets("employee", "weekly_hours"):
        hours_increases = effect.rows.where(
            "new_row.weekly_hours > old_row.weekly_hours"
        )
        yield _build_guard_violation(
            "week_never_grows", reasons.HOURS_INCREASE, hours_increases
        )


def _check_role_holder_deletes(effect: StatementEffect) -> Iterator[RuleViolation]:
    """Reject deletes of heads and leads immediately, although their foreign keys are deferrable."""
    if (effect.table, effect.op) == ("employee", "delete"):
        for fk in (fk for fk in CATALOG.children_of("employee") if not fk.cascades):
            referencing_rows = semi_join(
                effect.after[fk.table], effect.old, fk.on, unique=True
            )
            role_holders = semi_join(
                effect.old, referencing_rows, {"emp_id": fk.column}
            )
            yield _build_guard_violation(
                fk.name, reasons.STILL_REFERENCED, role_holders
            )


def _check_capacity(effect: StatementEffect) -> Iterator[RuleViolation]:
    writes_assignments = effect.sets("work_assignment", "hours", "emp_id")
    if not (writes_assignments or effect.sets("employee", "weekly_hours", "emp_id")):
        return
    child_tables = {"work_assignment": effect.related("work_assignment", "emp_id")}
    employee_loads = lookup_join(
        effect.related("employee", "emp_id"),
        CAPACITY.totals(child_tables, "load"),
        "emp_id",
    )
    violating_rows = semi_join(
        effect.new, employee_loads.where("zeroifnull(load) > weekly_hours"), "emp_id"
    )
    if not writes_assignments:
        yield _build_guard_violation(
            CAPACITY.name, reasons.CAPACITY_BELOW_LOAD, violating_rows
        )
    elif effect.op == "insert":
        yield _build_guard_violation(
            CAPACITY.name,
            reasons.OVER_CAPACITY,
            violating_rows.dropna(subset=["hours"]),
        )
    else:
        yield RuleViolation(
            CAPACITY.name,
            reasons.OVER_CAPACITY,
            violating_rows,
            errors.OVER_CAPACITY_ON_UPDATE,
        )


def _check_quota(quota: CountLimit, effect: StatementEffect) -> Iterator[RuleViolation]:
    if effect.sets(quota.table, quota.column):
        over_quota = quota.groups_over(
            {quota.table: effect.related(quota.table, quota.column)}, "held"
        )
        violating_rows = semi_join(effect.new, over_quota, quota.column, unique=True)
        yield _build_guard_violation(quota.name, quota.reason, violating_rows)


def _check_head_pay(effect: StatementEffect) -> Iterator[RuleViolation]:
    if not effect.sets("employee", "salary"):
        return
    # Skip null salaries, which are not comparable, and decreases, which are always rejected.
    salary_writes = effect.rows.where(
        f"new_row.salary IS NOT NULL AND ({_IS_SALARY_DECREASE}) IS NOT TRUE"
    )
    if salary_writes.isEmpty():
        return
    salary_writes = salary_writes.select(ROW_COLUMN, "new_row.*")
    tables = effect.after
    reason = reasons.HEAD_OUTEARNED

    members = effect.related("employee", "dept_id")
    departments = tables["department"]
    outearned_by_peers, head_count = materialize_and_count(
        pay.find_heads_outearned_by_peers(members, departments)
    )
    error_code = errors.head_pay_code(lit(head_count))
    yield RuleViolation(
        "head_above_peers",
        reason,
        semi_join(salary_writes, outearned_by_peers, "dept_id"),
        error_code,
    )

    affected_departments = semi_join(departments, salary_writes, {"head_id": "emp_id"})
    outearned_by_staff = pay.find_outearned_heads(
        tables["employee"], affected_departments
    ).selectExpr("head_id AS emp_id")
    outearned_by_leads = pay.find_heads_outearned_by_leads(
        tables["employee"], affected_departments, tables["project"]
    )
    violating_rows = semi_join(
        salary_writes, stack([outearned_by_staff, outearned_by_leads]), "emp_id"
    )
    yield RuleViolation(
        "head_above_staff_and_leads",
        reason,
        violating_rows,
        errors.MULTIPLE_HEADS_OUTEARNED,
    )


def _build_guard_violation(
    rule_name: str, reason: str, violating_rows: DataFrame
) -> RuleViolation:
    return RuleViolation(rule_name, reason, violating_rows, errors.GUARD_CODES[reason])
