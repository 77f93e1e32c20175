"""Change guards: batch equivalents of validation triggers, applied to a whole change log.

A row guard compares the before and after images of one change. A statement guard validates each
``stmt_id`` independently against the stored tables. It checks the state after the whole statement,
so offsetting changes pass, and only checks the affected groups. Comparisons with null pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tableguard import reasons
from tableguard.functions import concat_message
from tableguard.operators.constraints import CountLimit, Tables, count_by_group
from tableguard.operators.drafts import StagedTable
from tableguard.operators.extremes import max_excluding_self
from tableguard.operators.joins import add_match_flag, lookup_join, semi_join, stack
from tableguard.operators.narrowing import narrow
from tableguard.sources.scratch import materialize
from tableguard.staffing import errors
from tableguard.staffing.logs import get_table_changes, draft, is_op, sets, is_update_of
from tableguard.staffing.model import (
    ALERT_SALARY,
    CAPACITY,
    CATALOG,
    DEPARTMENT_QUOTA,
    EMPLOYEE,
    LEAD_QUOTA,
)
from tableguard.staffing.pay import HEAD_JOIN_KEYS, LEAD_JOIN_KEYS, with_superior


def salary_decreases(change_log: DataFrame) -> DataFrame:
    """Return the updates that decrease a salary."""
    violations = _get_column_updates(change_log, "salary").where(
        "new_salary < old_salary"
    )
    return errors.with_guard_error(violations, reasons.SALARY_DECREASE)


def hours_increases(change_log: DataFrame) -> DataFrame:
    """Return the updates that increase weekly hours."""
    violations = _get_column_updates(change_log, "weekly_hours").where(
        "new_weekly_hours > old_weekly_hours"
    )
    return errors.with_guard_error(violations, reasons.HOURS_INCREASE)


def find_weekly_hours_below_load(tables: Tables, change_log: DataFrame) -> DataFrame:
    """Return the updates that set weekly hours below the hours already assigned."""
    updates = (
        _get_column_updates(change_log, "weekly_hours")
        .drop("old_weekly_hours")
        .dropna(subset=["emp_id"])
    )
    tables = narrow(tables, ["work_assignment"], updates, "emp_id")
    updates_with_load = _with_stored_load(tables, updates, "total_hours")
    violations = updates_with_load.where("total_hours > new_weekly_hours")
    return errors.with_guard_error(violations, reasons.CAPACITY_BELOW_LOAD)


def find_high_salaries(
    change_log: DataFrame, threshold: int = ALERT_SALARY
) -> DataFrame:
    """Return the ``change_id`` and new employee row of each salary write above ``threshold``.

    Redelivered rows are not deduplicated, so this stays stateless on a stream.
    """
    salary_writes = get_table_changes(change_log.where(sets("salary")), "employee")
    return salary_writes.where(col("salary") > threshold).select(
        "change_id", *EMPLOYEE.names
    )


def find_over_capacity_inserts(tables: Tables, change_log: DataFrame) -> DataFrame:
    """Return, per statement, employees whose stored plus inserted hours exceed weekly hours."""
    inserts = get_table_changes(
        change_log.where(is_op("insert")), "work_assignment", "stmt_id"
    )
    tables = narrow(tables, ["employee", "work_assignment"], inserts, "emp_id")
    added_hours = (
        inserts.dropna(subset=["hours"])
        .distinct()
        .groupBy("stmt_id", "emp_id")
        .agg(F.sum("hours").alias("added_hours"))
    )
    over_capacity = (
        _with_stored_weekly_hours(
            tables, _with_stored_load(tables, added_hours, "stored_hours")
        )
        .where("stored_hours + added_hours > weekly_hours")
        .select("stmt_id", "emp_id", "weekly_hours", "stored_hours", "added_hours")
    )
    return errors.with_guard_error(over_capacity, reasons.OVER_CAPACITY)


def find_over_capacity_updates(tables: Tables, change_log: DataFrame) -> DataFrame:
    """Return, per statement, employees over capacity after updates to their stored assignments."""
    updates = change_log.where(
        is_op("update") & (col("table_name") == "work_assignment")
    )
    tables = narrow(tables, ["employee", "work_assignment"], updates, "emp_id")
    stored_assignments = tables["work_assignment"]
    updates = semi_join(
        updates, stored_assignments, CATALOG.keys["work_assignment"], unique=True
    )
    assignments = draft(tables, updates, "work_assignment", "stmt_id")
    totals = assignments.totals(
        assignments.written, "emp_id", col("hours"), "total_hours"
    )
    over_capacity = (
        _with_stored_weekly_hours(tables, totals)
        .where("total_hours > weekly_hours")
        .select("stmt_id", "emp_id", "weekly_hours", "total_hours")
    )
    message = concat_message(
        "Employee ", col("emp_id"), " would be booked beyond their week"
    )
    violations = errors.with_guard_error(
        over_capacity, reasons.OVER_CAPACITY, errors.OVER_CAPACITY_ON_UPDATE
    )
    return violations.withColumn("message", message)


def find_lead_quota_violations(
    tables: Tables, change_log: DataFrame, quota: CountLimit = LEAD_QUOTA
) -> DataFrame:
    """Return, per statement, the leads it assigns who end up over the project quota."""
    projects = draft(tables, change_log.where(sets("lead_id")), "project", "stmt_id")
    return find_owners_over_quota(projects, projects.written, quota, "project_count")


def find_department_quota_violations(
    tables: Tables, change_log: DataFrame, quota: CountLimit = DEPARTMENT_QUOTA
) -> DataFrame:
    """Return, per statement, the departments it links that end up over the project quota."""
    links = draft(tables, change_log, "dept_project", "stmt_id")
    return find_owners_over_quota(links, links.written, quota, "link_count")


def find_owners_over_quota(
    table: StagedTable, owners: DataFrame, quota: CountLimit, count_col: str
) -> DataFrame:
    """Return the (scope, owner) pairs in ``owners`` over quota, with counts in ``count_col``."""
    counts = table.counts(owners, quota.column, count_col)
    return errors.with_guard_error(
        counts.where(col(count_col) > quota.limit), quota.reason
    )


def find_heads_below_peers(tables: Tables, change_log: DataFrame) -> DataFrame:
    """Return, per salary statement, heads earning no more than a peer in an affected department."""
    employees = draft(tables, change_log.where(sets("salary")), "employee", "stmt_id")
    top_salaries = materialize(
        employees.top_two(employees.written, ["dept_id"], "salary")
    )

    def select_salaried_heads(df: DataFrame, *extra_cols: str) -> DataFrame:
        salaried = df.dropna(subset=["salary"]).select(
            *extra_cols, "emp_id", "dept_id", "salary"
        )
        return semi_join(salaried, tables["department"], HEAD_JOIN_KEYS)

    # At most one salaried head per department can pass, so this join is about the result's size.
    unchanged_heads = lookup_join(
        top_salaries, select_salaried_heads(employees.stored), "dept_id", "inner"
    ).join(
        employees.writes.select("stmt_id", "emp_id"), ["stmt_id", "emp_id"], "left_anti"
    )
    changed_heads = select_salaried_heads(employees.written, "stmt_id")
    changed_heads = lookup_join(
        changed_heads, top_salaries, ["stmt_id", "dept_id"], "inner"
    )
    violations = materialize(
        stack([unchanged_heads, changed_heads])
        .select(
            "stmt_id",
            col("emp_id").alias("head_id"),
            "dept_id",
            col("salary").alias("head_salary"),
            max_excluding_self(col("salary")).alias("top_peer_salary"),
        )
        .where("head_salary <= top_peer_salary")
    )
    violations_with_count = lookup_join(
        violations, count_by_group(violations, ["stmt_id"], "heads"), "stmt_id"
    )
    code = errors.head_pay_code(col("heads"))
    return errors.with_guard_error(
        violations_with_count, reasons.HEAD_OUTEARNED, code
    ).drop("heads")


def find_heads_below_staff_or_leads(tables: Tables, change_log: DataFrame) -> DataFrame:
    """Return, per statement, heads whose new salary is not above all staff and other leads.

    Staff are the members of the departments that the head manages.
    """
    employees = draft(tables, change_log.where(sets("salary")), "employee", "stmt_id")
    employees = employees.extend(
        lambda df: with_superior(df, tables["department"])
    ).extend(lambda df: add_match_flag(df, tables["project"], LEAD_JOIN_KEYS, "leads"))
    heads = materialize(
        semi_join(employees.written, tables["department"], HEAD_JOIN_KEYS)
    )

    staff_group_keys = heads.select("stmt_id", col("emp_id").alias("superior"))
    top_staff_salaries = employees.top_two(
        staff_group_keys, ["superior"], "salary"
    ).select(
        "stmt_id", col("superior").alias("emp_id"), col("top").alias("top_staff_salary")
    )
    lead_group_keys = heads.select("stmt_id", lit(True).alias("leads"))
    top_lead_salaries = employees.top_two(lead_group_keys, ["leads"], "salary").drop(
        "leads"
    )

    violations = (
        lookup_join(
            heads.join(top_staff_salaries, ["stmt_id", "emp_id"], "left"),
            top_lead_salaries,
            "stmt_id",
        )
        .select(
            "stmt_id",
            "emp_id",
            col("salary").alias("new_salary"),
            "top_staff_salary",
            max_excluding_self(when(col("leads"), col("salary"))).alias(
                "top_lead_salary"
            ),
        )
        .where("new_salary <= greatest(top_staff_salary, top_lead_salary)")
    )
    return errors.with_guard_error(
        violations, reasons.HEAD_OUTEARNED, errors.MULTIPLE_HEADS_OUTEARNED
    )


def _get_column_updates(change_log: DataFrame, column: str) -> DataFrame:
    """Return distinct employee updates of a column, with ``old_<column>`` and ``new_<column>``."""
    updates = change_log.where((col("table_name") == "employee") & is_update_of(column))
    value_cols = (
        col(f"{prefix}_row.{column}").alias(f"{prefix}_{column}")
        for prefix in ("old", "new")
    )
    return updates.select("change_id", "stmt_id", "emp_id", *value_cols).distinct()


def _with_stored_load(tables: Tables, df: DataFrame, output_col: str) -> DataFrame:
    return lookup_join(df, CAPACITY.totals(tables, output_col), "emp_id").fillna(
        {output_col: 0}
    )


def _with_stored_weekly_hours(tables: Tables, df: DataFrame) -> DataFrame:
    return lookup_join(
        df, tables["employee"].select("emp_id", "weekly_hours"), "emp_id", "inner"
    )
