"""Detect and repair employee overloads.

An employee is overloaded when the sum of their non-null assignment hours exceeds ``weekly_hours``.
A null ``weekly_hours``, no non-null hours or a missing employee row never counts as an overload.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, when, zeroifnull

from tableguard.functions import first_match
from tableguard.operators.joins import add_match_flag, lookup_join, semi_join, stack
from tableguard.operators.leveling import apply_reduction, compute_capacity_reductions
from tableguard.operators.merging import compute_net_writes, upsert
from tableguard.staffing.logs import get_table_changes
from tableguard.staffing.model import CAPACITY, CATALOG, HOURS


def with_total_hours(employee: DataFrame, assignment: DataFrame) -> DataFrame:
    """Add ``total_hours`` to every employee; it is null, not 0, if they have no hours."""
    totals = CAPACITY.totals({"work_assignment": assignment}, "total_hours")
    return employee.join(totals, "emp_id", "left")


def over_capacity(employee: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return the overloaded employees with their ``total_hours``."""
    tables = {"employee": employee, "work_assignment": assignment}
    return CAPACITY.parents_over(tables, "total_hours")


def trim_hours(employee: DataFrame, assignment: DataFrame, step: int = 1) -> DataFrame:
    """Subtract ``step`` from each assignment of an overloaded employee; hours may go negative."""
    overloaded = over_capacity(employee, assignment)
    flagged = add_match_flag(
        assignment, overloaded, "emp_id", "overloaded", unique=True
    )
    hours = col("hours") - when(col("overloaded"), step).otherwise(0)
    return flagged.withColumn("hours", hours).drop("overloaded")


def increase_capacity(
    employee: DataFrame, assignment: DataFrame, step: int = 1
) -> DataFrame:
    """Add ``step`` to each overloaded employee's ``weekly_hours``, even beyond the limit."""
    weekly_hours = col("weekly_hours")
    new_weekly_hours = weekly_hours + when(
        col("total_hours") > weekly_hours, step
    ).otherwise(0)
    totals = with_total_hours(employee, assignment)
    return totals.withColumn("weekly_hours", new_weekly_hours).drop("total_hours")


def plan_overload_repair(employee: DataFrame, assignment: DataFrame) -> DataFrame:
    """Compute the full repair plan for each overloaded employee.

    The repair has four steps, each applied only if the employee is still overloaded: trim every
    assignment by an hour, increase ``weekly_hours`` by one, trim again, and level the positive
    hours. A trim lowers the load by the number of assignments, so the first three steps are derived
    from a single aggregation. The plan contains the initial ``excess_hours``, the number of
    ``trims``, the ``new_weekly_hours`` and the final ``cut``.
    """
    loads = assignment.groupBy("emp_id").agg(
        F.sum("hours").alias("load"), count("hours").alias("assignments")
    )
    excess = col("load") - col("weekly_hours")
    excess_after_trim = excess - col("assignments")
    plan = (
        employee.join(loads, "emp_id")
        .where(excess > 0)
        .select(
            "emp_id",
            excess.alias("excess_hours"),
            when(excess_after_trim > 1, 2).otherwise(1).alias("trims"),
            (col("weekly_hours") + (excess_after_trim > 0).cast("int")).alias(
                "new_weekly_hours"
            ),
        )
    )
    trimmed = lookup_join(assignment, plan, "emp_id", "inner")
    trimmed = trimmed.withColumn("hours", col("hours") - col("trims"))
    reductions = compute_capacity_reductions(
        trimmed, plan, "emp_id", "hours", "new_weekly_hours"
    )
    return plan.join(reductions, "emp_id", "left").fillna({"cut": 0})


def apply_assignment_repairs(assignment: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a repair plan to the assignments, keeping the original value in ``old_hours``."""
    hours = apply_reduction(col("hours") - zeroifnull("trims"), col("cut")).cast(HOURS)
    return lookup_join(assignment, plan, "emp_id").select(
        "emp_id", "proj_id", col("hours").alias("old_hours"), hours.alias("hours")
    )


def apply_employee_repairs(employee: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a repair plan to the employees' ``weekly_hours``."""
    weekly_hours = coalesce("new_weekly_hours", "weekly_hours")
    repaired = employee.join(plan, "emp_id", "left").withColumn(
        "weekly_hours", weekly_hours
    )
    return repaired.select(*employee.columns)


def reaudit_overloads(
    employee: DataFrame, assignment: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Classify overloads as opened, closed or still open for employees affected by the changes."""
    stored = {"employee": employee, "work_assignment": assignment}
    writes = {
        name: compute_net_writes(
            get_table_changes(change_log, name), CATALOG.keys[name]
        )
        for name in stored
    }
    affected_ids = stack(df.select("emp_id") for df in writes.values())
    before = {
        name: semi_join(df, affected_ids, "emp_id") for name, df in stored.items()
    }
    after = {
        name: upsert(before[name], writes[name], CATALOG.keys[name]) for name in stored
    }

    def compute_excess_hours(
        tables: dict[str, DataFrame], output_col: str
    ) -> DataFrame:
        overloaded = CAPACITY.parents_over(tables, "load")
        return overloaded.select(
            "emp_id", (col("load") - col("weekly_hours")).alias(output_col)
        )

    finding = first_match(
        (isnull("excess_before"), "OPENED"),
        (isnull("excess_after"), "CLOSED"),
        default="STILL_OPEN",
    )
    return (
        compute_excess_hours(before, "excess_before")
        .join(compute_excess_hours(after, "excess_after"), "emp_id", "full")
        .select("emp_id", finding.alias("finding"), "excess_before", "excess_after")
    )
