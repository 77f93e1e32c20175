"""Bulk statements and merges. These jobs do not enforce business rules."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_contains, col, count_if, isnull, lit, struct

from tableguard.functions import is_true
from tableguard.operators import merging, statements
from tableguard.operators.joins import add_match_flag, semi_join, anti_join
from tableguard.plans.stores import open_dest, open_source, replace_employees
from tableguard.sources.scratch import materialize
from tableguard.staffing.logs import get_table_changes, is_op
from tableguard.staffing.model import (
    CATALOG,
    EMPLOYEE,
    MAX_WEEKLY_HOURS,
    ROLE_SALARIES,
    WIDE_MONEY,
)
from tableguard.staffing.pay import HEAD_JOIN_KEYS, LEAD_JOIN_KEYS

# Monthly salary adjustment per weekly hour when a contract is reset to standard weekly hours.
PAY_PER_WEEKLY_HOUR = 100
APPLIED_UPDATES = "applied_updates"


def insert_rows(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    """Append new upstream employees to a copy of the employee table, with a null salary.

    The copy is rebuilt from the source on every run, so the job is idempotent.
    """
    tables = open_source(spark, source)
    employee = tables["employee"]
    new_employees = anti_join(tables["src_employee"], employee, "emp_id", unique=True)
    store = open_dest(spark, source, dest, insert_rows).publish(employee=employee)
    with store.new_version() as version:
        version.append(
            "employee",
            statements.conform_to_schema(
                new_employees, employee, new_employees.columns
            ),
        )
    result = add_match_flag(
        store["employee"], employee, "emp_id", "stored", unique=True
    )
    return result.select(*EMPLOYEE.names, (~col("stored")).alias("appended"))


def update_where(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Reset over-limit or underpaid contracts to standard weekly hours and adjust their salary.

    The matched row count is published as the ``rows_matched`` note.
    """
    weekly_hours = col("weekly_hours")
    salary = col("salary")
    updated = statements.update_where(
        open_source(spark, source)["employee"].withColumn("old_row", struct("*")),
        (weekly_hours > MAX_WEEKLY_HOURS) | (salary < ROLE_SALARIES["staff"]),
        {
            "weekly_hours": lit(MAX_WEEKLY_HOURS),
            "salary": salary
            + PAY_PER_WEEKLY_HOUR * (MAX_WEEKLY_HOURS - weekly_hours.cast("bigint")),
        },
    ).withColumn("salary", salary.cast(WIDE_MONEY))

    observation = Observation()
    observed_df = updated.observe(
        observation, count_if("matched").alias("rows_matched")
    )
    with open_dest(spark, source, dest, update_where).new_version() as version:
        written = replace_employees(version, observed_df)
        version.note(**observation.get)
    return written


def update_by_key(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Apply the latest proposed update to each assignment's hours, even if the new value is null.

    If the source table is partitioned, as it is after ``snapshot_tables`` or this job, only
    partitions with updated rows are rewritten. Runs on an existing ``dest`` are incremental and
    apply only new updates. Updates that match no row are appended to ``unmatched_updates``.
    """
    store = open_dest(spark, source, dest, update_by_key)
    table = "work_assignment"
    key = list(CATALOG.keys[table])
    updates = get_table_changes(store["row_change"].where(is_op("update")), table).drop(
        "op"
    )
    latest_updates = merging.latest(updates, key, "change_id")
    with store.new_version() as version:
        new_updates = version.append_unseen(
            APPLIED_UPDATES, updates, "change_id"
        ).result()
        existing_rows = semi_join(store.holding(table, new_updates), new_updates, key)
        matched_updates = materialize(
            semi_join(latest_updates, existing_rows, key, unique=True)
        )
        version.patch(table, matched_updates, key)
        version.append(
            "unmatched_updates",
            anti_join(new_updates, matched_updates, key, unique=True),
        )
    return store[table].join(latest_updates.drop("hours"), key, "left")


def merge_employee_changes(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Merge the change log's inserts, column-level updates and deletes into the employee table."""
    tables = open_source(spark, source)
    changes = get_table_changes(tables["row_change"], "employee", "set_columns")
    merged = merging.apply_change_log(tables["employee"], changes, ["emp_id"])
    store = open_dest(spark, source, dest, merge_employee_changes)
    return store.publish(employee=merged)["employee"]


def change_set(spark: SparkSession, source: str) -> DataFrame:
    """Capture the old and new row images of three consecutive statements on the employee table.

    The statements set lead salaries, set head salaries, and delete employees with no department.
    ``sets_salary`` indicates whether a trigger on salary updates would fire.
    """
    tables = open_source(spark, source)
    employee = add_match_flag(
        tables["employee"], tables["project"], LEAD_JOIN_KEYS, "leads"
    )
    employee = add_match_flag(employee, tables["department"], HEAD_JOIN_KEYS, "heads")
    actions = [
        statements.Update(col("leads"), {"salary": lit(ROLE_SALARIES["lead"])}),
        statements.Update(col("heads"), {"salary": lit(ROLE_SALARIES["head"])}),
        statements.Delete(isnull("dept_id")),
    ]
    row_images = (
        col(image_column).dropFields("emp_id", "leads", "heads").alias(image_column)
        for image_column in ("old_row", "new_row")
    )
    return statements.build_change_set(employee, actions).select(
        "stmt_no",
        "old_row.emp_id",
        "op",
        *row_images,
        is_true(array_contains("set_columns", "salary")).alias("sets_salary"),
    )


def net_change_by_key(spark: SparkSession, source: str) -> DataFrame:
    """Compute the net change in assigned hours per statement and affected employee."""
    change_log = open_source(spark, source)["row_change"].where(
        col("table_name") == "work_assignment"
    )
    hours_structs = (
        struct(f"{image_column}.hours").alias(image_column)
        for image_column in ("old_row", "new_row")
    )
    row_images = change_log.select(
        "change_id", "stmt_id", "emp_id", *hours_structs
    ).distinct()
    return merging.aggregate_net_change(
        row_images, ["stmt_id", "emp_id"], "hours", "net_hours"
    )
