"""Projections, filters and scalar expressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl

from tableguard import functions
from tableguard.plans.stores import open_source
from tableguard.staffing import workload
from tableguard.staffing.model import (
    ALERT_SALARY,
    HEAD_RAISE,
    MAX_WEEKLY_HOURS,
    ROLE_SALARIES,
)


def project_columns(spark: SparkSession, source: str) -> DataFrame:
    """Select each employee's weekly hours and the limit, reading only the required columns."""
    return open_source(spark, source)["employee"].select(
        "emp_id",
        col("weekly_hours").alias("contracted_hours"),
        lit(MAX_WEEKLY_HOURS).alias("max_hours"),
    )


def filter_compare(spark: SparkSession, source: str) -> DataFrame:
    """List the employees whose stored salary is above the alert threshold."""
    return open_source(spark, source)["employee"].where(col("salary") > ALERT_SALARY)


def filter_boolean(spark: SparkSession, source: str) -> DataFrame:
    """List employees over the weekly hours limit, or at it and paid below the staff salary."""
    weekly_hours = col("weekly_hours")
    is_underpaid = col("salary") < ROLE_SALARIES["staff"]
    needs_review = (weekly_hours > MAX_WEEKLY_HOURS) | (
        (weekly_hours == MAX_WEEKLY_HOURS) & is_underpaid
    )
    return open_source(spark, source)["employee"].where(needs_review)


def arithmetic(spark: SparkSession, source: str) -> DataFrame:
    """Compute each salary after one raise and the hours below the limit, using exact arithmetic."""
    return open_source(spark, source)["employee"].select(
        "emp_id",
        (col("salary") + HEAD_RAISE).alias("raised_salary"),
        (MAX_WEEKLY_HOURS - col("weekly_hours").cast("bigint")).alias(
            "hours_below_limit"
        ),
    )


def null_default(spark: SparkSession, source: str) -> DataFrame:
    """Compute each employee's free hours, treating no assignments as 0 assigned hours."""
    tables = open_source(spark, source)
    totals = workload.with_total_hours(tables["employee"], tables["work_assignment"])
    free_hours = col("weekly_hours") - nvl("total_hours", lit(0))
    return totals.select("emp_id", free_hours.alias("free_hours"))


def concat_message(spark: SparkSession, source: str) -> DataFrame:
    """Format a notice for each employee, rendering a null name or hours as an empty string."""
    notice = functions.concat_message(
        "Employee ",
        col("emp_id"),
        " (",
        col("emp_name"),
        "): ",
        col("weekly_hours"),
        " h",
    )
    return open_source(spark, source)["employee"].select(
        "emp_id", notice.alias("notice")
    )


def first_match(spark: SparkSession, source: str) -> DataFrame:
    """Assign each employee to the highest pay band that their salary reaches."""
    bands = sorted(ROLE_SALARIES, key=ROLE_SALARIES.get, reverse=True)
    band = functions.first_match(
        *((col("salary") >= ROLE_SALARIES[role], role) for role in bands),
        default="none"
    )
    return open_source(spark, source)["employee"].select(
        "emp_id", "salary", band.alias("pay_band")
    )
