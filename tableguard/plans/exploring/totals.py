"""Grouped and ungrouped aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tableguard.operators.constraints import count_by_group
from tableguard.operators.joins import semi_join
from tableguard.plans.stores import open_source
from tableguard.staffing.model import MAX_PROJECTS, MAX_WEEKLY_HOURS
from tableguard.staffing.pay import LEAD_JOIN_KEYS


def group_sum(spark: SparkSession, source: str) -> DataFrame:
    """Sum the weekly hours assigned to each project."""
    assignment = open_source(spark, source)["work_assignment"]
    return assignment.groupBy("proj_id").agg(F.sum("hours").alias("total_hours"))


def group_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the employees in each department. Those with a null ``dept_id`` form a single group."""
    return count_by_group(
        open_source(spark, source)["employee"], ["dept_id"], "member_count"
    )


def group_having(spark: SparkSession, source: str) -> DataFrame:
    """List the projects whose total assigned hours exceed the weekly hours limit."""
    return group_sum(spark, source).where(col("total_hours") > MAX_WEEKLY_HOURS)


def scalar_aggregate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, payroll and maximum hours of employees over the weekly hours limit."""
    employee = open_source(spark, source)["employee"]
    return employee.where(col("weekly_hours") > MAX_WEEKLY_HOURS).agg(
        count("*").alias("employee_count"),
        F.sum("salary").alias("payroll"),
        F.max("weekly_hours").alias("longest_week"),
    )


def aggregate_over_join(spark: SparkSession, source: str) -> DataFrame:
    """Find the highest project lead salary, which every department head's salary must exceed."""
    tables = open_source(spark, source)
    leads = semi_join(tables["employee"], tables["project"], LEAD_JOIN_KEYS)
    return leads.agg(F.max("salary").alias("top_lead_salary"))


def first_row(spark: SparkSession, source: str) -> DataFrame:
    """Return one linked department under the project quota, using the lowest ID for determinism."""
    link_counts = count_by_group(
        open_source(spark, source)["dept_project"], ["dept_id"], "link_count"
    )
    return (
        link_counts.where(col("link_count") < MAX_PROJECTS).orderBy("dept_id").limit(1)
    )
