"""Audit the stored tables for staffing rule violations."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tableguard.operators.constraints import count_by_group
from tableguard.operators.joins import stack
from tableguard.plans.stores import open_dest, open_source
from tableguard.staffing import pay, workload
from tableguard.staffing.model import (
    DEPARTMENT_QUOTA,
    LEAD_QUOTA,
    MAX_PROJECTS,
    MAX_WEEKLY_HOURS,
    WEEK_LIMIT,
)


def workload_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return each employee's contracted weekly hours and total assigned hours."""
    tables = open_source(spark, source)
    totals = workload.with_total_hours(tables["employee"], tables["work_assignment"])
    return totals.select("emp_id", "weekly_hours", "total_hours")


def over_capacity(spark: SparkSession, source: str) -> DataFrame:
    """List the employees whose assigned hours exceed their weekly hours."""
    tables = open_source(spark, source)
    return workload.over_capacity(tables["employee"], tables["work_assignment"])


def reaudit_after_changes(spark: SparkSession, source: str) -> DataFrame:
    """Report which overloads the proposed batch of changes would introduce, resolve or leave."""
    tables = open_source(spark, source)
    return workload.reaudit_overloads(
        tables["employee"], tables["work_assignment"], tables["row_change"]
    )


def leads_over_quota(
    spark: SparkSession, source: str, limit: int = MAX_PROJECTS
) -> DataFrame:
    """List leads with more than ``limit`` projects. Projects without a lead count as one group."""
    quota = replace(LEAD_QUOTA, limit=limit)
    return quota.groups_over(
        open_source(spark, source), "project_count", with_null=True
    )


def departments_over_quota(
    spark: SparkSession, source: str, limit: int = MAX_PROJECTS
) -> DataFrame:
    """List the departments with more than ``limit`` project links."""
    quota = replace(DEPARTMENT_QUOTA, limit=limit)
    return quota.groups_over(open_source(spark, source), "link_count")


def departments_under_quota(
    spark: SparkSession, source: str, limit: int = MAX_PROJECTS
) -> DataFrame:
    """List the departments with at least one project link but fewer than ``limit``."""
    link_counts = count_by_group(
        open_source(spark, source)["dept_project"], ["dept_id"], "link_count"
    )
    free_slots = limit - col("link_count")
    return link_counts.where(free_slots > 0).withColumn("free_slots", free_slots)


def heads_outearned(
    spark: SparkSession, source: str, include_self: bool = False
) -> DataFrame:
    """List the departments whose head earns no more than the highest-paid other member.

    With ``include_self``, the head also counts as a member.
    """
    tables = open_source(spark, source)
    return pay.find_outearned_heads(
        tables["employee"], tables["department"], include_self
    )


def heads_outearned_by_peers(spark: SparkSession, source: str) -> DataFrame:
    """List the heads who earn no more than a colleague in the department they belong to."""
    tables = open_source(spark, source)
    return pay.find_heads_outearned_by_peers(tables["employee"], tables["department"])


def heads_outearned_by_leads(spark: SparkSession, source: str) -> DataFrame:
    """List the heads who earn no more than at least one project lead other than themselves."""
    tables = open_source(spark, source)
    return pay.find_heads_outearned_by_leads(
        tables["employee"], tables["department"], tables["project"]
    )


def department_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Summarize staffing, pay, project links and violations in one row per department."""
    tables = open_source(spark, source)
    employee = tables["employee"]
    department = tables["department"]
    staff_stats = (
        workload.with_total_hours(employee, tables["work_assignment"])
        .groupBy("dept_id")
        .agg(
            count("*").alias("member_count"),
            F.max("salary").alias("top_salary"),
            F.sum("weekly_hours").alias("capacity_hours"),
            F.sum("total_hours").alias("assigned_hours"),
            count_if(expr("total_hours > weekly_hours")).alias("overloaded_members"),
        )
    )
    link_counts = count_by_group(tables["dept_project"], ["dept_id"], "link_count")
    outearned_heads = pay.find_outearned_heads(employee, department)
    metric_columns = [
        "member_count",
        "capacity_hours",
        "assigned_hours",
        "overloaded_members",
    ]
    return (
        department.select("dept_id", "head_id")
        .join(staff_stats, "dept_id", "left")
        .join(link_counts, "dept_id", "left")
        .join(
            outearned_heads.selectExpr("dept_id", "true AS head_outearned"),
            "dept_id",
            "left",
        )
        .fillna(
            {
                **dict.fromkeys(metric_columns, 0),
                "link_count": 0,
                "head_outearned": False,
            }
        )
    )


def validate_business_rules(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Check all staffing rules and publish each violation with its observed value and limit."""
    tables = open_source(spark, source)
    employee = tables["employee"]
    department = tables["department"]
    over_hours_limit = employee.where(WEEK_LIMIT.fails())
    overloads = workload.over_capacity(employee, tables["work_assignment"])
    over_quota_leads = LEAD_QUOTA.groups_over(tables, "count")
    over_quota_depts = DEPARTMENT_QUOTA.groups_over(tables, "count")
    outearned_by_staff = pay.find_outearned_heads(employee, department)
    outearned_by_leads = pay.find_heads_outearned_by_leads(
        employee, department, tables["project"]
    )
    violations = {
        "max_weekly_hours": over_hours_limit.select(
            "emp_id", "weekly_hours", lit(MAX_WEEKLY_HOURS)
        ),
        "capacity": overloads.select("emp_id", "total_hours", "weekly_hours"),
        "lead_quota": over_quota_leads.select("lead_id", "count", lit(MAX_PROJECTS)),
        "department_quota": over_quota_depts.select(
            "dept_id", "count", lit(MAX_PROJECTS)
        ),
        "head_over_staff": outearned_by_staff.select(
            "dept_id", "head_salary", "top_member_salary"
        ),
        "head_over_leads": outearned_by_leads.select(
            "emp_id", "salary", "top_lead_salary"
        ),
    }
    report = stack(
        df.toDF("subject_id", "observed", "limit_value").select(
            lit(rule_name).alias("rule_name"),
            "subject_id",
            col("observed").cast("decimal(21,2)"),
            col("limit_value").cast("decimal(21,2)"),
        )
        for rule_name, df in violations.items()
    )
    store = open_dest(spark, source, dest, validate_business_rules)
    return store.publish(rule_violations=report)["rule_violations"]
