"""Joins and subqueries, written to avoid pairwise row expansion within a group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tableguard.operators import extremes, joins
from tableguard.operators.constraints import count_by_group
from tableguard.plans.stores import open_source
from tableguard.staffing.model import CAPACITY, MAX_PROJECTS
from tableguard.staffing.pay import HEAD_JOIN_KEYS, LEAD_JOIN_KEYS


def inner_join(spark: SparkSession, source: str) -> DataFrame:
    """Join assignments to their employee and project names, dropping unmatched assignments."""
    tables = open_source(spark, source)
    with_employee = joins.lookup_join(
        tables["work_assignment"], tables["employee"], "emp_id", "inner"
    )
    with_project = joins.lookup_join(
        with_employee, tables["project"], "proj_id", "inner"
    )
    return with_project.select("emp_id", "emp_name", "proj_id", "proj_name", "hours")


def left_join(spark: SparkSession, source: str) -> DataFrame:
    """List every employee's assignments, with one null-padded row for those who have none."""
    tables = open_source(spark, source)
    employee_hours = tables["employee"].select("emp_id", "weekly_hours")
    assignment = tables["work_assignment"]
    # Spark can split a skewed key in an inner join, but not on the nullable side of an outer join.
    matched = joins.lookup_join(assignment, employee_hours, "emp_id", "inner")
    return joins.stack([joins.anti_join(employee_hours, assignment, "emp_id"), matched])


def in_subquery(spark: SparkSession, source: str) -> DataFrame:
    """List the employees who lead at least one project, once each."""
    tables = open_source(spark, source)
    return joins.semi_join(tables["employee"], tables["project"], LEAD_JOIN_KEYS)


def exists_subquery(spark: SparkSession, source: str) -> DataFrame:
    """List the employees who head their own department."""
    tables = open_source(spark, source)
    join_keys = {**HEAD_JOIN_KEYS, "dept_id": "dept_id"}
    return joins.semi_join(
        tables["employee"], tables["department"], join_keys, unique=True
    )


def not_in_subquery(spark: SparkSession, source: str) -> DataFrame:
    """Apply three ``NOT IN`` filters to the employees, using SQL null semantics.

    A single null ``lead_id`` makes ``all_leads`` empty; ``named_leads`` excludes nulls, which is
    what such a query usually intends.
    """
    tables = open_source(spark, source)
    leads = tables["project"].select("lead_id")
    filters = {
        "all_leads": ("emp_id", leads),
        "named_leads": ("emp_id", leads.dropna()),
        "linked_departments": ("dept_id", tables["dept_project"].select("dept_id")),
    }
    return joins.stack(
        joins.filter_not_in(tables["employee"], *filter_args).select(
            lit(name).alias("test_name"), "emp_id"
        )
        for name, filter_args in filters.items()
    )


def correlated_lookup(spark: SparkSession, source: str) -> DataFrame:
    """List the employees whose total assigned hours equal their weekly hours."""
    tables = open_source(spark, source)
    workloads = CAPACITY.totals(tables, "total_hours").join(
        tables["employee"], "emp_id"
    )
    return workloads.where("total_hours = weekly_hours").select("emp_id", "total_hours")


def correlated_aggregate(spark: SparkSession, source: str) -> DataFrame:
    """Add the department's link count and maximum salary to each department-project link."""
    tables = open_source(spark, source)
    links = tables["dept_project"]
    max_salaries = (
        tables["employee"].groupBy("dept_id").agg(F.max("salary").alias("top_salary"))
    )
    dept_stats = count_by_group(links, ["dept_id"], "link_count").join(
        max_salaries, "dept_id", "left"
    )
    return joins.lookup_join(links, dept_stats, "dept_id")


def max_of_others(spark: SparkSession, source: str) -> DataFrame:
    """For each employee, find the highest salary among the other members of their department."""
    salaries = open_source(spark, source)["employee"].select(
        "emp_id", "dept_id", "salary"
    )
    return extremes.add_max_of_others(
        salaries, salaries, ["dept_id"], "salary", "top_other_salary"
    )


def scalar_subquery(spark: SparkSession, source: str) -> DataFrame:
    """Compute each department head's salary minus the highest project lead salary."""
    tables = open_source(spark, source)
    leads = joins.semi_join(tables["employee"], tables["project"], LEAD_JOIN_KEYS)
    margin = col("salary") - leads.agg(F.max("salary")).scalar()
    heads = joins.semi_join(tables["employee"], tables["department"], HEAD_JOIN_KEYS)
    return heads.select("emp_id", "salary", margin.alias("margin"))


def lookup_exactly_one(spark: SparkSession, source: str) -> DataFrame:
    """Look up the department each employee heads, distinguishing zero, one and multiple matches."""
    tables = open_source(spark, source)
    employee_ids = tables["employee"].select("emp_id")
    return joins.lookup_exactly_one(employee_ids, tables["department"], HEAD_JOIN_KEYS)


def named_subqueries(spark: SparkSession, source: str) -> DataFrame:
    """List the linked departments that are over or under the project quota, and by how much."""
    return spark.sql(
        """
        WITH sizes AS (SELECT dept_id, count(*) AS links FROM {links} GROUP BY dept_id),
        givers AS (SELECT dept_id, links - :quota AS projects FROM sizes WHERE links > :quota),
        takers AS (SELECT dept_id, :quota - links AS projects FROM sizes WHERE links < :quota)
        SELECT dept_id, 'gives' AS side, projects FROM givers
        UNION ALL
        SELECT dept_id, 'takes' AS side, projects FROM takers
        """,
        args={"quota": MAX_PROJECTS},
        links=open_source(spark, source)["dept_project"],
    )
