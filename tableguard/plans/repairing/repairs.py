"""Standalone repair jobs. Each reads the source and publishes the tables it changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tableguard.operators import leveling, quotas
from tableguard.operators.constraints import count_by_group
from tableguard.operators.joins import lookup_join
from tableguard.operators.statements import update_by_key
from tableguard.plans.stores import open_dest, open_source, replace_employees
from tableguard.staffing import pay, projects, workload
from tableguard.staffing.model import (
    CATALOG,
    DEPARTMENT_QUOTA,
    LEAD_QUOTA,
    MAX_PROJECTS,
)


def salary_by_role(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Set each employee's salary based on their role: head, lead or staff."""
    tables = open_source(spark, source)
    updated = pay.salary_by_role(
        tables["employee"], tables["department"], tables["project"]
    )
    return open_dest(spark, source, dest, salary_by_role).publish(employee=updated)[
        "employee"
    ]


def trim_hours(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    """Subtract one hour from each overloaded employee's assignments, once, with no lower bound."""
    tables = open_source(spark, source)
    trimmed = workload.trim_hours(tables["employee"], tables["work_assignment"])
    store = open_dest(spark, source, dest, trim_hours)
    return store.publish(work_assignment=trimmed)["work_assignment"]


def raise_capacity(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Increase each overloaded employee's weekly hours by one, in a single pass."""
    tables = open_source(spark, source)
    updated = workload.increase_capacity(tables["employee"], tables["work_assignment"])
    return open_dest(spark, source, dest, raise_capacity).publish(employee=updated)[
        "employee"
    ]


def level_hours(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    """Reduce each overloaded employee's positive hours evenly until within capacity or at 0."""
    tables = open_source(spark, source)
    leveled = leveling.level(
        tables["work_assignment"], tables["employee"], "emp_id", "hours", "weekly_hours"
    )
    store = open_dest(spark, source, dest, level_hours)
    return store.publish(work_assignment=leveled)["work_assignment"]


def repair_overload(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Resolve overloads: trim hours once, increase capacity once, trim again, then level hours.

    ``overload_findings`` is published together with both repaired tables.
    """
    tables = open_source(spark, source)
    store = open_dest(spark, source, dest, repair_overload)
    employee = tables["employee"]
    assignment = tables["work_assignment"]
    with store.new_version() as version:
        plan = workload.plan_overload_repair(employee, assignment)
        plan = version.replace("overload_findings", plan).result()
        repaired = workload.apply_assignment_repairs(assignment, plan)
        version.replace("employee", workload.apply_employee_repairs(employee, plan))
        repaired = version.replace(
            "work_assignment", repaired, hidden=["old_hours"]
        ).result()
    return lookup_join(
        repaired, store["employee"].select("emp_id", "weekly_hours"), "emp_id"
    )


def release_projects(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Unassign over-quota leads from all of their projects, not just the excess ones."""
    tables = open_source(spark, source)
    updated = projects.unassign_leads(
        tables["project"], LEAD_QUOTA.groups_over(tables, "project_count")
    )
    with open_dest(spark, source, dest, release_projects).new_version() as version:
        return version.replace("project", updated, hidden=["released"]).result()


def raise_head_salary(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    include_self: bool = False,
) -> DataFrame:
    """Apply one raise to each head who earns no more than a member of their department.

    A single raise may not close the gap. With ``include_self``, the head also counts as a member.
    """
    tables = open_source(spark, source)
    with open_dest(spark, source, dest, raise_head_salary).new_version() as version:
        findings = pay.find_outearned_heads(
            tables["employee"], tables["department"], include_self
        )
        findings = version.replace("head_pay_findings", findings).result()
        employee = tables["employee"].withColumn("old_row", struct("*"))
        return replace_employees(version, pay.raise_head_salaries(employee, findings))


def raise_heads_until_compliant(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Repeat the raise until each head earns more than their members, flagging any who cannot."""
    tables = open_source(spark, source)
    with open_dest(
        spark, source, dest, raise_heads_until_compliant
    ).new_version() as version:
        raises = pay.compute_required_raises(tables["employee"], tables["department"])
        raises = version.replace("head_raises", raises).result()
        salaries = raises.where("raise_count > 0").selectExpr(
            "emp_id", "new_salary AS salary"
        )
        employee = tables["employee"].withColumn("old_row", struct("*"))
        replace_employees(version, update_by_key(employee, salaries, ["emp_id"]))
    return raises


def reassign_projects(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Move all project links of each over-quota department to a single under-quota department.

    This can push the target over quota, create duplicate links or find no target. Primary key
    violations are published as ``broken_link_keys``. ``rebalance_projects`` is the safer option.
    """
    links = open_source(spark, source)["dept_project"]
    primary_key = CATALOG.primary_key("dept_project")
    moves = quotas.reassign_to_single_owner(links, "dept_id", MAX_PROJECTS)
    new_dept_id = when(col("moved"), col("target")).otherwise(col("dept_id"))
    with open_dest(spark, source, dest, reassign_projects).new_version() as version:
        reassigned = moves.select(new_dept_id.alias("dept_id"), "proj_id")
        written = version.replace_all({"dept_project": reassigned})
        version.replace("broken_link_keys", primary_key.broken_keys(written))
    return moves.withColumnsRenamed(
        {"dept_id": "old_dept_id", "target": "target_dept_id"}
    )


def rebalance_projects(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Move only the excess links of over-quota departments to departments with spare capacity.

    Departments that remain over quota for lack of capacity are published as ``left_over_quota``.
    """
    tables = open_source(spark, source)
    links = tables["dept_project"]
    rebalanced = projects.rebalance(links, tables["department"])
    with open_dest(spark, source, dest, rebalance_projects).new_version() as version:
        written = version.replace_all(
            {"dept_project": rebalanced.select(*links.columns)}
        )
        version.replace(
            "left_over_quota", DEPARTMENT_QUOTA.groups_over(written, "link_count")
        )
    link_counts = count_by_group(links, ["dept_id"], "old_link_count")
    return lookup_join(rebalanced, link_counts, {"old_dept_id": "dept_id"}).select(
        "old_dept_id", "proj_id", "old_link_count", "dept_id"
    )
