"""End-to-end cleanup pipeline that runs each audit followed by its repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableguard.operators.constraints import count_by_group
from tableguard.plans.stores import open_dest
from tableguard.sources.store import TableStore, Version
from tableguard.staffing import pay, projects, workload
from tableguard.staffing.model import DEPARTMENT_QUOTA, EMPLOYEE, LEAD_QUOTA, LINK

PROGRESS_KEY = "cleanup_steps_done"


def audit_and_repair_staffing(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Set salaries by role, fix overloads, enforce both quotas and raise out-earned heads' pay.

    Steps run in order. Each writes its findings, applies the repair, and publishes both with a
    progress checkpoint. A rerun on the same ``dest`` resumes after the last published step, so no
    repair is applied twice. The result has one summary row per employee in the repaired tables.
    """
    store = open_dest(spark, source, dest, audit_and_repair_staffing)
    for step_index in range(store.notes.get(PROGRESS_KEY, 0), len(STEPS)):
        with store.new_version() as version:
            STEPS[step_index](store, version)
            version.note(**{PROGRESS_KEY: step_index + 1})

    project_counts = count_by_group(store["project"], ["lead_id"], "projects_led")
    return (
        workload.with_total_hours(store["employee"], store["work_assignment"])
        .join(project_counts, col("emp_id") == col("lead_id"), "left")
        .select("emp_id", "salary", "weekly_hours", "total_hours", "projects_led")
        .fillna({"projects_led": 0})
    )


def _set_role_salaries(store: TableStore, version: Version) -> None:
    department = store["department"]
    version.replace(
        "employee", pay.salary_by_role(store["employee"], department, store["project"])
    )
    version.replace("department", department)


def _fix_overloads(store: TableStore, version: Version) -> None:
    employee = store["employee"]
    assignment = store["work_assignment"]
    plan = workload.plan_overload_repair(employee, assignment)
    plan = version.replace("overload_findings", plan).result()
    repaired = workload.apply_assignment_repairs(assignment, plan)
    version.replace("work_assignment", repaired.drop("old_hours"))
    version.replace("employee", workload.apply_employee_repairs(employee, plan))


def _release_leads(store: TableStore, version: Version) -> None:
    findings = LEAD_QUOTA.groups_over(store, "project_count")
    findings = version.replace("lead_quota_findings", findings).result()
    version.replace(
        "project", projects.unassign_leads(store["project"], findings).drop("released")
    )


def _raise_head_salaries(store: TableStore, version: Version) -> None:
    findings = pay.find_outearned_heads(store["employee"], store["department"])
    findings = version.replace("head_pay_findings", findings).result()
    version.replace(
        "employee", pay.raise_head_salaries(store["employee"], findings).to(EMPLOYEE)
    )


def _rebalance_links(store: TableStore, version: Version) -> None:
    findings = DEPARTMENT_QUOTA.groups_over(store, "link_count")
    version.replace("department_quota_findings", findings).result()
    rebalanced = projects.rebalance(store["dept_project"], store["department"])
    version.replace("dept_project", rebalanced.to(LINK))


STEPS = (
    _set_role_salaries,
    _fix_overloads,
    _release_leads,
    _raise_head_salaries,
    _rebalance_links,
)
