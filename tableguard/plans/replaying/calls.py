"""Run the update procedures as batch jobs, returning a result and error code for each call.

Jobs are incremental: a rerun on the same ``dest`` applies only the calls added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tableguard.operators.joins import lookup_join
from tableguard.plans.replaying import services
from tableguard.plans.stores import open_dest, open_source
from tableguard.sources.store import TableStore
from tableguard.staffing import call_effects, errors, procedures
from tableguard.staffing.model import ALERT_SALARY, CATALOG, LIMITS, Limits

RESULT_COLUMNS = ("accepted", "reason", "code", "message")


def create_employees(
    spark: SparkSession, source: str, dest: str | None = None, limits: Limits = LIMITS
) -> DataFrame:
    """Insert employees, checking column widths, the hours limit, both keys and the head's pay."""
    store = open_dest(spark, source, dest, create_employees)
    results = _process_calls(store, services.hires(limits), limits.alert_salary)
    return results.select("seq", "emp_id", *RESULT_COLUMNS)


def set_weekly_hours(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Update contracted weekly hours, which may only decrease and never below assigned hours."""
    results = _process_calls(
        open_dest(spark, source, dest, set_weekly_hours), services.WEEKS
    )
    return results.select("seq", "emp_id", *RESULT_COLUMNS, "weekly_hours_after")


def set_salaries(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    alert_salary: int = ALERT_SALARY,
) -> DataFrame:
    """Update salaries, rejecting cuts, keeping heads paid above colleagues and logging high pay."""
    results = _process_calls(
        open_dest(spark, source, dest, set_salaries), services.SALARIES, alert_salary
    )
    alerted = col("accepted") & (col("salary") > alert_salary)
    return results.select(
        "seq", "emp_id", *RESULT_COLUMNS, "salary_after", alerted.alias("alerted")
    )


def set_assignment_hours(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Update the hours of existing assignments without exceeding any employee's weekly hours."""
    results = _process_calls(
        open_dest(spark, source, dest, set_assignment_hours), services.HOUR_CHANGES
    )
    return results.select("seq", "emp_id", "proj_id", *RESULT_COLUMNS, "load_after")


def add_assignments(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Assign employees to projects, subject to key constraints and their remaining capacity."""
    results = _process_calls(
        open_dest(spark, source, dest, add_assignments), services.NEW_ASSIGNMENTS
    )
    return results.select("seq", "emp_id", "proj_id", *RESULT_COLUMNS, "load_after")


def add_departments(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Create each department and move its head into it as one atomic operation."""
    store = open_dest(spark, source, dest, add_departments)
    results = _process_calls(store, services.NEW_DEPARTMENTS).select(
        "seq", "dept_id", "head_id", *RESULT_COLUMNS
    )
    final_depts = store["employee"].select(
        "emp_id", col("dept_id").alias("head_final_dept_id")
    )
    return lookup_join(results, final_depts, {"head_id": "emp_id"})


def replay_workload_calls(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Replay the interleaved calls that affect workloads and return the resulting assignments.

    ``last_seq`` identifies the last accepted call that inserted or updated the assignment.
    """
    store = open_dest(spark, source, dest, replay_workload_calls)
    key = list(CATALOG.keys["work_assignment"])
    accepted = _process_calls(store, services.WORKLOAD).where("accepted")
    last_calls = call_effects.get_latest_assignments(accepted).select(
        *key, col("seq").alias("last_seq")
    )
    weekly_hours = store["employee"].select("emp_id", "weekly_hours")
    return lookup_join(store["work_assignment"], weekly_hours, "emp_id").join(
        last_calls, key, "left"
    )


def replay_call_log(
    spark: SparkSession, source: str, dest: str | None = None, limits: Limits = LIMITS
) -> DataFrame:
    """Replay calls to all six procedures in order, each against the state left by earlier calls."""
    store = open_dest(spark, source, dest, replay_call_log)
    results = _process_calls(
        store, services.all_procedures(limits), limits.alert_salary
    )
    return results.select("seq", "proc_name", "accepted")


def translate_errors(spark: SparkSession, source: str) -> DataFrame:
    """Validate queued calls against stored keys and map failures to per-procedure error codes."""
    tables = open_source(spark, source)
    validated = procedures.validate_call_keys(tables, tables["proc_call"])
    failures = validated.where(isnotnull("reason")).select("seq", "proc_name", "reason")
    return errors.translate_reasons(failures.distinct()).drop("accepted")


def _process_calls(
    store: TableStore, service: services.CallService, alert_salary: int = ALERT_SALARY
) -> DataFrame:
    service.apply(store, store["proc_call"], alert_salary)
    return service.verdicts(store)
