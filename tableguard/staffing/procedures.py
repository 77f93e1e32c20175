"""Batch validation of calls to the six update procedures.

Each ``validate_*`` function takes the stored tables and deduplicated calls, and adds a rejection
``reason``, which is null for accepted calls. The results match serial execution in ``seq`` order,
where a rejected call has no effect. ``call_effects`` converts the results to rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    when,
    zeroifnull,
)

from tableguard import reasons
from tableguard.functions import first_match, is_true, too_long, too_wide
from tableguard.operators.constraints import Check, Tables
from tableguard.operators.joins import add_match_flag, lookup_join
from tableguard.operators.narrowing import narrow
from tableguard.operators.running import running
from tableguard.sources.scratch import materialize_and_count
from tableguard.staffing.logs import is_call
from tableguard.staffing.model import (
    CAPACITY,
    CATALOG,
    HOURS_DIGITS,
    MONEY,
    NAME_LENGTH,
    SALARY_DIGITS,
)
from tableguard.staffing.pay import HEAD_JOIN_KEYS

# The target table and operation of each procedure.
PROCEDURE_TARGETS = {
    "create_employee": ("employee", "insert"),
    "set_weekly_hours": ("employee", "update"),
    "set_salary": ("employee", "update"),
    "set_assignment_hours": ("work_assignment", "update"),
    "add_assignment": ("work_assignment", "insert"),
    "add_department": ("department", "insert"),
}


def validate_call_keys(tables: Tables, calls: DataFrame) -> DataFrame:
    """Validate each call independently, checking only its key against the target table."""
    table_name = first_match(
        *((is_call(name), table) for name, (table, _) in PROCEDURE_TARGETS.items())
    )
    is_insert = is_call(
        *(name for name, (_, op) in PROCEDURE_TARGETS.items() if op == "insert")
    )
    target_tables = dict.fromkeys(table for table, _ in PROCEDURE_TARGETS.values())

    keyed_calls = calls.withColumn("table_name", table_name).withColumn(
        "row_id", CATALOG.row_id()
    )
    stored_keys = CATALOG.stack(tables, target_tables).select(
        CATALOG.row_id().alias("row_id")
    )
    reason = first_match(
        (isnull("table_name"), reasons.UNKNOWN_PROCEDURE),
        (~is_insert & ~col("stored"), reasons.NOT_FOUND),
        (is_insert & CATALOG.has_null_key(), reasons.NULL_KEY),
        (is_insert & col("stored"), reasons.DUPLICATE_KEY),
    )
    keyed_calls = add_match_flag(
        keyed_calls, stored_keys, "row_id", "stored", unique=True
    )
    return keyed_calls.withColumn("reason", reason)


def invalid_hire_reason(hours_check: Check) -> Column:
    """Return the rejection reason for invalid ``create_employee`` arguments, or null if valid."""
    return first_match(
        (
            too_wide("weekly_hours", HOURS_DIGITS) | too_wide("salary", SALARY_DIGITS),
            reasons.NUMBER_TOO_WIDE,
        ),
        (too_long("emp_name", NAME_LENGTH), reasons.STRING_TOO_LONG),
        (isnull("emp_id"), reasons.NULL_KEY),
        (hours_check.fails(), hours_check.reason),
    )


def invalid_salary_reason() -> Column:
    """Return the rejection reason for an invalid ``set_salary`` amount, or null if valid."""
    return first_match(
        (too_wide("salary", SALARY_DIGITS), reasons.NUMBER_TOO_WIDE),
        (isnull("salary"), reasons.CHECK_FAILED),
    )


def validate_staff_hires(
    tables: Tables, calls: DataFrame, hours_check: Check
) -> DataFrame:
    """Validate ``create_employee`` calls: column widths, weekly hours, keys and pay hierarchy.

    Assumes no new hire is a head. An accepted hire earns less than the head, so it cannot affect
    the pay check of a later one. Order matters only between calls with the same ``emp_id``, where
    the first to pass all other checks is accepted.
    """
    members = add_match_flag(
        tables["employee"], tables["department"], HEAD_JOIN_KEYS, "heads"
    )
    dept_pay = _aggregate_pay_by_department(members)
    departments = tables["department"].select("dept_id", lit(True).alias("dept_stored"))
    df = lookup_join(calls, departments.join(dept_pay, "dept_id", "left"), "dept_id")
    existing_key_reason = when(col("emp_stored"), reasons.DUPLICATE_KEY)
    df = add_match_flag(
        df, tables["employee"], "emp_id", "emp_stored", unique=True
    ).withColumns(
        {
            "own_fault": coalesce(
                invalid_hire_reason(hours_check), existing_key_reason
            ),
            "dept_fault": first_match(
                (isnotnull("dept_id") & isnull("dept_stored"), reasons.MISSING_PARENT),
                (
                    expr("paid_heads > 1 OR head_pay <= greatest(staff_pay, salary)"),
                    reasons.HEAD_OUTEARNED,
                ),
            ),
        }
    )
    df = with_first_seq(df, "emp_id", isnull("own_fault") & isnull("dept_fault"))
    batch_duplicate_reason = when(col("first_seq") < col("seq"), reasons.DUPLICATE_KEY)
    return df.withColumn(
        "reason", coalesce("own_fault", batch_duplicate_reason, "dept_fault")
    )


def validate_department_inserts(tables: Tables, calls: DataFrame) -> DataFrame:
    """Validate ``add_department`` calls, accepting the first per new id whose head exists."""
    df = add_match_flag(
        calls, tables["department"], "dept_id", "dept_stored", unique=True
    )
    df = add_match_flag(
        df, tables["employee"], {"head_id": "emp_id"}, "head_found", unique=True
    )
    reason = first_match(
        (isnull("dept_id"), reasons.NULL_KEY),
        (expr("dept_stored OR first_seq < seq"), reasons.DUPLICATE_KEY),
        (~col("head_found"), reasons.NOT_FOUND),
    )
    return with_first_seq(df, "dept_id", col("head_found")).withColumn("reason", reason)


def validate_weekly_hours_updates(tables: Tables, calls: DataFrame) -> DataFrame:
    """Validate ``set_weekly_hours`` calls and add ``weekly_hours_after``.

    Weekly hours never increase, so the current value is the running minimum over calls that cover
    the assigned hours. Calls rejected as increases are above that minimum and cannot affect it.
    """
    tables = narrow(tables, ["employee", "work_assignment"], calls, "emp_id")
    employees = (
        tables["employee"]
        .join(CAPACITY.totals(tables, "load"), "emp_id", "left")
        .select(
            "emp_id",
            col("weekly_hours").alias("week"),
            zeroifnull("load").alias("load"),
        )
    )
    requested_hours = col("weekly_hours")
    precheck_reason = first_match(
        (isnull("load"), reasons.NOT_FOUND),
        (requested_hours.isNull(), reasons.CHECK_FAILED),
        (requested_hours < col("load"), reasons.CAPACITY_BELOW_LOAD),
    )
    eligible_hours = when(precheck_reason.isNull(), requested_hours)
    df, row_count = materialize_and_count(lookup_join(calls, employees, "emp_id"))
    df = running(
        df, ["emp_id"], ["seq"], row_bound=row_count, lowest=(F.min, eligible_hours)
    )
    current_hours = least("week", "lowest")
    return df.withColumns(
        {
            "reason": coalesce(
                precheck_reason,
                when(requested_hours > current_hours, reasons.HOURS_INCREASE),
            ),
            "weekly_hours_after": least(current_hours, eligible_hours),
        }
    )


def validate_salary_not_decreased(tables: Tables, calls: DataFrame) -> DataFrame:
    """Validate ``set_salary`` calls, ignoring the pay hierarchy, and add ``salary_after``."""
    tables = narrow(tables, ["employee"], calls, "emp_id")
    df = _with_stored_pay(calls, tables["employee"].withColumn("heads", lit(False)))
    return _reject_salary_decreases(
        *materialize_and_count(df.withColumn("fits_hierarchy", lit(True)))
    )


def validate_salary_updates(tables: Tables, calls: DataFrame) -> DataFrame:
    """Validate ``set_salary`` calls and add ``salary_after``.

    Salaries never decrease, so no serial replay is needed. A department is valid if it has no
    salaried head, or exactly one who out-earns all staff: the top head (``ruler_id``). Once set,
    the top head never changes, their salary is the running maximum of their own calls, and staff
    salaries must stay below it.
    """
    members = add_match_flag(
        tables["employee"], tables["department"], HEAD_JOIN_KEYS, "heads"
    )
    dept_pay = _aggregate_pay_by_department(members).withColumnRenamed(
        "dept_id", "home_id"
    )
    df, row_count = materialize_and_count(
        lookup_join(_with_stored_pay(calls, members), dept_pay, "home_id")
    )
    df = lookup_join(df, _find_first_head_above_staff(df, row_count), "home_id")

    salary = col("salary")
    passes_precheck = isnull("fault")
    has_initial_top_head = expr(
        "paid_heads = 1 AND (staff_pay IS NULL OR staff_pay < head_pay)"
    )
    has_top_head = is_true(has_initial_top_head | (col("ruler_since") <= col("seq")))
    is_top_head = has_top_head & (col("emp_id") == col("ruler_id"))
    top_head_salary = when(passes_precheck & is_top_head, salary)
    df = running(
        df,
        ["home_id"],
        ["seq"],
        row_bound=row_count,
        raised_to=(F.max, top_head_salary),
    )

    fits_hierarchy = first_match(
        (isnull("home_id"), True),
        (col("heads"), is_true(is_top_head)),
        (has_top_head, salary < greatest("head_pay", "raised_to")),
        default=col("paid_heads") == 0,
    )
    return _reject_salary_decreases(
        df.withColumn("fits_hierarchy", fits_hierarchy), row_count
    )


def with_first_seq(calls: DataFrame, key_col: str, is_eligible: Column) -> DataFrame:
    """Add ``first_seq``: the ``seq`` of the earliest eligible call with the same non-null key."""
    first_seqs = (
        calls.where(is_eligible).groupBy(key_col).agg(F.min("seq").alias("first_seq"))
    )
    return lookup_join(calls, first_seqs, key_col)


def _aggregate_pay_by_department(members: DataFrame) -> DataFrame:
    """Return each department's salaried head count and maximum head and staff salaries."""
    head_pay = when(col("heads"), col("salary"))
    return members.groupBy("dept_id").agg(
        count(head_pay).alias("paid_heads"),
        F.max(head_pay).alias("head_pay"),
        F.max(when(~col("heads"), col("salary"))).alias("staff_pay"),
    )


def _with_stored_pay(calls: DataFrame, members: DataFrame) -> DataFrame:
    """Add the employee's ``home_id``, ``pay`` and ``heads``, and any precheck error as ``fault``."""
    stored_pay = members.selectExpr(
        "emp_id", "dept_id AS home_id", "salary AS pay", "heads"
    )
    precheck_reason = when(isnull("heads"), reasons.NOT_FOUND).otherwise(
        invalid_salary_reason()
    )
    return lookup_join(calls, stored_pay, "emp_id").withColumn("fault", precheck_reason)


def _find_first_head_above_staff(calls: DataFrame, row_count: int) -> DataFrame:
    """Find the first call per department that leaves its only salaried head above all staff.

    Before that call, staff raises are allowed if no head is salaried, and rejected if a head is
    out-earned.
    """
    candidates = calls.where(
        "fault IS NULL AND (paid_heads = 0 OR (paid_heads = 1 AND heads))"
    )
    staff_salary = when(~col("heads"), col("salary"))
    return (
        running(
            candidates,
            ["home_id"],
            ["seq"],
            row_bound=row_count,
            raised_to=(F.max, staff_salary),
        )
        .where("heads AND (paid_heads = 0 OR pay IS NOT NULL)")
        .where(~is_true(col("salary") <= greatest("staff_pay", "raised_to")))
        .groupBy("home_id")
        .agg(
            F.min("seq").alias("ruler_since"), min_by("emp_id", "seq").alias("ruler_id")
        )
    )


def _reject_salary_decreases(calls: DataFrame, row_count: int) -> DataFrame:
    """Add the final ``reason`` and ``salary_after``.

    The current salary is the running maximum over the calls that pass all other checks.
    """
    salary = col("salary")
    eligible_salary = when(isnull("fault") & col("fits_hierarchy"), salary)
    calls = running(
        calls,
        ["emp_id"],
        ["seq"],
        row_bound=row_count,
        highest=(F.max, eligible_salary),
    )
    current_salary = greatest("pay", "highest")
    rejection_reason = first_match(
        (salary < current_salary, reasons.SALARY_DECREASE),
        (~col("fits_hierarchy"), reasons.HEAD_OUTEARNED),
    )
    return calls.withColumns(
        {
            "reason": coalesce("fault", rejection_reason),
            "salary_after": greatest(current_salary, eligible_salary).cast(MONEY),
        }
    )
