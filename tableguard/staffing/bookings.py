"""Validation for the three procedures constrained by an employee's weekly capacity.

A rejected call does not consume the hours it requested, so validation requires a fold in call
order. Calls for different employees are independent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, zeroifnull

from tableguard.functions import any_null, first_match, is_true, last_where, let
from tableguard.operators.constraints import Tables
from tableguard.operators.folding import Fold, fold_in_order
from tableguard.operators.joins import add_match_flag, lookup_join, stack
from tableguard.operators.ledgers import Ledger
from tableguard.operators.narrowing import holding, narrow
from tableguard.reasons import (
    CAPACITY_BELOW_LOAD,
    CHECK_FAILED,
    DUPLICATE_KEY,
    HOURS_INCREASE,
    MISSING_PARENT,
    NOT_FOUND,
    NULL_KEY,
    OVER_CAPACITY,
)
from tableguard.staffing.logs import is_call
from tableguard.staffing.model import CAPACITY

WORKLOAD_PROCEDURES = ("set_weekly_hours", "set_assignment_hours", "add_assignment")
# ``excess`` is the resulting load minus weekly hours, for calls subject to the capacity check.
_OUTPUT_SCHEMA = (
    "reason string, load_after bigint, weekly_hours_after int, excess bigint"
)


def validate_workload_calls(
    tables: Tables, calls: DataFrame, hires: DataFrame | None = None
) -> DataFrame:
    """Validate any mix of workload calls, adding ``load_after`` and ``weekly_hours_after``.

    ``hires`` are accepted ``create_employee`` calls; each employee exists from that ``seq`` onward.
    """
    projects = holding(tables, "project", calls.select("proj_id"))
    calls = add_match_flag(calls, projects, "proj_id", "project_found", unique=True)
    return _validate_calls(tables, calls, hires)


def validate_hour_changes(tables: Tables, calls: DataFrame) -> DataFrame:
    """Validate a batch of only ``set_assignment_hours`` calls, which need no project lookup."""
    return _validate_calls(tables, calls.withColumn("project_found", lit(False)), None)


def _validate_calls(
    tables: Tables, calls: DataFrame, hires: DataFrame | None
) -> DataFrame:
    tables = narrow(tables, ["employee", "work_assignment"], calls, "emp_id")
    employees = tables["employee"].withColumn("seq", lit(None).cast("bigint"))
    employees = stack([employees] if hires is None else [employees, hires]).selectExpr(
        "emp_id", "weekly_hours AS week", "seq AS hired_at", "true AS known"
    )
    workloads = employees.join(CAPACITY.totals(tables, "load"), "emp_id", "full")
    assignments = tables["work_assignment"].selectExpr(
        "emp_id", "proj_id", "hours AS booked_hours", "true AS booked"
    )
    rows = lookup_join(
        lookup_join(calls, workloads, "emp_id"), assignments, ["emp_id", "proj_id"]
    )

    is_employed = is_true(col("known")) & ~is_true(col("hired_at") > col("seq"))
    sets_capacity = is_call("set_weekly_hours")
    is_insert = is_call("add_assignment")
    is_assigned = is_true(col("booked"))
    precheck_reason = first_match(
        (is_insert & any_null(["emp_id", "proj_id"]), NULL_KEY),
        (isnull("emp_id") | (sets_capacity & ~is_employed), NOT_FOUND),
        (sets_capacity & isnull("weekly_hours"), CHECK_FAILED),
        (is_insert & is_assigned, DUPLICATE_KEY),
        (is_insert & ~(is_employed & col("project_found")), MISSING_PARENT),
        # If the project does not exist, no earlier call can have added the assignment.
        (~sets_capacity & ~is_assigned & ~col("project_found"), NOT_FOUND),
    )
    rows = rows.select(
        *calls.columns,
        precheck_reason.alias("fault"),
        when(is_employed, col("week")).alias("limit"),
        zeroifnull("load").alias("load"),
        is_assigned.alias("booked"),
        "booked_hours",
        sets_capacity.alias("sets_week"),
        is_insert.alias("adds"),
    )
    validated = fold_in_order(rows, _BOOKINGS, where=isnull("fault"))
    return validated.withColumn("reason", coalesce("fault", "reason"))


def _build_call_result_expr(earlier: Column, call: Column) -> Column:
    """Build a call's result from the last accepted calls for its employee and its assignment."""

    def evaluate_call(last_accepted: Column) -> Column:
        capacity = coalesce(last_accepted["any"]["weekly_hours_after"], call["limit"])
        load = coalesce(last_accepted["any"]["load_after"], call["load"])
        was_written = last_accepted["own"].isNotNull()
        sets_capacity = call["sets_week"]
        is_insert = call["adds"]
        current_hours = when(was_written, last_accepted["own"]["hours"]).otherwise(
            call["booked_hours"]
        )
        new_load = load - zeroifnull(current_hours) + zeroifnull(call["hours"])
        has_key_error = is_insert == (was_written | call["booked"])
        excess = first_match(
            (sets_capacity, load - call["weekly_hours"]),
            (
                ~has_key_error & ~(is_insert & call["hours"].isNull()),
                new_load - capacity,
            ),
        )
        reason = first_match(
            (
                excess > 0,
                when(sets_capacity, CAPACITY_BELOW_LOAD).otherwise(OVER_CAPACITY),
            ),
            (sets_capacity, when(call["weekly_hours"] > capacity, HOURS_INCREASE)),
            (has_key_error, when(is_insert, DUPLICATE_KEY).otherwise(NOT_FOUND)),
        )

        def build_result(reason: Column) -> Column:
            load_after = when(
                reason.isNull(), when(sets_capacity, load).otherwise(new_load)
            )
            capacity_after = when(
                reason.isNull() & sets_capacity, call["weekly_hours"]
            ).otherwise(capacity)
            return struct(reason, load_after, capacity_after, excess).cast(
                f"struct<{_OUTPUT_SCHEMA}>"
            )

        return let(reason, build_result)

    def is_same_assignment(prior: Column) -> Column:
        return ~prior["sets_week"] & (prior["proj_id"] == call["proj_id"])

    last_employee_call = last_where(earlier, lambda prior: prior["reason"].isNull())
    last_assignment_call = last_where(
        earlier, lambda prior: prior["reason"].isNull() & is_same_assignment(prior)
    )
    return let(
        struct(last_employee_call.alias("any"), last_assignment_call.alias("own")),
        evaluate_call,
    )


def _apply_call(call, employee: dict, assignment: dict) -> tuple:
    """Validate one call and, if it is accepted, update the fold state.

    Python equivalent of ``_build_call_result_expr``. The state holds the employee's weekly capacity
    (``week``) and ``load``, and the assignment's ``hours``.
    """
    capacity = employee.get("week", call.limit)
    load = employee.get("load", call.load)
    if call.sets_week:
        excess = load - call.weekly_hours
        if excess > 0:
            return CAPACITY_BELOW_LOAD, None, capacity, excess
        if capacity is not None and call.weekly_hours > capacity:
            return HOURS_INCREASE, None, capacity, excess
        employee["week"] = call.weekly_hours
        return None, load, call.weekly_hours, excess

    if call.adds == (call.booked or "hours" in assignment):
        return DUPLICATE_KEY if call.adds else NOT_FOUND, None, capacity, None
    load += (call.hours or 0) - (assignment.get("hours", call.booked_hours) or 0)
    excess = (
        None
        if capacity is None or (call.adds and call.hours is None)
        else load - capacity
    )
    if excess is not None and excess > 0:
        return OVER_CAPACITY, None, capacity, excess
    employee["load"], assignment["hours"] = load, call.hours
    return None, load, capacity, excess


_BOOKINGS = Fold(
    look_back=_build_call_result_expr,
    step=_apply_call,
    group="emp_id",
    items=["proj_id"],
    order=["seq"],
    inputs=[
        *("sets_week", "adds", "weekly_hours", "hours"),
        *("limit", "load", "booked", "booked_hours"),
    ],
    outputs=_OUTPUT_SCHEMA,
    side_by_side=Ledger(
        writes={"booked": "true", "booked_hours": "hours"},
        amount="booked_hours",
        replaces="NOT (adds OR sets_week)",
        new_limit="if(sets_week, weekly_hours, NULL)",
    ),
)
