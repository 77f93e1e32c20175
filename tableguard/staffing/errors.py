"""Error codes and messages.

The reason identifies a failure. Its code depends on the reporting guard or procedure, and codes
are not unique.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    when,
)

from tableguard import reasons
from tableguard.functions import concat_message, literals

# Messages in precedence order: when several reasons apply to a transaction, the first is reported.
REASON_MESSAGES = {
    reasons.OUT_OF_ORDER: "it arrived after later requests had been answered",
    reasons.INCOMPLETE: "its changes do not add up to its end marker",
    reasons.UNKNOWN_PROCEDURE: "there is no such procedure",
    reasons.UNKNOWN_CHANGE: "there is no such table or operation",
    reasons.NOT_FOUND: "the row to change does not exist",
    reasons.NUMBER_TOO_WIDE: "a number has more digits than its column allows",
    reasons.STRING_TOO_LONG: "a name is longer than its column allows",
    reasons.NULL_KEY: "part of the key is null",
    reasons.SALARY_DECREASE: "a salary may not fall",
    reasons.HOURS_INCREASE: "a contracted week may not grow",
    reasons.CHECK_FAILED: "a value is missing or out of range",
    reasons.DUPLICATE_KEY: "a row with this key already exists",
    reasons.MISSING_PARENT: "the row refers to one that does not exist",
    reasons.STILL_REFERENCED: "other rows still refer to this one",
    reasons.NO_CHILDREN: "no other row would be deleted with this one",
    reasons.OVER_CAPACITY: "the assigned hours would exceed the week",
    reasons.CAPACITY_BELOW_LOAD: "the week would be shorter than the assigned hours",
    reasons.LEAD_QUOTA: "the lead would have too many projects",
    reasons.DEPARTMENT_QUOTA: "the department would have too many projects",
    reasons.HEAD_OUTEARNED: "a head would not earn more than their colleagues",
}

# Error codes raised by the change guards.
GUARD_CODES = {
    reasons.SALARY_DECREASE: -20001,
    reasons.HOURS_INCREASE: -20002,
    reasons.STILL_REFERENCED: -20003,
    reasons.NO_CHILDREN: -20004,
    reasons.OVER_CAPACITY: -20005,
    reasons.CAPACITY_BELOW_LOAD: -20007,
    reasons.LEAD_QUOTA: -20008,
    reasons.DEPARTMENT_QUOTA: -20009,
    reasons.HEAD_OUTEARNED: -20009,
}
OVER_CAPACITY_ON_UPDATE = -20006
# Several heads are out-earned at once, or a head is out-earned across departments.
MULTIPLE_HEADS_OUTEARNED = -20010

# Error codes that each procedure returns to its caller.
PROCEDURE_CODES = {
    "create_employee": {
        reasons.DUPLICATE_KEY: -20101,
        reasons.MISSING_PARENT: -20102,
        reasons.CHECK_FAILED: -20103,
        reasons.NUMBER_TOO_WIDE: -20104,
        reasons.STRING_TOO_LONG: -20105,
        reasons.HEAD_OUTEARNED: -20106,
    },
    "set_weekly_hours": {
        reasons.NOT_FOUND: -20101,
        reasons.HOURS_INCREASE: -20102,
        reasons.CAPACITY_BELOW_LOAD: -20112,
    },
    "set_salary": {
        reasons.NOT_FOUND: -20101,
        reasons.SALARY_DECREASE: -20103,
        reasons.HEAD_OUTEARNED: -20104,
    },
    "set_assignment_hours": {reasons.NOT_FOUND: -20105},
    "add_assignment": {},
    "add_department": {reasons.NOT_FOUND: -20109},
}
# Fallback for reasons without a procedure-specific code.
OTHER_ERROR = -20999


def with_guard_error(
    df: DataFrame, reason: str, code: Column | int | None = None
) -> DataFrame:
    """Add ``reason`` and ``code`` columns. The code defaults to ``GUARD_CODES[reason]``."""
    code = GUARD_CODES[reason] if code is None else code
    return df.withColumns({"reason": lit(reason), "code": lit(code)})


def translate_reasons(calls: DataFrame) -> DataFrame:
    """Add ``accepted``, ``code`` and ``message`` to calls with a ``proc_name`` and a ``reason``."""
    codes = {
        f"{procedure} {reason}": code
        for procedure, codes_by_reason in PROCEDURE_CODES.items()
        for reason, code in codes_by_reason.items()
    }
    reason = col("reason")
    code = _build_map_literal(codes)[concat_ws(" ", "proc_name", reason)]
    explanation = _build_map_literal(REASON_MESSAGES)[reason]
    message = concat_message(
        "Call ", col("seq"), " refused with ", reason, ": ", explanation
    )
    return calls.withColumns(
        {
            "accepted": reason.isNull(),
            "code": when(reason.isNotNull(), coalesce(code, lit(OTHER_ERROR))),
            "message": when(reason.isNotNull(), message),
        }
    )


def guard_code(reason: Column) -> Column:
    """Return the guard error code for a reason, or null if no guard raises it."""
    return _build_map_literal(GUARD_CODES)[reason]


def head_pay_code(outearned_head_count: Column) -> Column:
    """Return a statement's error code, given the number of heads it leaves out-earned."""
    single_head_code = GUARD_CODES[reasons.HEAD_OUTEARNED]
    return when(outearned_head_count > 1, MULTIPLE_HEADS_OUTEARNED).otherwise(
        single_head_code
    )


def precedence(reason: Column) -> Column:
    """Return the reason's rank (the lowest is reported first), or null for a null reason."""
    return array_position(lit(list(REASON_MESSAGES)), reason)


def _build_map_literal(mapping: dict[str, int] | dict[str, str]) -> Column:
    sql_values = (
        literals([value]) if isinstance(value, str) else str(value)
        for value in mapping.values()
    )
    return expr(
        f"map_from_arrays(array({literals(mapping)}), array({', '.join(sql_values)}))"
    )
