"""Validation of salary writes with serial semantics.

Salaries must not decrease, and a head must out-earn their staff and all other leads.

Given the set of head writes that violate the hierarchy, each employee's salary is a running
maximum. Given those salaries, all head writes can be checked at once. The two steps alternate until
the set of violations converges. Each iteration corrects at least the earliest misclassified write,
so the fixed point equals the serial result.

Only the first iteration covers all employees. Later ones recompute the salaries of heads whose
violations changed, and recheck only the writes that probe a comparison group (``circle``) within
the time range where those heads' membership records changed.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from tableguard import reasons
from tableguard.functions import first_match, is_true
from tableguard.operators.constraints import Tables
from tableguard.operators.joins import (
    add_match_flag,
    lookup_join,
    semi_join,
    anti_join,
    stack,
)
from tableguard.operators.overlays import Overlay
from tableguard.operators.running import (
    estimate_max_group_size,
    add_row_number,
    running,
)
from tableguard.sources.scratch import (
    materialize,
    materialize_and_count,
    run_concurrently,
)
from tableguard.staffing import errors
from tableguard.staffing.pay import HEAD_JOIN_KEYS, LEAD_JOIN_KEYS
from tableguard.staffing.pay_circles import (
    LEADS,
    MATCHED_BY_OTHER,
    PayCircles,
    staff_of,
)

_LOG = logging.getLogger(__name__)
_DETAIL_COLUMNS = ("emp_name", "weekly_hours", "dept_id")


def validate_salary_changes(tables: Tables, changes: DataFrame) -> DataFrame:
    """Validate deduplicated employee inserts and salary updates in ``change_id`` order.

    Return each change's ``reason``, ``code`` and resulting employee row (null if there is none).
    """
    changes, change_count = materialize_and_count(changes)
    keyed_changes = changes.dropna(subset=["emp_id"])
    time_bits = change_count.bit_length()
    row_bound = estimate_max_group_size(keyed_changes, ["emp_id"], change_count) + 2
    events = materialize(
        _build_events(
            tables, keyed_changes, change_count, row_bound, horizon=2**time_bits
        )
    )
    pay_groups = PayCircles(
        tables, keyed_changes, tables["department"].limit(0), time_bits
    )
    probes = events.where(
        "heads AND change_id IS NOT NULL AND salary IS NOT NULL"
    ).selectExpr(
        *("change_id", "emp_id", "salary", "time - 1 AS time"),
        f"explode(array({staff_of('emp_id')}, {LEADS})) AS circle",
    )
    histories = _iterate_histories_to_fixpoint(
        events, materialize(probes), pay_groups, row_bound
    )

    salary = expr("if(reason IS NULL, salary, current.salary)").alias("salary")
    detail_cols = (
        expr(f"if(hired.time <= time, hired.{name}, NULL) AS {name}")
        for name in _DETAIL_COLUMNS
    )
    validated = histories.dropna(subset=["change_id"])
    validated = validated.select("change_id", "emp_id", *detail_cols, salary, "reason")
    null_key_changes = changes.where("emp_id IS NULL").select("change_id")
    code = first_match(
        (col("reason") == reasons.HEAD_OUTEARNED, errors.MULTIPLE_HEADS_OUTEARNED),
        default=errors.guard_code(col("reason")),
    )
    results = stack(
        [validated, null_key_changes.withColumn("reason", lit(reasons.NULL_KEY))]
    )
    return results.withColumn("code", code)


def _iterate_histories_to_fixpoint(
    events: DataFrame, probes: DataFrame, pay_groups: PayCircles, row_bound: int
) -> DataFrame:
    """Recompute salary histories and hierarchy violations until stable; return the histories."""

    def build_memberships(history_df: DataFrame) -> DataFrame:
        intervals = history_df.where("reason IS NULL").selectExpr(
            *("emp_id", "hired.dept_id", "current.salary", "heads", "leads"),
            *("current.time AS since", "time AS until"),
        )
        return pay_groups.seats(intervals).withColumn("emp_id", col("best.emp_id"))

    histories = Overlay(
        materialize(_build_salary_histories(events, probes.limit(0), row_bound)),
        "emp_id",
    )
    memberships = Overlay(materialize(build_memberships(histories.rows)), "emp_id")
    violations, pending_probes = (
        probes.select("change_id", "emp_id", "circle").limit(0),
        probes,
    )
    while True:
        detected = pay_groups.standings(memberships.rows, pending_probes).where(
            MATCHED_BY_OTHER
        )
        previous, retained = violations, anti_join(
            violations, pending_probes, ["change_id", "circle"], unique=True
        )
        violations = materialize(retained.union(detected.select(*retained.columns)))
        violation_diff = _symmetric_difference(
            *(df.select("change_id", "emp_id") for df in (previous, violations))
        )
        violating_ids = violations.select("change_id").distinct()
        recomputed = _build_salary_histories(
            semi_join(events, violation_diff, "emp_id"), violating_ids, row_bound
        )
        recomputed, event_count = materialize_and_count(recomputed)
        if not event_count:
            return histories.rows

        new_memberships = materialize(build_memberships(recomputed))
        diff_by_group = _symmetric_difference(
            semi_join(memberships.rows, recomputed, "emp_id"), new_memberships
        ).groupBy("circle")
        changed_ranges = diff_by_group.agg(
            F.min("since").alias("since"), F.max("until").alias("until")
        )
        pending_probes = lookup_join(probes, changed_ranges, "circle", "inner").where(
            "since <= time AND time < until"
        )
        (pending_probes, probe_count), histories, memberships = run_concurrently(
            events.sparkSession,
            partial(materialize_and_count, pending_probes.select(*probes.columns)),
            partial(histories.replacing, recomputed, recomputed),
            partial(memberships.replacing, recomputed, new_memberships),
        )
        _LOG.info(
            "Worked out %d events again; checking %d probes again",
            event_count,
            probe_count,
        )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = stack(
        df.withColumn("side", lit(side)) for side, df in enumerate((left, right))
    )
    is_unmatched = (F.min("side") == F.max("side")).alias("alone")
    return (
        combined.groupBy(*left.columns).agg(is_unmatched).where("alone").drop("alone")
    )


def _build_events(
    tables: Tables, changes: DataFrame, change_count: int, row_bound: int, horizon: int
) -> DataFrame:
    """Build an event timeline for each changed employee.

    The stored row is at time 0, changes are numbered from 1, and a sentinel row is at ``horizon``.
    Updating a salary to null resets the running maximum, so it starts a new ``epoch``.
    """
    stored_employees = semi_join(tables["employee"], changes, "emp_id")
    events = [
        add_row_number(changes, [], ["change_id"], "time", change_count),
        stored_employees.selectExpr("*", "'insert' AS op", "0L AS time"),
        changes.selectExpr("emp_id", f"{horizon}L AS time").distinct(),
    ]
    events = add_match_flag(
        stack(events), tables["department"], HEAD_JOIN_KEYS, "heads"
    )
    events = add_match_flag(events, tables["project"], LEAD_JOIN_KEYS, "leads")
    last_reset_agg = (F.max, expr("if(op = 'update' AND salary IS NULL, time, 0)"))
    return running(
        events,
        ["emp_id"],
        ["time"],
        inclusive=True,
        row_bound=row_bound,
        epoch=last_reset_agg,
    )


def _build_salary_histories(
    events: DataFrame, violating_ids: DataFrame, row_bound: int
) -> DataFrame:
    """Add ``hired`` (first accepted insert), ``current`` (pay before the event) and ``reason``."""
    df = add_match_flag(events, violating_ids, "change_id", "objected", unique=True)
    hires = df.where("op = 'insert' AND NOT objected").groupBy("emp_id")
    df = lookup_join(
        df, hires.agg(F.min(struct("time", *_DETAIL_COLUMNS)).alias("hired")), "emp_id"
    )

    is_employed = is_true(expr("hired.time < time"))
    is_update = col("op") == "update"
    is_eligible = expr("hired.time = time") | (
        is_update & is_employed & ~col("objected")
    )
    current_pay_agg = (F.max, when(is_eligible, struct("epoch", "salary", "time")))
    reason = first_match(
        ((col("op") == "insert") & is_employed, reasons.DUPLICATE_KEY),
        (is_update & ~is_employed, reasons.NOT_FOUND),
        (expr("salary < current.salary"), reasons.SALARY_DECREASE),
        (col("objected"), reasons.HEAD_OUTEARNED),
    )
    df = running(df, ["emp_id"], ["time"], row_bound=row_bound, current=current_pay_agg)
    return df.withColumn("reason", reason)
