"""Validate a mixed queue of all six procedures as if the calls ran serially.

Hires, salary changes and new departments determine which employees exist, their departments and
their salaries. Workload calls depend on that state but never affect it, so they are validated last.

The first three procedures create dependencies between departments: two departments may try to hire
the same ID, and a new head carries their salary into the new department. Two steps therefore
alternate until they converge. Given the calls that departments rejected, each *employee's* history
determines which department each call applies to. Given those events, each *department* folds the
pay rule over them. Every iteration corrects at least the earliest wrong result, so the fixed point
matches serial execution. One iteration is needed each time a dependency chain crosses into another
department, rather than one per call. After the first, an iteration folds only the departments of
employees whose events changed, and rebuilds only the affected employees' histories.
"""

import bisect
import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    desc,
    exists,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tableguard.functions import cents, first_match, is_true, let
from tableguard.operators.constraints import Check, Tables
from tableguard.operators.extremes import top_n_per_group
from tableguard.operators.folding import Fold, fold_in_order
from tableguard.operators.joins import (
    add_match_flag,
    lookup_join,
    semi_join,
    anti_join,
    stack,
)
from tableguard.operators.narrowing import narrow
from tableguard.operators.overlays import Overlay
from tableguard.operators.running import (
    estimate_max_group_size,
    last_value,
    running,
    last_value_or_default,
)
from tableguard.reasons import (
    DUPLICATE_KEY,
    HEAD_OUTEARNED,
    MISSING_PARENT,
    NOT_FOUND,
    NULL_KEY,
    SALARY_DECREASE,
    UNKNOWN_PROCEDURE,
)
from tableguard.sources.scratch import materialize, materialize_and_count
from tableguard.staffing.bookings import WORKLOAD_PROCEDURES, validate_workload_calls
from tableguard.staffing.logs import is_call
from tableguard.staffing.model import MONEY
from tableguard.staffing.pay import HEAD_JOIN_KEYS
from tableguard.staffing.procedures import (
    PROCEDURE_TARGETS,
    invalid_hire_reason,
    invalid_salary_reason,
    validate_staff_hires,
)

_LOG = logging.getLogger(__name__)
_HIRE = "create_employee"
_PAY = "set_salary"
_MOVE = "add_department"
_MAX_SEQ = 2**63 - 1
_NEEDS_VALIDATION = "NOT event <=> judged_event"


def validate_call_log(tables: Tables, calls: DataFrame, week_limit: Check) -> DataFrame:
    """Add a rejection ``reason`` to each call in a mixed queue, or null if it is accepted."""
    calls = materialize(calls)
    employee_calls = calls.where(is_call(_HIRE, _PAY, _MOVE))
    employee_calls = materialize(
        employee_calls.join(
            _validate_employee_calls(tables, employee_calls, week_limit), "seq"
        )
    )
    hires = employee_calls.where(is_call(_HIRE) & isnull("reason"))
    workload_calls = validate_workload_calls(
        tables, calls.where(is_call(*WORKLOAD_PROCEDURES)), hires
    )
    unknown_calls = calls.where(~is_true(is_call(*PROCEDURE_TARGETS)))
    return stack(
        [
            employee_calls,
            workload_calls,
            unknown_calls.withColumn("reason", lit(UNKNOWN_PROCEDURE)),
        ]
    )


def validate_hires(tables: Tables, calls: DataFrame, week_limit: Check) -> DataFrame:
    """Validate a batch of only ``create_employee`` calls.

    Hiring an employee whom their department already references as its head affects later hires
    into that department. Only the employee IDs hired into such a department need to be replayed.
    """
    calls = materialize(calls)
    head_hires = semi_join(calls, tables["department"], HEAD_JOIN_KEYS)
    new_heads = anti_join(head_hires, tables["employee"], "emp_id", unique=True)
    affected_ids = semi_join(calls, new_heads, "dept_id").select("emp_id")
    affected_ids, affected_count = materialize_and_count(affected_ids.distinct())
    unaffected_calls = anti_join(calls, affected_ids, "emp_id", unique=True)
    results = [validate_staff_hires(tables, unaffected_calls, week_limit)]
    if affected_count:
        affected_calls = semi_join(calls, affected_ids, "emp_id", unique=True)
        results.append(
            affected_calls.join(
                _validate_employee_calls(tables, affected_calls, week_limit), "seq"
            )
        )
    return stack(results)


def _validate_employee_calls(
    tables: Tables, calls: DataFrame, week_limit: Check
) -> DataFrame:
    requests, request_count = materialize_and_count(
        _prepare_requests(tables, calls, week_limit)
    )
    members = materialize(_get_relevant_stored_members(tables, requests))
    history = _iterate_history_to_fixpoint(
        requests, members, estimate_max_group_size(requests, ["emp_id"], request_count)
    )

    is_employed, pay = col("employed"), col("pay")
    reason = first_match(
        (is_call(_PAY) & ~is_employed, NOT_FOUND),
        (isnotnull("fault"), col("fault")),
        (is_call(_HIRE) & is_employed, DUPLICATE_KEY),
        (is_call(_MOVE) & (col("first_seq") < col("seq")), DUPLICATE_KEY),
        (is_call(_MOVE) & ~is_employed, NOT_FOUND),
        (is_call(_PAY) & (pay < col("current_pay")), SALARY_DECREASE),
        default=col("objection"),
    )
    pay_after = when(reason.isNull(), pay).when(is_employed, col("current_pay"))
    salary_after = when(is_call(_PAY), pay_after.cast("decimal(14,0)") / 100).cast(
        MONEY
    )
    return history.select(
        "seq", reason.alias("reason"), salary_after.alias("salary_after")
    )


def _iterate_history_to_fixpoint(
    requests: DataFrame, members: DataFrame, row_bound: int
) -> DataFrame:
    """Rebuild the history until its events match those that the department checks validated."""
    initial_requests = requests.withColumn("objection", lit(None).cast("string"))
    results = _find_department_violations(
        materialize(_build_employee_histories(initial_requests, row_bound)), members
    )
    recomputed = _build_employee_histories(
        materialize(requests.join(results, "seq", "left")), row_bound
    )
    recomputed, changed_count = materialize_and_count(
        recomputed, expr(_NEEDS_VALIDATION)
    )
    history = Overlay(recomputed, "emp_id")
    moves = requests.where(is_call(_MOVE))
    while changed_count:
        changed_results = materialize(
            _find_changed_results(history.rows, recomputed, members)
        )
        # Whether a head is hired in time determines which other call can create that department.
        competing_moves = semi_join(
            moves, semi_join(moves, changed_results, "emp_id"), "dept_id"
        )
        affected_ids, affected_count = materialize_and_count(
            stack([changed_results, competing_moves])[["emp_id"]].distinct()
        )

        affected = semi_join(history.rows, affected_ids, "emp_id", unique=True)
        affected = stack(
            [anti_join(affected, changed_results, "seq", unique=True), changed_results]
        )
        affected = materialize(
            affected.select(*requests.columns, "objection", "judged_event")
        )
        unaffected = anti_join(history.rows, affected_ids, "emp_id", unique=True)
        recomputed = _build_employee_histories(affected, row_bound, unaffected)
        recomputed, changed_count = materialize_and_count(
            recomputed, expr(_NEEDS_VALIDATION)
        )
        history = history.replacing(affected_ids, recomputed)
        _LOG.info(
            "Followed %d people again; %d events have changed",
            affected_count,
            changed_count,
        )
    return history.rows


def _find_changed_results(
    history: DataFrame, recomputed: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the calls whose result changes because of the ``recomputed`` part of the history."""
    # A change in when an employee leaves affects every department that they belong to at any point.
    dept_ids_expr = (
        "explode(array(home_id, event.dept_id, judged_event.dept_id)) AS dept_id"
    )
    departments = semi_join(
        recomputed, recomputed.where(_NEEDS_VALIDATION), "emp_id"
    ).selectExpr(dept_ids_expr)
    results = _find_department_violations(history, members, departments).selectExpr(
        "seq", "objection AS answer"
    )
    changed_results = history.join(results, "seq").where(
        f"{_NEEDS_VALIDATION} OR NOT objection <=> answer"
    )
    removed_events = recomputed.where(f"event IS NULL AND {_NEEDS_VALIDATION}")
    column_updates = {"objection": col("answer"), "judged_event": col("event")}
    return stack([changed_results, removed_events]).withColumns(column_updates)


def _prepare_requests(tables: Tables, calls: DataFrame, week_limit: Check) -> DataFrame:
    """Key the calls by target employee and join the stored state. Amounts are in cents."""
    target_emp_id = when(is_call(_MOVE), col("head_id")).otherwise(col("emp_id"))
    calls = calls.withColumn("emp_id", target_emp_id)
    stored = narrow(tables, ["employee"], calls, "emp_id")["employee"].select(
        "emp_id",
        lit(True).alias("emp_stored"),
        col("dept_id").alias("home_id"),
        cents(col("salary")).alias("stored_pay"),
    )
    rows = lookup_join(calls, stored, "emp_id")
    rows = add_match_flag(rows, tables["department"], HEAD_JOIN_KEYS, "named_head")
    rows = add_match_flag(
        rows, tables["department"], "dept_id", "dept_stored", unique=True
    )
    duplicate_reason = when(col("emp_stored"), DUPLICATE_KEY)
    precheck_reason = first_match(
        (is_call(_HIRE), coalesce(invalid_hire_reason(week_limit), duplicate_reason)),
        (is_call(_PAY), invalid_salary_reason()),
        (isnull("dept_id"), NULL_KEY),
        (col("dept_stored"), DUPLICATE_KEY),
    )
    return rows.withColumn("fault", precheck_reason).select(
        *("seq", "proc_name", "dept_id", "dept_stored", "named_head", "fault"),
        *stored.columns,
        when(isnull("fault"), cents(col("salary"))).alias("pay"),
    )


def _get_relevant_stored_members(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the stored employees who can affect a pay check in a department the calls touch.

    Among employees who never move, only each department's two highest-paid heads and two
    highest-paid staff are needed.
    """
    affected_depts = requests.select(
        explode(array("dept_id", "home_id")).alias("dept_id")
    )
    members = semi_join(
        tables["employee"].dropna(subset=["salary"]), affected_depts, "dept_id"
    )
    members = add_match_flag(members, tables["department"], HEAD_JOIN_KEYS, "heads")
    members = add_match_flag(
        members, requests.where(is_call(_MOVE)), "emp_id", "may_move"
    )
    group_keys = ["dept_id", "heads", when(col("may_move"), col("emp_id"))]
    return top_n_per_group(members, group_keys, [desc("salary"), "emp_id"], 2).select(
        "dept_id", "emp_id", "heads", cents(col("salary")).alias("pay")
    )


def _build_employee_histories(
    requests: DataFrame, row_bound: int, *other_histories: DataFrame
) -> DataFrame:
    """Build each employee's history, assuming calls with no ``objection`` pass department checks.

    Adds the employee's state before each call (``employed``, ``current_pay`` and their last move,
    ``moved``) and the department ``event`` that the call produces, if any. ``other_histories``
    covers all employees not in ``requests``.
    """
    is_valid = isnull("fault")
    passed_checks = is_valid & isnull("objection")
    is_employed = col("employed")
    hires = requests.where(is_call(_HIRE) & passed_checks).groupBy("emp_id")
    hires = hires.agg(
        F.min("seq").alias("hired_at"),
        min_by("dept_id", "seq").alias("hired_into"),
        min_by("pay", "seq").alias("hired_for"),
    )
    rows = lookup_join(requests, hires, "emp_id")
    rows = rows.withColumn("employed", is_true(expr("emp_stored OR hired_at < seq")))
    dept_inserts = stack([rows, *other_histories]).where(
        is_call(_MOVE) & is_valid & is_employed
    )
    rows = lookup_join(
        rows,
        dept_inserts.groupBy("dept_id").agg(F.min("seq").alias("first_seq")),
        "dept_id",
    )

    creates_dept = col("seq") == col("first_seq")
    rows = running(
        rows,
        ["emp_id"],
        ["seq"],
        row_bound=row_bound,
        moved=last_value("dept_id", "seq", where=creates_dept),
        raised_to=(
            F.max,
            when(is_call(_PAY) & passed_checks & is_employed, col("pay")),
        ),
    ).withColumn("current_pay", greatest("stored_pay", "hired_for", "raised_to"))

    def build_event(
        dept_id: Column, is_head: Column, pay_col: str, takes_effect: Column
    ) -> Column:
        fields = {
            "dept_id": dept_id,
            "heads": is_head,
            "pay": col(pay_col),
            "binding": takes_effect,
        }
        values = (value.alias(name) for name, value in fields.items())
        return when(dept_id.isNotNull(), struct(*values))

    target_dept = col("dept_id")
    is_named_head = col("named_head")
    true_lit = lit(True)
    current_dept = last_value_or_default("moved", coalesce("home_id", "hired_into"))
    is_head = is_named_head | isnotnull("moved")
    return rows.withColumn(
        "event",
        first_match(
            # A duplicate hire is checked but not applied, in case the earlier hire is rejected.
            (
                is_call(_HIRE) & is_valid,
                build_event(target_dept, is_named_head, "pay", ~is_employed),
            ),
            (
                is_call(_PAY) & is_valid & is_employed,
                build_event(current_dept, is_head, "pay", true_lit),
            ),
            (creates_dept, build_event(target_dept, true_lit, "current_pay", true_lit)),
        ),
    )


def _find_department_violations(
    history: DataFrame, members: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Fold the pay rule over each department's stored members, followed by its events.

    If given, ``only`` restricts the fold to those departments.
    """
    events = history.where(isnotnull("event"))
    arrival_seq = when(is_call(_MOVE), col("seq")).otherwise(col("moved.at"))
    departures = events.where(is_call(_MOVE)).selectExpr(
        "emp_id", "moved.at AS arrived", "seq AS leaves"
    )
    rows = [
        members.withColumns({"called": lit(False), "seq": col("emp_id")}),
        events.select(
            *("seq", "proc_name", "emp_id", "dept_stored", "event.*"),
            lit(True).alias("called"),
            arrival_seq.alias("arrived"),
            col("event").alias("judged_event"),
        ),
    ]
    rows = stack(rows) if only is None else semi_join(stack(rows), only, "dept_id")
    rows = lookup_join(rows, departures, ["emp_id", "arrived"], nulls_match=True)
    rows = rows.withColumn("leaves", coalesce("leaves", lit(_MAX_SEQ)))
    return (
        fold_in_order(rows, _PAY_RULE)
        .where("called")
        .select("seq", "objection", "judged_event")
    )


def _check_pay_with_running_max(rows: DataFrame, fold: Fold) -> DataFrame:
    """Check the pay rule with running maximums where possible, falling back to a fold elsewhere.

    With no salaried head every check passes, and with two who never leave every check fails. A
    single stored head who never leaves only has to out-earn the remaining stored staff, since any
    call that lets someone else match the head's pay is rejected. The head's pay is therefore the
    running maximum over their own calls that exceed the pay of those staff.
    """
    paid_head_id = when(expr("heads AND pay IS NOT NULL"), col("emp_id"))
    permanent_head_count = count(
        when(~col("called") & (col("leaves") == _MAX_SEQ), paid_head_id)
    )
    has_stable_heads = (
        (permanent_head_count > 1)
        | (count(paid_head_id) == 0)
        | ((permanent_head_count == 1) & (F.min(paid_head_id) == F.max(paid_head_id)))
    )
    created_seq = F.min(when(is_call(_MOVE), col("seq")))
    dept_stats = rows.groupBy("dept_id").agg(
        has_stable_heads, permanent_head_count, created_seq
    )
    dept_stats = dept_stats.toDF("dept_id", "steady", "lasting_heads", "founded")
    rows, row_count = materialize_and_count(
        lookup_join(rows.select(*fold.columns), dept_stats, "dept_id")
    )

    def with_running_max(
        df: DataFrame, order_by: list[Column], output_col: str, condition: str
    ) -> DataFrame:
        aggregates = {output_col: (F.max, when(expr(condition), col("pay")))}
        return running(
            df, ["dept_id"], order_by, inclusive=True, row_bound=row_count, **aggregates
        )

    reverse_order = expr("~if(called, seq, leaves)")
    stable_rows = with_running_max(
        rows.where("steady"), [reverse_order], "staff_pay", "NOT (called OR heads)"
    )
    sets_head_pay = (
        "heads AND (NOT called OR (binding AND (pay <= staff_pay) IS NOT TRUE))"
    )
    stable_rows = with_running_max(
        stable_rows, [col("called"), col("seq")], "head_pay", sets_head_pay
    )
    pay_operands = (
        "greatest(head_pay, if(heads, pay, NULL))",
        "greatest(staff_pay, if(heads, NULL, pay))",
    )
    violation = first_match(
        (~col("called") | is_call(_MOVE), None),
        (
            is_call(_HIRE) & ~is_true(expr("dept_stored OR founded < seq")),
            MISSING_PARENT,
        ),
        (expr(f"lasting_heads > 1 OR {' <= '.join(pay_operands)}"), HEAD_OUTEARNED),
    )
    folded_rows = fold_in_order(
        rows.where("NOT steady"), replace(fold, side_by_side=None)
    )
    return stack([stable_rows.withColumn("objection", violation), folded_rows])


def _build_violation_expr(earlier: Column, event: Column) -> Column:
    """Build an event's violation expression from its department's earlier events and members."""

    def is_current_member(prior: Column) -> Column:
        took_effect = ~prior["called"] | (
            prior["binding"] & prior["objection"].isNull()
        )
        return took_effect & (prior["leaves"] >= event["seq"])

    def violates_pay_rule(members: Column) -> Column:
        heads = F.filter(
            members, lambda member: member["heads"] & member["pay"].isNotNull()
        )
        staff = F.filter(members, lambda member: ~member["heads"])
        has_multiple_heads = array_min(heads["emp_id"]) != array_max(heads["emp_id"])
        return has_multiple_heads | (array_max(heads["pay"]) <= array_max(staff["pay"]))

    candidate = event.withField("objection", lit(None).cast("string"))
    dept_created = exists(earlier, lambda prior: prior["proc_name"].eqNullSafe(_MOVE))
    violation = first_match(
        (~event["called"] | (event["proc_name"] == _MOVE), None),
        (
            (event["proc_name"] == _HIRE) & ~event["dept_stored"] & ~dept_created,
            MISSING_PARENT,
        ),
        (
            let(
                concat(F.filter(earlier, is_current_member), array(candidate)),
                violates_pay_rule,
            ),
            HEAD_OUTEARNED,
        ),
    )
    return struct(violation.alias("objection"))


def _apply_department_event(event, department: dict) -> tuple:
    """Validate one event and update the department's fold state.

    Python equivalent of ``_build_violation_expr``. The state holds whether a call has ``created``
    the department, and its salaried ``heads`` and ``staff``. Departure times are known in advance,
    so only a few members need to be retained.
    """
    heads, staff = department.get("heads", []), department.setdefault("staff", [])
    if event.called:
        heads = [head for head in heads if head[0] >= event.seq]
        while staff and -staff[-1][0] < event.seq:
            staff.pop()
    is_paid_staff = event.pay is not None and not event.heads
    if event.pay is not None and event.heads:
        heads = _add_head(heads, event)

    if event.called and event.proc_name != _MOVE:
        staff_salaries = [pay for _, pay in staff[-1:]] + [event.pay] * is_paid_staff
        if event.proc_name == _HIRE and not (
            event.dept_stored or department.get("created")
        ):
            return (MISSING_PARENT,)
        if len(heads) > 1 or any(
            head_pay <= pay for _, _, head_pay in heads for pay in staff_salaries
        ):
            return (HEAD_OUTEARNED,)
        if not event.binding:
            return (None,)
    department.update(
        heads=heads, created=department.get("created") or event.proc_name == _MOVE
    )
    if is_paid_staff:
        _add_staff(staff, event)
    return (None,)


def _add_head(heads, event):
    """Add a head and keep the two who leave last; while both remain, every check fails anyway."""
    pay_by_head = {(leave_seq, emp_id): amount for leave_seq, emp_id, amount in heads}
    head_key = event.leaves, event.emp_id
    pay_by_head[head_key] = max(event.pay, pay_by_head.get(head_key, event.pay))
    return [[*key, pay_by_head[key]] for key in sorted(pay_by_head)[-2:]]


def _add_staff(staff, event):
    """Add a staff member in place, keeping only those who can be the highest paid at some point.

    An entry is dropped if a colleague earns at least as much and stays at least as long. Entries
    are ``[-leaves, pay]``, increasing in both fields, so all staff who never leave share one entry.
    """
    end = bisect.bisect(staff, [-event.leaves + 1])
    if end and staff[end - 1][1] >= event.pay:
        return
    start = bisect.bisect(staff, [-event.leaves])
    while end < len(staff) and staff[end][1] <= event.pay:
        end += 1
    staff[start:end] = [[-event.leaves, event.pay]]


_PAY_RULE = Fold(
    look_back=_build_violation_expr,
    step=_apply_department_event,
    group="dept_id",
    order=["called", "seq"],
    inputs=[
        *("called", "seq", "proc_name", "emp_id", "dept_stored"),
        *("heads", "pay", "leaves", "binding"),
    ],
    outputs="objection string",
    side_by_side=_check_pay_with_running_max,
)
