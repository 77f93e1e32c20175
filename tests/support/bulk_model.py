"""In-memory reference model for bulk DML transactions, validated row by row with full scans."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from tests.support.state import (
    CASCADING_FOREIGN_KEYS,
    TABLE_COLUMNS,
    DEFERRED_FOREIGN_KEYS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    State,
    is_greater_than,
    get_first_matching_reason,
    get_primary_key,
)

CODES = {
    "SALARY_DECREASE": -20001,
    "HOURS_INCREASE": -20002,
    "CAPACITY_BELOW_LOAD": -20007,
    "LEAD_QUOTA": -20008,
    "DEPARTMENT_QUOTA": -20009,
}


@dataclass
class Step:
    """A bulk DML statement.

    Inserts ``rows`` if given. Otherwise, updates the rows selected by ``matches`` with ``values``,
    or deletes them if ``values`` is empty.
    """

    table: str
    name: str | None = None
    rows: list[tuple] | None = None
    matches: Callable[[dict], bool] = lambda _: True
    values: dict[str, Callable] = field(default_factory=dict)


def run(
    database: dict, transactions: list[list[Step]]
) -> tuple[list[dict], State, list[dict]]:
    """Run the transactions and return a verdict per affected row, the final state and alerts."""
    state = State.of(database)
    verdicts = []
    alerts = []
    for txn_no, steps in enumerate(transactions, 1):
        pending_state, affected_rows = state, []
        for step_no, step in enumerate(steps, 1):
            pending_state, rows = _execute_step(pending_state, step)
            new_by_old_id = {id(row["old"]): row["new"] for row in rows if row["old"]}
            for prior_row in affected_rows:
                prior_row["latest"] = new_by_old_id.get(
                    id(prior_row["latest"]), prior_row["latest"]
                )
            affected_rows += [row | {"stmt": step.name or str(step_no)} for row in rows]
            if any(row["reason"] for row in rows):
                break
        else:
            for row in affected_rows:
                row["reason"] = _check_foreign_keys(
                    pending_state, row, DEFERRED_FOREIGN_KEYS
                )
        committed = not any(row["reason"] for row in affected_rows)
        verdicts += [
            row | {"txn_no": txn_no, "committed": committed} for row in affected_rows
        ]
        if committed:
            state = pending_state
            alerts += [
                row["new"]
                for row in affected_rows
                if is_greater_than(row["set"].get("salary"), 5000)
            ]
    return verdicts, state, alerts


def build_department_split_script(database: dict) -> list[list[Step]]:
    state = State.of(database)
    project_counts = Counter(dept_id for dept_id, _ in state["dept_project"])
    over_quota_ids = [
        dept_id for (dept_id,) in state["department"] if project_counts[dept_id] > 3
    ]
    links = {
        d: sorted(key for key in state["dept_project"] if key[0] == d)
        for d in over_quota_ids
    }
    keys_to_move = {key for keys in links.values() for key in keys[-3:]}

    def get_lead_dept_id(link: dict) -> int | None:
        lead_id = (state.row("project", link["proj_id"]) or {}).get("lead_id")
        return (state.row("employee", lead_id) or {}).get("dept_id")

    def make_update(
        table: str, name: str, predicate: Callable, **values: Callable
    ) -> Step:
        return Step(table, name, None, predicate, values)

    steps = [
        Step("department", "A", [(-d, None, -d) for d in over_quota_ids]),
        Step("employee", "B", [(-d, None, None, -d, None) for d in over_quota_ids]),
        make_update(
            "dept_project",
            "C",
            lambda row: get_primary_key("dept_project", row) in keys_to_move,
            dept_id=lambda row: -row["dept_id"],
        ),
        make_update(
            "employee",
            "D",
            lambda row: is_greater_than(row["salary"], 5000),
            salary=lambda row: row["salary"] * 10**7,
        ),
        make_update("dept_project", "E", lambda _: True, dept_id=get_lead_dept_id),
        make_update(
            "project",
            "F",
            lambda row: row["proj_name"] is not None,
            proj_name=lambda row: row["proj_name"] + "-archived",
        ),
    ]
    steps_by_name = {step.name: step for step in steps}
    return [
        [steps_by_name[name] for name in names]
        for names in ("BA", "A", "ABD", "ABC", "E", "F")
    ]


def _execute_step(before: State, step: Step) -> tuple[State, list[dict]]:
    table, after = step.table, before.copy()
    if step.rows is not None:
        changes = [(None, dict(zip(TABLE_COLUMNS[table], row))) for row in step.rows]
    else:
        matched = filter(step.matches, before[table].values())
        changes = [
            (old, {name: expr(old) for name, expr in step.values.items()})
            for old in matched
        ]
    rows = []
    for old, values in changes:
        new = (old or {}) | values if values else None
        key = dict.fromkeys(["emp_id", "dept_id", "proj_id"])
        key |= {name: (old or new)[name] for name in PRIMARY_KEYS[table]}
        rows.append(
            key | {"table": table, "old": old, "new": new, "latest": new, "set": values}
        )
        if old:
            del after[table][get_primary_key(table, old)]
        for child, column, parent in map(FOREIGN_KEYS.get, CASCADING_FOREIGN_KEYS):
            if parent == table and not new:
                after[child] = {
                    k: r for k, r in after[child].items() if r[column] != old[column]
                }

    written_rows = [row["new"] for row in rows if row["new"]]
    all_rows = [*after[table].values(), *written_rows]
    key_counts = Counter(get_primary_key(table, row) for row in all_rows)
    owner_counts = Counter(row.get("lead_id", row.get("dept_id")) for row in all_rows)
    after[table].update((get_primary_key(table, new), new) for new in written_rows)
    return after, [
        row | _validate_row(after, row, key_counts, owner_counts) for row in rows
    ]


def _validate_row(
    after: State, row: dict, key_counts: Counter, owner_counts: Counter
) -> dict:
    table = row["table"]
    values = row["set"]
    old = row["old"] or {}
    new = row["new"] or {}
    sets_key = values.keys() & set(PRIMARY_KEYS[table])
    emp_id = new.get("emp_id")
    numeric_limits = {"salary": 10**10, "weekly_hours": 100, "hours": 100}
    fk_violation = _check_foreign_keys(
        after, row, FOREIGN_KEYS.keys() - DEFERRED_FOREIGN_KEYS
    )
    deletes_role_holder = (
        table == "employee" and not new and after.has_role(old["emp_id"])
    )
    overloaded = values.keys() & {
        "emp_id",
        "hours",
        "weekly_hours",
    } and after.overloaded(emp_id)
    sets_salary = values.get("salary") is not None

    def exceeds_quota(quota_table: str, column: str) -> bool:
        return (
            table == quota_table
            and values.get(column) is not None
            and owner_counts[values[column]] > 3
        )

    reason = get_first_matching_reason(
        NUMBER_TOO_WIDE=any(
            abs(values.get(name) or 0) >= limit
            for name, limit in numeric_limits.items()
        ),
        STRING_TOO_LONG=any(
            isinstance(value, str) and len(value) > 30 for value in values.values()
        ),
        NULL_KEY=sets_key and None in get_primary_key(table, new),
        SALARY_DECREASE=is_greater_than(old.get("salary"), new.get("salary")),
        HOURS_INCREASE=is_greater_than(
            new.get("weekly_hours"), old.get("weekly_hours")
        ),
        CHECK_FAILED=is_greater_than(values.get("weekly_hours"), 35),
        DUPLICATE_KEY=sets_key and key_counts[get_primary_key(table, new)] > 1,
        MISSING_PARENT=fk_violation == "MISSING_PARENT",
        STILL_REFERENCED=fk_violation == "STILL_REFERENCED" or deletes_role_holder,
        OVER_CAPACITY="hours" in new
        and overloaded
        and (old or new["hours"] is not None),
        CAPACITY_BELOW_LOAD=table == "employee" and overloaded,
        LEAD_QUOTA=exceeds_quota("project", "lead_id"),
        DEPARTMENT_QUOTA=exceeds_quota("dept_project", "dept_id"),
        HEAD_OUTEARNED=sets_salary
        and (
            after.outearned_heads(new["dept_id"]) or after.below_staff_or_leads(emp_id)
        ),
    )
    codes = CODES | {
        "STILL_REFERENCED": -20003 if deletes_role_holder else None,
        "OVER_CAPACITY": -20006 if old else -20005,
    }
    return {"reason": reason, "code": codes.get(reason)}


def _check_foreign_keys(state: State, row: dict, constraints: set[str]) -> str | None:
    table = row["table"]
    old = row["old"]
    latest = row["latest"]
    foreign_keys = [(name, *FOREIGN_KEYS[name]) for name in constraints]
    at_commit = constraints == DEFERRED_FOREIGN_KEYS
    is_current = latest and (
        not at_commit or state.row(table, *get_primary_key(table, latest)) is latest
    )
    return get_first_matching_reason(
        MISSING_PARENT=any(
            is_current
            and row["set"].get(column) == latest[column]
            and state.dangles(name, latest)
            for name, child, column, _ in foreign_keys
            if child == table
        ),
        STILL_REFERENCED=any(
            not state.row(table, *get_primary_key(table, old))
            and state.where(child, column, *get_primary_key(table, old))
            for name, child, column, parent in foreign_keys
            if parent == table
            and old
            and (row["new"] or name not in CASCADING_FOREIGN_KEYS)
        ),
    )
