"""Reference models for the iterative repair jobs, executed one pass at a time."""

from collections import Counter, defaultdict
from collections.abc import Iterator

from tests.support.state import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    State,
    is_greater_than,
    get_primary_key,
)

UPSTREAM_TABLES = {name: f"src_{name.removeprefix('work_')}" for name in PRIMARY_KEYS}


def _group_staff_by_head(state: State) -> dict[int, list[int]]:
    staff_by_head = defaultdict(list)
    for member in state["employee"].values():
        head_id = (state.row("department", member["dept_id"]) or {}).get("head_id")
        if head_id not in (None, member["emp_id"]):
            staff_by_head[head_id].append(member["emp_id"])
    return staff_by_head


def _find_outearned_heads(staff_by_head: dict, salaries: dict) -> list[int]:
    return [
        head
        for head, members in staff_by_head.items()
        if head in salaries
        and any(
            salaries[member] >= salaries[head]
            for member in members
            if member in salaries
        )
    ]


def _repair_overload(
    hours: list[int], weekly_hours: int | None
) -> tuple[list[int], int | None]:
    def is_overloaded() -> bool:
        return bool(hours) and is_greater_than(sum(hours), weekly_hours)

    hours = [value - is_overloaded() for value in hours]
    weekly_hours = weekly_hours + 1 if is_overloaded() else weekly_hours
    hours = [value - is_overloaded() for value in hours]
    while is_overloaded() and max(hours) > 0:
        hours = [value - (value > 0) for value in hours]
    return hours, weekly_hours


def audit_and_repair_staffing(database: dict) -> Iterator[dict]:
    state = State.of(database)
    heads = {row["head_id"] for row in database["department"]}
    projects_led = Counter(row["lead_id"] for row in database["project"])
    role_salaries = dict.fromkeys(projects_led, 2500) | dict.fromkeys(heads, 3500)
    salaries = {
        emp_id: role_salaries.get(emp_id, 1999) for (emp_id,) in state["employee"]
    }
    outearned_heads = set(_find_outearned_heads(_group_staff_by_head(state), salaries))
    hours_by_employee = defaultdict(list)
    for row in database["work_assignment"]:
        hours_by_employee[row["emp_id"]] += (
            [] if row["hours"] is None else [row["hours"]]
        )
    for (emp_id,), employee in state["employee"].items():
        hours, weekly_hours = _repair_overload(
            hours_by_employee[emp_id], employee["weekly_hours"]
        )
        yield {
            "emp_id": emp_id,
            "salary": salaries[emp_id] + 500 * (emp_id in outearned_heads),
            "weekly_hours": weekly_hours,
            "total_hours": sum(hours) if hours else None,
            "projects_led": 0 if projects_led[emp_id] > 3 else projects_led[emp_id],
        }


def raise_heads_until_compliant(database: dict) -> Iterator[dict]:
    salaried_rows = (row for row in database["employee"] if row["salary"] is not None)
    old_salaries = {row["emp_id"]: row["salary"] for row in salaried_rows}
    staff_by_head = _group_staff_by_head(State.of(database))

    def find_descendants(head: int) -> set[int]:
        visited, frontier = set(), {head}
        while frontier:
            frontier = {
                m
                for h in frontier
                for m in staff_by_head.get(h, [])
                if m in old_salaries
            } - visited
            visited |= frontier
        return visited

    heads = {row["head_id"] for row in database["department"]} & set(old_salaries)
    cyclic_heads = {head for head in heads if head in find_descendants(head)}
    unresolvable_heads = {
        head for head in heads if find_descendants(head) & cyclic_heads
    }
    salaries = {
        emp_id: salary
        for emp_id, salary in old_salaries.items()
        if emp_id not in unresolvable_heads
    }
    while outearned_heads := _find_outearned_heads(staff_by_head, salaries):
        salaries |= {head: salaries[head] + 500 for head in outearned_heads}
    for head in heads:
        yield {
            "emp_id": head,
            "old_salary": old_salaries[head],
            "outcome": "UNRESOLVABLE" if head in unresolvable_heads else "SETTLED",
            "raise_count": (
                None
                if head in unresolvable_heads
                else (salaries[head] - old_salaries[head]) / 500
            ),
            "new_salary": salaries.get(head),
        }


def load_consistent_subset(database: dict) -> tuple[list[dict], State]:
    rows_by_key = defaultdict(list)
    for table, upstream_table in UPSTREAM_TABLES.items():
        for row in database[upstream_table]:
            rows_by_key[table, get_primary_key(table, row)].append(
                row | {"salary": None}
            )
    state = State({table: {} for table in PRIMARY_KEYS})
    report = []

    def quarantine(table: str, key: tuple, reason: str, round_no: int) -> None:
        state[table].pop(key, None)
        ids = dict.fromkeys(["emp_id", "dept_id", "proj_id"]) | dict(
            zip(PRIMARY_KEYS[table], key)
        )
        details = {
            "reason": reason,
            "round_no": round_no,
            "row_count": len(rows_by_key[table, key]),
        }
        report.append({"table_name": UPSTREAM_TABLES[table], **ids, **details})

    for (table, key), rows in rows_by_key.items():
        state.put(table, rows[0])
        if None in key or any(row != rows[0] for row in rows):
            quarantine(table, key, "NULL_KEY" if None in key else "DUPLICATE_KEY", 0)
    round_no = 0
    while orphans := {
        (table, key)
        for constraint, (table, _, _) in FOREIGN_KEYS.items()
        for key, row in state[table].items()
        if state.dangles(constraint, row)
    }:
        round_no += 1
        for table, key in orphans:
            quarantine(table, key, "MISSING_PARENT", round_no)
    return report, state
