"""Reference model that runs the default bulk statements sequentially on a copy of the tables."""

from collections.abc import Iterator

from tests.support.state import State, is_greater_than


def run_script(database: dict) -> tuple[list[dict], State]:
    state, verdicts = State.of(database), []
    for stmt_no in range(1, 9):
        staged_state = state.copy()
        affected_rows = list(_apply_statement(stmt_no, state, staged_state))
        error_codes = [
            code if is_violation(row.get("emp_id")) else None
            for row, code, is_violation in affected_rows
        ]
        for (row, _, _), code in zip(affected_rows, error_codes):
            key = {name: row.get(name) for name in ("emp_id", "proj_id")}
            verdicts.append(
                {
                    "stmt_no": stmt_no,
                    **key,
                    "code": code,
                    "accepted": not any(error_codes),
                }
            )
        state = state if any(error_codes) else staged_state
    return verdicts, state


def _apply_statement(
    stmt_no: int, state: State, staged_state: State
) -> Iterator[tuple]:
    """Apply a statement to ``staged_state`` in place.

    Yield ``(row, error_code, is_violation)`` for each affected row, where ``is_violation`` takes
    an employee ID and returns whether the error code applies.
    """

    def cascade_delete(table: str, column: str, row: dict) -> None:
        for name in (table, "work_assignment", "dept_project"):
            staged_state[name] = {
                key: r
                for key, r in staged_state[name].items()
                if r.get(column) != row[column]
            }

    for row in state["project"].values():
        assignment = {"emp_id": row["lead_id"], "proj_id": row["proj_id"], "hours": 90}
        if stmt_no == 1 and row["lead_id"] is None:
            cascade_delete("project", "proj_id", row)
            yield row, None, lambda _: False
        is_lead_unassigned = not state.row(
            "work_assignment", row["lead_id"], row["proj_id"]
        )
        if (
            stmt_no == 5
            and is_lead_unassigned
            and state.row("employee", row["lead_id"])
        ):
            staged_state.put("work_assignment", assignment)
            yield assignment, -20005, staged_state.overloaded
    for row in state["work_assignment"].values():
        if stmt_no == 6 and row["hours"] is None:
            staged_state.put("work_assignment", row | {"hours": 99})
            yield row, -20006, staged_state.overloaded
    assigned_ids = {emp_id for emp_id, _ in state["work_assignment"]}
    for row in state["employee"].values():
        is_idle = (
            stmt_no == 7
            and row["emp_id"] not in assigned_ids
            and not state.has_role(row["emp_id"])
        )
        if is_idle or (stmt_no == 2 and row["dept_id"] is None):
            cascade_delete("employee", "emp_id", row)
            yield row, -20003, state.has_role
        if stmt_no == 3 and is_greater_than(row["salary"], 5000):
            yield row, -20001, lambda _: True
        if stmt_no == 4 and is_greater_than(35, row["weekly_hours"]):
            yield row, -20002, lambda _: True
        if stmt_no == 8 and is_greater_than(row["weekly_hours"], 35):
            staged_state.put("employee", row | {"weekly_hours": 5})
            yield row, -20007, staged_state.overloaded
