"""Reference model for the six procedures: apply each call, validate, and roll back on failure."""

from tests.support.state import (
    State,
    is_greater_than,
    get_first_matching_reason,
    deduplicate_and_sort,
    get_primary_key,
)

# Procedure-specific error codes. All other rejections use -20999.
CODES = {
    ("create_employee", "DUPLICATE_KEY"): -20101,
    ("create_employee", "MISSING_PARENT"): -20102,
    ("create_employee", "CHECK_FAILED"): -20103,
    ("create_employee", "NUMBER_TOO_WIDE"): -20104,
    ("create_employee", "STRING_TOO_LONG"): -20105,
    ("create_employee", "HEAD_OUTEARNED"): -20106,
    ("set_weekly_hours", "NOT_FOUND"): -20101,
    ("set_weekly_hours", "HOURS_INCREASE"): -20102,
    ("set_weekly_hours", "CAPACITY_BELOW_LOAD"): -20112,
    ("set_salary", "NOT_FOUND"): -20101,
    ("set_salary", "SALARY_DECREASE"): -20103,
    ("set_salary", "HEAD_OUTEARNED"): -20104,
    ("set_assignment_hours", "NOT_FOUND"): -20105,
    ("add_department", "NOT_FOUND"): -20109,
}


class CallModel:
    """Replays calls to the given procedures (default: all), recording ``verdicts`` and ``alerts``."""

    def __init__(self, database: dict, *procedures: str, check_head_pay: bool = True):
        self.state = State.of(database)
        self.verdicts, self.alerts = [], []
        self._check_head_pay = check_head_pay
        for call in deduplicate_and_sort(database["proc_call"], "seq"):
            if not procedures or call["proc_name"] in procedures:
                self._run(call)
        for verdict in self.verdicts:
            head = self.state.row("employee", verdict["head_id"]) or {}
            verdict["head_final_dept_id"] = head.get("dept_id")

    def _run(self, call: dict) -> None:
        procedure = getattr(
            self, call["proc_name"] or "", lambda _: "UNKNOWN_PROCEDURE"
        )
        reason = procedure(call)
        employee = self.state.row("employee", call["emp_id"]) or {}
        sets_salary = call["proc_name"] in ("create_employee", "set_salary")
        alerted = (
            reason is None and sets_salary and is_greater_than(call["salary"], 5000)
        )
        self.alerts += [employee] if alerted else []
        self.verdicts.append(
            call
            | {
                "accepted": reason is None,
                "reason": reason,
                "code": reason and CODES.get((call["proc_name"], reason), -20999),
                "alerted": alerted,
                "load_after": (
                    None if reason or sets_salary else self.state.load(call["emp_id"])
                ),
                "weekly_hours_after": employee.get("weekly_hours"),
                "salary_after": employee.get("salary"),
            }
        )

    def _write_unless(
        self, table: str, row: dict, reason: str, is_violated
    ) -> str | None:
        key = get_primary_key(table, row)
        previous_row = self.state[table].get(key)
        self.state.put(table, row)
        if not is_violated():
            return None
        del self.state[table][key]
        if previous_row:
            self.state.put(table, previous_row)
        return reason

    def _write_pay(self, row: dict) -> str | None:
        def is_head_outearned() -> bool:
            return self._check_head_pay and self.state.outearned_heads(row["dept_id"])

        return self._write_unless("employee", row, "HEAD_OUTEARNED", is_head_outearned)

    def _write_hours(self, call: dict, checked: bool) -> str | None:
        def is_over_capacity() -> bool:
            return checked and self.state.overloaded(call["emp_id"])

        return self._write_unless(
            "work_assignment", call, "OVER_CAPACITY", is_over_capacity
        )

    def create_employee(self, call: dict) -> str | None:
        return get_first_matching_reason(
            NUMBER_TOO_WIDE=abs(call["weekly_hours"] or 0) > 99
            or abs(call["salary"] or 0) >= 10**10,
            STRING_TOO_LONG=len(call["emp_name"] or "") > 30,
            NULL_KEY=call["emp_id"] is None,
            CHECK_FAILED=is_greater_than(call["weekly_hours"], 35),
            DUPLICATE_KEY=self.state.row("employee", call["emp_id"]),
            MISSING_PARENT=self.state.dangles("fk_employee_dept", call),
        ) or self._write_pay(call)

    def set_salary(self, call: dict) -> str | None:
        employee = self.state.row("employee", call["emp_id"])
        return get_first_matching_reason(
            NOT_FOUND=not employee,
            NUMBER_TOO_WIDE=abs(call["salary"] or 0) >= 10**10,
            CHECK_FAILED=call["salary"] is None,
            SALARY_DECREASE=employee
            and is_greater_than(employee["salary"], call["salary"]),
        ) or self._write_pay(employee | {"salary": call["salary"]})

    def set_weekly_hours(self, call: dict) -> str | None:
        employee = self.state.row("employee", call["emp_id"])
        weekly_hours = call["weekly_hours"]
        return get_first_matching_reason(
            NOT_FOUND=not employee,
            CHECK_FAILED=weekly_hours is None,
            CAPACITY_BELOW_LOAD=is_greater_than(
                self.state.load(call["emp_id"]), weekly_hours
            ),
            HOURS_INCREASE=employee
            and is_greater_than(weekly_hours, employee["weekly_hours"]),
        ) or self.state.put("employee", employee | {"weekly_hours": weekly_hours})

    def set_assignment_hours(self, call: dict) -> str | None:
        assignment = self.state.row("work_assignment", call["emp_id"], call["proj_id"])
        return self._write_hours(call, checked=True) if assignment else "NOT_FOUND"

    def add_assignment(self, call: dict) -> str | None:
        return get_first_matching_reason(
            NULL_KEY=None in (call["emp_id"], call["proj_id"]),
            DUPLICATE_KEY=self.state.row(
                "work_assignment", call["emp_id"], call["proj_id"]
            ),
            MISSING_PARENT=self.state.dangles("fk_assignment_emp", call)
            or self.state.dangles("fk_assignment_proj", call),
        ) or self._write_hours(call, checked=call["hours"] is not None)

    def add_department(self, call: dict) -> str | None:
        head = self.state.row("employee", call["head_id"])
        reason = get_first_matching_reason(
            NULL_KEY=call["dept_id"] is None,
            DUPLICATE_KEY=self.state.row("department", call["dept_id"]),
            NOT_FOUND=not head,
        )
        if reason is None:
            self.state.put("department", call)
            self.state.put("employee", head | {"dept_id": call["dept_id"]})
        return reason
