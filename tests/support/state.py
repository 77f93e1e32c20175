"""The five stored tables as dictionaries, for reference models that recompute from scratch."""

from itertools import groupby
from operator import itemgetter

PRIMARY_KEYS = {
    "employee": ("emp_id",),
    "department": ("dept_id",),
    "project": ("proj_id",),
    "work_assignment": ("emp_id", "proj_id"),
    "dept_project": ("dept_id", "proj_id"),
}
TABLE_COLUMNS = {
    "employee": ("emp_id", "emp_name", "weekly_hours", "dept_id", "salary"),
    "department": ("dept_id", "dept_name", "head_id"),
    "project": ("proj_id", "proj_name", "lead_id"),
    "work_assignment": ("emp_id", "proj_id", "hours"),
    "dept_project": ("dept_id", "proj_id"),
}
FOREIGN_KEYS = {
    "fk_employee_dept": ("employee", "dept_id", "department"),
    "fk_department_head": ("department", "head_id", "employee"),
    "fk_project_lead": ("project", "lead_id", "employee"),
    "fk_assignment_emp": ("work_assignment", "emp_id", "employee"),
    "fk_assignment_proj": ("work_assignment", "proj_id", "project"),
    "fk_dept_project_dept": ("dept_project", "dept_id", "department"),
    "fk_dept_project_proj": ("dept_project", "proj_id", "project"),
}
DEFERRED_FOREIGN_KEYS = {"fk_department_head", "fk_project_lead", "fk_assignment_emp"}
CASCADING_FOREIGN_KEYS = {
    "fk_assignment_emp",
    "fk_assignment_proj",
    "fk_dept_project_proj",
}


def is_greater_than(left, right) -> bool:
    """Return ``left > right``, or False if either operand is null."""
    return left is not None and right is not None and left > right


def _has_equal_or_higher_salary(employee: dict, others) -> bool:
    salaries = (row["salary"] for row in others if row["emp_id"] != employee["emp_id"])
    return any(
        None not in (salary, employee["salary"]) and salary >= employee["salary"]
        for salary in salaries
    )


def get_first_matching_reason(**conditions) -> str | None:
    """Return the name of the first true condition, or None if there is none."""
    return next((reason for reason, is_met in conditions.items() if is_met), None)


def get_primary_key(table: str, row: dict) -> tuple:
    return tuple(row[name] for name in PRIMARY_KEYS[table])


def deduplicate_and_sort(log: list[dict], sequence_column: str) -> list[dict]:
    """Deduplicate and sort a log by ``sequence_column``, keeping the last row for each value."""
    return sorted(
        {row[sequence_column]: row for row in log}.values(),
        key=itemgetter(sequence_column),
    )


def group_rows_by(rows: list[dict], column: str) -> dict[int, list[dict]]:
    """Group rows by ``column``, with the groups in ascending key order."""
    get_key = itemgetter(column)
    return {
        key: list(group) for key, group in groupby(sorted(rows, key=get_key), get_key)
    }


def build_row_from_change(change: dict) -> dict:
    values = change | (change["new_row"] or {})
    return {name: values.get(name) for name in TABLE_COLUMNS[change["table_name"]]}


class State(dict):
    """Mapping of table name -> primary key -> row. Rows are replaced, never mutated in place."""

    @classmethod
    def of(cls, database: dict[str, list[dict]]) -> "State":
        return cls(
            {
                name: {get_primary_key(name, row): row for row in database[name]}
                for name in PRIMARY_KEYS
            }
        )

    def copy(self) -> "State":
        return State({name: dict(rows) for name, rows in self.items()})

    def row(self, table: str, *key) -> dict | None:
        return self[table].get(key)

    def put(self, table: str, row: dict) -> None:
        self[table][get_primary_key(table, row)] = {
            name: row[name] for name in TABLE_COLUMNS[table]
        }

    def where(self, table: str, column: str, value) -> list[dict]:
        return (
            []
            if value is None
            else [r for r in self[table].values() if r[column] == value]
        )

    def load(self, emp_id) -> int:
        return sum(
            row["hours"] or 0 for row in self.where("work_assignment", "emp_id", emp_id)
        )

    def overloaded(self, emp_id) -> bool:
        return is_greater_than(
            self.load(emp_id), (self.row("employee", emp_id) or {}).get("weekly_hours")
        )

    def outearned_heads(self, dept_id) -> set:
        head_ids = {row["head_id"] for row in self["department"].values()}
        members = self.where("employee", "dept_id", dept_id)
        heads = (row for row in members if row["emp_id"] in head_ids)
        return {
            head["emp_id"]
            for head in heads
            if _has_equal_or_higher_salary(head, members)
        }

    def below_staff_or_leads(self, emp_id) -> bool:
        head = self.row("employee", emp_id)
        headed_departments = self.where("department", "head_id", emp_id)
        if not head or not headed_departments:
            return False
        staff_and_leads = [
            self.row("employee", row["lead_id"]) for row in self["project"].values()
        ]
        for department in headed_departments:
            staff_and_leads += self.where("employee", "dept_id", department["dept_id"])
        return _has_equal_or_higher_salary(head, filter(None, staff_and_leads))

    def has_role(self, emp_id) -> bool:
        roles = [("department", "head_id"), ("project", "lead_id")]
        return any(self.where(table, column, emp_id) for table, column in roles)

    def dangles(self, constraint: str, row: dict) -> bool:
        _, column, parent_table = FOREIGN_KEYS[constraint]
        return row[column] is not None and not self.row(parent_table, row[column])
