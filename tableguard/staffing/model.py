"""Schemas, keys and constraints for the staffing tables."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tableguard import reasons
from tableguard.operators.catalog import Catalog
from tableguard.operators.constraints import (
    Check,
    CountLimit,
    ForeignKey,
    MaxDigits,
    MaxLength,
    PrimaryKey,
    SumLimit,
)

# Business limits and pay levels.
MAX_WEEKLY_HOURS = 35
MAX_PROJECTS = 3
ALERT_SALARY = 5000
ROLE_SALARIES = {"head": 3500, "lead": 2500, "staff": 1999}
HEAD_RAISE = 500

# Column widths.
HOURS_DIGITS = 2
SALARY_DIGITS = 10
NAME_LENGTH = 30

ID = LongType()
TEXT = StringType()
HOURS = IntegerType()
MONEY = DecimalType(12, 2)
# Wider type for salaries that may overflow the stored precision after a bulk update.
WIDE_MONEY = DecimalType(14, 2)


def _build_schema(**field_types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


EMPLOYEE = _build_schema(
    emp_id=ID, emp_name=TEXT, weekly_hours=HOURS, dept_id=ID, salary=MONEY
)
DEPARTMENT = _build_schema(dept_id=ID, dept_name=TEXT, head_id=ID)
PROJECT = _build_schema(proj_id=ID, proj_name=TEXT, lead_id=ID)
ASSIGNMENT = _build_schema(emp_id=ID, proj_id=ID, hours=HOURS)
LINK = _build_schema(dept_id=ID, proj_id=ID)

CATALOG = Catalog(
    schemas={
        "employee": EMPLOYEE,
        "department": DEPARTMENT,
        "project": PROJECT,
        "work_assignment": ASSIGNMENT,
        "dept_project": LINK,
    },
    primary_keys=(
        PrimaryKey("pk_employee", "employee", ("emp_id",)),
        PrimaryKey("pk_department", "department", ("dept_id",)),
        PrimaryKey("pk_project", "project", ("proj_id",)),
        PrimaryKey("pk_assignment", "work_assignment", ("emp_id", "proj_id")),
        PrimaryKey("pk_dept_project", "dept_project", ("dept_id", "proj_id")),
    ),
    foreign_keys=(
        ForeignKey("fk_employee_dept", "employee", "dept_id", "department", "dept_id"),
        ForeignKey(
            "fk_department_head",
            "department",
            "head_id",
            "employee",
            "emp_id",
            deferred=True,
        ),
        ForeignKey(
            "fk_project_lead", "project", "lead_id", "employee", "emp_id", deferred=True
        ),
        ForeignKey(
            "fk_assignment_emp",
            "work_assignment",
            "emp_id",
            "employee",
            "emp_id",
            deferred=True,
            cascades=True,
        ),
        ForeignKey(
            "fk_assignment_proj",
            "work_assignment",
            "proj_id",
            "project",
            "proj_id",
            cascades=True,
        ),
        ForeignKey(
            "fk_dept_project_dept", "dept_project", "dept_id", "department", "dept_id"
        ),
        ForeignKey(
            "fk_dept_project_proj",
            "dept_project",
            "proj_id",
            "project",
            "proj_id",
            cascades=True,
        ),
    ),
)

WEEK_LIMIT = Check(
    "max_weekly_hours", "employee", f"weekly_hours <= {MAX_WEEKLY_HOURS}"
)
HOURS_WIDTHS = (
    MaxDigits("hours_width", "employee", "weekly_hours", HOURS_DIGITS),
    MaxDigits("hours_width", "work_assignment", "hours", HOURS_DIGITS),
)
NAME_WIDTHS = (
    MaxLength("name_width", "employee", "emp_name", NAME_LENGTH),
    MaxLength("name_width", "department", "dept_name", NAME_LENGTH),
    MaxLength("name_width", "project", "proj_name", NAME_LENGTH),
)
CAPACITY = SumLimit(
    "capacity", "employee", "emp_id", "weekly_hours", "work_assignment", "hours"
)
LEAD_QUOTA = CountLimit(
    "lead_quota", "project", "lead_id", MAX_PROJECTS, reasons.LEAD_QUOTA
)
DEPARTMENT_QUOTA = CountLimit(
    "department_quota",
    "dept_project",
    "dept_id",
    MAX_PROJECTS,
    reasons.DEPARTMENT_QUOTA,
)


@dataclass(frozen=True)
class Limits:
    """Configurable thresholds for jobs that enforce several rules."""

    weekly_hours: int = MAX_WEEKLY_HOURS
    lead_projects: int = MAX_PROJECTS
    department_projects: int = MAX_PROJECTS
    alert_salary: int = ALERT_SALARY

    @property
    def week_limit(self) -> Check:
        """The check constraint on contracted weekly hours."""
        return Check(
            WEEK_LIMIT.name, "employee", f"weekly_hours <= {self.weekly_hours}"
        )

    @property
    def lead_quota(self) -> CountLimit:
        """The constraint on the number of projects per lead."""
        return replace(LEAD_QUOTA, limit=self.lead_projects)

    @property
    def department_quota(self) -> CountLimit:
        """The constraint on the number of projects per department."""
        return replace(DEPARTMENT_QUOTA, limit=self.department_projects)


LIMITS = Limits()

KEY_RULES = (*CATALOG.primary_keys, *CATALOG.foreign_keys)
ROW_RULES = (*HOURS_WIDTHS, *NAME_WIDTHS, WEEK_LIMIT)

# The upstream source of each stored table. Source tables have no key constraints.
UPSTREAM_TABLES = {
    "employee": "src_employee",
    "department": "src_department",
    "project": "src_project",
    "work_assignment": "src_assignment",
    "dept_project": "src_dept_project",
}

# Calls to the update procedures. Delivery is at-least-once; rows with the same seq are duplicates.
CALL_LOG = _build_schema(
    seq=ID,
    called_at=TimestampNTZType(),
    proc_name=TEXT,
    emp_id=ID,
    emp_name=TEXT,
    weekly_hours=HOURS,
    dept_id=ID,
    salary=DecimalType(18, 2),
    proj_id=ID,
    hours=HOURS,
    dept_name=TEXT,
    head_id=ID,
)

# Proposed row changes. Delivery is at-least-once; rows with the same change_id are duplicates.
ROW_IMAGE = _build_schema(
    emp_name=TEXT,
    dept_name=TEXT,
    proj_name=TEXT,
    weekly_hours=HOURS,
    salary=MONEY,
    hours=HOURS,
)
CHANGE_LOG = _build_schema(
    change_id=ID,
    txn_id=ID,
    stmt_id=ID,
    changed_at=TimestampNTZType(),
    table_name=TEXT,
    op=TEXT,
    emp_id=ID,
    dept_id=ID,
    proj_id=ID,
    head_id=ID,
    lead_id=ID,
    set_columns=ArrayType(TEXT),
    old_row=ROW_IMAGE,
    new_row=ROW_IMAGE,
)
# End-of-transaction markers from the producer, with each transaction's distinct change count.
END_MARKERS = _build_schema(txn_id=ID, change_count=LongType())

SCHEMAS = {
    **CATALOG.schemas,
    "src_employee": _build_schema(
        emp_id=ID, emp_name=TEXT, weekly_hours=HOURS, dept_id=ID
    ),
    "src_department": DEPARTMENT,
    "src_project": PROJECT,
    "src_assignment": ASSIGNMENT,
    "src_dept_project": LINK,
    "proc_call": CALL_LOG,
    "row_change": CHANGE_LOG,
    "txn_end": END_MARKERS,
}
