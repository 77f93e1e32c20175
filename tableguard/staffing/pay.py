"""Roles and the pay hierarchy: a head must earn strictly more than their comparison group.

Null salaries are excluded from comparisons. Null ``head_id`` and ``lead_id`` match no employee.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnull, lit, nullif, struct, when

from tableguard.functions import cents, first_match
from tableguard.operators.extremes import add_max_of_others, top_two, max_excluding_self
from tableguard.operators.hierarchy import compute_increments_to_outrank
from tableguard.operators.joins import add_match_flag, lookup_join, semi_join, stack
from tableguard.staffing.model import HEAD_RAISE, MONEY, ROLE_SALARIES, WIDE_MONEY

HEAD_JOIN_KEYS = {"emp_id": "head_id"}
LEAD_JOIN_KEYS = {"emp_id": "lead_id"}


def with_role(
    employee: DataFrame, department: DataFrame, project: DataFrame
) -> DataFrame:
    """Add ``staff_role``: ``head``, ``lead`` or ``staff``, in that order of precedence."""
    role_dfs = [
        department.select(col("head_id").alias("emp_id"), lit(True).alias("heads")),
        project.select(col("lead_id").alias("emp_id"), lit(False).alias("heads")),
    ]
    roles = stack(role_dfs).groupBy("emp_id").agg(bool_or("heads").alias("heads"))
    role = first_match((col("heads"), "head"), (~col("heads"), "lead"), default="staff")
    return (
        employee.join(roles, "emp_id", "left")
        .withColumn("staff_role", role)
        .drop("heads")
    )


def salary_by_role(
    employee: DataFrame,
    department: DataFrame,
    project: DataFrame,
    salaries: Mapping[str, int] = ROLE_SALARIES,
) -> DataFrame:
    """Replace each employee's salary with the flat amount for their role."""
    salary = first_match(
        *((col("staff_role") == role, amount) for role, amount in salaries.items())
    )
    updated = with_role(employee, department, project).withColumn(
        "salary", salary.cast(MONEY)
    )
    return updated.drop("staff_role")


def find_outearned_heads(
    employee: DataFrame, department: DataFrame, include_self: bool = False
) -> DataFrame:
    """Return the departments whose head earns no more than another member.

    The head may belong to a different department. With ``include_self``, a head who is a member is
    also compared with themselves, and always fails.
    """
    heads = employee.select(
        col("emp_id").alias("head_id"),
        col("dept_id").alias("home_id"),
        col("salary").alias("head_salary"),
    )
    own_salary = when(col("home_id") == col("dept_id"), col("head_salary"))
    top_member_salary = col("top") if include_self else max_excluding_self(own_salary)
    return (
        lookup_join(department, heads, "head_id", "inner")
        .join(top_two(employee, ["dept_id"], "salary"), "dept_id")
        .select(
            "dept_id",
            "head_id",
            "head_salary",
            top_member_salary.alias("top_member_salary"),
        )
        .where("head_salary <= top_member_salary")
    )


def find_heads_outearned_by_peers(
    employee: DataFrame, department: DataFrame
) -> DataFrame:
    """Return the heads who earn no more than a peer in the department they belong to."""
    heads = semi_join(employee, department, HEAD_JOIN_KEYS).select(
        "emp_id", "dept_id", "salary"
    )
    heads_with_peer_max = add_max_of_others(
        heads, employee, ["dept_id"], "salary", "top_peer_salary"
    )
    return heads_with_peer_max.where("salary <= top_peer_salary")


def find_heads_outearned_by_leads(
    employee: DataFrame, department: DataFrame, project: DataFrame
) -> DataFrame:
    """Return the heads who earn no more than some other lead in any department."""
    top_lead_salaries = top_two(
        semi_join(employee, project, LEAD_JOIN_KEYS), [], "salary"
    )
    top_lead_salaries = top_lead_salaries.select(struct("top", "runner_up")).scalar()
    own_salary = when(col("leads"), col("salary"))
    return (
        add_match_flag(
            semi_join(employee, department, HEAD_JOIN_KEYS),
            project,
            LEAD_JOIN_KEYS,
            "leads",
        )
        .withColumn("best_leads", top_lead_salaries)
        .select("*", "best_leads.*")
        .select(
            "emp_id", "salary", max_excluding_self(own_salary).alias("top_lead_salary")
        )
        .where("salary <= top_lead_salary")
    )


def with_superior(employee: DataFrame, department: DataFrame) -> DataFrame:
    """Add ``superior``: the head of the employee's department, or null if they are that head."""
    joined = lookup_join(employee, department.select("dept_id", "head_id"), "dept_id")
    return joined.withColumn("superior", nullif("head_id", "emp_id")).drop("head_id")


def raise_head_salaries(
    employee: DataFrame, violations: DataFrame, amount: int = HEAD_RAISE
) -> DataFrame:
    """Apply one raise to each ``head_id`` in ``violations`` and flag those rows as ``raised``."""
    salary = col("salary") + when(col("raised"), amount).otherwise(0)
    flagged = add_match_flag(employee, violations, HEAD_JOIN_KEYS, "raised")
    return flagged.withColumn("salary", salary.cast(WIDE_MONEY))


def compute_required_raises(
    employee: DataFrame, department: DataFrame, amount: int = HEAD_RAISE
) -> DataFrame:
    """Compute the raises each salaried head needs for all heads to out-earn all their members.

    ``outcome`` is ``UNRESOLVABLE`` when a reporting cycle requires a head to out-earn themselves.
    """
    salaried = employee.dropna(subset=["salary"])
    members = with_superior(salaried, department).select(
        col("emp_id").alias("id"), cents(col("salary")).alias("value"), "superior"
    )
    increments = compute_increments_to_outrank(members, amount * 100)
    raise_count = when(isnull("id"), 0).otherwise(col("steps"))
    new_salary = col("salary") + raise_count * amount
    return (
        semi_join(salaried, department, HEAD_JOIN_KEYS)
        .join(increments, col("emp_id") == col("id"), "left")
        .select(
            "emp_id",
            col("salary").alias("old_salary"),
            when(raise_count.isNull(), "UNRESOLVABLE")
            .otherwise("SETTLED")
            .alias("outcome"),
            raise_count.alias("raise_count"),
            new_salary.cast("decimal(18,2)").alias("new_salary"),
        )
    )
