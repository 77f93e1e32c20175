"""Repairs for leads and departments that exceed their project quota."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tableguard.operators import quotas
from tableguard.operators.joins import add_match_flag
from tableguard.staffing.model import MAX_PROJECTS


def unassign_leads(project: DataFrame, leads: DataFrame) -> DataFrame:
    """Set ``lead_id`` to null on all projects of the given leads and flag them as ``released``."""
    flagged = add_match_flag(project, leads, "lead_id", "released")
    return flagged.withColumn("lead_id", when(~col("released"), col("lead_id")))


def rebalance(
    links: DataFrame, department: DataFrame, limit: int = MAX_PROJECTS
) -> DataFrame:
    """Redistribute excess projects, returning each link's ``old_dept_id`` and new ``dept_id``."""
    rebalanced = quotas.rebalance(links, department, "dept_id", "proj_id", limit)
    return rebalanced.selectExpr(
        "dept_id AS old_dept_id", "proj_id", "target AS dept_id"
    )
