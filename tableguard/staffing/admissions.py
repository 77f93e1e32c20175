"""Sequential quota validation for project inserts and department-project link changes.

Each function takes deduplicated changes and adds a rejection ``reason``, which is null if accepted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from tableguard.functions import any_null, first_match, last_where, let
from tableguard.operators.constraints import Tables, count_by_group
from tableguard.operators.folding import Fold, fold_in_order
from tableguard.operators.joins import add_match_flag, lookup_join
from tableguard.operators.ledgers import Ledger
from tableguard.operators.quotas import admit_in_order
from tableguard.reasons import (
    DEPARTMENT_QUOTA,
    DUPLICATE_KEY,
    LEAD_QUOTA,
    MISSING_PARENT,
    NOT_FOUND,
    NULL_KEY,
)
from tableguard.sources.scratch import materialize
from tableguard.staffing.model import MAX_PROJECTS

_OUTPUT_SCHEMA = "reason string, load_after bigint, excess bigint"


def validate_project_inserts(
    tables: Tables, inserts: DataFrame, limit: int = MAX_PROJECTS
) -> DataFrame:
    """Validate project inserts. A rejected insert leaves its ID available to later inserts."""
    rows = add_match_flag(inserts, tables["project"], "proj_id", "stored", unique=True)
    rows = add_match_flag(
        rows, tables["employee"], {"lead_id": "emp_id"}, "lead_found", unique=True
    )
    precheck_reason = first_match(
        (isnull("proj_id"), NULL_KEY),
        (col("stored"), DUPLICATE_KEY),
        (isnotnull("lead_id") & ~col("lead_found"), MISSING_PARENT),
    )
    rows = materialize(rows.withColumn("fault", precheck_reason))

    candidates = rows.where(isnull("fault"))
    accepted = admit_in_order(
        candidates, tables["project"], "proj_id", "lead_id", "change_id", limit
    )
    accepted = accepted.select("proj_id", col("change_id").alias("admitted_at"))
    reason = first_match(
        (col("admitted_at") == col("change_id"), None),
        (col("admitted_at") < col("change_id"), DUPLICATE_KEY),
        default=coalesce("fault", lit(LEAD_QUOTA)),
    )
    return lookup_join(rows, accepted, "proj_id").select(
        *inserts.columns, reason.alias("reason")
    )


def validate_link_changes(
    tables: Tables, changes: DataFrame, limit: int = MAX_PROJECTS
) -> DataFrame:
    """Validate link inserts and deletes. A delete frees quota for later inserts only."""
    links = tables["dept_project"]
    link_keys = ["dept_id", "proj_id"]
    departments = tables["department"].select("dept_id", lit(True).alias("dept_found"))
    departments = departments.join(
        count_by_group(links, ["dept_id"], "links"), "dept_id", "full"
    )
    rows = add_match_flag(
        lookup_join(changes, departments, "dept_id"), links, link_keys, "linked"
    )
    rows = add_match_flag(
        rows, tables["project"], "proj_id", "project_found", unique=True
    )
    is_insert = col("op") == "insert"
    parents_found = isnotnull("dept_found") & col("project_found")
    # A link that is not already stored and is missing a parent row can never be created.
    precheck_reason = first_match(
        (col("linked") | parents_found, None),
        (~is_insert, NOT_FOUND),
        (any_null(link_keys), NULL_KEY),
        default=MISSING_PARENT,
    )
    rows = rows.select(
        *changes.columns,
        "linked",
        is_insert.alias("adds"),
        precheck_reason.alias("fault"),
        parents_found.alias("parents_found"),
        zeroifnull("links").alias("load"),
        lit(limit).alias("limit"),
    )
    validated = fold_in_order(rows, _LINK_FOLD, where=isnull("fault"))
    return validated.select(
        *changes.columns, coalesce("fault", "reason").alias("reason")
    )


def _build_link_result_expr(earlier: Column, change: Column) -> Column:
    """Build the result expression for one link change from the department's earlier changes."""
    accepted = F.filter(earlier, lambda prior: prior["reason"].isNull())
    last_link_change = last_where(
        accepted, lambda prior: prior["proj_id"] == change["proj_id"]
    )
    net_added = 2 * size(array_remove(accepted["adds"], False)) - size(accepted)

    def build_result(link_exists: Column) -> Column:
        is_insert = change["adds"]
        load = change["load"] + net_added + when(is_insert, 1).otherwise(-1)
        excess = when(
            is_insert & ~link_exists & change["parents_found"], load - change["limit"]
        )
        reason = first_match(
            (~is_insert, when(~link_exists, NOT_FOUND)),
            (link_exists, DUPLICATE_KEY),
            (~change["parents_found"], MISSING_PARENT),
            (excess > 0, DEPARTMENT_QUOTA),
        )
        return struct(reason, when(reason.isNull(), load), excess).cast(
            f"struct<{_OUTPUT_SCHEMA}>"
        )

    return let(coalesce(last_link_change["adds"], change["linked"]), build_result)


def _apply_link_change(change, department: dict, link: dict) -> tuple:
    """Validate one link change and, if it is accepted, update the fold state.

    Python equivalent of ``_build_link_result_expr``. The state holds the department's link count
    (``load``) and whether this link exists (``present``).
    """
    if change.adds == link.get("present", change.linked):
        return DUPLICATE_KEY if change.adds else NOT_FOUND, None, None
    if change.adds and not change.parents_found:
        return MISSING_PARENT, None, None
    load = department.get("load", change.load) + (1 if change.adds else -1)
    excess = load - change.limit if change.adds else None
    if change.adds and excess > 0:
        return DEPARTMENT_QUOTA, None, excess
    department["load"], link["present"] = load, change.adds
    return None, load, excess


_LINK_FOLD = Fold(
    look_back=_build_link_result_expr,
    step=_apply_link_change,
    group="dept_id",
    items=["proj_id"],
    order=["change_id"],
    inputs=["adds", "linked", "parents_found", "load", "limit"],
    outputs=_OUTPUT_SCHEMA,
    side_by_side=Ledger(
        writes={"linked": "adds"}, amount="linked", replaces="NOT adds"
    ),
)
