"""Run scripts of bulk statements, enforcing key constraints, column widths and triggers.

Both jobs publish each transaction's ``touched_rows`` (before and after images plus all violations)
together with its table changes, its alerts and a progress checkpoint, so a rerun on the same
``dest`` resumes at the next transaction. On completion, ``dest`` contains all five tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tableguard.operators.constraints import Tables
from tableguard.operators.extremes import top_n_per_group
from tableguard.operators.joins import lookup_join, semi_join, anti_join
from tableguard.operators.statements import Delete, Insert, Update
from tableguard.operators.transactions import Statement, run_transaction
from tableguard.plans.stores import open_dest, open_source
from tableguard.sources.scratch import materialize
from tableguard.sources.store import TableStore
from tableguard.staffing import scripts
from tableguard.staffing.model import CATALOG, LIMITS, Limits

# Checkpoint key for the number of script steps (statements or transactions) already run.
PROGRESS_KEY = "statements_done"
TOUCHED_ROWS = "touched_rows"

Transaction = Sequence[Statement]


def _assign_leads_to_projects(tables: Tables) -> Insert:
    assignments = tables["project"].selectExpr(
        "lead_id AS emp_id", "proj_id", "90 AS hours"
    )
    assignments = semi_join(assignments, tables["employee"], "emp_id", unique=True)
    return Insert(
        anti_join(
            assignments, tables["work_assignment"], ["emp_id", "proj_id"], unique=True
        )
    )


def _delete_unassigned_employees(tables: Tables) -> Delete:
    def is_referenced_by(table: str, column: str) -> Column:
        # Alias the subquery so its own emp_id does not shadow the outer reference.
        ids = tables[table].select(col(column).alias("named")).alias("ids")
        return ids.where(col("named") == col("emp_id").outer()).exists()

    is_head_or_lead = is_referenced_by("department", "head_id") | is_referenced_by(
        "project", "lead_id"
    )
    return Delete(~is_head_or_lead & ~is_referenced_by("work_assignment", "emp_id"))


# Default cleanup script. On most datasets, the guards reject some of these statements.
CLEANUP_TRANSACTION = (
    Statement("project", Delete("lead_id IS NULL")),
    Statement("employee", Delete("dept_id IS NULL")),
    Statement("employee", Update("salary > 5000", {"salary": "salary - 100"})),
    Statement(
        "employee", Update("weekly_hours < 35", {"weekly_hours": "weekly_hours + 1"})
    ),
    Statement("work_assignment", _assign_leads_to_projects),
    Statement("work_assignment", Update("hours IS NULL", {"hours": "99"})),
    Statement("employee", _delete_unassigned_employees),
    Statement("employee", Update("weekly_hours > 35", {"weekly_hours": "5"})),
)


def run_guarded_statements(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    script: Sequence[Statement] = CLEANUP_TRANSACTION,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Run bulk updates, deletes and inserts in order, rolling back any that violate a key or guard.

    Each statement runs in its own transaction. ``code`` is the error code of the first trigger
    that rejects the row.
    """
    store = open_dest(spark, source, dest, run_guarded_statements)
    touched_rows = _run_script(store, [[statement] for statement in script], limits)
    code_expr = "get(array_compact(objections.code), 0) AS code"
    return touched_rows.selectExpr(
        "txn_no AS stmt_no", "emp_id", "proj_id", code_expr, "accepted"
    )


def run_guarded_transactions(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    transactions: Sequence[Transaction] | None = None,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Commit or roll back transactions of bulk statements, deferring foreign keys to employees.

    Updates may change key columns. The first statement with a rejected row aborts and rolls back
    its transaction. The result has the original key and first ``reason`` of every affected row.
    ``transactions`` defaults to the script from ``build_department_split_script``.
    """
    if transactions is None:
        transactions = build_department_split_script(open_source(spark, source), limits)
    store = open_dest(spark, source, dest, run_guarded_transactions)
    return _run_script(store, transactions, limits).selectExpr(
        "txn_no", "stmt", *CATALOG.key_columns, "reason", "accepted AS committed"
    )


def split_departments(tables: Tables, limits: Limits = LIMITS) -> Transaction:
    """Build a transaction that splits each over-quota department in two.

    It inserts a new department (``annex``) with the negated id (A), inserts a placeholder head (B),
    and moves the links with the highest project ids to it, up to the quota (C). The transaction can
    only commit if A runs before B.
    """
    quota = limits.department_quota
    links = tables["dept_project"].distinct()
    over_quota = quota.groups_over({quota.table: links}, "link_count")
    over_quota = semi_join(over_quota, tables["department"], "dept_id", unique=True)
    new_depts = materialize(
        over_quota.selectExpr("dept_id", "try_subtract(0, dept_id) AS annex")
    )
    top_links = top_n_per_group(links, ["dept_id"], [desc("proj_id")], quota.limit)
    links_to_move = lookup_join(top_links, new_depts, "dept_id", "inner")
    heads = new_depts.selectExpr("annex", "NULL", "NULL", "annex", "NULL")
    return [
        Statement(
            "department", Insert(new_depts.selectExpr("annex", "NULL", "annex")), "A"
        ),
        Statement("employee", Insert(heads), "B"),
        Statement(
            "dept_project",
            Update("annex IS NOT NULL", {"dept_id": "annex"}, links_to_move),
            "C",
        ),
    ]


def build_department_split_script(
    tables: Tables, limits: Limits = LIMITS
) -> list[Transaction]:
    """Build a script of three invalid splits, the valid ``split_departments`` and two bulk updates.

    The invalid splits insert the heads first, omit the heads, and overflow the salary column (D),
    respectively. The updates move every link to the department of its project's lead (E) and
    append ``-archived`` to all project names (F).
    """
    insert_depts, insert_heads, move_links = split_departments(tables, limits)
    lead_depts = lookup_join(
        tables["project"], tables["employee"], {"lead_id": "emp_id"}
    )
    lead_depts = lead_depts.selectExpr("proj_id", "dept_id AS home")
    overflow_salaries = Update("salary > 5000", {"salary": "salary * 10000000"})
    archive_projects = Update(
        "proj_name IS NOT NULL", {"proj_name": "concat(proj_name, '-archived')"}
    )
    return [
        [insert_heads, insert_depts],
        [insert_depts],
        [insert_depts, insert_heads, Statement("employee", overflow_salaries, "D")],
        [insert_depts, insert_heads, move_links],
        [
            Statement(
                "dept_project", Update("true", {"dept_id": "home"}, lead_depts), "E"
            )
        ],
        [Statement("project", archive_projects, "F")],
    ]


def _run_script(
    store: TableStore, script: Sequence[Transaction], limits: Limits
) -> DataFrame:
    """Run the transactions after the last checkpoint and return the whole script's affected rows.

    ``stmt_id`` numbers statements across the script, and ``accepted`` indicates whether the
    transaction committed.
    """
    if not script or not all(script):
        raise ValueError("The script, and each transaction in it, needs a statement")
    for txn_no in range(store.notes.get(PROGRESS_KEY, 0) + 1, len(script) + 1):
        outcome = run_transaction(
            store, script[txn_no - 1], scripts.build_rule_set(limits)
        )
        txn_columns = {
            "txn_no": lit(txn_no),
            "stmt_id": col("stmt_no") + sum(map(len, script[: txn_no - 1])),
            "accepted": lit(outcome.committed),
        }
        changed = outcome.changed if outcome.committed else ()
        unpublished = (
            CATALOG.keys.keys() - store.published if txn_no == len(script) else ()
        )
        with store.new_version() as version:
            # Overwrite on the first transaction so an earlier script's rows are not carried over.
            write = version.append if txn_no > 1 else version.replace
            write(TOUCHED_ROWS, outcome.touched_rows().withColumns(txn_columns))
            if (alerts := scripts.alerts(outcome, limits.alert_salary)) is not None:
                version.append("salary_alert", alerts)
            for name in {*changed, *unpublished}:
                version.replace(
                    name, outcome.candidate[name] if name in changed else store[name]
                )
            version.note(**{PROGRESS_KEY: txn_no})
    return store[TOUCHED_ROWS]
