"""Bulk deletes, cascading deletes and orphan cleanup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from tableguard import reasons
from tableguard.operators import cascade, statements
from tableguard.operators.constraints import CustomRule, ForeignKey, require_valid
from tableguard.operators.joins import add_match_flag, semi_join, anti_join, stack
from tableguard.plans.stores import open_dest, open_source
from tableguard.sources.store import TableStore
from tableguard.staffing import pay
from tableguard.staffing.errors import GUARD_CODES
from tableguard.staffing.logs import get_table_changes, is_op
from tableguard.staffing.model import CATALOG


def delete_where(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Delete assignments with zero or negative hours, keeping those with null hours.

    The deleted row count is published as the ``rows_deleted`` note.
    """
    assignment = open_source(spark, source)["work_assignment"]
    remaining = statements.delete_where(assignment, col("hours") <= 0)
    return _publish_assignments(
        open_dest(spark, source, dest, delete_where), assignment, remaining
    )


def purge_ordinary_assignments(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Delete the assignments of every employee who is neither a project lead nor a department head.

    The deleted row count is published as the ``rows_deleted`` note.
    """
    tables = open_source(spark, source)
    assignment = tables["work_assignment"]
    roles = pay.with_role(tables["employee"], tables["department"], tables["project"])
    regular_staff = roles.where("staff_role = 'staff'")
    remaining = anti_join(assignment, regular_staff, "emp_id", unique=True)
    store = open_dest(spark, source, dest, purge_ordinary_assignments)
    return _publish_assignments(store, assignment, remaining)


def delete_employees(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    require_children: bool = False,
) -> DataFrame:
    """Delete the requested employees and their assignments, rejecting deletes of heads and leads.

    With ``require_children``, deleting an employee without assignments is also rejected.
    """
    tables = open_source(spark, source)
    store = open_dest(spark, source, dest, delete_employees)
    outcomes = _delete_parents(tables, store, "employee", require_children)
    is_rejected = col("outcome").isin(reasons.STILL_REFERENCED, reasons.NO_CHILDREN)
    return outcomes.select(
        "change_id",
        "emp_id",
        "outcome",
        when(is_rejected, GUARD_CODES[reasons.STILL_REFERENCED]).alias("code"),
        col("fk_assignment_emp").alias("assignments_removed"),
    )


def delete_projects(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    require_children: bool = False,
) -> DataFrame:
    """Delete the requested projects, cascading to their assignments and department links.

    With ``require_children``, deleting a project that has neither is rejected, and the result
    includes a ``code`` column.
    """
    tables = open_source(spark, source)
    store = open_dest(spark, source, dest, delete_projects)
    outcomes = _delete_parents(
        tables, store, "project", require_children
    ).withColumnsRenamed(
        {
            "fk_assignment_proj": "assignments_removed",
            "fk_dept_project_proj": "links_removed",
        }
    )
    code = when(col("outcome") == reasons.NO_CHILDREN, GUARD_CODES[reasons.NO_CHILDREN])
    return outcomes.withColumn("code", code) if require_children else outcomes


def sweep_orphans(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Delete assignments and links that reference a missing project, and count them per table."""
    tables = open_source(spark, source)
    foreign_keys = CATALOG.children_of("project")

    def summarize_orphans(fk: ForeignKey) -> DataFrame:
        counts_by_project = tables[fk.table].groupBy(fk.column).count()
        row_count = col("count")
        has_parent = col("found")
        return add_match_flag(
            counts_by_project, tables["project"], fk.on, "found", unique=True
        ).agg(
            lit(fk.table).alias("table_name"),
            zeroifnull(F.sum(row_count)).alias("rows_before"),
            zeroifnull(F.sum(when(~has_parent, row_count))).alias("rows_deleted"),
            zeroifnull(F.sum(when(has_parent, row_count))).alias("rows_after"),
            count_if(~has_parent).alias("missing_projects"),
        )

    cleaned_tables = {
        fk.table: semi_join(tables[fk.table], tables["project"], fk.on, unique=True)
        for fk in foreign_keys
    }
    store = open_dest(spark, source, dest, sweep_orphans)
    return store.publish(
        **cleaned_tables, sweep_report=stack(map(summarize_orphans, foreign_keys))
    )["sweep_report"]


def cascade_delete_closure(spark: SparkSession, source: str) -> DataFrame:
    """List every row that the requested deletes would remove if all foreign keys cascaded.

    ``depth`` is the minimum number of foreign key hops from the row to a requested row.
    """
    tables = open_source(spark, source)
    deletes = tables["row_change"].where(is_op("delete"))
    seed_rows = {
        name: semi_join(tables[name], get_table_changes(deletes, name), key)
        for name, key in CATALOG.keys.items()
        if CATALOG.children_of(name)
    }
    rows_to_delete = CATALOG.stack(
        cascade.find_dependent_rows(CATALOG, tables, seed_rows)
    )
    return rows_to_delete.select(
        "table_name", *CATALOG.key_columns, col("depth").cast("int")
    )


def _publish_assignments(
    store: TableStore, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    with store.new_version() as version:
        written = version.replace("work_assignment", after_df)
        version.note(rows_deleted=before_df.count() - written.result().count())
    return written.result()


def _delete_parents(
    tables: TableStore, store: TableStore, table: str, require_children: bool
) -> DataFrame:
    """Apply the valid delete requests, and publish after verifying that they leave no orphans."""
    requests = get_table_changes(tables["row_change"].where(is_op("delete")), table)
    outcomes = cascade.evaluate_deletes(
        CATALOG, tables, table, requests, require_children
    )

    with store.new_version() as version:
        outcomes = version.replace(f"{table}_delete_verdicts", outcomes).result()
        deleted = outcomes.where(col("outcome") == cascade.DELETED_OUTCOME)
        written = version.replace_all(
            cascade.cascade_delete(CATALOG, tables, table, deleted)
        )

        def build_no_orphans_rule(fk: ForeignKey) -> CustomRule:
            orphans = semi_join(written[fk.table], deleted, fk.on, unique=True)
            return CustomRule(fk.name, fk.table, lambda _: orphans)

        require_valid(
            written,
            [
                build_no_orphans_rule(fk)
                for fk in CATALOG.children_of(table)
                if fk.cascades
            ],
        )
    return outcomes
