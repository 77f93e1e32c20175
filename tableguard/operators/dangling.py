"""Detect the foreign key violations that a transaction introduces when applied in isolation.

A foreign key is violated while a parent is absent and is referenced by a row that the transaction
wrote (``MISSING_PARENT``) or, if the parent was stored, by any row (``STILL_REFERENCED``).
Pre-existing orphans are ignored. A transaction's effect on each parent is tracked with a few
counters, so intermediate table states are never built. See ``key_checks`` for the schema of
``changes``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnotnull, lit, when, zeroifnull

from tableguard import reasons
from tableguard.functions import first_match
from tableguard.operators.catalog import Catalog
from tableguard.operators.constraints import Tables, count_by_group
from tableguard.operators.joins import add_match_flag, lookup_join, stack
from tableguard.operators.key_checks import find_children_of_deleted
from tableguard.operators.merging import DELETED, compute_net_writes
from tableguard.operators.running import running
from tableguard.sources.scratch import materialize

_REFERENCE_KEY = ["parent", "constraint_name"]


def find_final_fk_violations(
    catalog: Catalog, tables: Tables, writes: DataFrame, scope_col: str
) -> DataFrame:
    """Return the final violations by scope, ``constraint_name`` and ``parent``, with a ``reason``.

    ``writes`` must have at most one change per scope and ``row_id``, as produced by
    ``compute_net_writes``.
    """
    children = materialize(
        find_children_of_deleted(catalog, tables, writes.where(DELETED))
    )
    writes = writes.withColumn("step", lit(0))
    ref_counts = _aggregate_events_by_step(
        _build_reference_events(catalog, children, writes, writes, scope_col), scope_col
    )
    return _filter_dangling_references(catalog, tables, children, ref_counts).select(
        scope_col, *_REFERENCE_KEY, "reason"
    )


def find_first_fk_violations(
    catalog: Catalog,
    tables: Tables,
    changes: DataFrame,
    txn_col: str,
    statement_col: str,
) -> DataFrame:
    """Return the first violating statement for each transaction and ``constraint_name``.

    Deferred constraints are checked only after the last statement.
    """
    children = materialize(
        find_children_of_deleted(catalog, tables, changes.where("op = 'delete'"))
    )
    valid_changes = changes.where(
        catalog.is_known_table() & ~catalog.has_null_key()
    ).select(
        *(txn_col, "change_id", "op", *catalog.id_columns),
        col(statement_col).alias("step"),
        catalog.row_id().alias("row_id"),
    )
    writes = materialize(
        compute_net_writes(valid_changes, [txn_col, "step", "row_id"]).drop("op")
    )
    writes = writes.select("*", "row_id.table_name")

    row_key, step = [txn_col, "row_id"], col("step")
    first_writes = writes.groupBy(*row_key).agg(F.min(step).alias("step"))
    superseded = running(writes, row_key, [bitwise_not(step)], next_step=(F.min, step))
    superseded = catalog.references(
        superseded.where(~col(DELETED) & isnotnull("next_step"))
    )
    retractions = superseded.selectExpr(
        txn_col, *_REFERENCE_KEY, "next_step AS step", "-1 AS written"
    )

    is_deferred = catalog.is_deferred()
    events = stack(
        [
            _build_reference_events(catalog, children, writes, first_writes, txn_col),
            retractions,
        ]
    )
    events = events.withColumn("step", when(is_deferred, 0).otherwise(step))
    ref_counts = running(
        materialize(_aggregate_events_by_step(events, txn_col)),
        [txn_col, *_REFERENCE_KEY],
        ["step"],
        inclusive=True,
        written=(F.sum, col("written")),
        released=(F.sum, col("released")),
        added_at=(F.max, col("added_at")),
        removed_at=(F.max, col("removed_at")),
    )

    violations = _filter_dangling_references(catalog, tables, children, ref_counts)
    last_steps = changes.groupBy(txn_col).agg(F.max(statement_col).alias("last_step"))
    return (
        violations.groupBy(txn_col, "constraint_name")
        .agg(F.min(step).alias("step"))
        .join(last_steps, txn_col)
        .select(
            txn_col,
            "constraint_name",
            is_deferred.alias("is_deferred"),
            when(is_deferred, col("last_step")).otherwise(step).alias(statement_col),
        )
    )


def _build_reference_events(
    catalog: Catalog,
    children: DataFrame,
    writes: DataFrame,
    first_writes: DataFrame,
    scope_col: str,
) -> DataFrame:
    """Convert writes to per-parent events.

    An event adds a child reference, releases a stored child's reference, or upserts or deletes the
    parent itself.
    """
    event_key = [scope_col, *_REFERENCE_KEY, "step"]
    is_deleted = col(DELETED)
    written_refs = catalog.references(writes.where(~is_deleted))
    released_refs = lookup_join(
        first_writes.select(scope_col, "step", "row_id"), children, "row_id", "inner"
    )
    parent_writes = catalog.referrers(writes).withColumn("parent", col("row_id"))
    return stack(
        [
            written_refs.select(*event_key, lit(1).alias("written")),
            released_refs.select(*event_key, lit(1).alias("released")),
            parent_writes.select(
                *event_key,
                when(~is_deleted, col("step")).alias("added_at"),
                when(is_deleted, col("step")).alias("removed_at"),
            ),
        ]
    )


def _aggregate_events_by_step(events: DataFrame, scope_col: str) -> DataFrame:
    return events.groupBy(scope_col, *_REFERENCE_KEY, "step").agg(
        *(F.sum(name).alias(name) for name in ("written", "released")),
        *(F.max(name).alias(name) for name in ("added_at", "removed_at")),
    )


def _filter_dangling_references(
    catalog: Catalog, tables: Tables, children: DataFrame, ref_counts: DataFrame
) -> DataFrame:
    """Filter ``ref_counts`` to parents that are absent but still referenced, adding a ``reason``."""
    parents = catalog.stack(tables).where(catalog.is_parent_table())
    parents = parents.select(catalog.row_id().alias("parent"))
    not_added = ref_counts.where("added_at IS NULL OR added_at < removed_at")
    missing_parents = add_match_flag(
        not_added, parents, "parent", "stored", unique=True
    ).where("removed_at IS NOT NULL OR NOT stored")
    reason = first_match(
        (col("written") > 0, reasons.MISSING_PARENT),
        (col("child_rows") > zeroifnull("released"), reasons.STILL_REFERENCED),
    )
    with_counts = lookup_join(
        missing_parents,
        count_by_group(children, _REFERENCE_KEY, "child_rows"),
        _REFERENCE_KEY,
    )
    return with_counts.withColumn("reason", reason).dropna(subset=["reason"])
