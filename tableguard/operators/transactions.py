"""Run bulk statements as an atomic transaction under a catalog's key constraints.

Each statement's affected rows are materialized once, with separate old and new row images. The next
statement sees a candidate state: the table without the old keys, plus the new rows. Every check
joins the affected rows with that state, so validation is statement-level and two rows may swap
keys. Stored tables are filtered to the affected keys before any shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tableguard import reasons
from tableguard.functions import any_null
from tableguard.operators.cascade import cascade_delete
from tableguard.operators.catalog import Catalog
from tableguard.operators.constraints import ForeignKey, RowRule, Tables, count_by_group
from tableguard.operators.joins import JoinKey, lookup_join, semi_join, anti_join, stack
from tableguard.operators.statements import Action, Delete, Insert, compute_row_images
from tableguard.sources.scratch import materialize, materialize_and_count

ROW_COLUMN = "_row"
# Materialize a candidate table to truncate its lineage once this many statements have modified it.
_MAX_LAYERS = 4
_VIOLATIONS_TYPE = "array<struct<rule_name: string, reason: string, code: int>>"


@dataclass(frozen=True)
class Statement:
    """An action on a table, or a callable that builds one from the current candidate state."""

    table: str
    action: Action | Callable[[Tables], Action]
    name: str | None = None


@dataclass(frozen=True)
class StatementEffect:
    """The changes made by one statement, as passed to triggers.

    ``rows`` holds the output of ``compute_row_images`` plus a row ID in ``ROW_COLUMN``. An insert
    assigns every column. ``untouched`` holds the table's unaffected rows, and ``after`` holds all
    tables after the statement, including cascaded deletes.
    """

    table: str
    name: str | None
    op: str
    assigned: Sequence[str]
    rows: DataFrame
    row_count: int
    untouched: DataFrame
    after: Mapping[str, DataFrame]

    def sets(self, table: str, *columns: str) -> bool:
        """Return whether the statement assigns any of these columns, even to its current value."""
        return self.table == table and any(name in self.assigned for name in columns)

    @property
    def old(self) -> DataFrame:
        """The affected rows before the statement."""
        return self.rows.select(ROW_COLUMN, "old_row.*")

    @property
    def new(self) -> DataFrame:
        """The affected rows after the statement."""
        return self.rows.select(ROW_COLUMN, "new_row.*")

    def related(self, table: str, on: JoinKey) -> DataFrame:
        """Return a table's current rows that match the new rows, deduplicating stored rows."""
        if table != self.table:
            return semi_join(self.after[table], self.new, on).distinct()
        return (
            semi_join(self.untouched, self.new, on)
            .distinct()
            .unionByName(self.new.drop(ROW_COLUMN))
        )


class RuleViolation(NamedTuple):
    """A rule and the subset of an effect's ``rows`` that violate it."""

    rule_name: str
    reason: str
    rows: DataFrame
    code: Column | int | None = None


@dataclass(frozen=True)
class RuleSet:
    """The checks that a statement must pass. Reasons are reported in ``precedence`` order."""

    catalog: Catalog
    row_rules: Sequence[RowRule] = ()
    triggers: Sequence[Callable[[StatementEffect], Iterable[RuleViolation]]] = ()
    precedence: Sequence[str] = ()


@dataclass(frozen=True)
class TransactionResult:
    """The executed statements' ``effects``, and any violations (``objections``) that undid them."""

    catalog: Catalog
    effects: Sequence[StatementEffect]
    changed: Sequence[str]
    objections: DataFrame | None

    @property
    def committed(self) -> bool:
        """Whether the transaction finished without violations."""
        return self.objections is None

    @property
    def candidate(self) -> Mapping[str, DataFrame]:
        """The state of all tables after the last executed statement."""
        return self.effects[-1].after

    def touched_rows(self) -> DataFrame:
        """Return all affected rows with their ``objections`` and the first one's reason and code.

        ``stmt_no`` is 1-based. The key columns hold a row's old key, or its new key if it was
        inserted. Both row images use the combined schema of all tables, with nulls in the columns
        that belong to other tables.
        """
        numbered_effects = enumerate(self.effects, start=1)
        rows = stack(
            self._mixed_rows(stmt_no, effect) for stmt_no, effect in numbered_effects
        )
        if self.committed:
            rows = rows.withColumn("objections", lit(None).cast(_VIOLATIONS_TYPE))
        else:
            rows = rows.join(self.objections, ["stmt_no", ROW_COLUMN], "left")
        first_violation = get("objections", 0)
        return rows.withColumns(
            {"reason": first_violation["reason"], "code": first_violation["code"]}
        ).drop(ROW_COLUMN)

    def _mixed_rows(self, stmt_no: int, effect: StatementEffect) -> DataFrame:
        column_types = {
            f.name: f.dataType
            for schema in self.catalog.schemas.values()
            for f in schema
        }
        columns = effect.untouched.columns
        key = self.catalog.keys[effect.table]

        def align_columns(
            row: Column, source_columns: Sequence[str], target_columns: Iterable[str]
        ) -> Iterator[Column]:
            for name in target_columns:
                yield (row[name] if name in source_columns else lit(None)).cast(
                    column_types[name]
                ).alias(name)

        def align_row_image(image_column: str) -> Column:
            aligned_row = struct(
                *align_columns(col(image_column), columns, column_types)
            )
            return when(isnotnull(image_column), aligned_row).alias(image_column)

        return effect.rows.select(
            lit(stmt_no).alias("stmt_no"),
            ROW_COLUMN,
            lit(effect.name or str(stmt_no)).alias("stmt"),
            lit(effect.table).alias("table_name"),
            lit(effect.op).alias("op"),
            *align_columns(
                coalesce("old_row", "new_row"), key, self.catalog.key_columns
            ),
            lit(list(effect.assigned)).cast("array<string>").alias("set_columns"),
            align_row_image("old_row"),
            align_row_image("new_row"),
            "unfit_values",
        )


def run_transaction(
    tables: Tables, statements: Sequence[Statement], rules: RuleSet
) -> TransactionResult:
    """Run statements in order on a candidate state, stopping at the first that violates a rule.

    Only the data that a statement assigns or deletes is validated, so existing violations elsewhere
    do not block it. Deferred foreign keys are checked after the last statement. Deletes cascade;
    key updates do not, and are rejected while rows still reference the old value. ``tables`` is
    never modified.
    """
    if not statements:
        raise ValueError("A transaction needs a statement")
    catalog, effects, lineage_depths = rules.catalog, [], {}
    state = {name: tables[name] for name in catalog.keys}
    for stmt_no, statement in enumerate(statements, start=1):
        to_materialize = [
            name for name, depth in lineage_depths.items() if depth >= _MAX_LAYERS
        ]
        state = state | {name: materialize(state[name]) for name in to_materialize}
        lineage_depths |= dict.fromkeys(to_materialize, 0)

        effect = _execute_statement(catalog, state, statement)
        effects.append(effect)
        for name in (
            name for name, df in state.items() if effect.after[name] is not df
        ):
            lineage_depths[name] = lineage_depths.get(name, 0) + 1
        state = effect.after
        violations = _check_immediate_rules(effect, rules) if effect.row_count else ()
        violations_df = _aggregate_violations(
            [(stmt_no, violation) for violation in violations], rules
        )
        if violations_df is not None:
            return TransactionResult(
                catalog, effects, list(lineage_depths), violations_df
            )
    violations_df = _aggregate_violations(
        list(_check_deferred_constraints(catalog, effects)), rules
    )
    return TransactionResult(catalog, effects, list(lineage_depths), violations_df)


def _execute_statement(
    catalog: Catalog, state: dict[str, DataFrame], statement: Statement
) -> StatementEffect:
    table, action = statement.table, statement.action
    action = action(state) if callable(action) else action
    row_images = compute_row_images(state[table], action).withColumn(
        ROW_COLUMN, monotonically_increasing_id()
    )
    rows, row_count = materialize_and_count(row_images)
    assigned = (
        state[table].columns
        if isinstance(action, Insert)
        else getattr(action, "values", ())
    )
    op = type(action).__name__.lower()
    effect = StatementEffect(
        table, statement.name, op, list(assigned), rows, row_count, state[table], state
    )
    if not row_count:
        return effect
    if isinstance(action, Delete):
        after_delete = cascade_delete(catalog, state, table, effect.old)
        return replace(
            effect, untouched=after_delete[table], after=state | after_delete
        )
    untouched = state[table]
    if not isinstance(action, Insert):
        untouched = anti_join(untouched, effect.old, catalog.keys[table], unique=True)
    updated_table = untouched.unionByName(effect.new.drop(ROW_COLUMN))
    return replace(effect, untouched=untouched, after=state | {table: updated_table})


def _check_immediate_rules(
    effect: StatementEffect, rules: RuleSet
) -> Iterator[RuleViolation]:
    catalog, table = rules.catalog, effect.table
    if effect.assigned:
        overflow_rows = effect.rows.where("size(unfit_values) > 0")
        yield RuleViolation("column_type", reasons.NUMBER_TOO_WIDE, overflow_rows)
    for rule in rules.row_rules:
        if rule.table == table and any(map(rule.reads, effect.assigned)):
            yield RuleViolation(rule.name, rule.reason, effect.new.where(rule.fails()))

    key = catalog.primary_key(table)
    if effect.sets(table, *key.columns):
        key_counts = count_by_group(
            effect.related(table, key.columns), key.columns, "_claims"
        )
        duplicates = semi_join(
            effect.new, key_counts.where("_claims > 1"), key.columns, unique=True
        )
        yield RuleViolation(
            key.name, reasons.NULL_KEY, effect.new.where(any_null(key.columns))
        )
        yield RuleViolation(key.name, reasons.DUPLICATE_KEY, duplicates)

    for fk in catalog.parents_of(table):
        if effect.sets(table, fk.column) and not fk.deferred:
            yield _check_missing_parents(fk, effect.new, effect.after)
    for fk in _get_affected_foreign_keys(catalog, effect):
        if not fk.deferred:
            yield _check_still_referenced(fk, effect.old, effect.after)
    for trigger in rules.triggers:
        yield from trigger(effect)


def _check_deferred_constraints(
    catalog: Catalog, effects: Sequence[StatementEffect]
) -> Iterator[tuple[int, RuleViolation]]:
    """Check deferred foreign keys against the final state, yielding ``(stmt_no, violation)``."""
    final_state = effects[-1].after
    for stmt_no, effect in enumerate(effects, start=1):
        if not effect.row_count:
            continue
        key = catalog.keys[effect.table]
        for fk in catalog.parents_of(effect.table):
            if fk.deferred and effect.sets(fk.table, fk.column):
                rows = _apply_later_key_updates(effect, effects[stmt_no:], key)
                join_keys = list(dict.fromkeys([*key, fk.column]))
                remaining_rows = semi_join(
                    rows, semi_join(final_state[fk.table], rows, join_keys), join_keys
                )
                yield stmt_no, _check_missing_parents(fk, remaining_rows, final_state)
        for fk in _get_affected_foreign_keys(catalog, effect):
            if fk.deferred:
                yield stmt_no, _check_still_referenced(fk, effect.old, final_state)


def _apply_later_key_updates(
    effect: StatementEffect,
    later_effects: Sequence[StatementEffect],
    key: Sequence[str],
) -> DataFrame:
    """Return an effect's new rows with the key updates of later statements applied."""
    rows = effect.new
    for later_effect in later_effects:
        if later_effect.op == "update" and later_effect.sets(effect.table, *key):
            key_mapping = later_effect.rows.select(
                *(f"old_row.{name}" for name in key), "new_row"
            )
            updated_keys = {name: coalesce(f"new_row.{name}", name) for name in key}
            rows = (
                lookup_join(rows, key_mapping, key)
                .withColumns(updated_keys)
                .drop("new_row")
            )
    return rows


def _get_affected_foreign_keys(
    catalog: Catalog, effect: StatementEffect
) -> list[ForeignKey]:
    """Return the foreign keys whose child rows the statement may have orphaned."""
    return [
        fk
        for fk in catalog.children_of(effect.table)
        if (effect.op == "delete" and not fk.cascades)
        or (effect.op == "update" and fk.parent_column in effect.assigned)
    ]


def _check_missing_parents(
    fk: ForeignKey, rows: DataFrame, tables: Tables
) -> RuleViolation:
    child_rows = rows.dropna(subset=[fk.column])
    matched_parents = semi_join(
        tables[fk.parent], child_rows, {fk.parent_column: fk.column}
    )
    return RuleViolation(
        fk.name, reasons.MISSING_PARENT, anti_join(child_rows, matched_parents, fk.on)
    )


def _check_still_referenced(
    fk: ForeignKey, old: DataFrame, tables: Tables
) -> RuleViolation:
    child_rows = semi_join(tables[fk.table], old, fk.on, unique=True)
    current_parents = semi_join(tables[fk.parent], old, fk.parent_column, unique=True)
    referenced_rows = semi_join(old, child_rows, {fk.parent_column: fk.column})
    referenced_rows = anti_join(referenced_rows, current_parents, fk.parent_column)
    return RuleViolation(fk.name, reasons.STILL_REFERENCED, referenced_rows)


def _aggregate_violations(
    violations: Sequence[tuple[int, RuleViolation]], rules: RuleSet
) -> DataFrame | None:
    """Aggregate violations per row into ``objections`` in one job; return None if no row fails."""
    if not violations:
        return None
    ranks = {reason: rank for rank, reason in enumerate(rules.precedence)}

    def build_violation_rows(stmt_no: int, violation: RuleViolation) -> DataFrame:
        rule_name, reason, rows, code = violation
        details = struct(
            lit(rule_name), lit(reason), lit(code).cast("int").alias("code")
        )
        ranked = struct(
            lit(ranks.setdefault(reason, len(ranks))), details.alias("details")
        )
        return rows.select(
            lit(stmt_no).alias("stmt_no"), ROW_COLUMN, ranked.alias("ranked")
        )

    sorted_violations = sort_array(collect_list("ranked"))["details"].cast(
        _VIOLATIONS_TYPE
    )
    violations_by_row = stack(
        build_violation_rows(*pair) for pair in violations
    ).groupBy("stmt_no", ROW_COLUMN)
    violations_by_row, row_count = materialize_and_count(
        violations_by_row.agg(sorted_violations.alias("objections"))
    )
    return violations_by_row if row_count else None
