"""Table constraints and violation reporting.

Null handling follows SQL semantics: a null foreign key and a comparison with null both pass.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, isnotnull, lit, when

from tableguard import reasons
from tableguard.functions import any_null, first_match, too_long, too_wide
from tableguard.operators.joins import add_match_flag, lookup_join, anti_join, stack


class RuleViolationError(RuntimeError):
    """Raised when tables fail validation before being published."""


class Tables(Protocol):
    """Lookup of tables by name, such as a ``dict`` of DataFrames or a ``TableStore``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Rule(Protocol):
    """Interface that a rule must implement to be used with ``validate``."""

    name: str
    table: str

    def violations(self, tables: Tables, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` of the violating rows, each with a ``reason`` and ``row_count``."""


@runtime_checkable
class SinglePassRule(Rule, Protocol):
    """A rule with a single ``reason`` that can share a table scan with other rules."""

    reason: str

    def flag(self, df: DataFrame, tables: Tables, flag_col: str) -> DataFrame:
        """Add ``flag_col`` to the table's rows, set to true where the rule is violated."""


@dataclass(frozen=True)
class PrimaryKey:
    """Require the key columns to be non-null and unique as a combination."""

    name: str
    table: str
    columns: tuple[str, ...]

    def broken_keys(self, tables: Tables) -> DataFrame:
        """Return each duplicate or null-containing key with its ``reason`` and ``row_count``."""
        reason = first_match(
            (any_null(self.columns), reasons.NULL_KEY),
            (col("row_count") > 1, reasons.DUPLICATE_KEY),
        )
        counts = count_by_group(tables[self.table], self.columns, "row_count")
        return counts.select(*self.columns, reason.alias("reason"), "row_count").where(
            isnotnull("reason")
        )

    def violations(self, tables: Tables, columns: Sequence[str]) -> DataFrame:
        return _report_group_violations(
            tables[self.table], self.broken_keys(tables), self.columns, columns
        )


@dataclass(frozen=True)
class ForeignKey:
    """Require every non-null value of ``column`` to exist in ``parent_column`` of ``parent``.

    A ``deferred`` key is checked at the end of a transaction instead of after each statement. If
    ``cascades`` is set, deleting a parent deletes its children; otherwise the delete is restricted.
    """

    name: str
    table: str
    column: str
    parent: str
    parent_column: str
    deferred: bool = False
    cascades: bool = False
    reason: str = reasons.MISSING_PARENT

    @property
    def on(self) -> dict[str, str]:
        """The join key, mapping the child column to the parent column."""
        return {self.column: self.parent_column}

    def missing_parents(self, tables: Tables) -> DataFrame:
        """Return one row per ``missing_id``, with the number of ``child_rows`` referencing it."""
        child_counts = count_by_group(
            self._referring(tables), [self.column], "child_rows"
        )
        missing = anti_join(child_counts, tables[self.parent], self.on)
        return missing.withColumnRenamed(self.column, "missing_id")

    def orphans(self, tables: Tables) -> DataFrame:
        """Return the child rows whose parent is missing."""
        return anti_join(self._referring(tables), tables[self.parent], self.on)

    def violations(self, tables: Tables, columns: Sequence[str]) -> DataFrame:
        return _report_row_violations(self.orphans(tables), columns, self.reason)

    def flag(self, df: DataFrame, tables: Tables, flag_col: str) -> DataFrame:
        flagged = add_match_flag(df, tables[self.parent], self.on, flag_col)
        return flagged.withColumn(flag_col, isnotnull(self.column) & ~col(flag_col))

    def _referring(self, tables: Tables) -> DataFrame:
        return tables[self.table].where(isnotnull(self.column))


@dataclass(frozen=True)
class RowRule(ABC):
    """Base class for row-level rules. Subclasses must define a ``reason``."""

    name: str
    table: str

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""

    def reads(self, column: str) -> bool:
        """Return whether updating ``column`` could violate the rule."""
        return True

    def violations(self, tables: Tables, columns: Sequence[str]) -> DataFrame:
        return _report_row_violations(
            tables[self.table].where(self.fails()), columns, self.reason
        )

    def flag(self, df: DataFrame, tables: Tables, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, self.fails())


@dataclass(frozen=True)
class Check(RowRule):
    """Require the SQL ``condition`` to evaluate to true or null."""

    condition: str
    reason: str = reasons.CHECK_FAILED

    def fails(self) -> Column:
        return ~expr(self.condition)

    def reads(self, column: str) -> bool:
        return bool(
            re.search(
                rf"(?<!\w){re.escape(column)}(?!\w)", self.condition, re.IGNORECASE
            )
        )


@dataclass(frozen=True)
class MaxDigits(RowRule):
    """Limit a numeric column to ``digits`` digits before the decimal point."""

    column: str
    digits: int
    reason: str = reasons.NUMBER_TOO_WIDE

    def fails(self) -> Column:
        return too_wide(self.column, self.digits)

    def reads(self, column: str) -> bool:
        return column == self.column


@dataclass(frozen=True)
class MaxLength(RowRule):
    """Limit a string column to ``limit`` code points."""

    column: str
    limit: int
    reason: str = reasons.STRING_TOO_LONG

    def fails(self) -> Column:
        return too_long(self.column, self.limit)

    def reads(self, column: str) -> bool:
        return column == self.column


@dataclass(frozen=True)
class CountLimit:
    """Allow at most ``limit`` rows per non-null value of ``column``.

    Every row in a group that exceeds the limit is a violation.
    """

    name: str
    table: str
    column: str
    limit: int
    reason: str = reasons.OVER_QUOTA

    def groups_over(
        self, tables: Tables, count_col: str, with_null: bool = False
    ) -> DataFrame:
        """Return the groups that exceed the limit, with their row count in ``count_col``.

        The null group is included only if ``with_null`` is set.
        """
        counts = count_by_group(tables[self.table], [self.column], count_col)
        over_limit = counts.where(col(count_col) > self.limit)
        return over_limit if with_null else over_limit.where(isnotnull(self.column))

    def violations(self, tables: Tables, columns: Sequence[str]) -> DataFrame:
        groups = self.groups_over(tables, "row_count").withColumn(
            "reason", lit(self.reason)
        )
        return _report_group_violations(
            tables[self.table], groups, [self.column], columns
        )

    def flag(self, df: DataFrame, tables: Tables, flag_col: str) -> DataFrame:
        return add_match_flag(
            df, self.groups_over(tables, flag_col), self.column, flag_col, unique=True
        )


@dataclass(frozen=True)
class SumLimit:
    """Limit the total ``amount`` of a row's children, joined on ``key``, to its ``capacity``.

    Violations are reported on the parent row. A parent passes if no child has a non-null amount.
    """

    name: str
    table: str
    key: str
    capacity: str
    child: str
    amount: str
    reason: str = reasons.OVER_CAPACITY

    def totals(self, tables: Tables, total_col: str) -> DataFrame:
        """Sum the child amounts by key into ``total_col``."""
        return (
            tables[self.child]
            .groupBy(self.key)
            .agg(F.sum(self.amount).alias(total_col))
        )

    def parents_over(self, tables: Tables, total_col: str) -> DataFrame:
        """Return the parent rows that exceed their capacity, with their total in ``total_col``."""
        with_totals = tables[self.table].join(self.totals(tables, total_col), self.key)
        return with_totals.where(col(total_col) > col(self.capacity))

    def violations(self, tables: Tables, columns: Sequence[str]) -> DataFrame:
        return _report_row_violations(
            self.parents_over(tables, "_total"), columns, self.reason
        )

    def flag(self, df: DataFrame, tables: Tables, flag_col: str) -> DataFrame:
        with_totals = lookup_join(df, self.totals(tables, flag_col), self.key)
        return with_totals.withColumn(flag_col, col(flag_col) > col(self.capacity))


@dataclass(frozen=True)
class CustomRule:
    """A user-defined rule: ``find`` takes all tables and returns violating rows of ``table``."""

    name: str
    table: str
    find: Callable[[Tables], DataFrame]
    reason: str = reasons.CHECK_FAILED

    def violations(self, tables: Tables, columns: Sequence[str]) -> DataFrame:
        return _report_row_violations(self.find(tables), columns, self.reason)


def validate(
    tables: Tables, rules: Sequence[Rule], id_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Evaluate every rule against every row and return a single violation report.

    ``id_columns`` maps each table to the columns that identify its violating rows. The report
    contains ``rule_name``, ``table_name``, all identifying columns (null where they belong to
    another table), ``reason`` and ``row_count``.

    Rules on the same table share a single scan, which builds an array of violated rules for each
    row. Any additional scans read only the columns needed for lookups.
    """
    reports = []
    for table in dict.fromkeys(rule.table for rule in rules):
        table_rules, columns = [
            rule for rule in rules if rule.table == table
        ], id_columns[table]
        if single_pass_rules := [
            rule for rule in table_rules if _can_share_pass(rule, columns)
        ]:
            reports.append(
                _validate_in_single_pass(tables, table, single_pass_rules, columns)
            )
        for rule in (
            rule for rule in table_rules if not _can_share_pass(rule, columns)
        ):
            metadata_cols = {"rule_name": lit(rule.name), "table_name": lit(table)}
            reports.append(rule.violations(tables, columns).withColumns(metadata_cols))
    columns = dict.fromkeys(name for rule in rules for name in id_columns[rule.table])
    grouped = stack(reports).groupBy("rule_name", "table_name", *columns, "reason")
    return grouped.agg(F.sum("row_count").alias("row_count"))


def require_valid(tables: Tables, rules: Sequence[Rule]) -> None:
    """Raise ``RuleViolationError`` if any rule is violated."""
    # Safe to collect: without identifying columns, there is at most one row per rule and reason.
    violations = validate(tables, rules, {rule.table: [] for rule in rules}).collect()
    if violations:
        summaries = sorted(
            f"{row.rule_name} ({row.row_count} rows)" for row in violations
        )
        raise RuleViolationError(f"Broken rules: {', '.join(summaries)}")


def count_by_group(
    df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Count the rows in each group into ``count_col``. Nulls are grouped together."""
    return df.groupBy(*group_cols).agg(count("*").alias(count_col))


def _can_share_pass(rule: Rule, columns: Sequence[str]) -> bool:
    """Return whether the rule can be evaluated in the shared table scan.

    A primary key qualifies if it matches the report columns, since rows are already counted by them.
    """
    is_report_key = isinstance(rule, PrimaryKey) and set(rule.columns) == set(columns)
    return is_report_key or isinstance(rule, SinglePassRule)


def _validate_in_single_pass(
    tables: Tables, table: str, rules: list[Rule], columns: Sequence[str]
) -> DataFrame:
    """Count rows by ``columns`` and violated rule. For a primary key, all rows are counted."""
    df = tables[table]
    rule_index_exprs = []
    reason_exprs = []
    duplicate_reason = when(col("row_count") > 1, reasons.DUPLICATE_KEY)
    for index, rule in enumerate(rules):
        if isinstance(rule, PrimaryKey):
            rule_index_exprs.append(lit(index))
            reason_exprs.append(
                when(any_null(columns), reasons.NULL_KEY).otherwise(duplicate_reason)
            )
        else:
            df = rule.flag(df, tables, f"_breaks_{index}")
            rule_index_exprs.append(when(col(f"_breaks_{index}"), index))
            reason_exprs.append(lit(rule.reason))
    exploded = df.select(*columns, explode(array(*rule_index_exprs)).alias("_rule"))
    counts = count_by_group(
        exploded.dropna(subset=["_rule"]), [*columns, "_rule"], "row_count"
    )
    return counts.select(
        lit([rule.name for rule in rules])[col("_rule")].alias("rule_name"),
        lit(table).alias("table_name"),
        *columns,
        array(*reason_exprs)[col("_rule")].alias("reason"),
        "row_count",
    ).dropna(subset=["reason"])


def _report_row_violations(
    df: DataFrame, columns: Sequence[str], reason: Column | str
) -> DataFrame:
    row_count = lit(1).cast("bigint")
    return df.select(
        *columns, lit(reason).alias("reason"), row_count.alias("row_count")
    )


def _report_group_violations(
    df: DataFrame, groups: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Report the rows of violating groups, joining back to ``df`` only if ``columns`` need it."""
    if set(columns) <= set(group_cols):
        return groups.select(*columns, "reason", "row_count")
    df = df.select(*dict.fromkeys([*columns, *group_cols]))
    violating_rows = lookup_join(
        df, groups.select(*group_cols, "reason"), group_cols, "inner", nulls_match=True
    )
    return _report_row_violations(violating_rows, columns, col("reason"))
