"""Schemas and key constraints for a set of related tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from tableguard.functions import identifier, literals
from tableguard.operators.constraints import ForeignKey, PrimaryKey, Tables
from tableguard.operators.joins import stack


@dataclass(frozen=True)
class Catalog:
    """Table schemas, one primary key per table, and the foreign keys that reference them.

    The column methods operate on *multi-table* DataFrames, whose rows can belong to any table and
    are distinguished by ``table_name``. Change logs and ``stack(tables)`` both have this layout. It
    lets a single join cover all tables, instead of one join and shuffle per table.
    """

    schemas: Mapping[str, StructType]
    primary_keys: tuple[PrimaryKey, ...]
    foreign_keys: tuple[ForeignKey, ...]

    @cached_property
    def keys(self) -> dict[str, tuple[str, ...]]:
        """The primary key columns of each table."""
        return {key.table: key.columns for key in self.primary_keys}

    @cached_property
    def key_columns(self) -> dict[str, list[str]]:
        """A mapping from each primary key column to the tables whose key includes it."""
        tables_by_column: dict[str, list[str]] = {}
        for key in self.primary_keys:
            for name in key.columns:
                tables_by_column.setdefault(name, []).append(key.table)
        return tables_by_column

    @cached_property
    def id_columns(self) -> list[str]:
        """All columns that are part of a primary or foreign key."""
        return list(
            dict.fromkeys([*self.key_columns, *(fk.column for fk in self.foreign_keys)])
        )

    def primary_key(self, table: str) -> PrimaryKey:
        """Return the table's primary key."""
        return next(key for key in self.primary_keys if key.table == table)

    def parents_of(self, table: str) -> list[ForeignKey]:
        """Return the foreign keys defined on the table."""
        return [fk for fk in self.foreign_keys if fk.table == table]

    def children_of(self, table: str) -> list[ForeignKey]:
        """Return the foreign keys that reference the table."""
        return [fk for fk in self.foreign_keys if fk.parent == table]

    def stack(self, tables: Tables, only: Iterable[str] | None = None) -> DataFrame:
        """Union all tables, or just those in ``only``, into a multi-table DataFrame."""
        table_names = self.keys if only is None else only
        return stack(
            tables[name].withColumn("table_name", lit(name)) for name in table_names
        )

    def row_counts(self, tables: Tables, count_column: str) -> DataFrame:
        """Return each ``table_name`` with its row count in ``count_column``, including empty tables."""
        return stack(
            tables[table].agg(
                lit(table).alias("table_name"), count("*").alias(count_column)
            )
            for table in self.keys
        )

    def is_known_table(self) -> Column:
        """Return whether a row's ``table_name`` is in the catalog."""
        return expr(_table_name_predicate(self.keys))

    def is_parent_table(self) -> Column:
        """Return whether a row belongs to a table referenced by a foreign key."""
        return expr(_table_name_predicate(filter(self.children_of, self.keys)))

    def has_null_key(self) -> Column:
        """Return whether any primary key column of a row's table is null in that row."""
        conditions = (
            f"({_table_name_predicate(tables)} AND {identifier(name)} IS NULL)"
            for name, tables in self.key_columns.items()
        )
        return expr(" OR ".join(conditions))

    def row_id(self) -> Column:
        """Return a struct of ``table_name`` and all key columns, with other tables' keys nulled."""
        key_exprs = {
            name: f"if({_table_name_predicate(tables)}, {identifier(name)}, NULL)"
            for name, tables in self.key_columns.items()
        }
        return expr(self._row_id("table_name", key_exprs))

    def references(
        self, df: DataFrame, only: Iterable[ForeignKey] | None = None
    ) -> DataFrame:
        """Explode each row into one row per non-null foreign key, optionally limited to ``only``.

        Adds ``constraint_name`` and ``parent``, the ``row_id`` of the referenced row.
        """

        def build_reference_expr(fk: ForeignKey) -> str:
            column = identifier(fk.column)
            parent = self._row_id(literals([fk.parent]), {fk.parent_column: column})
            parent = f"if({column} IS NULL, NULL, {parent})"
            return (
                f"struct({literals([fk.name])} AS constraint_name, {parent} AS parent)"
            )

        references_expr = _select_values_by_table(
            (fk.table, build_reference_expr(fk)) for fk in only or self.foreign_keys
        )
        return df.selectExpr("*", f"inline({references_expr})").where(
            "parent IS NOT NULL"
        )

    def referrers(
        self, df: DataFrame, only: Iterable[ForeignKey] | None = None
    ) -> DataFrame:
        """Explode each row by the foreign keys referencing its table, adding ``constraint_name``."""
        names_expr = _select_values_by_table(
            (fk.parent, literals([fk.name])) for fk in only or self.foreign_keys
        )
        return df.selectExpr("*", f"explode({names_expr}) AS constraint_name")

    def is_deferred(self) -> Column:
        """Return whether ``constraint_name`` is a deferred foreign key."""
        return col("constraint_name").isin(
            [fk.name for fk in self.foreign_keys if fk.deferred]
        )

    def _row_id(self, table_expr: str, key_exprs: Mapping[str, str]) -> str:
        fields = [f"{table_expr} AS table_name"]
        for name, tables in self.key_columns.items():
            data_type = self.schemas[tables[0]][name].dataType.simpleString()
            fields.append(
                f"CAST({key_exprs.get(name, 'NULL')} AS {data_type}) AS {identifier(name)}"
            )
        return f"struct({', '.join(fields)})"


def _table_name_predicate(tables: Iterable[str]) -> str:
    return f"table_name IN ({literals(tables)})"


def _select_values_by_table(table_value_pairs: Iterable[tuple[str, str]]) -> str:
    """Build a SQL CASE expression that returns the array of values for a row's ``table_name``."""
    values_by_table: dict[str, list[str]] = {}
    for table, value in table_value_pairs:
        values_by_table.setdefault(table, []).append(value)
    cases = (
        f"WHEN {literals([table])} THEN array({', '.join(values)})"
        for table, values in values_by_table.items()
    )
    return f"CASE table_name {' '.join(cases)} END"
