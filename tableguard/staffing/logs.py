"""Views and predicates over the logs of pending row changes and procedure calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tableguard.functions import literals
from tableguard.operators.constraints import Tables
from tableguard.operators.drafts import StagedTable
from tableguard.staffing.model import CATALOG


def get_table_changes(
    change_log: DataFrame, table_name: str, *extra_cols: str
) -> DataFrame:
    """Return one table's changes: ``change_id``, ``op``, ``extra_cols`` and the new row."""
    changes = change_log.where(col("table_name") == table_name).select("*", "new_row.*")
    return changes.select(
        "change_id", "op", *extra_cols, *CATALOG.schemas[table_name].names
    )


def draft(
    tables: Tables,
    change_log: DataFrame,
    table_name: str,
    scope_col: str,
    *extra_cols: str,
) -> StagedTable:
    """Stage a table's changes, applying each statement or transaction in isolation."""
    changes = get_table_changes(change_log, table_name, scope_col, *extra_cols)
    return StagedTable.of(
        tables[table_name], changes, CATALOG.keys[table_name], scope_col
    )


def is_op(op: str) -> Column:
    """Match changes with the given operation: ``insert``, ``update`` or ``delete``."""
    return expr(f"op = {literals([op])}")


def is_update_of(column: str) -> Column:
    """Match updates that assign the column, even if its value is unchanged."""
    return expr(f"op = 'update' AND array_contains(set_columns, {literals([column])})")


def sets(column: str) -> Column:
    """Match changes that write the column: any insert, or an update that assigns it."""
    return is_op("insert") | is_update_of(column)


def is_call(*procedures: str) -> Column:
    """Match calls to any of the given procedures."""
    return expr(f"proc_name IN ({literals(procedures)})")
