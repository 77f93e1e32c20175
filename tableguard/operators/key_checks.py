"""Validate a change log against primary and foreign keys without applying it.

``changes`` holds rows from multiple tables (see ``Catalog``), each with a ``change_id`` and ``op``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnotnull, lit, when

from tableguard import reasons
from tableguard.functions import first_match, is_true
from tableguard.operators.catalog import Catalog
from tableguard.operators.constraints import ForeignKey, Tables, count_by_group
from tableguard.operators.joins import add_match_flag, semi_join, stack
from tableguard.sources.scratch import materialize


def check_changes(catalog: Catalog, tables: Tables, changes: DataFrame) -> DataFrame:
    """Validate each change independently.

    Returns ``change_id``, ``table_name``, ``op`` and the rejection ``reason``, if any.
    """
    change_cols = ["change_id", "table_name", "op"]
    is_insert = F.col("op") == "insert"
    is_delete = F.col("op") == "delete"
    changes = changes.where(catalog.is_known_table())

    targets = changes.select(
        *change_cols,
        catalog.row_id().alias("row_id"),
        catalog.has_null_key().alias("null_key")
    )
    restricted_deletes = find_restricted_deletes(catalog, tables, changes)
    targets = add_match_flag(
        targets, restricted_deletes, {"row_id": "parent"}, "referenced"
    )
    parents = catalog.references(changes.where(~is_delete)).selectExpr(
        *change_cols, "parent AS row_id"
    )

    is_target = isnotnull("null_key")
    is_stored = F.col("stored")
    reason = first_match(
        (~is_insert & ~bool_or(is_target & is_stored), reasons.NOT_FOUND),
        (is_insert & bool_or("null_key"), reasons.NULL_KEY),
        (is_insert & bool_or(is_target & is_stored), reasons.DUPLICATE_KEY),
        (bool_or(~is_target & ~is_stored), reasons.MISSING_PARENT),
        (is_delete & bool_or("referenced"), reasons.STILL_REFERENCED),
    )
    flagged = _flag_existing_rows(catalog, tables, stack([targets, parents]))
    return flagged.groupBy(*change_cols).agg(reason.alias("reason"))


def count_affected_rows(
    catalog: Catalog, tables: Tables, changes: DataFrame, scope_col: str
) -> DataFrame:
    """Return ``change_count`` and ``rows_affected`` (inserts plus stored rows matched) by scope."""
    is_insert = (F.col("op") == "insert") & catalog.is_known_table()
    targets = (
        changes.select(
            "change_id",
            scope_col,
            catalog.row_id().alias("row_id"),
            is_insert.alias("adds"),
        )
        .distinct()
        .groupBy(scope_col, "row_id", "adds")
        .count()
    )
    affected_count = when(F.col("adds"), F.col("count")).otherwise(
        F.col("stored").cast("int")
    )
    return (
        _flag_existing_rows(catalog, tables, targets)
        .groupBy(scope_col)
        .agg(
            F.sum("count").alias("change_count"),
            F.sum(affected_count).alias("rows_affected"),
        )
    )


def find_restricted_deletes(
    catalog: Catalog, tables: Tables, changes: DataFrame
) -> DataFrame:
    """Return each stored ``parent`` targeted by a delete, with its ``child_rows`` per constraint.

    Children are aggregated before the join. Key-only rows for a hot key compress so well that Spark
    would not detect the skew and would sort them all in a single task.
    """
    deleted_keys = _materialize_deleted_parent_keys(
        catalog, tables, changes.where("op = 'delete'")
    )
    counts = []
    for fk in catalog.foreign_keys:
        child_counts = count_by_group(tables[fk.table], [fk.column], "child_rows")
        counts.append(_referring(catalog, child_counts, fk, deleted_keys))
    return stack(counts).select("parent", "constraint_name", "child_rows")


def find_children_of_deleted(
    catalog: Catalog, tables: Tables, deletes: DataFrame
) -> DataFrame:
    """Find the stored rows that reference a stored parent targeted by ``deletes``.

    Returns the child's ``row_id``, the ``constraint_name`` and the ``parent``.
    """
    deleted_keys = _materialize_deleted_parent_keys(catalog, tables, deletes)
    children = (
        _referring(catalog, tables[fk.table], fk, deleted_keys)
        for fk in catalog.foreign_keys
    )
    return stack(children).select(
        catalog.row_id().alias("row_id"), "constraint_name", "parent"
    )


def _materialize_deleted_parent_keys(
    catalog: Catalog, tables: Tables, deletes: DataFrame
) -> DataFrame:
    """Return the keys of the stored parents targeted by ``deletes``, unioned across tables.

    Materializing the keys gives Spark their size, so it can broadcast a small result and filter the
    large child tables without shuffling them.
    """

    def find_deleted_keys(table: str) -> DataFrame:
        table_deletes = deletes.where(F.col("table_name") == table)
        key_cols = catalog.keys[table]
        return semi_join(tables[table].select(*key_cols), table_deletes, key_cols)

    parents = {
        name: find_deleted_keys(name)
        for name in catalog.keys
        if catalog.children_of(name)
    }
    return materialize(catalog.stack(parents, only=parents))


def _referring(
    catalog: Catalog, df: DataFrame, fk: ForeignKey, deleted_keys: DataFrame
) -> DataFrame:
    df = semi_join(
        df, deleted_keys.where(F.col("table_name") == fk.parent), fk.on, unique=True
    )
    return catalog.references(df.withColumn("table_name", lit(fk.table)), [fk])


def _flag_existing_rows(catalog: Catalog, tables: Tables, df: DataFrame) -> DataFrame:
    """Replace ``row_id`` with a ``stored`` flag indicating whether the row exists.

    Each table is joined on its own key columns, which take far less memory to sort than the
    ``row_id`` struct.
    """
    df = materialize(df)
    table_name = F.col("row_id.table_name")
    flagged_dfs = [
        df.where(~is_true(table_name.isin(*catalog.keys))).withColumn(
            "stored", lit(False)
        )
    ]
    for name, key_cols in catalog.keys.items():
        table_rows = df.where(table_name == name).withColumns(
            {col: F.col("row_id")[col] for col in key_cols}
        )
        flagged_dfs.append(
            add_match_flag(
                table_rows, tables[name], key_cols, "stored", unique=True
            ).drop(*key_cols)
        )
    return stack(flagged.drop("row_id") for flagged in flagged_dfs)
