"""Merge change logs and unkeyed source rows into keyed tables.

A change log has the table's columns, plus ``change_id`` (the sequence number; rows that share one
are duplicates), ``op`` (``insert``, ``update`` or ``delete``) and, where needed, ``set_columns``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tableguard import reasons
from tableguard.functions import any_null, any_of, first_match
from tableguard.operators.joins import lookup_join, anti_join

DELETED = "deleted"


def latest(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. Tied rows must be identical.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    Also works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in (*key, order_col)]
    latest_rows = df.groupBy(*key).agg(
        F.max(order_col).alias(order_col),
        *(max_by(name, order_col).alias(name) for name in value_cols),
    )
    return latest_rows.select(*df.columns)


def compute_net_writes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change for each non-null key, with a ``deleted`` flag for deletes."""
    keyed_changes = changes.dropna(subset=list(key)).withColumn(
        DELETED, col("op") == "delete"
    )
    return latest(keyed_changes, key, "change_id")


def upsert(table: DataFrame, writes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert whole rows, at most one per key. Writes flagged ``deleted`` remove the row instead."""
    unchanged = table.join(writes.select(*key), list(key), "left_anti")
    upserts = writes.where(~col(DELETED)) if DELETED in writes.columns else writes
    return unchanged.select(*table.columns).unionByName(upserts.select(*table.columns))


def unseen(df: DataFrame, seen: DataFrame, position_col: str) -> DataFrame:
    """Return the log rows whose ``position_col`` value is not in ``seen``.

    The position ranges of ``df`` are pushed down as literal predicates, so files of ``seen``
    outside them are skipped. Positions are bucketed by log2 of their distance from the maximum (at
    most 65 ranges), so a late duplicate does not force a scan of everything that arrived since.
    """
    max_position = df.agg(F.max(position_col)).scalar()
    bucket = floor(log2(max_position.cast("double") - col(position_col) + 1))
    ranges = df.select(position_col, bucket.alias("_distance")).groupBy("_distance")
    ranges = ranges.agg(F.min(position_col), F.max(position_col)).collect()
    range_filters = (col(position_col).between(low, high) for _, low, high in ranges)
    return anti_join(df, seen.where(any_of(range_filters)), position_col, unique=True)


def apply_change_log(
    table: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply inserts, column-level updates and deletes as if they ran sequentially.

    Inserting an existing row or updating a missing one is a no-op. The log is not replayed: the
    base version of a row is the stored row or the first insert after its last delete, and each
    column then takes the last value assigned to it.
    """
    key = list(key)
    value_cols = [name for name in table.columns if name not in key]
    changes = changes.dropna(subset=key)
    op, change_id = col("op"), col("change_id")

    deletes = (
        changes.where(op == "delete")
        .groupBy(*key)
        .agg(F.max(change_id).alias("_deleted_at"))
    )
    changes_since_delete = lookup_join(changes, deletes, key).where(
        isnull("_deleted_at") | (change_id >= col("_deleted_at"))
    )
    inserted_at = when(op == "insert", change_id)

    def get_last_update(name: str) -> Column:
        sets_column = (op == "update") & array_contains("set_columns", name)
        return max_by(struct(change_id, name), when(sets_column, change_id)).alias(name)

    net_changes = changes_since_delete.groupBy(*key).agg(
        F.max("_deleted_at").alias("_deleted_at"),
        min_by(struct(change_id, *value_cols), inserted_at).alias("_insert"),
        struct(*map(get_last_update, value_cols)).alias("_updates"),
    )

    is_retained = isnotnull("_stored") & isnull("_deleted_at")

    def resolve_value(name: str) -> Column:
        update = col("_updates")[name]
        insert = col("_insert")
        is_updated = update.isNotNull() & (
            is_retained | (update["change_id"] > insert["change_id"])
        )
        return first_match(
            (is_updated, update[name]), (is_retained, col(name)), default=insert[name]
        )

    return (
        table.withColumn("_stored", lit(True))
        .join(net_changes, key, "full")
        .where(is_retained | isnotnull("_insert"))
        .withColumns({name: resolve_value(name) for name in value_cols})
        .select(*table.columns)
    )


def deduplicate_by_key(source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate unkeyed rows to one row per key, collapsing exact duplicates.

    Adds ``row_count`` and ``reason``. The reason is null for a valid row, ``NULL_KEY`` if any key
    column is null, and ``DUPLICATE_KEY`` if the key has conflicting rows. The non-key source
    columns are not meaningful when ``reason`` is set.
    """
    value_cols = [name for name in source.columns if name not in key]
    row_count = count("*")
    has_conflict = any_of(
        (F.min(name) != F.max(name)) | count(name).between(1, row_count - 1)
        for name in value_cols
    )
    reason = first_match(
        (any_null(key), reasons.NULL_KEY), (has_conflict, reasons.DUPLICATE_KEY)
    )
    return source.groupBy(*key).agg(
        *(F.min(name).alias(name) for name in value_cols),
        row_count.alias("row_count"),
        reason.alias("reason"),
    )


def merge_source(table: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge at most one source row per key into the table, without deleting any rows.

    Columns missing from the source keep their stored value. ``action`` is ``inserted``,
    ``updated``, ``unchanged`` or, for a row that is not in the source, ``kept``.
    """
    value_cols = [name for name in source.columns if name not in key]
    incoming = col("_incoming")
    action = first_match(
        (incoming.isNull(), "kept"),
        (isnull("_stored"), "inserted"),
        (incoming == struct(*value_cols), "unchanged"),
        default="updated",
    )
    merged_values = {
        name: when(incoming.isNull(), col(name)).otherwise(incoming[name])
        for name in value_cols
    }
    return (
        table.withColumn("_stored", lit(True))
        .join(
            source.select(*key, struct(*value_cols).alias("_incoming")),
            list(key),
            "full",
        )
        .withColumns({**merged_values, "action": action})
        .select(*table.columns, "action")
    )


def diff(table: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changes (``op``, ``old_row``, ``new_row``) that turn the table into the source.

    Source rows with a null key are skipped. A key with differing source rows is a ``conflict``.
    """
    row_image = struct(*(name for name in table.columns if name not in key))
    source_images = deduplicate_by_key(source.dropna(subset=list(key)), key).select(
        *key, "reason", when(isnull("reason"), row_image).alias("new_row")
    )
    op = first_match(
        (isnotnull("reason"), "conflict"),
        (isnull("old_row"), "insert"),
        (isnull("new_row"), "delete"),
        (col("old_row") != col("new_row"), "update"),
    )
    return (
        table.select(*key, row_image.alias("old_row"))
        .join(source_images, list(key), "full")
        .select(*key, op.alias("op"), "old_row", "new_row")
        .dropna(subset=["op"])
    )


def aggregate_net_change(
    row_images: DataFrame, group: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return each group's ``change_count`` and the sum of new minus old values of ``column``."""
    old, new = (
        zeroifnull(col(side)[column].cast("bigint")) for side in ("old_row", "new_row")
    )
    return row_images.groupBy(*group).agg(
        count("*").alias("change_count"), F.sum(new - old).alias(output_col)
    )
