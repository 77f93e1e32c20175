"""Insert, update and delete on immutable DataFrames, with trigger-style before and after images."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    map_filter,
    map_from_arrays,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from tableguard.functions import is_true
from tableguard.operators.joins import lookup_join, stack


def empty_like(table: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same schema."""
    return table.limit(0)


def add_column(table: DataFrame, name: str, data_type: DataType | str) -> DataFrame:
    """Add a column that is null on every existing row."""
    if name in table.columns:
        raise ValueError(f"The table already has a column {name}")
    return table.withColumn(name, lit(None).cast(data_type))


def conform_to_schema(
    rows: DataFrame, table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rename and cast ``rows`` to match the schema of ``table``.

    Values are mapped by position to ``columns`` (all columns by default). Other columns are null.
    """
    columns = list(columns or table.columns)
    if unknown_cols := set(columns) - set(table.columns):
        raise ValueError(f"The table has no columns {sorted(unknown_cols)}")
    values = {
        name: col(name) if name in columns else lit(None) for name in table.columns
    }
    return rows.toDF(*columns).select(
        *(values[name].cast(data_type).alias(name) for name, data_type in table.dtypes)
    )


def insert_rows(
    table: DataFrame, rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Append ``rows`` by position or by column list, without checking key constraints."""
    return table.unionByName(conform_to_schema(rows, table, columns))


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set columns where ``condition`` is true, and flag those rows in ``matched``.

    The condition and all values are evaluated against the row before the update.
    """
    updated_values = {
        name: when(condition, value).otherwise(col(name))
        for name, value in values.items()
    }
    return table.withColumns({**updated_values, "matched": is_true(condition)})


def update_by_key(
    table: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply at most one update per key; a new value may be null.

    Columns of ``updates`` that are missing from the table are added, and are null on unmatched rows.
    """
    value_cols = [name for name in updates.columns if name not in key]
    update = col("_update")
    values = {
        name: (
            when(update.isNotNull(), update[name]).otherwise(col(name))
            if name in table.columns
            else update[name]
        )
        for name in value_cols
    }
    update_structs = updates.select(*key, struct(*value_cols).alias("_update"))
    joined = table.join(update_structs, list(key), "left").withColumns(values)
    return joined.select(*dict.fromkeys([*table.columns, *value_cols]))


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true, keeping those where it is false or null."""
    return table.where(~is_true(condition))


@dataclass(frozen=True)
class Insert:
    """``INSERT`` of rows that have the table's columns."""

    rows: DataFrame


@dataclass(frozen=True)
class Update:
    """``UPDATE ... SET values FROM using WHERE condition``. Strings are SQL expressions.

    ``using`` is left-joined on the columns it shares with the table. Its other columns are null for
    unmatched rows. If several rows match, the smallest by struct ordering is used.
    """

    condition: Column | str
    values: Mapping[str, Column | str]
    using: DataFrame | None = None

    def scope(self, table: DataFrame) -> DataFrame:
        """Return the table with all the columns that the expressions can reference."""
        if unknown_cols := self.values.keys() - set(table.columns):
            raise ValueError(f"The table has no columns {sorted(unknown_cols)}")
        if self.using is None:
            return table
        join_keys = [name for name in self.using.columns if name in table.columns]
        min_row = F.min(struct(*self.using.drop(*join_keys).columns)).alias("_found")
        return lookup_join(
            table, self.using.groupBy(*join_keys).agg(min_row), join_keys
        ).select(*table.columns, "_found.*")


@dataclass(frozen=True)
class Delete:
    """``DELETE ... WHERE condition``. A string is an SQL expression."""

    condition: Column | str


Action = Insert | Update | Delete


def compute_row_images(table: DataFrame, action: Action) -> DataFrame:
    """Return ``old_row`` and ``new_row`` for each affected row, deduplicating stored rows.

    Each image includes its own key, so an update may change the key. A value that cannot be cast to
    its column's type does not fail the job: it is null in ``new_row`` and is reported as a string
    in the ``unfit_values`` map.
    """
    row_image = struct(*table.columns)
    null_image = lit(None).cast(table.schema.toNullable())
    match action:
        case Insert(rows):
            rows = rows.toDF(*table.columns).withColumn("_old", null_image)
            values = {name: col(name) for name in table.columns}
        case Update(condition, values):
            # Widen integers so that arithmetic does not overflow before the result is validated.
            integer_cols = (
                f.name for f in table.schema if isinstance(f.dataType, IntegralType)
            )
            widened = {name: col(name).cast("bigint") for name in integer_cols}
            rows = action.scope(table).where(_to_column(condition)).distinct()
            rows = rows.withColumns({"_old": row_image, **widened})
        case Delete(condition):
            rows = (
                table.where(_to_column(condition))
                .distinct()
                .withColumn("_old", row_image)
            )
            values = {}
        case _:
            raise TypeError(f"Not a statement: {action!r}")

    evaluated = rows.select(
        "_old", *(_to_column(values[name]).alias(name) for name in values)
    )
    cast_values = {
        name: col(name).try_cast(table.schema[name].dataType) for name in values
    }
    new_values = (
        cast_values.get(name, col("_old")[name]).alias(name) for name in table.columns
    )
    failed_casts = [
        when(cast_values[name].isNull(), col(name).cast("string")) for name in values
    ]
    cast_errors = map_from_arrays(lit(list(values)), array(*failed_casts)).cast(
        "map<string, string>"
    )
    return evaluated.select(
        col("_old").alias("old_row"),
        (null_image if isinstance(action, Delete) else struct(*new_values)).alias(
            "new_row"
        ),
        map_filter(cast_errors, lambda _, value: value.isNotNull()).alias(
            "unfit_values"
        ),
    )


def build_change_set(table: DataFrame, statements: Sequence[Action]) -> DataFrame:
    """Run the statements in order and return the before and after images of each affected row.

    The columns are ``stmt_no`` (1-based), ``op``, ``set_columns``, ``old_row`` and ``new_row``. An
    update affects every row it matches, even if no value changes, and may change the row's key.
    """
    row_image = struct(*table.columns)
    dtypes = dict(table.dtypes)
    changes = []
    for stmt_no, statement in enumerate(statements, start=1):
        match statement:
            case Insert(rows):
                op, set_columns = "insert", None
                images = conform_to_schema(rows, table).select(
                    row_image.alias("new_row")
                )
                table = insert_rows(table, rows)
            case Update(condition, values):
                op = "update"
                set_columns = list(values)
                condition = _to_column(condition)
                table = statement.scope(table)
                values = {
                    name: _to_column(values[name]).cast(dtypes[name]) for name in values
                }
                updated = table.where(condition).withColumns(
                    {"old_row": row_image, **values}
                )
                images = updated.select("old_row", row_image.alias("new_row"))
                table = update_where(table, condition, values).select(*dtypes)
            case Delete(condition):
                op = "delete"
                set_columns = None
                condition = _to_column(condition)
                images = table.where(condition).select(row_image.alias("old_row"))
                table = delete_where(table, condition)
            case _:
                raise TypeError(f"Not a statement: {statement!r}")
        null_image = lit(None).cast(images.schema[0].dataType)
        changes.append(
            images.select(
                lit(stmt_no).alias("stmt_no"),
                lit(op).alias("op"),
                lit(set_columns).cast("array<string>").alias("set_columns"),
                *(
                    side if side in images.columns else null_image.alias(side)
                    for side in ("old_row", "new_row")
                ),
            )
        )
    return stack(changes)


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value
