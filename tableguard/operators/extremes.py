"""Top-N values per group and leave-one-out maximums, computed without pairwise self-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tableguard.operators.joins import lookup_join


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    For a small constant ``n``, Spark applies the limit before the shuffle, so each task shuffles
    only ``n`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def top_two(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the two highest non-null values of each group as ``top`` and ``runner_up``.

    The two are equal when the maximum is tied. If ``group_cols`` is empty, the result has exactly
    one row.
    """
    non_null = df.select(*group_cols, value_col).dropna(subset=[value_col])
    if group_cols:
        top_rows = top_n_per_group(non_null, group_cols, [desc(value_col)], 2)
    else:
        top_rows = non_null.orderBy(desc(value_col)).limit(2)
    return top_rows.groupBy(*group_cols).agg(
        F.max(value_col).alias("top"),
        when(count("*") == 2, F.min(value_col)).alias("runner_up"),
    )


def max_excluding_self(row_value: Column) -> Column:
    """Return the group maximum excluding the current row, using the ``top_two`` columns."""
    return when(row_value == col("top"), col("runner_up")).otherwise(col("top"))


def add_max_of_others(
    df: DataFrame,
    population: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the maximum of ``value_col`` over the other rows in the same group.

    ``df`` must contain some or all rows of ``population``. Rows with a null group column get null.
    """
    with_top_two = lookup_join(
        df, top_two(population, group_cols, value_col), group_cols
    )
    return with_top_two.select(
        *df.columns, max_excluding_self(col(value_col)).alias(output_col)
    )
