"""Reduce the integer amounts of child rows until their sum fits the parent's capacity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, zeroifnull

from tableguard.functions import floor_div
from tableguard.operators.constraints import count_by_group
from tableguard.operators.joins import lookup_join


def compute_capacity_reductions(
    children: DataFrame, parents: DataFrame, key: str, amount: str, capacity: str
) -> DataFrame:
    """For each over-capacity key, compute the ``cut`` to subtract from every positive amount.

    The result has a closed form. After a reduction of ``k``, the positive amounts sum to the
    maximum of ``top(j) - j * k``, where ``top(j)`` is the sum of the ``j`` largest. So ``k`` is the
    maximum of ``ceil((top(j) - available) / j)``, where ``available`` is the capacity plus what
    negative amounts free up.

    Equal amounts are pre-aggregated before the shuffle, so the window sees one row per distinct
    amount, even for a hot key.
    """
    value, row_count = col(amount), col("_rows")
    key_window = Window.partitionBy(key)
    desc_window = key_window.orderBy(desc(amount))
    running_totals = count_by_group(
        children.where(value != 0), [key, amount], "_rows"
    ).select(
        key,
        amount,
        F.sum(row_count).over(desc_window).alias("_top_rows"),
        F.sum(row_count * value).over(desc_window).alias("_top_sum"),
        F.sum(row_count * least(value, lit(0))).over(key_window).alias("_negative_sum"),
    )
    remaining_capacity = col(capacity) - col("_negative_sum") - col("_top_sum")
    return (
        running_totals.where(value > 0)
        .join(parents.select(key, capacity), key)
        .where(remaining_capacity < 0)
        .groupBy(key)
        .agg(F.max(-floor_div(remaining_capacity, col("_top_rows"))).alias("cut"))
    )


def apply_reduction(amount: Column, cut: Column) -> Column:
    """Subtract ``cut`` from a positive amount, clamping at 0. Other amounts are unchanged."""
    return amount - greatest(least(amount, zeroifnull(cut)), lit(0))


def level(
    children: DataFrame, parents: DataFrame, key: str, amount: str, capacity: str
) -> DataFrame:
    """Reduce the child amounts of each over-capacity key until they fit or none is positive."""
    reductions = compute_capacity_reductions(children, parents, key, amount, capacity)
    reduced = apply_reduction(col(amount), col("cut")).cast(
        children.schema[amount].dataType
    )
    return (
        lookup_join(children, reductions, key).withColumn(amount, reduced).drop("cut")
    )
