"""Skew-resistant running aggregates that avoid sorting a large group in a single task."""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tableguard import settings
from tableguard.operators.joins import stack
from tableguard.sources.scratch import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningAggregate = tuple[Callable[[str], Column], Column]

_SHUFFLE_BLOCK_COUNT = 2**16


def running(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    *,
    inclusive: bool = False,
    row_bound: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each aggregate, computed over the preceding rows in the same group.

    The result is null if there are no preceding rows; ``inclusive`` also includes the current row.
    The last ``order`` term must be an integer, and the terms together should be unique within a
    group; nulls sort first. Groups are split into blocks by the high bits of that integer, and
    blocks are grouped into sections by the highest bits. If ``row_bound``, an upper bound on group
    size, is given, only groups larger than one block are split.
    """
    block_bits = settings.block_bits(rows.sparkSession)
    *leading_terms, position = (
        col(term) if isinstance(term, str) else term for term in order
    )
    position = position.cast("bigint")
    section = shiftright(position, (64 + block_bits) // 2)
    block = shiftright(position, block_bits)
    levels = [[*leading_terms, section], [block], [position]]
    return _prefix_scan(rows, group, levels, inclusive, row_bound, aggregates)


def estimate_max_group_size(
    rows: DataFrame, group: Sequence[str], row_bound: int | None = None
) -> int:
    """Return a tighter ``row_bound`` that holds for these rows and any subset of them.

    Rows are counted per group hash, unless the given bound already fits in one block.
    """
    if row_bound is not None and row_bound <= 2 ** settings.block_bits(
        rows.sparkSession
    ):
        return row_bound
    group_sizes = rows.groupBy(xxhash64(*group)).count()
    return group_sizes.agg(zeroifnull(F.max("count"))).first()[0]


def last_value(
    value: Column | str, order: Column | str, where: Column | None = None
) -> RunningAggregate:
    """Build a ``running`` aggregate for the latest ``value`` among rows that satisfy ``where``.

    The result is a struct with the fields ``at`` and ``value``, so that a null value can be
    distinguished from no matching row.
    """
    position, value = (
        col(term) if isinstance(term, str) else term for term in (order, value)
    )
    ordered_value = struct(position.alias("at"), value.alias("value"))
    return F.max, ordered_value if where is None else when(where, ordered_value)


def last_value_or_default(column: str, default: Column) -> Column:
    """Extract the ``last_value`` result from ``column``, or ``default`` if no row matched."""
    return when(isnotnull(column), col(column)["value"]).otherwise(default)


def add_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    row_bound: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. See ``running`` for the other arguments."""
    aggregates = {output_col: (F.sum, lit(1))}
    return running(
        rows, group, order, inclusive=True, row_bound=row_bound, **aggregates
    )


def add_shuffled_row_number(
    rows: DataFrame,
    group: Sequence[str],
    key: Sequence[str],
    output_col: str,
    seed: int = 0,
    row_bound: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, in a deterministic order based on ``key`` and ``seed``.

    Hashing spreads any keys evenly over a fixed number of blocks, so ``group`` may be empty.
    """
    key_hash = xxhash64(lit(seed), *key)
    block = [pmod(key_hash, lit(_SHUFFLE_BLOCK_COUNT))]
    order = [key_hash, *map(col, key)]
    return _prefix_scan(
        rows, group, [block, order], True, row_bound, {output_col: (F.sum, lit(1))}
    )


def _prefix_scan(
    rows: DataFrame,
    group: Sequence[str],
    levels: Sequence[Sequence[Column]],
    inclusive: bool,
    row_bound: int | None,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates ordered by the terms in ``levels``, using one window per level.

    Each window partition starts with a carry-in row holding the aggregate of all preceding rows, so
    no join is needed. ``rows`` is read twice, so it is materialized first if known to be large.
    """
    level_cols = [
        [f"_order_{i}_{j}" for j in range(len(terms))] for i, terms in enumerate(levels)
    ]
    agg_inputs = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    # Sorting is much faster when the leading sort key is a number that distinguishes most groups.
    temp_cols = {
        "_group": xxhash64(lit(0), *group),
        **dict(zip(chain(*level_cols), chain(*levels))),
    }
    rows, group = rows.withColumns({**temp_cols, **agg_inputs}), ["_group", *group]

    def accumulate(
        df: DataFrame, partition_cols: list[str], order_cols: list, frame_end: int
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return df.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )

    def scan(df: DataFrame, scan_levels: list[list[str]], frame_end: int) -> DataFrame:
        *outer_levels, order_cols = scan_levels
        partition_cols = [*group, *chain(*outer_levels)]
        if not outer_levels:
            return accumulate(df, partition_cols, order_cols, frame_end)
        subtotals = df.groupBy(*partition_cols).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        carry_in = scan(subtotals, outer_levels, -1).dropna(
            how="all", subset=list(agg_exprs)
        )
        combined = stack([df, carry_in.withColumn("_carried", lit(True))])
        scanned = accumulate(
            combined,
            partition_cols,
            [desc_nulls_last("_carried"), *order_cols],
            frame_end,
        )
        return scanned.where("_carried IS NULL").drop("_carried")

    single_level = [list(chain(*level_cols))]
    block_size = 2 ** settings.block_bits(rows.sparkSession)
    if row_bound is None:
        parts = [(rows, level_cols)]
    elif row_bound <= block_size:
        parts = [(rows, single_level)]
    elif group == ["_group"]:
        parts = [(materialize(rows), level_cols)]
    else:
        rows = materialize(rows)
        # The driver collects at most one group hash per full block of rows.
        large_groups = rows.groupBy("_group").count().where(col("count") > block_size)
        large_hashes = [group_hash for group_hash, _ in large_groups.collect()]
        is_large = col("_group").isin(large_hashes)
        parts = [(rows.where(~is_large), single_level)] + (
            [(rows.where(is_large), level_cols)] if large_hashes else []
        )
    return stack(scan(*part, 0 if inclusive else -1) for part in parts).drop(*temp_cols)
