"""Skew-tolerant joins for data where a single key accounts for a large share of the rows."""

import zlib
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import IntegralType

from tableguard.functions import identifier

# A column name, a sequence of names, or a mapping from left-side to right-side column names.
JoinKey = str | Sequence[str] | Mapping[str, str]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKey,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df`` and add its non-key columns.

    Adaptive query execution (AQE) splits a skewed partition only if the join introduces both of its
    shuffles. It skips the optimization when one side is already partitioned by the key, such as
    after an aggregation, or when a downstream operator reuses that partitioning. Scrambling the key
    with a per-join salt prevents both cases. Spark still broadcasts ``lookup_df`` if its measured
    size is small enough.
    """
    key_mapping = _normalize_join_keys(on)
    aliases = {
        right: f"_key_{index}" for index, right in enumerate(key_mapping.values())
    }
    key_exprs = [
        (identifier(left), aliases[right]) for left, right in key_mapping.items()
    ]

    salt = zlib.crc32(repr((how, df.columns, lookup_df.columns)).encode())
    key_type = lookup_df.schema[next(iter(aliases))].dataType
    if isinstance(key_type, IntegralType):
        key_exprs[0] = tuple(f"({key} ^ {salt})" for key in key_exprs[0])
    else:
        cast_keys = (
            f"try_cast({key} AS {key_type.simpleString()})" for key in key_exprs[0]
        )
        key_exprs.insert(0, tuple(f"xxhash64({key}, {salt})" for key in cast_keys))

    equality_op = " <=> " if nulls_match else " = "
    condition = expr(" AND ".join(map(equality_op.join, key_exprs)))
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame, other: DataFrame, on: JoinKey, unique: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``, like SQL ``IN`` or ``EXISTS``.

    Set ``unique`` if the keys in ``other`` are known to be unique, to skip the deduplication
    shuffle. The same applies to ``anti_join`` and ``add_match_flag``.
    """
    return lookup_join(df, _select_distinct_keys(other, on, unique), on, "left_semi")


def anti_join(
    df: DataFrame, other: DataFrame, on: JoinKey, unique: bool = False
) -> DataFrame:
    """Return the rows whose key is null or absent from ``other``, like SQL ``NOT EXISTS``."""
    return lookup_join(df, _select_distinct_keys(other, on, unique), on, "left_anti")


def add_match_flag(
    df: DataFrame, other: DataFrame, on: JoinKey, flag_col: str, unique: bool = False
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether the row's key exists in ``other``."""
    keys = _select_distinct_keys(other, on, unique).withColumn(flag_col, lit(True))
    return lookup_join(df, keys, on).withColumn(flag_col, isnotnull(flag_col))


def filter_not_in(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Apply SQL ``column NOT IN (values)`` for a single-column ``values`` of any size.

    All rows pass if ``values`` is empty, and none pass if it contains a null. Spark's built-in
    ``NOT IN`` broadcasts the values regardless of size; this uses a regular anti-join and a scalar
    subquery instead.
    """
    (value_col,) = values.columns
    has_null = values.agg(bool_or(isnull(value_col))).scalar()
    passes_null_check = coalesce(when(isnotnull(column), ~has_null), has_null.isNull())
    return anti_join(df.where(passes_null_check), values, {column: value_col})


def lookup_exactly_one(df: DataFrame, lookup_df: DataFrame, on: JoinKey) -> DataFrame:
    """Emulate SQL ``SELECT ... INTO`` for many keys at once, returning the outcome as a column.

    Adds ``match_count``, ``outcome`` (``NO_DATA_FOUND``, ``FOUND`` or ``TOO_MANY_ROWS``) and the
    non-key columns of ``lookup_df``, which are null unless exactly one row matches.
    """
    key_cols = list(_normalize_join_keys(on).values())
    value_cols = [name for name in lookup_df.columns if name not in key_cols]
    matches = lookup_df.groupBy(*key_cols).agg(
        count("*").alias("match_count"),
        *(when(count("*") == 1, first(name)).alias(name) for name in value_cols),
    )
    match_count = coalesce("match_count", lit(0))
    outcome = when(match_count == 0, "NO_DATA_FOUND").when(match_count == 1, "FOUND")
    return lookup_join(df, matches, on).select(
        *df.columns,
        match_count.alias("match_count"),
        outcome.otherwise("TOO_MANY_ROWS").alias("outcome"),
        *value_cols,
    )


def join_common_neighbours(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    keys: tuple[str, str],
    neighbour_col: str,
) -> DataFrame:
    """Join each pair to the rows of ``left`` and ``right`` that match on ``neighbour_col``.

    ``left`` and ``right`` hold the distinct edges of the first and second of ``keys``. Each pair
    expands its lower-degree side and probes the other, so a hot key's edges are not scanned once
    per pair.
    """
    sides = list(zip(keys, (left, right)))
    with_degrees = pairs
    for index, (key, edges) in enumerate(sides):
        degrees = edges.groupBy(key).agg(count("*").alias(f"_degree_{index}"))
        with_degrees = lookup_join(with_degrees, degrees, key, "inner")

    def expand_and_probe(
        condition: str, expand_side: tuple, probe_side: tuple
    ) -> DataFrame:
        expanded = lookup_join(
            with_degrees.where(condition), expand_side[1], expand_side[0], "inner"
        )
        return lookup_join(
            expanded, probe_side[1], [probe_side[0], neighbour_col], "inner"
        )

    matches = [
        expand_and_probe("_degree_0 <= _degree_1", *sides),
        expand_and_probe("_degree_0 > _degree_1", *sides[::-1]),
    ]
    return stack(matches).drop("_degree_0", "_degree_1")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _normalize_join_keys(on: JoinKey) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _select_distinct_keys(df: DataFrame, on: JoinKey, unique: bool) -> DataFrame:
    keys = df.select(*_normalize_join_keys(on).values())
    return keys if unique else keys.distinct()
