"""Mix sources to target weights using whole documents, hitting exact token counts where possible.

Each source is first repeated in full as many times as its target allows. Filling the remainder is a
subset-sum problem in which documents of equal length are interchangeable. It is therefore solved on
the length histogram, and the required documents of each length are then sampled by a seeded hash.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tableguard.llm.columns import or_empty, word_count
from tableguard.llm.rows import pack, unpack_columns
from tableguard.operators.joins import lookup_join
from tableguard.sources.scratch import materialize

# Documents with the same source and length are split into 2 ** _SLICE_BITS hash buckets for ranking.
_SLICE_BITS = 10
# The knapsack solver is initially reserved at least this many tokens of a source's budget.
_MAX_KNAPSACK_TOKENS = 2**15


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, each row's repeat count in the mix.

    ``weights`` has ``source`` and ``weight`` columns. ``size`` is a row's token count and defaults
    to the word count of ``text``. The total budget is ``budget_share`` of all tokens, allocated to
    sources by weight. Each target is capped at ``max_repeats`` times the source's size, and the
    excess is redistributed by weight. ``seed`` and the ``key`` columns determine which rows get an
    extra copy, so results are deterministic.

    Returns one row per input row, including duplicates, which may get different copy counts. A null
    source is treated as a regular source. Sources without a positive weight get no copies, and
    multiple weights for one source are summed. A null or negative size is treated as 0; such rows
    get one copy per full pass over their source. Very long texts are only counted, and empty input
    produces empty output. Other columns pass through unless their names collide with an output
    column.
    """
    size = word_count(or_empty("text")) if size is None else size
    sample_hash = xxhash64(lit(seed), *key)
    # A struct join key is null-safe on its fields. Casting it to the exact type it has after
    # materialization avoids an implicit cast in the join, so the window can reuse the join's shuffle.
    bucket_key = struct(
        "source", greatest(size, lit(0)), shiftright(sample_hash, 64 - _SLICE_BITS)
    )
    bucket_key = bucket_key.cast("struct<source: string, size: bigint, slice: bigint>")
    keyed_rows = pack(docs, bucket_key.alias("cell"), sample_hash.alias("draw"))
    bucket_counts = materialize(keyed_rows.groupBy("cell").count()).select(
        "cell", "cell.*", "count"
    )
    length_counts = materialize(
        bucket_counts.groupBy("source", "size").agg(F.sum("count").alias("count"))
    )
    source_sizes = length_counts.groupBy("source").agg(
        expr("sum(size * count)").alias("source_size")
    )
    targets = compute_source_targets(source_sizes, weights, budget_share, max_repeats)

    cumulative_window = Window.partitionBy("source", "size").orderBy("slice")
    bucket_quotas = lookup_join(
        bucket_counts,
        _compute_quotas(length_counts, targets, seed),
        ["size", "source"],
        nulls_match=True,
    )
    remaining_quota = (
        col("quota") - F.sum("count").over(cumulative_window) + col("count")
    )
    bucket_quotas = bucket_quotas.select(
        "cell", "source_size", "target", "passes", remaining_quota.alias("quota")
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy("draw"))
    return unpack_columns(
        keyed_rows.join(bucket_quotas, "cell", "left"),
        size=col("cell.size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=(col("passes") + (rank <= col("quota")).cast("int")).cast("int"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    key: Sequence[str] = ("doc_id",),
    **options,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by the copy count from ``plan_mix``."""
    size = word_count(or_empty("text")) if size is None else size
    keyed_rows = pack(
        docs, col("source"), size.alias("tokens"), struct(*key).alias("key")
    )
    plan = plan_mix(keyed_rows, weights, col("tokens"), key=["key"], **options)
    return unpack_columns(
        plan.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sort_order = col("source").asc_nulls_last()
    sources = (
        docs.select(col("source").cast("string"))
        .distinct()
        .repartitionByRange(sort_order)
    )
    partitioned = materialize(sources.withColumn("range", spark_partition_id()))
    partition_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", partition_offset.alias("offset"))
    )
    rank = (
        col("offset")
        + row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weight = lit([float(weight) for weight in cycle])[rank % len(cycle)]
    return lookup_join(partitioned, offsets, "range").select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add a token ``target`` to each ``source`` and ``source_size`` using weighted water-filling.

    A source's target is its weight times a common level, limited by its cap. The level is raised to
    redistribute the excess from capped sources until no further source hits its cap.
    """
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(
        lookup_join(source_sizes, weights, "source", nulls_match=True)
    )
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(budget_share)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            target = least(weight * level, cap).alias("target")
            return sources.select("source", "source_size", target)
        level = remaining_budget / uncapped_weight


def sample_to_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-length sample counts, up to ``counts``, whose token total is closest to ``budget``.

    Most of the budget is sampled proportionally to preserve the length distribution, and a bounded
    knapsack solver fills the rest. If the total misses the budget, the solver is retried with a
    larger share, up to the whole budget. The result is optimal for any budget or document size.
    """
    length_gcd = int(np.gcd.reduce(lengths[counts > 0], initial=0)) or 1
    min_error = max(
        min(budget % length_gcd, -budget % length_gcd), budget - int(lengths @ counts)
    )
    knapsack_budget = max(_MAX_KNAPSACK_TOKENS, 2 * int(lengths.max(initial=0)))
    best = None
    while True:
        selected = _sample_proportionally(
            lengths, counts, max(budget - knapsack_budget, 0), rng
        )
        subproblem = lengths, counts - selected, budget - int(lengths @ selected)
        # The dense DP table is fastest when it is small and the budget is reached early.
        use_dense_dp = subproblem[-1] <= 32 * _MAX_KNAPSACK_TOKENS
        selected += (
            solve_subset_sum(*subproblem, rng)
            if use_dense_dp
            else solve_subset_sum_by_digits(*subproblem)
        )
        error = abs(int(lengths @ selected) - budget)
        if best is None or error < best[0]:
            best = error, selected
        if error == min_error or knapsack_budget >= budget:
            return best[1]
        knapsack_budget *= 16


def _sample_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    budget = min(budget, int(lengths @ counts))
    expected = counts * (lengths > 0) * (budget / max(int(lengths @ counts), 1))
    selected = expected.astype(np.int64)
    remaining_budget = budget - int(lengths @ selected)
    # Rounding down would exclude rare, long documents, so sample them weighted by fractional part.
    for length_idx in np.argsort(
        (selected - expected) / rng.exponential(size=len(expected)), kind="stable"
    ):
        if (
            selected[length_idx] < expected[length_idx]
            and lengths[length_idx] <= remaining_budget
        ):
            selected[length_idx] += 1
            remaining_budget -= lengths[length_idx]
    return selected


def solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-length counts, up to ``counts``, whose token total is closest to ``budget``.

    Ties go to the smaller total. Documents of each length are grouped into items by binary
    splitting, so any count is a subset of items. The DP table records the item that first reached
    each total.
    """
    items = [
        (length_idx, min(2**power, int(counts[length_idx]) - 2**power + 1))
        for length_idx in np.flatnonzero((lengths > 0) & (lengths < 2 * budget))
        for power in range(int(counts[length_idx]).bit_length())
    ]
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for item_idx in rng.permutation(len(items)):
        if reachable[budget]:
            break
        length_idx, count = items[item_idx]
        tokens = int(lengths[length_idx]) * count
        new_totals = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_totals], backpointers[new_totals] = True, item_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        length_idx, count = items[backpointers[total]]
        selected[length_idx] += count
        total -= lengths[length_idx] * count
    return selected


def solve_subset_sum_by_digits(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Solve the same problem as ``solve_subset_sum`` for budgets too large for a dense DP table.

    Items are processed in descending powers of two, with at most two items per length and power.
    Totals are therefore multiples of the current power, and are pruned if the remaining items
    cannot bring them to the budget. The number of retained totals is at most four times the sum of
    the distinct lengths.
    """
    items, remaining_counts, item_size = [], counts * (lengths > 0), 1
    while remaining_counts.any():
        even_indices = np.flatnonzero(
            (remaining_counts > 0) & (remaining_counts % 2 == 0)
        )
        items += [
            (length_idx, item_size)
            for length_idx in (*np.flatnonzero(remaining_counts), *even_indices)
        ]
        remaining_counts, item_size = (
            np.maximum(remaining_counts - 1, 0) // 2,
            2 * item_size,
        )

    totals = np.zeros(1, np.int64)
    remaining_tokens = int(lengths @ counts)
    new_totals_by_item = []
    for length_idx, item_size in reversed(items):
        tokens = int(lengths[length_idx]) * item_size
        remaining_tokens -= tokens
        reachable = np.union1d(totals, totals + tokens)
        # Keep the closest total on each side of the feasible range, since it may still be optimal.
        low, high = np.searchsorted(reachable, [budget - remaining_tokens, budget])
        reachable = reachable[max(low - 1, 0) : high + 1]
        new_totals_by_item.append(np.setdiff1d(reachable, totals, assume_unique=True))
        totals = reachable

    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros(len(lengths), np.int64)
    for (length_idx, item_size), new_totals in zip(items, reversed(new_totals_by_item)):
        if total in new_totals:
            selected[length_idx] += item_size
            total -= lengths[length_idx] * item_size
    return selected


def _compute_quotas(
    length_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute each source's full ``passes`` and the per-length ``quota`` of extra copies.

    A task holds one row per distinct document length in a source, so its size is bounded by the
    token count of the longest document.
    """

    def compute_source_quotas(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("size")
        target = pdf["target"].iloc[0]
        source_size = int(pdf["source_size"].iloc[0])
        passes, budget = divmod(math.floor(target + 0.5), max(source_size, 1))
        rng = np.random.default_rng([seed % 2**64, source_size])
        quota = sample_to_budget(
            pdf["size"].to_numpy(), pdf["count"].to_numpy(), budget, rng
        )
        return pdf.drop(columns="count").assign(passes=passes, quota=quota)

    schema = "source string, size long, source_size long, target double, passes long, quota long"
    by_source = lookup_join(length_counts, targets, "source", nulls_match=True).groupBy(
        "source"
    )
    return by_source.applyInPandas(compute_source_quotas, schema)
