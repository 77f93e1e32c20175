"""Speculative parallel folding of a very large group, for rules that enforce a limit on a load.

Each slice is first folded from an estimate of its group's state. Besides the per-row results, this
gives the slice's net load change and its bounds: how much lower or higher the starting load could
have been without changing which rows are accepted. A prefix scan over these summaries computes each
slice's actual start state. A slice has converged (``fixed``) if that state is within its bounds,
and the limit and the items it touches match its assumptions. Only the other slices are folded
again, from the improved estimate.

The first unconverged slice of a group always gets the correct start state, so the loop terminates
with the same result as a sequential fold. Once the speculation budget is spent, each iteration
folds only the first unconverged slice of each group.
"""

import itertools
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    last,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tableguard.operators.folding import SLICE, Fold, fold_slices_apart
from tableguard.operators.joins import lookup_join, semi_join, anti_join, stack
from tableguard.sources.parquet import write_table
from tableguard.sources.scratch import materialize, scratch_path

# Maximum cost of speculative folding, as a multiple of the cost of folding every slice once.
GUESS_BUDGET = 4

_LOG = logging.getLogger(__name__)
# The offset from the stored load, and the new limit if a row has set one.
_START_STATE_TYPE = "struct<shift: bigint, limit: int>"


@dataclass(frozen=True)
class Ledger:
    """A ``run_concurrently`` strategy for a ``Fold``. Expressions are SQL over a folded row.

    The fold must have one order column and one item column. It reads the group's stored ``load``
    and ``limit``, and outputs ``reason``, ``load_after`` and ``excess``: the amount by which the
    load would exceed the limit, for rows that were checked against it.

    ``writes`` maps the input columns holding an item's stored state to the values an accepted row
    writes, and ``amount`` names the one that counts towards the load. ``replaces`` is true if a
    row's effect depends on the previous amount. A row with a ``new_limit`` lowers the limit and has
    no item.
    """

    writes: Mapping[str, str]
    amount: str
    replaces: str = "false"
    new_limit: str = "int(NULL)"

    def __call__(self, sliced: DataFrame, fold: Fold) -> DataFrame:
        """Return the rows with the fold's outputs, as if each group were processed sequentially."""
        spark = sliced.sparkSession
        scratch_dir = scratch_path(sliced.sparkSession)
        slice_key = [fold.group, SLICE]
        item_key = [*fold.items, fold.group]
        sliced = sliced.withColumn("stored", struct(*self.writes))
        sliced.hint("rebalance", SLICE).write.partitionBy(SLICE).parquet(
            f"{scratch_dir}/rows"
        )
        sliced = spark.read.schema(sliced.schema).parquet(f"{scratch_dir}/rows")
        item_spans = sliced.groupBy(*item_key).agg(
            (F.min(SLICE) < F.max(SLICE)).alias("shared")
        )
        shared_items = materialize(item_spans.where("shared"))

        initial_state = struct(lit(0), lit(None)).cast(_START_STATE_TYPE)
        rows = sliced.withColumns({"start": initial_state, "held": col("stored")})
        reused_slices = []
        reused_items = []
        fold_count = 0
        for iteration in itertools.count():
            estimated = self._as_guessed(rows).withColumn("run", lit(iteration))
            folded = write_table(
                fold_slices_apart(estimated, fold), f"{scratch_dir}/judged/{iteration}"
            )
            new_items = self._items(
                semi_join(folded, shared_items, item_key, unique=True), fold
            )
            items = materialize(
                _add_prior_item_state(stack([new_items, *reused_items]), item_key)
            )
            slices = stack([self._summaries(folded, fold), *reused_slices])
            slices = slices.join(self._drifts(items, slice_key), slice_key, "left")
            slices = materialize(_add_slice_start_state(slices, fold.group))

            count_exprs = (
                "count(*)",
                f"count_if(run = {iteration})",
                "count_if(NOT fixed)",
            )
            slice_count, run_count, pending_count = slices.selectExpr(
                *count_exprs
            ).first()
            _LOG.info(
                "Folded %d of %d slices; %d are undecided",
                run_count,
                slice_count,
                pending_count,
            )
            if not pending_count:
                break
            fold_count, to_refold = fold_count + run_count, slices.where(
                "NOT fixed"
            ).select(*slice_key, "start")
            if fold_count + pending_count > GUESS_BUDGET * slice_count:
                first_slice = F.min(struct(SLICE, "start")).alias("first")
                to_refold = (
                    to_refold.groupBy(fold.group)
                    .agg(first_slice)
                    .select(fold.group, "first.*")
                )
            slice_ids = [
                row[SLICE] for row in to_refold.select(SLICE).distinct().collect()
            ]
            rows = lookup_join(
                sliced.where(col(SLICE).isin(slice_ids)), to_refold, slice_key, "inner"
            )
            rows = lookup_join(
                rows, items.select(*item_key, SLICE, "held"), [*item_key, SLICE]
            )
            reused_slices = [
                anti_join(slices.drop("start", "fixed"), to_refold, slice_key)
            ]
            reused_items = [anti_join(items.drop("held"), to_refold, slice_key)]

        folded = spark.read.schema(folded.schema).parquet(f"{scratch_dir}/judged/*")
        corrections = slices.selectExpr(
            *slice_key, "run", "start.shift - supposed.shift AS error"
        )
        result = lookup_join(folded, corrections, [*slice_key, "run"], "inner")
        return result.withColumn("load_after", F.expr("load_after + error"))

    def _as_guessed(self, rows: DataFrame) -> DataFrame:
        """Override the stored state with the slice's ``start`` and the item's ``held`` state."""
        prior_state = coalesce("held", "stored")
        group_state = {
            "load": F.expr("load + start.shift"),
            "limit": coalesce("start.limit", "limit"),
        }
        item_state = {name: prior_state[name] for name in self.writes}
        return rows.withColumns({**group_state, **item_state, "held": prior_state})

    def _summaries(self, folded: DataFrame, fold: Fold) -> DataFrame:
        """Summarize each slice: assumed start state, net load change, new limit and bounds."""
        agg_exprs = (
            f"zeroifnull(max_by(load_after - load, {_if_accepted(*fold.order)})) AS net",
            f"min({_if_accepted(self.new_limit)}) AS limit",
            "1 - min(if(excess > 0, excess, NULL)) AS lighter",
            "-max(if(excess <= 0, excess, NULL)) AS heavier",
            f"bool_or({self.replaces}) AS replaces",
        )
        by_slice = folded.groupBy(
            fold.group, SLICE, "run", col("start").alias("supposed")
        )
        return by_slice.agg(*map(F.expr, agg_exprs))

    def _items(self, folded: DataFrame, fold: Fold) -> DataFrame:
        """Return the assumed state and the last written state for each slice and item."""
        new_state = struct(
            *(F.expr(expr).alias(name) for name, expr in self.writes.items())
        )
        last_write = max_by(new_state, F.expr(_if_accepted(*fold.order))).alias("wrote")
        rows = folded.where(f"({self.new_limit}) IS NULL").withColumnRenamed(
            "held", "supposed"
        )
        return rows.groupBy(*fold.items, fold.group, SLICE, "stored", "supposed").agg(
            last_write
        )

    def _drifts(self, items: DataFrame, slice_key: list[str]) -> DataFrame:
        """Return the net load error (``drift``) of each slice that assumed a wrong item state."""
        amounts = (
            f"zeroifnull(bigint({side}.{self.amount}))" for side in ("supposed", "held")
        )
        drift = F.expr(f"sum(if(wrote IS NULL, 0, {' - '.join(amounts)})) AS drift")
        return items.where("NOT held <=> supposed").groupBy(*slice_key).agg(drift)


def _if_accepted(expr: str) -> str:
    return f"if(reason IS NULL, {expr}, NULL)"


def _add_prior_item_state(items: DataFrame, item_key: list[str]) -> DataFrame:
    """Add ``held``: the item's state after all preceding slices."""
    item_window = Window.partitionBy(*item_key).orderBy(SLICE)
    preceding_window = item_window.rowsBetween(Window.unboundedPreceding, -1)
    last_write = last("wrote", ignorenulls=True).over(preceding_window)
    return items.withColumn("held", coalesce(last_write, "stored"))


def _add_slice_start_state(slices: DataFrame, group: str) -> DataFrame:
    """Add the ``start`` state implied by the preceding slices, and the ``fixed`` convergence flag.

    The prefix scan keeps one small struct in memory for each slice of a group.
    """

    def clamp_shift(summary: Column, shift: Column) -> Column:
        lower, upper = (
            summary["supposed"]["shift"] + summary[bound]
            for bound in ("lighter", "heavier")
        )
        return least(greatest(shift, lower), upper)

    def append_next_start(starts: Column, summary: Column) -> Column:
        start = element_at(starts, -1)
        # Replaced amounts propagate an error, but a saturated load no longer depends on its start.
        shift = when(summary["replaces"], start["shift"] + zeroifnull(summary["drift"]))
        shift = shift.otherwise(clamp_shift(summary, start["shift"])) + summary["net"]
        limit = least(summary["limit"], start["limit"])
        return array_append(starts, struct(shift, limit).cast(_START_STATE_TYPE))

    summary, start = col("own"), col("start")
    is_converged = (
        summary["drift"].isNull()
        & start["limit"].eqNullSafe(summary["supposed"]["limit"])
        & (start["shift"] == clamp_shift(summary, start["shift"]))
    )
    sorted_summaries = sort_array(
        collect_list(struct(SLICE, *slices.drop(SLICE).columns))
    )
    starts = aggregate(
        summary,
        F.expr("array(struct(0, NULL))").cast(f"array<{_START_STATE_TYPE}>"),
        append_next_start,
    )
    scanned = (
        slices.groupBy(group)
        .agg(sorted_summaries.alias("own"))
        .withColumn("start", starts)
    )
    exploded = scanned.select(inline(arrays_zip("own", "start"))).where(
        summary.isNotNull()
    )
    return exploded.select("own.*", "start", is_converged.alias("fixed")).drop("drift")
