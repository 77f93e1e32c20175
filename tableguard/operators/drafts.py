"""Query the state of a table after each of many independent statements or transactions.

The table is never copied. Group aggregates are computed incrementally: the stored aggregate, minus
the replaced rows, plus the written rows. The cost is therefore linear in the size of the table and
the changes, regardless of how many statements touch the same large group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bitwise_not,
    bool_or,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tableguard.operators import extremes
from tableguard.operators.constraints import count_by_group
from tableguard.operators.joins import lookup_join, stack
from tableguard.operators.merging import DELETED, compute_net_writes
from tableguard.operators.running import add_row_number
from tableguard.sources.scratch import materialize


@dataclass(frozen=True)
class StagedTable:
    """A stored table and its staged writes, with at most one write per ``scope`` value and key."""

    stored: DataFrame
    writes: DataFrame
    key: Sequence[str]
    scope: str

    @classmethod
    def of(
        cls,
        stored: DataFrame,
        changes: DataFrame,
        key_cols: Sequence[str],
        scope_col: str,
    ) -> StagedTable:
        """Build a staged table from the latest change for each scope and non-null key."""
        return cls(
            stored,
            compute_net_writes(changes, [scope_col, *key_cols]),
            key_cols,
            scope_col,
        )

    @property
    def written(self) -> DataFrame:
        """The rows that each scope inserts or updates."""
        return self.writes.where(~col(DELETED))

    @property
    def replaced(self) -> DataFrame:
        """The stored rows that each scope updates or deletes."""
        return lookup_join(
            self.writes.select(self.scope, *self.key), self.stored, self.key, "inner"
        )

    def extend(self, add_columns: Callable[[DataFrame], DataFrame]) -> StagedTable:
        """Return a copy with ``add_columns`` applied to both the stored rows and the writes."""
        return replace(
            self, stored=add_columns(self.stored), writes=add_columns(self.writes)
        )

    def with_column(self, df: DataFrame, column: str) -> DataFrame:
        """Add the post-write value of ``column`` by scope and key, or null if the row is absent."""
        stored = self.stored.select(*self.key, col(column).alias("_stored"))
        writes = self.writes.select(self.scope, *self.key, DELETED, column)
        joined = lookup_join(
            lookup_join(df, stored, self.key), writes, [self.scope, *self.key]
        )
        value = when(isnull(DELETED), col("_stored")).when(~col(DELETED), col(column))
        return joined.select(*df.columns, value.alias(column))

    def totals(
        self, requested: DataFrame, group_col: str, amount: Column, total_col: str
    ) -> DataFrame:
        """Return the post-write sum of ``amount`` per requested scope and non-null group, or 0."""
        amount = amount.cast("bigint")
        group_key = [self.scope, group_col]
        delta_dfs = [
            requested.select(*group_key, lit(True).alias("_asked")),
            self.written.select(*group_key, amount.alias("_shift")),
            self.replaced.select(*group_key, (-amount).alias("_shift")),
        ]
        deltas = (
            stack(delta_dfs)
            .dropna(subset=[group_col])
            .groupBy(*group_key)
            .agg(F.sum("_shift").alias("_shift"), bool_or("_asked").alias("_asked"))
            .where("_asked")
        )
        stored_totals = self.stored.groupBy(group_col).agg(
            F.sum(amount).alias("_stored")
        )
        total = zeroifnull("_stored") + zeroifnull("_shift")
        return lookup_join(deltas, stored_totals, group_col).select(
            *group_key, total.alias(total_col)
        )

    def counts(self, requested: DataFrame, group_col: str, count_col: str) -> DataFrame:
        """Return the post-write row count per requested scope and non-null group."""
        return self.totals(requested, group_col, lit(1), count_col)

    def top_two(
        self, requested: DataFrame, group_cols: Sequence[str], value_col: str
    ) -> DataFrame:
        """Return the post-write ``top`` and ``runner_up`` per requested scope and non-null group.

        ``value_col`` must be an integral or decimal column. A maximum cannot be updated by
        subtraction, so the distinct stored values of each group are ranked instead. The two highest
        values remaining after a scope's writes are either in the first two ranks or within two
        ranks of a value from which the scope removed a row.
        """
        group_key = [self.scope, *group_cols]
        scale = getattr(self.stored.schema[value_col].dataType, "scale", 0)
        desc_sort_key = bitwise_not((col(value_col) * 10**scale).cast("bigint"))
        value_counts = count_by_group(
            self.stored.dropna(subset=[*group_cols, value_col]),
            [*group_cols, value_col],
            "_rows",
        )
        value_counts = materialize(
            add_row_number(value_counts, group_cols, [desc_sort_key], "_rank")
        )

        removed = self.replaced.select(*group_key, value_col)
        start_ranks = stack(
            [
                requested.select(*group_key, lit(0).alias("_rank")),
                lookup_join(
                    removed, value_counts, [*group_cols, value_col], "inner"
                ).select(*group_key, "_rank"),
            ]
        )
        nearby_ranks = explode(sequence("_rank", col("_rank") + 2)).alias("_rank")
        candidate_ranks = start_ranks.select(*group_key, nearby_ranks).distinct()
        count_dfs = [
            lookup_join(
                candidate_ranks, value_counts, [*group_cols, "_rank"], "inner"
            ).drop("_rank"),
            removed.withColumn("_rows", lit(-1)),
            self.written.select(*group_key, value_col, lit(1).alias("_rows")),
        ]
        capped_count = least(F.sum("_rows"), lit(2)).cast("int")
        candidates = (
            stack(count_dfs)
            .dropna(subset=list(group_cols))
            .groupBy(*group_key, value_col)
            .agg(capped_count.alias("_copies"))
            .select(
                *group_key,
                explode(array_repeat(value_col, col("_copies"))).alias(value_col),
            )
        )
        top_values = extremes.top_two(candidates, group_key, value_col)
        return top_values.join(
            requested.select(*group_key).distinct(), group_key, "left_semi"
        )
