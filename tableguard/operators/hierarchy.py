"""Compute the increments that put superiors above their subordinates, at any hierarchy depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, struct, when

from tableguard.functions import floor_div
from tableguard.operators.joins import lookup_join
from tableguard.sources.scratch import materialize_and_count


def compute_increments_to_outrank(nodes: DataFrame, step: int) -> DataFrame:
    """Compute how many increments of ``step`` each superior needs to exceed all subordinates.

    ``nodes`` has a unique ``id``, an integer ``value`` and at most one ``superior``, whose value
    may need incrementing in turn. The result has each superior's ``id`` and number of ``steps``.
    ``steps`` is null for nodes in a cycle, which no number of increments can satisfy.

    A superior needs their subordinate's steps plus a constant edge weight, so this is a
    longest-path problem. Pointer jumping solves it in a number of iterations logarithmic in the
    hierarchy depth, regardless of how many increments are needed. Once the number of nodes with an
    incoming pointer stops decreasing, those that remain are in a cycle.
    """
    superiors = nodes.select("id", col("value").alias("_above"))
    edges = lookup_join(nodes, superiors, {"superior": "id"}, "inner").select(
        "id",
        col("superior").alias("ahead"),
        (floor_div(col("value") - col("_above"), lit(step)) + 1).alias("gain"),
    )
    initial_steps = edges.groupBy(col("ahead").alias("id")).agg(
        greatest(F.max("gain"), lit(0)).alias("steps"), lit(True).alias("pointed_at")
    )
    state, active_count = materialize_and_count(initial_steps.join(edges, "id", "left"))

    previous_count = None
    while active_count not in (0, previous_count):
        previous_count = active_count
        state, active_count = materialize_and_count(
            _pointer_jump(state), col("pointed_at")
        )
    return state.select("id", when(~col("pointed_at"), col("steps")).alias("steps"))


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Propagate each node's required steps to its target, then double the pointer distance."""
    required_steps = state.groupBy(col("ahead").alias("id")).agg(
        F.max(col("steps") + col("gain")).alias("_demand")
    )
    targets = state.select("id", struct("ahead", "gain").alias("_target"))
    return lookup_join(
        state.join(required_steps, "id", "left"), targets, {"ahead": "id"}
    ).select(
        "id",
        greatest("steps", "_demand").alias("steps"),
        isnotnull("_demand").alias("pointed_at"),
        col("_target.ahead").alias("ahead"),
        (col("gain") + col("_target.gain")).alias("gain"),
    )
