"""Restrict and cascade handling for deletes of parent rows."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tableguard import reasons
from tableguard.functions import any_of, first_match
from tableguard.operators.catalog import Catalog
from tableguard.operators.constraints import ForeignKey, Tables, count_by_group
from tableguard.operators.joins import lookup_join, anti_join, stack
from tableguard.sources.scratch import materialize, materialize_and_count

DELETED_OUTCOME = "DELETED"


def evaluate_deletes(
    catalog: Catalog,
    tables: Tables,
    table: str,
    requests: DataFrame,
    require_children: bool = False,
) -> DataFrame:
    """Evaluate delete requests in order. Each has a ``change_id`` and a primary key of ``table``.

    ``outcome`` is ``NOT_FOUND`` if the row is missing or already deleted, ``STILL_REFERENCED`` if a
    non-cascading foreign key references it, ``NO_CHILDREN`` if children are required and nothing
    would cascade, and ``DELETED`` otherwise. Each cascading foreign key adds a column of the same
    name with the number of child rows deleted.
    """
    (key,) = catalog.keys[table]
    child_fks = catalog.children_of(table)
    cascading_fk_names = [fk.name for fk in child_fks if fk.cascades]

    requests = requests.select("change_id", key)
    targets = requests.groupBy(key).agg(F.min("change_id").alias("_first"))
    targets = targets.join(tables[table], key, "left_semi")
    for fk in child_fks:
        child_counts = count_by_group(tables[fk.table], [fk.column], fk.name)
        targets = targets.join(
            child_counts.withColumnRenamed(fk.column, key), key, "left"
        )

    is_restricted = any_of(isnotnull(fk.name) for fk in child_fks if not fk.cascades)
    has_no_children = ~any_of(map(isnotnull, cascading_fk_names))
    outcome = first_match(
        (isnull("_first"), reasons.NOT_FOUND),
        (is_restricted, reasons.STILL_REFERENCED),
        (has_no_children & require_children, reasons.NO_CHILDREN),
        (col("change_id") == col("_first"), DELETED_OUTCOME),
        default=reasons.NOT_FOUND,
    )
    deleted_counts = (
        zeroifnull(when(outcome == DELETED_OUTCOME, col(name))).alias(name)
        for name in cascading_fk_names
    )
    return lookup_join(requests.distinct(), targets, key).select(
        "change_id", key, outcome.alias("outcome"), *deleted_counts
    )


def cascade_delete(
    catalog: Catalog, tables: Tables, table: str, keys: DataFrame
) -> dict[str, DataFrame]:
    """Return ``table`` and its cascading child tables after deleting ``keys``, which must be unique."""
    remaining = {
        table: anti_join(tables[table], keys, catalog.keys[table], unique=True)
    }
    for fk in catalog.children_of(table):
        if fk.cascades:
            children = (
                remaining[fk.table] if fk.table in remaining else tables[fk.table]
            )
            remaining[fk.table] = anti_join(children, keys, fk.on, unique=True)
    return remaining


def find_dependent_rows(
    catalog: Catalog, tables: Tables, seeds: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Find all rows that reference a seed row, directly or transitively through foreign keys.

    ``seeds`` maps table names to keys of existing rows. The result maps each table to its reachable
    keys and their ``depth``: the length of the shortest path to a seed, or 0 for the seeds.

    Tables are processed in topological order, so most need one join per foreign key. For tables in
    a foreign key cycle, the number of iterations is logarithmic in the longest reference chain.
    """
    depths = {
        table: (seeds[table] if table in seeds else tables[table].limit(0)).select(
            *key, lit(0).cast("bigint").alias("depth")
        )
        for table, key in catalog.keys.items()
    }

    def propagate_depths(table: str, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
        key = catalog.keys[table]
        children = (
            lookup_join(tables[table], depths[fk.parent], fk.on, "inner").select(
                *key, (col("depth") + 1).alias("depth")
            )
            for fk in foreign_keys
        )
        paths = stack([depths[table], *children])
        min_depths = paths.groupBy(*key).agg(F.min("depth").alias("depth"))
        return (
            materialize(min_depths)
            if foreign_keys and catalog.children_of(table)
            else min_depths
        )

    for group in _group_tables_by_dependency(catalog):
        for table in group:
            external_fks = [
                fk for fk in catalog.parents_of(table) if fk.parent not in group
            ]
            depths[table] = propagate_depths(table, external_fks)
        if cycle := _find_foreign_key_cycle(catalog, group):
            depths[cycle[0].table] = _compute_cycle_depths(tables, cycle, depths)
            for fk in reversed(cycle[1:]):
                depths[fk.table] = propagate_depths(fk.table, [fk])
    return depths


def _group_tables_by_dependency(catalog: Catalog) -> list[list[str]]:
    """Group mutually dependent tables (strongly connected components), ordered parents first."""
    upstream = {table: {table} for table in catalog.keys}
    for _ in upstream:
        for fk in catalog.foreign_keys:
            upstream[fk.table] |= upstream[fk.parent]
    groups = defaultdict(list)
    for table, ancestors in upstream.items():
        groups[frozenset(ancestors)].append(table)
    return [groups[ancestors] for ancestors in sorted(groups, key=len)]


def _find_foreign_key_cycle(catalog: Catalog, group: Sequence[str]) -> list[ForeignKey]:
    """Return the foreign keys within a group in cycle order, starting with a deferred one if any."""
    internal_fks = [
        fk for table in group for fk in catalog.parents_of(table) if fk.parent in group
    ]
    if len(internal_fks) > len(group):
        raise ValueError(
            f"The tables {group} refer to each other in more than one ring"
        )
    fk_by_table = {fk.table: fk for fk in internal_fks}
    cycle = sorted(internal_fks, key=lambda fk: not fk.deferred)[:1]
    while len(cycle) < len(internal_fks):
        cycle.append(fk_by_table[cycle[-1].parent])
    return cycle


def _compute_cycle_depths(
    tables: Tables, cycle: Sequence[ForeignKey], depths: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the depths for the first table in the cycle using pointer jumping.

    Each row has one parent in the cycle. It tracks a pointer ``stride`` references ahead and the
    minimum depth found along that path, and each iteration doubles the stride.
    """

    def build_pointers(fk: ForeignKey) -> DataFrame:
        key = depths[fk.table].columns[0]
        rows = tables[fk.table].join(depths[fk.table], key, "left")
        return rows.select(
            col(key).alias("node"), col(fk.column).alias("ahead"), "depth"
        )

    def advance_pointers(
        pointers: DataFrame, targets: DataFrame, stride: int
    ) -> DataFrame:
        targets = targets.select("node", struct("ahead", "depth").alias("target"))
        depth = least("depth", col("target.depth") + stride)
        return lookup_join(pointers, targets, {"ahead": "node"}).select(
            "node",
            col("target.ahead").alias("ahead"),
            depth.alias("depth"),
            (~depth.eqNullSafe(col("depth"))).alias("improved"),
        )

    pointers = build_pointers(cycle[0])
    for stride, fk in enumerate(cycle[1:], start=1):
        pointers = advance_pointers(pointers, build_pointers(fk), stride)

    stride = len(cycle)
    pointers, n_improved = materialize_and_count(pointers, isnotnull("depth"))
    while n_improved:
        pointers, n_improved = materialize_and_count(
            advance_pointers(pointers, pointers, stride), col("improved")
        )
        stride *= 2
    return pointers.select(col("node").alias(cycle[-1].parent_column), "depth").dropna()
