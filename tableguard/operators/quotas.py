"""Enforce a small per-owner row quota by admitting or reassigning rows."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tableguard.operators.components import connected_components
from tableguard.operators.constraints import count_by_group
from tableguard.operators.extremes import top_n_per_group
from tableguard.operators.folding import Fold, fold_in_order
from tableguard.operators.joins import (
    add_match_flag,
    lookup_join,
    semi_join,
    anti_join,
    stack,
)
from tableguard.operators.running import add_shuffled_row_number
from tableguard.sources.scratch import materialize, materialize_and_count


def admit_in_order(
    requests: DataFrame,
    stored: DataFrame,
    key: str,
    owner: str,
    order_col: str,
    limit: int,
) -> DataFrame:
    """Return the requests accepted in sequence under a unique ``key`` and a per-owner ``limit``.

    The requested keys must not already be stored. A null owner has no limit. A rejected request
    uses neither its key nor a quota slot, so decisions cascade between owners through shared keys.
    Each iteration admits every request that is first for its key and guaranteed a slot, and drops
    those left without a key or a slot. This resolves only one step of a dependency chain, so once
    an iteration resolves less than half of the pending requests, the rest are split into connected
    components of keys and owners, and each component is folded sequentially.
    """

    def apply_quota_usage(df: DataFrame, accepted: DataFrame) -> DataFrame:
        usage = count_by_group(accepted, [owner], "_taken")
        remaining = col("_room") - zeroifnull("_taken")
        return (
            lookup_join(df, usage, owner)
            .where(remaining > 0)
            .withColumn("_room", remaining)
            .drop("_taken")
        )

    requests = requests.select(order_col, key, owner)
    admitted = [requests.limit(0)]
    pending = apply_quota_usage(requests.withColumn("_room", lit(limit)), stored)
    pending, pending_count = materialize_and_count(pending)
    previous_count = math.inf
    while 0 < pending_count <= previous_count / 2:
        uncontested = _admit_uncontested(pending, key, owner, order_col, limit)
        admitted.append(materialize(uncontested.select(*requests.columns)))
        pending = apply_quota_usage(
            anti_join(pending, admitted[-1], key, unique=True), admitted[-1]
        )
        previous_count, (pending, pending_count) = pending_count, materialize_and_count(
            pending
        )
    if pending_count:
        dependent = pending.select(order_col, key, owner, "_room").toDF(
            "at", "key", "owner", "room"
        )
        admitted.append(_admit_dependent_requests(dependent).toDF(*requests.columns))
    return stack(admitted)


def _admit_uncontested(
    pending: DataFrame, key: str, owner: str, order_col: str, limit: int
) -> DataFrame:
    ranked = top_n_per_group(
        pending.where(isnotnull(owner)), [owner], [order_col], limit
    )
    within_quota = stack([ranked.where("place <= _room"), pending.where(isnull(owner))])
    return within_quota.join(
        pending.groupBy(key).agg(F.min(order_col).alias(order_col)),
        order_col,
        "left_semi",
    )


def _admit_dependent_requests(pending: DataFrame) -> DataFrame:
    # A hash collision only merges two components, which does not change the result.
    node_ids = [
        xxhash64(lit(side), side).alias(f"{side}_node") for side in ("key", "owner")
    ]
    components = connected_components(
        pending.where("owner IS NOT NULL").select(*node_ids)
    )
    labeled = lookup_join(
        pending.select("*", node_ids[0]), components, {"key_node": "node"}
    )
    labeled = labeled.withColumn("component", coalesce("component", "key_node"))
    return (
        fold_in_order(labeled, _ADMISSION_FOLD)
        .where("wins")
        .select("at", "key", "owner")
    )


def _admission_expr(earlier: Column, request: Column) -> Column:
    def count_admitted(field: str) -> Column:
        return size(
            F.filter(earlier, lambda row: row["wins"] & (row[field] == request[field]))
        )

    return struct(
        (
            (count_admitted("key") == 0) & (count_admitted("owner") < request["room"])
        ).alias("wins")
    )


def _admission_step(request, _, key: dict, owner: dict) -> tuple:
    is_admitted = not key and owner.get("used", 0) < request.room
    if is_admitted:
        key["taken"] = True
        owner["used"] = owner.get("used", 0) + (request.owner is not None)
    return (is_admitted,)


_ADMISSION_FOLD = Fold(
    _admission_expr,
    _admission_step,
    "component",
    ["at"],
    ["room"],
    "wins boolean",
    items=["key", "owner"],
)


def reassign_to_single_owner(links: DataFrame, owner: str, limit: int) -> DataFrame:
    """Mark all links of over-limit owners as ``moved`` to a single ``target``.

    The target is the lowest owner that has links and is under the limit, or null if there is none.
    """
    link_counts = count_by_group(links, [owner], "_size")
    target = link_counts.where(col("_size") < limit).agg(F.min(owner)).scalar()
    flagged = add_match_flag(
        links, link_counts.where(col("_size") > limit), owner, "moved"
    )
    return flagged.withColumn("target", when(col("moved"), target))


def rebalance(
    links: DataFrame, receivers: DataFrame, owner: str, item: str, limit: int
) -> DataFrame:
    """Reassign as many excess links as capacity allows, adding each final owner as ``target``.

    Only owners in ``receivers`` receive links, and none gets the same item twice. Excess links and
    free slots are each numbered in hash order and joined on that number. The few matches that would
    duplicate an (owner, item) pair are retried with another seed. This always terminates, because
    an owner over the limit has items that an owner under the limit lacks.
    """
    link_key = [owner, item]
    moves = [links.select(*link_key, col(owner).alias("target")).limit(0)]
    current = links.select(*link_key)
    link_count = links.count()
    for seed in itertools.count():
        excess = add_shuffled_row_number(
            current, [owner], link_key, "_number", seed, link_count
        )
        excess, excess_count = materialize_and_count(
            excess.where(col("_number") > limit)
        )
        slots = _explode_free_slots(current, receivers, owner, item, limit)
        slots, slot_count = materialize_and_count(slots)

        numbered_excess = add_shuffled_row_number(
            excess, [], link_key, "_number", seed, excess_count
        )
        numbered_slots = add_shuffled_row_number(
            slots, [], ["target", "_place"], "_number", seed, slot_count
        )
        matches = numbered_excess.join(numbered_slots, "_number").where(
            ~array_contains("_held", col(item))
        )
        moved = matches.groupBy("target", item).agg(F.min(owner).alias(owner))
        moved, moved_count = materialize_and_count(moved)
        moves.append(moved)
        if moved_count == min(excess_count, slot_count):
            break

        receivers = slots.select(col("target").alias(owner)).distinct()
        current = semi_join(current, stack([receivers, excess.select(owner)]), owner)
        current = _add_targets(current, moved, link_key).select(
            col("target").alias(owner), item
        )
        current = materialize(current)
    return _add_targets(links, stack(moves), link_key)


def _explode_free_slots(
    links: DataFrame, receivers: DataFrame, owner: str, item: str, limit: int
) -> DataFrame:
    """Return one row per free slot, with the receiver's current items (fewer than ``limit``)."""
    full_owners = count_by_group(links, [owner], "_size").where(col("_size") >= limit)
    available_owners = receivers.select(owner).join(full_owners, owner, "left_anti")
    existing_links = semi_join(links, available_owners, owner, unique=True)
    return (
        stack([available_owners, existing_links])
        .groupBy(col(owner).alias("target"))
        .agg(collect_list(item).alias("_held"))
        .withColumn("_place", explode(sequence(size("_held") + 1, lit(limit))))
    )


def _add_targets(links: DataFrame, moves: DataFrame, link_key: list[str]) -> DataFrame:
    return links.join(moves, link_key, "left").withColumn(
        "target", coalesce("target", link_key[0])
    )
