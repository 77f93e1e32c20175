"""Hard negative mining for contrastive training: similar to an anchor, but less than its positive.

Each positive defines a score window for its anchor, and an anchor's windows overlap. Their upper
bounds split the score range into disjoint slots, so each candidate falls into at most one slot.
Each tile of anchors and candidates keeps only the top k per slot, as does the merge across tiles.
A window's top k then come from its own slot and the slots below, merged from the lowest slot up.

Scores are exact integers. Every anchor is compared with every row, in tiles of bounded size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_prepend,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    format_string,
    inline,
    lit,
    pmod,
    posexplode,
    raise_error,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tableguard.functions import let
from tableguard.sources.scratch import materialize

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Scores are computed for about this many pairs at a time.
_MAX_PAIRS_PER_CHUNK = 2**21
_NUM_POOLS = 64
_VECTOR_COLUMNS = ("id", "label", "vector")
_TOP_K_SCHEMA = pa.schema(
    dict.fromkeys(("anchor_id", "slot", "id", "score"), pa.int64())
)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_components: int = 2**22,
) -> DataFrame:
    """Find hard negatives for each anchor in a table of ``vec_id``, ``embedding`` and ``label``.

    Components are quantized to ``floor(scale * x)``, and a row's score is its inner product with
    the anchor. Rows are ranked by descending score, with ties broken by the smaller id. An anchor's
    positives are the top ``n_positives`` other rows with the same label. Each positive gets the top
    ``n_negatives`` rows with a different label whose score lies within ``window_percent`` of its
    own, inclusive. The result has ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Each task holds two blocks of about
    ``block_components`` vector components.

    Rows with a null id, label, vector or component, or a non-finite component, are dropped. Rows
    are deduplicated by id, keeping the first by label and vector. Shorter vectors, including empty
    ones, are zero-padded. A vector whose inner product with itself needs more than 63 bits raises
    an error. Empty input returns no rows, and other columns are ignored.
    """
    vectors = materialize(_quantize_embeddings(embeddings, is_anchor, scale))
    # Positives share the anchor's label, so only rows in the same label hash pool are compared.
    pool = pmod(xxhash64("label"), lit(_NUM_POOLS))
    pool_stats = np.zeros((_NUM_POOLS, 3), np.int64)
    pool_stats_df = vectors.groupBy(pool).agg(
        count_if("is_anchor"), count("*"), F.max(size("vector"))
    )
    for pool_id, *stats in pool_stats_df.collect():
        pool_stats[pool_id] = stats
    block_rows = max(block_components // max(pool_stats[:, 2].max(), 1), 1)
    label_grid = _TileGrid(pool, *-(-pool_stats[:, :2].T // block_rows))
    n_anchor_blocks, n_candidate_blocks = -(
        -pool_stats[:, :2].T.sum(axis=1, keepdims=True) // block_rows
    )
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    global_grid = _TileGrid(
        lit(0),
        n_anchor_blocks,
        np.maximum(n_candidate_blocks, parallelism // np.maximum(n_anchor_blocks, 1)),
    )

    unbounded_limits = {"limits": array(lit(_HIGHEST)), "lowest": lit(_LOWEST)}
    anchors = vectors.where("is_anchor").withColumns(unbounded_limits)
    positives = _find_top_k_per_slot(
        anchors, vectors, label_grid, n_positives, same_label=True
    )
    windows = transform(
        "winners", lambda positive: _add_score_window(positive, window_percent)
    )
    windows = F.filter(windows, lambda window: window["lower"] <= window["upper"])
    windows = materialize(positives.select("id", windows.alias("windows")))

    anchors = vectors.join(windows.where("size(windows) > 0"), "id").withColumns(
        {
            "limits": sort_array("windows.upper", False),
            "lowest": array_min("windows.lower"),
        }
    )
    negatives = _find_top_k_per_slot(
        anchors, vectors, global_grid, n_negatives, same_label=False
    )
    return _select_window_negatives(windows.join(negatives, "id"), n_negatives)


class _TileGrid(NamedTuple):
    """The number of anchor blocks (``across``) and candidate blocks (``down``) in each ``pool``.

    Block counts scale with pool size, so a skewed pool is spread over many tiles.
    """

    pool: Column
    across: np.ndarray
    down: np.ndarray

    def tiles(self, anchors: DataFrame, candidates: DataFrame) -> PandasCogroupedOps:
        """Cogroup every anchor block with every candidate block in the same pool."""
        end_offsets = np.cumsum(self.across * self.down)
        n_anchor_blocks, n_candidate_blocks, pool_end = (
            lit(n.tolist())[self.pool] for n in (self.across, self.down, end_offsets)
        )
        pool_start = pool_end - n_anchor_blocks * n_candidate_blocks
        id_hash = xxhash64("id")
        anchor_start = pool_start + pmod(id_hash, n_anchor_blocks) * n_candidate_blocks

        def group_by_tile(df: DataFrame, tile_ids: Column) -> GroupedData:
            # Both sides derive from one table, so alias the columns to avoid self-join ambiguity.
            columns = (col(name).alias(name) for name in df.columns)
            df = df.where(n_anchor_blocks > 0).select(
                explode(tile_ids).alias("tile"), *columns
            )
            # Repartition explicitly, or Spark would coalesce these small but compute-heavy tiles.
            tiled = df.withColumn("tile", col("tile").cast("int"))
            return tiled.repartitionById(max(int(end_offsets[-1]), 1), "tile").groupBy(
                "tile"
            )

        return group_by_tile(
            anchors, sequence(anchor_start, anchor_start + n_candidate_blocks - 1)
        ).cogroup(
            group_by_tile(
                candidates,
                sequence(
                    pool_start + pmod(id_hash, n_candidate_blocks),
                    pool_end - 1,
                    n_candidate_blocks,
                ),
            )
        )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return one valid row per ``id``, with ``label``, integer ``vector`` and ``is_anchor``."""
    df = embeddings.select(
        col("vec_id").cast("bigint").alias("id"),
        "label",
        col("embedding").cast("array<double>").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # NaN sorts above infinity, and a null component makes the predicate null.
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    squared_norm_bound = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + (F.abs(x) * scale + 1) ** 2
    )
    overflow_error = raise_error(
        format_string("The scores of vector %s need over 63 bits", "id")
    )
    vector = transform("vector", lambda x: floor(x * scale))
    vector = (
        when(squared_norm_bound < 2.0**63, vector)
        .otherwise(overflow_error)
        .alias("vector")
    )
    return (
        df.dropna(subset=["id", "label"])
        .where(is_finite)
        .groupBy("id")
        .agg(
            F.min(struct("label", vector)).alias("row"),
            F.max("is_anchor").alias("is_anchor"),
        )
        .select("id", "row.*", "is_anchor")
    )


def _add_score_window(positive: Column, window_percent: tuple[int, int]) -> Column:
    """Add the ``lower`` and ``upper`` score bounds for a positive's negatives."""
    lower, upper = (
        positive["score"].cast("decimal(19,0)") * percent / 100
        for percent in window_percent
    )
    return struct(
        positive["id"].alias("id"),
        positive["score"].alias("score"),
        ceil(lower).cast("bigint").alias("lower"),
        floor(upper).cast("bigint").alias("upper"),
    )


def _select_window_negatives(anchors: DataFrame, k: int) -> DataFrame:
    """Merge each anchor's ``winners`` from the lowest slot up, then filter by its ``windows``."""
    windows = col("windows")
    candidates = col("winners")

    def merge_slot(suffix_top_k: Column, slot: Column) -> Column:
        slot_candidates = F.filter(
            candidates, lambda candidate: candidate["slot"] == slot
        )
        return array_prepend(
            suffix_top_k, F.slice(concat(slot_candidates, suffix_top_k[0]), 1, k)
        )

    def select_for_all_windows(suffix_top_k: Column) -> Column:
        def select_for_window(window: Column) -> Column:
            slot = size(
                F.filter(windows, lambda other: other["upper"] > window["upper"])
            )
            negatives = F.filter(
                suffix_top_k[slot],
                lambda candidate: candidate["score"] >= window["lower"],
            )
            return struct(window.alias("positive"), negatives.alias("negatives"))

        return transform(windows, select_for_window)

    initial = array(array()).cast(
        f"array<{anchors.schema['winners'].dataType.simpleString()}>"
    )
    suffix_top_k = aggregate(
        sequence(size(windows) - 1, lit(0), lit(-1)), initial, merge_slot
    )
    window_negatives = anchors.select(
        "id", inline(let(suffix_top_k, select_for_all_windows))
    )
    return window_negatives.select(
        "id", "positive", posexplode("negatives")
    ).selectExpr(
        "id AS anchor_id",
        "positive.id AS positive_id",
        "pos + 1 AS rank",
        "col.id AS negative_id",
        "positive.score AS positive_score",
        "col.score AS negative_score",
    )


def _find_top_k_per_slot(
    anchors: DataFrame, candidates: DataFrame, grid: _TileGrid, k: int, same_label: bool
) -> DataFrame:
    """Return each anchor's ``id`` and ``winners``: its top ``k`` candidates per slot, best first.

    Slot ``i`` covers scores from ``limits[i]`` down to the next limit (exclusive). The last slot
    extends down to ``lowest``.
    """

    def score_tile(tile_anchors: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_tile_top_k(tile_anchors, tile_candidates, same_label, k),
            _TOP_K_SCHEMA,
        )

    tiles = grid.tiles(
        anchors.select(*_VECTOR_COLUMNS, "limits", "lowest"),
        candidates.select(*_VECTOR_COLUMNS),
    )
    tile_top_k = tiles.applyInArrow(score_tile, from_arrow_schema(_TOP_K_SCHEMA))
    rank_window = Window.partitionBy("anchor_id", "slot").orderBy(desc("score"), "id")
    ranked = tile_top_k.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    top_k = sort_array(collect_list(struct("slot", "rank", "id", "score")))
    return ranked.groupBy("anchor_id").agg(top_k).toDF("id", "winners")


def _find_tile_top_k(
    anchors: pa.Table, candidates: pa.Table, same_label: bool, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates per anchor and slot within one tile."""
    if not len(anchors) or not len(candidates):
        return
    candidates = candidates.sort_by("id")
    anchor_ids = anchors["id"].to_numpy()
    ids = candidates["id"].to_numpy()
    labels = pa.concat_arrays([*anchors["label"].chunks, *candidates["label"].chunks])
    anchor_labels, labels = np.split(
        labels.dictionary_encode().indices.to_numpy(), [len(anchors)]
    )
    limits = _to_padded_matrix(anchors["limits"], _LOWEST)
    min_scores = anchors["lowest"].to_numpy()
    anchor_vectors, vectors = _cast_for_exact_matmul(
        _to_padded_matrix(anchors["vector"]), _to_padded_matrix(candidates["vector"])
    )

    chunk_size = max(_MAX_PAIRS_PER_CHUNK // len(candidates), 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(anchors), chunk_size)
    ):
        scores = (anchor_vectors[chunk] @ vectors.T).astype(np.int64)
        is_excluded = (anchor_labels[chunk, None] == labels) != same_label
        scores[is_excluded | (anchor_ids[chunk, None] == ids)] = _LOWEST
        anchor_idx, slot, candidate_idx = _top_k_indices_per_slot(
            scores, limits[chunk], min_scores[chunk], k
        )
        columns = [
            anchor_ids[chunk][anchor_idx],
            slot,
            ids[candidate_idx],
            scores[anchor_idx, candidate_idx],
        ]
        yield pa.record_batch(columns, schema=_TOP_K_SCHEMA)


def _top_k_indices_per_slot(
    scores: np.ndarray, limits: np.ndarray, min_scores: np.ndarray, k: int
) -> tuple:
    """Return the row, slot and column of each slot's top ``k`` scores, breaking ties by column."""
    last_limit = np.where(limits > _LOWEST, limits, _HIGHEST).min(axis=1, keepdims=True)
    cutoff = np.maximum(min_scores, _LOWEST + 1)
    if scores.shape[1] > k:
        # Most scores fall in the lowest slot, so prune it to its top k before sorting.
        last_slot_scores = np.where(scores <= last_limit, scores, _LOWEST)
        cutoff = np.maximum(cutoff, np.partition(last_slot_scores, -k, axis=1)[:, -k])
    anchor_idx, candidate_idx = np.nonzero(
        (scores >= cutoff[:, None]) & (scores <= limits[:, :1])
    )
    order = np.lexsort((~scores[anchor_idx, candidate_idx], anchor_idx))
    anchor_idx = anchor_idx[order]
    candidate_idx = candidate_idx[order]
    slot = (scores[anchor_idx, candidate_idx, None] <= limits[anchor_idx]).sum(
        axis=1
    ) - 1
    group_key = anchor_idx * limits.shape[1] + slot
    is_top_k = np.arange(len(group_key)) - np.searchsorted(group_key, group_key) < k
    return anchor_idx[is_top_k], slot[is_top_k], candidate_idx[is_top_k]


def _to_padded_matrix(lists: pa.ChunkedArray, padding: int = 0) -> np.ndarray:
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), lengths.max()), padding, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate to a common width and cast to the fastest dtype that keeps inner products exact."""
    width = min(left.shape[1], right.shape[1])
    bound = np.prod(
        [np.linalg.norm(matrix, axis=1).max() + 1 for matrix in (left, right)]
    )
    dtype = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return left[:, :width].astype(dtype), right[:, :width].astype(dtype)
