"""Build a global index of web archives, sorted by URL and time, using an external merge sort.

Each task sorts its captures into runs. All runs are range-partitioned on the same splitter keys,
and one task merges the segments of each key range with a loser tree (Knuth, vol. 3, 5.4.1). Sort
keys end with a hash of the capture's archive location, so even a single URL can span many ranges.
"""

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, xxhash64
from pyspark.sql.types import ArrayType, StructType

from tableguard.llm.urls import url_key
from tableguard.sources.scratch import materialize

_SAMPLES_PER_RANGE = 16
# Caps the splitter count and sample size. Beyond this, ranges get larger; no captures are dropped.
_MAX_RANGES = 50_000


def build_capture_index(records: DataFrame, range_rows: int = 50_000) -> DataFrame:
    """Add ``url_key`` and a 1-based global ``position``, ordered by URL key and capture time.

    ``records`` follows the ``read_warc`` schema. It is scanned three times, so pass a materialized
    table without payloads. Each task merges about ``range_rows`` records.

    Null URLs and timestamps sort first. Ties are broken by hashes of ``record_id`` and the archive
    location, and duplicate rows get consecutive positions. Empty input yields empty output. Other
    columns pass through unless their names collide with an output column.
    """
    records = records.drop("url_key", "position")
    sort_key = struct(
        url_key(col("url")).alias("url_key"),
        coalesce(unix_micros("captured_at"), lit(-(2**63))).alias("time"),
        xxhash64("record_id").alias("record"),
        xxhash64("path", "offset").alias("place"),
    )
    captures = records.select(sort_key.alias("key"), struct("*").alias("record"))
    sc = records.sparkSession.sparkContext
    splitters = sc.broadcast(_sample_range_boundaries(captures, range_rows))

    run_schema = StructType().add("range", "integer").add("n_captures", "long")
    run_schema = run_schema.add("run", ArrayType(captures.schema))
    runs = materialize(
        captures.mapInArrow(
            partial(_build_sorted_runs, splitters=splitters), run_schema
        )
    )
    sizes = sorted(runs.groupBy("range").sum("n_captures").collect())
    starts = itertools.accumulate((size for _, size in sizes), initial=1)
    first_positions = {range_id: start for (range_id, _), start in zip(sizes, starts)}

    def merge_range(segments: pa.Table) -> pa.Table:
        merged = _merge_runs(segments["run"].combine_chunks())
        start = first_positions[segments["range"][0].as_py()]
        return merged.append_column("position", pa.arange(start, start + len(merged)))

    schema = StructType([*runs.schema["run"].dataType.elementType]).add(
        "position", "long"
    )
    merged = runs.groupBy("range").applyInArrow(merge_range, schema)
    return merged.select("record.*", "key.url_key", "position")


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with one comparison per item and tree level. Ties go to the earlier run.

    Each internal node stores the run that lost the comparison there. When the winning run advances
    to its next item, only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def next_entry(run: int) -> tuple:
        return next(((False, item, run) for item in iterators[run]), (True, None, run))

    if not k:
        return
    winners = [None] * k + [next_entry(run) for run in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run = winners[1]
    while not exhausted:
        yield item
        winner, node = next_entry(run), (run + k) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run = winner


def _sample_range_boundaries(captures: DataFrame, range_rows: int) -> list[tuple]:
    n_ranges = min(math.ceil(captures.count() / range_rows), _MAX_RANGES)
    sample = (
        captures.select("key")
        .orderBy(xxhash64("key"))
        .limit(n_ranges * _SAMPLES_PER_RANGE)
    )
    keys = sorted(tuple(row.key) for row in sample.collect())
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sort each batch into a run and split it into one segment per key range."""
    for batch in batches:
        keys = _keys_to_tuples(batch["key"])
        order = sorted(range(len(keys)), key=keys.__getitem__)
        range_ids = (bisect.bisect(splitters.value, keys[row]) for row in order)
        sizes = {
            range_id: sum(1 for _ in rows)
            for range_id, rows in itertools.groupby(range_ids)
        }
        offsets = list(itertools.accumulate(sizes.values(), initial=0))
        yield pa.record_batch(
            {
                "range": pa.array(list(sizes), pa.int32()),
                "n_captures": pa.array(list(sizes.values()), pa.int64()),
                "run": pa.ListArray.from_arrays(
                    offsets, batch.to_struct_array().take(order)
                ),
            }
        )


def _merge_runs(runs: pa.ListArray) -> pa.Table:
    captures = runs.flatten()
    offsets = list(itertools.accumulate(runs.value_lengths().to_pylist(), initial=0))
    key_runs = [
        zip(_keys_to_tuples(captures[start:end].field("key")), range(start, end))
        for start, end in itertools.pairwise(offsets)
    ]
    return pa.Table.from_struct_array(
        captures.take([row for _, row in loser_tree_merge(key_runs)])
    )


def _keys_to_tuples(keys: pa.StructArray) -> list[tuple]:
    return list(zip(*(field.to_pylist() for field in keys.flatten())))
