"""Detect and collapse consecutive repetitions in text, such as looping language model output.

A *run* is a maximal span of words with smallest period ``q`` that is at least two periods long. In
the word-to-word match matrix, it is a diagonal at lag ``q``. A single pass tracks the match length
of each active lag: a word extends the lags at which it occurred before and terminates the others.
A diagonal that is long enough is emitted as a run as soon as it ends.

The matrix is very sparse. A run of 12 words has at least 6 consecutive matches, so an earlier
occurrence of a word is a candidate only if the 5 preceding words also match. No runs are missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tableguard.llm.batches import chunks, join_by_offsets, filter_offsets, split_words
from tableguard.llm.columns import or_empty
from tableguard.llm.rows import pack, unpack_columns

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_CHUNK_BYTES = 2**19
_NO_POSITION = -1


def collapse_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add the ``runs`` of at least ``min_words`` words in ``text``, and the ``collapsed`` text.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, ``length`` and
    ``period``. Runs may overlap and are sorted by start, then period. ``collapsed`` drops every
    word that falls after the first period of any run and joins the rest with spaces.

    Returns one row per input row, regardless of ID; empty input gives empty output. Null or empty
    text has no runs and collapses to an empty string. A very long text needs about 150 bytes per
    word. Runtime scales with the number of words plus the number of pairs of positions where a
    repeated passage starts, so a single loop of any length takes linear time. Other columns pass
    through unless their names collide with an output column.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words")

    @arrow_udf(_RESULT_SCHEMA)
    def collapse_udf(texts: pa.Array) -> pa.Array:
        text_chunks = chunks(texts, pc.binary_length(texts), _CHUNK_BYTES)
        return pa.concat_arrays(
            [_collapse_texts(chunk, min_words) for chunk in text_chunks]
        )

    packed_df = pack(docs, collapse_udf(or_empty("text")).alias("found"))
    return unpack_columns(
        packed_df, runs=col("found.runs"), collapsed=col("found.collapsed")
    )


class _OccurrenceIndex(NamedTuple):
    """Per-word index of n-gram IDs and their earlier occurrences.

    ``context`` is the ID of the n-gram ending at the word, and ``previous`` is the nearest earlier
    position in the text with the same ID. ``preceding`` is the word before the n-gram, and
    ``diverging`` is the nearest earlier occurrence with a different preceding word.
    """

    context: np.ndarray
    preceding: np.ndarray
    previous: np.ndarray
    diverging: np.ndarray


def _collapse_texts(texts: pa.Array, min_words: int) -> pa.StructArray:
    words, offsets = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    runs = np.array(
        sorted(_find_diagonal_runs(word_ids, offsets, min_words)), np.int64
    ).reshape(-1, 3)
    starts, periods, lengths = runs.T

    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, starts + lengths, -1)
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    collapsed = join_by_offsets(
        words.filter(keep_mask), filter_offsets(offsets, keep_mask), " "
    )

    text_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]
    run_structs = pa.StructArray.from_arrays(
        [starts - text_starts, lengths, periods], _RUN_FIELDS
    )
    runs_per_text = pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets), run_structs
    )
    return pa.StructArray.from_arrays([runs_per_text, collapsed], ["runs", "collapsed"])


def _find_diagonal_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, period, length)`` for each run in the concatenated texts as it ends."""
    ngram_size = (min_words + 1) // 2
    occurrences = _build_occurrence_index(word_ids, offsets, ngram_size)
    # A position with no earlier occurrence ends all diagonals, so consecutive ones can be skipped.
    repeat_positions = np.flatnonzero(occurrences.previous != _NO_POSITION)
    positions = np.union1d(repeat_positions, repeat_positions + 1)
    words_remaining = offsets[np.searchsorted(offsets, positions)] - positions
    context, preceding, previous, diverging = map(memoryview, occurrences)

    match_lengths: dict[int, int] = {}
    for position, remaining in zip(memoryview(positions), memoryview(words_remaining)):
        for lag, length in tuple(match_lengths.items()):
            if context[position - lag] == context[position]:
                match_lengths[lag] = length + 1
                continue
            del match_lengths[lag]
            if length >= lag and length + lag >= min_words:
                yield position - length - lag, lag, length + lag

        # Skip occurrences with the same preceding word: their diagonals started earlier.
        candidate = diverging[position]
        preceding_pos = position - ngram_size
        while (
            candidate != _NO_POSITION
            and (lag := position - candidate) < remaining + ngram_size
        ):
            if preceding[candidate] == preceding[position]:
                candidate = diverging[candidate]
                continue
            completes_period = (
                lag <= ngram_size
                or context[preceding_pos + lag] == context[preceding_pos]
            )
            if completes_period and not _has_shorter_period(
                match_lengths, lag, lag + ngram_size
            ):
                match_lengths[lag] = ngram_size
            candidate = previous[candidate]


def _has_shorter_period(match_lengths: dict[int, int], lag: int, span: int) -> bool:
    """Return whether an active lag divides ``lag`` and covers the last ``span`` words.

    If so, the diagonal at ``lag`` is redundant: it starts and ends with the shorter period's run.
    """
    return any(
        lag % period == 0 and length + period >= span
        for period, length in match_lengths.items()
    )


def _build_occurrence_index(
    word_ids: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> _OccurrenceIndex:
    """Index the n-grams of ``ngram_size`` words, with a sentinel position after the last word."""
    text_ids = np.repeat(
        np.arange(len(offsets), dtype=np.int32), np.append(np.diff(offsets), 1)
    )
    word_positions = np.arange(len(text_ids)) - offsets[text_ids]
    padded = np.concatenate(
        [np.full(ngram_size, _NO_POSITION), word_ids, [_NO_POSITION]]
    ).astype(np.int32)
    keys = np.lib.stride_tricks.sliding_window_view(padded, ngram_size + 1).copy()
    preceding = np.where(word_positions >= ngram_size, keys[:, 0], _NO_POSITION)
    # The first words of a text have no complete n-gram, so each gets a unique key.
    keys[:, 0] = np.where(
        word_positions >= ngram_size - 1, text_ids, ~np.arange(len(text_ids))
    )
    packed_keys = pa.Array.from_buffers(
        pa.binary(keys[0].nbytes), len(keys), [None, pa.py_buffer(keys)]
    )
    context = packed_keys.dictionary_encode().indices.to_numpy()

    repeat_positions = np.flatnonzero(np.bincount(context)[context] > 1)
    repeat_positions = repeat_positions[
        np.argsort(context[repeat_positions], kind="stable")
    ]
    has_previous = np.diff(context[repeat_positions], prepend=_NO_POSITION) == 0
    previous, diverging = np.full((2, len(context)), _NO_POSITION, np.int32)
    previous[repeat_positions[has_previous]] = repeat_positions[
        np.flatnonzero(has_previous) - 1
    ]
    same_preceding = has_previous & (
        np.diff(preceding[repeat_positions], prepend=_NO_POSITION) == 0
    )
    group_starts = np.maximum.accumulate(
        np.where(same_preceding, 0, np.arange(len(repeat_positions)))
    )
    diverging[repeat_positions] = previous[repeat_positions[group_starts]]
    return _OccurrenceIndex(context, preceding, previous, diverging)
