"""Vectorised lattice sampling for ``sentence_pieces``, run on one chunk of texts within a task.

Each text is split into roughly word-sized segments at byte pairs that occur in no piece. Paths
through different segments are independent, so the forward pass runs once per distinct segment in a
window, and the backward pass is vectorised across all of the window's segments. Random numbers are
derived from the position in the text, so results do not depend on window boundaries.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Probabilities are fixed-point integers so that their sums do not depend on the rest of the chunk.
_PROBABILITY_SCALE = 2**30
# Maximum number of bytes in one lattice, and of IDs decoded at a time.
_WINDOW = 2**19
# Spans with no segment boundary, such as a very long line of dashes, are split at this interval.
MAX_SEGMENT_LENGTH = 2048


class Vocabulary(NamedTuple):
    """Each piece's UTF-8 bytes (empty for special pieces) and log probability, indexed by ID."""

    pieces: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: list[int]


class _Lattice(NamedTuple):
    """Lattice edges grouped by end byte. The edges ending at byte ``b`` start at ``first[b]``."""

    first: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    # Cumulative probability over the edges with the same end byte, given that a piece ends there.
    threshold: np.ndarray


class PieceCodec:
    """Encodes Arrow arrays of UTF-8 texts as lists of piece IDs, and decodes them."""

    def __init__(self, vocabulary: Vocabulary, alpha: float = 1.0):
        self._pieces = vocabulary.pieces
        self._weights = alpha * vocabulary.log_probabilities
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        piece_bytes = [*vocabulary.pieces, b""]
        for byte, piece_id in enumerate(vocabulary.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.binary())

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        """Sample one segmentation per text, determined by the text's 64-bit seed."""
        prefixed = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        data, text_offsets = _to_bytes_and_offsets(
            pc.if_else(pc.equal(prefixed, b" "), b"", prefixed).fill_null(b"")
        )
        id_chunks = [np.zeros(0, np.int32)]
        id_offsets = np.zeros(len(text_offsets), np.int32)
        start = 0
        while start < len(data):
            segment_offsets = self._window_cuts(data[start:], text_offsets - start)
            row_indices = (
                np.searchsorted(
                    text_offsets, start + segment_offsets[:-1], side="right"
                )
                - 1
            )
            segment_seeds = (seeds - text_offsets[:-1] + start)[row_indices]
            sampled_ids = self._draw(
                data[start : start + segment_offsets[-1]],
                segment_offsets,
                segment_seeds,
            )
            piece_ends = np.flatnonzero(sampled_ids >= 0)
            id_chunks.append(sampled_ids[piece_ends])
            id_offsets += np.searchsorted(piece_ends, text_offsets - start)
            start += segment_offsets[-1]
        return pa.ListArray.from_arrays(
            id_offsets, np.concatenate(id_chunks), mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of IDs to bytes, stripping the leading space added by encoding."""
        empty_id = len(self._spellings) - 1
        flat_ids = ids.flatten()
        id_offsets = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0)))
        decoded = bytearray()
        text_offsets = np.zeros(len(id_offsets), np.int32)
        for start in range(0, len(flat_ids), _WINDOW):
            window_ids = (
                flat_ids[start : start + _WINDOW]
                .fill_null(empty_id)
                .to_numpy()
                .astype(np.uint64)
            )
            data, piece_offsets = _to_bytes_and_offsets(
                self._spellings.take(np.minimum(window_ids, empty_id))
            )
            decoded += data.tobytes()
            text_offsets += piece_offsets[
                np.clip(id_offsets - start, 0, len(window_ids))
            ]
        buffers = [None, pa.py_buffer(text_offsets), pa.py_buffer(decoded)]
        texts = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
        has_leading_space = pc.if_else(ids.is_null(), None, pc.starts_with(texts, " "))
        return pc.if_else(
            has_leading_space, pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _window_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets, starting at 0, of the leading segments that fit in one window."""
        window = data[:_WINDOW]
        is_boundary = np.zeros(len(window) + 1, bool)
        is_boundary[1:-1] = self._separates[
            window[:-1].astype(np.uint16) << 8 | window[1:]
        ]
        is_boundary[np.maximum(text_offsets[text_offsets <= len(window)], 0)] = True
        boundaries = np.append(np.flatnonzero(is_boundary), len(window))
        for long_segment in np.flatnonzero(np.diff(boundaries) > MAX_SEGMENT_LENGTH):
            offset = boundaries[long_segment]
            while (
                offset := _next_char_boundary(data, offset + MAX_SEGMENT_LENGTH)
            ) < boundaries[long_segment + 1]:
                is_boundary[offset] = True
        return np.flatnonzero(is_boundary)

    def _draw(
        self, data: np.ndarray, segment_offsets: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Run backward sampling. Return each sampled piece's ID at its end byte, -1 elsewhere."""
        sampled_ids = np.full(len(data), -1, np.int32)
        buffers = [
            None,
            pa.py_buffer(segment_offsets.astype(np.int32)),
            pa.py_buffer(data),
        ]
        segments = pa.Array.from_buffers(
            pa.binary(), len(segment_offsets) - 1, buffers
        ).dictionary_encode()
        distinct_data, distinct_offsets = _to_bytes_and_offsets(segments.dictionary)
        lattice = self._filter_forward(distinct_data, distinct_offsets)

        position, remaining = segment_offsets[1:] - 1, np.diff(segment_offsets)
        node = distinct_offsets[1:][segments.indices.to_numpy()] - 1
        while len(position):
            random_values = _splitmix64_uniform(seeds + position)
            edge = lattice.first[node]
            pending = np.flatnonzero(lattice.threshold[edge] <= random_values)
            while len(pending):
                edge[pending] += 1
                pending = pending[
                    lattice.threshold[edge[pending]] <= random_values[pending]
                ]
            sampled_ids[position] = lattice.piece[edge]
            length = lattice.length[edge]
            active = np.flatnonzero(remaining > length)
            length, seeds = length[active], seeds[active]
            position, node, remaining = (
                values[active] - length for values in (position, node, remaining)
            )
        return sampled_ids

    def _filter_forward(
        self, data: np.ndarray, segment_offsets: np.ndarray
    ) -> _Lattice:
        """Run forward filtering: sum the path weights to each byte in log space, depth by depth."""
        sizes = np.diff(segment_offsets)
        depth = np.arange(len(data)) - np.repeat(segment_offsets[:-1], sizes)
        ends, lengths, piece_ids = self._edges(data, depth)
        # Order bytes by depth so that the edges at each depth form a contiguous slice.
        by_depth = np.argsort(
            depth.astype(np.min_scalar_type(sizes.max())), kind="stable"
        )
        node_ids = np.empty(len(data), np.int64)
        node_ids[by_depth] = np.arange(len(data))
        in_degree = np.bincount(node_ids[ends], minlength=len(data))
        edge_offsets = np.append(0, np.cumsum(in_degree))
        order = np.sort(node_ids[ends] << 32 | np.arange(len(ends))) & 0xFFFFFFFF
        ends = ends[order]
        lengths = lengths[order]
        piece_ids = piece_ids[order]

        source_nodes = np.where(
            lengths > depth[ends], len(data), node_ids[ends - lengths]
        )
        log_forward = np.zeros(len(data) + 1)
        edge_weights = self._weights[piece_ids]
        depth_offsets = np.append(0, np.cumsum(np.bincount(depth))).tolist()
        for low, high in zip(depth_offsets, depth_offsets[1:]):
            edges = slice(edge_offsets[low], edge_offsets[high])
            group_starts = edge_offsets[low:high] - edge_offsets[low]
            scores = edge_weights[edges] + log_forward[source_nodes[edges]]
            max_scores = np.maximum.reduceat(scores, group_starts)
            scores = np.exp(scores - max_scores.repeat(in_degree[low:high]))
            sums = np.add.reduceat(scores, group_starts)
            log_forward[low:high] = max_scores + np.log(sums)
            edge_weights[edges] = scores / sums.repeat(in_degree[low:high])

        cumulative = np.append(
            0, np.cumsum((edge_weights * _PROBABILITY_SCALE).astype(np.int64))
        )
        threshold = cumulative[1:] - cumulative[edge_offsets[:-1]].repeat(in_degree)
        threshold[edge_offsets[1:] - 1] = _PROBABILITY_SCALE
        return _Lattice(
            edge_offsets[node_ids], piece_ids, lengths, threshold.astype(np.int32)
        )

    def _edges(self, data: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the end byte, length and ID of every piece matched in a segment, longest first."""
        children, piece_id_by_state = self._trie
        matches = []
        ends = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        length = 0
        while len(ends):
            state = children[state << 8 | data[ends - length]].astype(np.int64)
            length += 1
            piece_ids = piece_id_by_state[state]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    ends[matched],
                    np.full(len(matched), length, np.int32),
                    piece_ids[matched],
                )
            )
            active = np.flatnonzero((state > 0) & (depth[ends] >= length))
            ends, state = ends[active], state[active]

        # A character with no piece of its own uses byte fallback. For other characters the fallback
        # path is a dead end, because it has no edge to their last byte.
        positions = np.arange(len(data))
        is_char_start = (data & 0xC0 != 0x80) | (depth == 0)
        char_width = positions - np.maximum.accumulate(positions * is_char_start) + 1
        has_char_piece = np.zeros(len(data), bool)
        for match_ends, match_lengths, _ in matches[:4]:
            has_char_piece[match_ends[char_width[match_ends] == match_lengths]] = True
        fallback_ends = np.flatnonzero(~has_char_piece)
        matches.insert(
            0,
            (
                fallback_ends,
                np.ones(len(fallback_ends), np.int32),
                self._byte_ids[data[fallback_ends]],
            ),
        )
        return tuple(map(np.concatenate, zip(*reversed(matches))))

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Trie of reversed pieces: children at ``256 * state + byte``, and piece IDs by state."""
        transitions, terminal_states = {}, {}
        for piece_id, piece_bytes in enumerate(self._pieces):
            state = 0
            for byte in reversed(piece_bytes):
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states[state] = piece_id if piece_bytes else -1
        children = np.zeros(
            (len(transitions) + 1) << 8, np.min_scalar_type(len(transitions))
        )
        children[list(transitions)] = list(transitions.values())
        piece_id_by_state = np.full(len(transitions) + 1, -1, np.int32)
        piece_id_by_state[list(terminal_states)] = list(terminal_states.values())
        return children, piece_id_by_state

    @cached_property
    def _separates(self) -> np.ndarray:
        """Lookup table, true at ``256 * a + b`` if no piece or character spans that byte pair."""
        data, offsets = _to_bytes_and_offsets(pa.array(self._pieces, pa.binary()))
        inner_positions = np.setdiff1d(
            np.arange(len(data)), offsets, assume_unique=True
        )
        is_boundary = np.ones((256, 256), bool)
        is_boundary[data[inner_positions - 1], data[inner_positions]] = False
        is_boundary[:, 0x80:0xC0] = False
        return is_boundary.ravel()


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and zero-based offsets (including the end) of a null-free binary array."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _next_char_boundary(data: np.ndarray, offset: int) -> int:
    """Return the first UTF-8 character boundary at or after ``offset``."""
    return offset + int(
        np.append(data[offset : offset + 3] & 0xC0 == 0x80, False).argmin()
    )


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Hash each 64-bit counter with SplitMix64 to an integer in ``[0, _PROBABILITY_SCALE)``."""
    bits = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits >> 34).astype(np.int32)
