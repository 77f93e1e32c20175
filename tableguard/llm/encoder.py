"""Fast batch tokenization that produces the same token ids as the ``tokenizers`` library.

A tokenizer that discards whitespace encodes a word the same way in any context, so each distinct
word in a chunk is tokenized only once. For a plain lowercasing byte-level BPE, short Latin-script
words take a vectorized fast path that applies the tokenizer's split pattern and merge ranks. All
other words and tokenizers fall back to the library. Both paths produce identical ids.
"""

import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tableguard.llm.batches import join_by_offsets, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 512
# Characters that are already NFC-normalized and have the same lowercase in every Unicode version.
_LATIN_WORD_PATTERN = r"^[\x21-\x7e\xa1-\x{12f}\x{131}-\x{17f}]{1,40}$"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class TokenEncoder:
    """Per-task tokenizer, built from its JSON definition."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = self._ids(" a  b.\n\tc ") == b"".join(
            map(self._ids, ("a", "b.", "c"))
        )
        self._merges = _ByteMerges.of(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed ``TOKEN_ID_DTYPE`` bytes."""
        if not self._by_word:
            return pa.array(map(self._ids, texts.to_pylist()), pa.binary())
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        return join_by_offsets(
            self._encode_words(words.dictionary).take(words.indices), offsets, b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._merges is None:
            return self._by_library(words)
        use_fast_path = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            use_fast_path = pc.and_not(
                use_fast_path, pc.match_substring(words, token.content)
            )
        fallback_ids = self._by_library(words.filter(pc.invert(use_fast_path)))
        ids = pa.concat_arrays(
            [fallback_ids, self._merges.encode(words.filter(use_fast_path))]
        )
        return ids.take(pc.subtract(pc.rank(use_fast_path, tiebreaker="first"), 1))

    def _by_library(self, words: pa.Array) -> pa.Array:
        encoded = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, range(len(batch) + 1))
                * TOKEN_ID_DTYPE.itemsize
            )
            encoded += (
                ids[lo:hi] for lo, hi in zip(offsets.tolist(), offsets[1:].tolist())
            )
        return pa.array(encoded, pa.binary())

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()


class _ByteMerges(NamedTuple):
    """Array representation of a byte-level BPE model.

    ``pattern`` splits a word into pre-tokens. ``inner_ids`` and ``final_ids`` map each byte to its
    token id inside and at the end of a pre-token. ``pairs`` lists the mergeable id pairs in rank
    order, and ``merged_ids`` holds the id that each merge produces.
    """

    pattern: str
    inner_ids: np.ndarray
    final_ids: np.ndarray
    pairs: pa.Array
    merged_ids: np.ndarray

    @classmethod
    def of(cls, config: dict) -> "_ByteMerges | None":
        """Build merge tables for a plain lowercasing byte-level BPE; otherwise return None."""
        match config:
            case {
                "normalizer": {"normalizers": normalizers},
                "pre_tokenizer": {
                    "pretokenizers": [
                        {
                            "pattern": {"Regex": pattern},
                            "behavior": "Removed",
                            "invert": True,
                        },
                        {
                            "type": "ByteLevel",
                            "add_prefix_space": False,
                            "use_regex": False,
                        },
                    ]
                },
                "model": {"type": "BPE", "vocab": vocab, "merges": merges} as model,
            } if (
                normalizers == _LOWERCASE_NORMALIZERS
            ):
                unsupported = [token["normalized"] for token in config["added_tokens"]]
                unsupported += map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            case _:
                return None
        # Byte-level BPE maps non-printable bytes to characters starting at U+0100.
        substitutes = map(chr, range(256, 512))
        byte_chars = [
            c if c.isprintable() and c != " " else next(substitutes)
            for c in map(chr, range(256))
        ]
        final_chars = [
            char + (model.get("end_of_word_suffix") or "") for char in byte_chars
        ]
        if any(unsupported) or not vocab.keys() >= {*byte_chars, *final_chars}:
            return None
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        return cls(
            pattern,
            *(
                np.array([vocab[char] for char in chars], TOKEN_ID_DTYPE)
                for chars in (byte_chars, final_chars)
            ),
            pa.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], pa.int64()
            ),
            np.array([vocab[left + right] for left, right in merges], TOKEN_ID_DTYPE),
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as packed bytes."""
        pretokens, offsets = split_words(
            pc.replace_substring_regex(pc.utf8_lower(words), self.pattern, r"\0 ")
        )
        pretokens = pretokens.dictionary_encode()
        return join_by_offsets(
            self._merge(pretokens.dictionary).take(pretokens.indices), offsets, b""
        )

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        """Apply BPE merges to one matrix per width; merged rows move to the next narrower one."""
        widths = pc.binary_length(pretokens).to_numpy()
        max_width = int(widths.max(initial=0))
        indices = np.zeros(0, np.int64)
        ids = np.zeros((0, max_width), TOKEN_ID_DTYPE)
        done_indices = [indices]
        done_ids = [pa.array([], pa.binary())]
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(widths == width)
            raw_bytes = np.frombuffer(
                pretokens.take(new_indices).buffers()[2],
                np.uint8,
                len(new_indices) * width,
            )
            raw_bytes = raw_bytes.reshape(-1, width)
            new_ids = np.hstack(
                [self.inner_ids[raw_bytes[:, :-1]], self.final_ids[raw_bytes[:, -1:]]]
            )
            indices = np.append(indices, new_indices)
            ids = np.vstack([ids, new_ids])

            ranks = np.full(ids.shape, len(self.pairs), np.int32)
            pairs = ids[:, :-1].astype(np.int64) << 32 | ids[:, 1:]
            pair_ranks = pc.index_in(pairs.ravel(), self.pairs).fill_null(
                len(self.pairs)
            )
            ranks[:, :-1] = pair_ranks.to_numpy().reshape(pairs.shape)
            merge_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(ids)), merge_pos]
            done = best_rank == len(self.pairs)
            done_indices.append(indices[done])
            done_ids.append(_rows_to_binary(ids[done]))

            indices = indices[~done]
            ids = ids[~done]
            merge_pos = merge_pos[~done]
            ids = np.where(
                np.arange(width - 1) < merge_pos[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(ids)), merge_pos] = self.merged_ids[best_rank[~done]]
        return pa.concat_arrays(done_ids).take(np.argsort(np.concatenate(done_indices)))


def _rows_to_binary(ids: np.ndarray) -> pa.Array:
    row_type = pa.binary(ids.shape[1] * ids.itemsize)
    return pa.Array.from_buffers(row_type, len(ids), [None, pa.py_buffer(ids)]).cast(
        pa.binary()
    )
