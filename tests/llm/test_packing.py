"""Test that packing matches an item-by-item best-two-fit reference and preserves every token."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableguard.llm import queries
from tableguard.llm.best_two_fit import pack_best_two_fit
from tableguard.llm.encoder import TOKEN_ID_DTYPE, TokenEncoder
from tableguard.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tableguard.llm.tokenizer_files import TOKENIZER_DIR, get_tokenizer_path
from tests.llm.corpus import prose, table

PIECE_SCHEMA = "doc_id long, piece int, length long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "It's 12 o'clock, ΟΔΟΣ İstanbul é ́x\x1cy 漢字 🙂",
    "before<|endoftext|>after <|startoftext|>",
    "x" * 3000,
    prose(1, 40),
    prose(1, 40),
    prose(2, 20_000),
]


def reference_pack(lengths, capacity, exchange=True):
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        gap = capacity - sum(current_bin[:-1])
        pairs = {
            (a, b) for i, a in enumerate(unpacked) if a < gap for b in unpacked[i + 1 :]
        }
        better_pairs = [pair for pair in pairs if current_bin[-1] < sum(pair) <= gap]
        if exchange and len(current_bin) > 1 and better_pairs:
            pair = max(better_pairs, key=lambda pair: (sum(pair), pair[1]))
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            for length in pair:
                current_bin.append(length)
                unpacked.remove(length)
        bins.append(sorted(current_bin, reverse=True))
    return bins


def get_planned_bins(lengths, capacity):
    patterns = pack_best_two_fit(Counter(lengths), capacity)
    return [
        list(Counter(items).elements())
        for items, n_bins in patterns
        for _ in range(n_bins)
    ]


def get_sequence_lengths(rows):
    """Return the piece lengths of each sequence, asserting that pieces are contiguous from offset 0."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


def expected_pieces(docs, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_idx, start in enumerate(range(0, len(ids), capacity)):
            piece = np.array(ids[start : start + capacity], TOKEN_ID_DTYPE)
            yield doc_id, piece_idx, start, len(piece), piece.tobytes()


@settings(max_examples=400, deadline=None)
@given(st.integers(1, 40), st.data())
def test_bin_patterns_match_reference(capacity, data):
    candidate_lengths = data.draw(
        st.lists(st.integers(1, capacity), min_size=1, max_size=8)
    )
    lengths = data.draw(st.lists(st.sampled_from(candidate_lengths), max_size=60))
    assert get_planned_bins(lengths, capacity) == reference_pack(lengths, capacity)


def test_pair_exchange_uses_fewer_bins_than_greedy_packing():
    lengths = [4, 4, 3, 3, 3, 3]
    assert len(reference_pack(lengths, 10, exchange=False)) == 3
    assert get_planned_bins(lengths, 10) == [[4, 3, 3], [4, 3, 3]]


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    rng = random.Random(0)
    counts = {
        length: rng.randrange(10**12 // (length + 50)) for length in range(1, 1025)
    }
    patterns = list(pack_best_two_fit(counts, 1024))
    total_tokens = sum(length * count for length, count in counts.items())
    assert len(patterns) < 4 * 1024
    assert (
        sum(sum(Counter(items).elements()) * n_bins for items, n_bins in patterns)
        == total_tokens
    )
    assert sum(n_bins for _, n_bins in patterns) * 1024 < 1.001 * total_tokens


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_preserve_all_token_ids(spark, name):
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (6, "id 6 again")]
    path = get_tokenizer_path(name)
    docs_df = table(
        spark, [(*doc, "x") for doc in docs], "doc_id long, text string, ids string"
    )
    result = tokenize_and_split(docs_df, path, capacity=50).collect()
    assert Counter(map(tuple, result)) == Counter(expected_pieces(docs, path, 50))


def test_encoding_distinct_words_matches_full_tokenization():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    rng = random.Random(2)
    characters = [
        *map(chr, range(0x400)),
        *"aes't.1 " * 60,
        "'ll",
        "<|endoftext|>",
        "\u2003",
        "漢",
    ]
    texts = [f"{c} a{c}s .{c}. 1{c}{c}" for c in characters]
    texts += [
        "".join(rng.choices(characters, k=rng.randrange(30))) for _ in range(5000)
    ]
    encoder = TokenEncoder(tokenizer.to_str())
    for batch in (texts[::2], texts):
        actual = (
            np.frombuffer(ids, TOKEN_ID_DTYPE)
            for ids in encoder.encode(pa.array(batch)).to_pylist()
        )
        expected = tokenizer.encode_batch(batch, add_special_tokens=False)
        assert [ids.tolist() for ids in actual] == [encoded.ids for encoded in expected]


def test_skewed_lengths_and_duplicate_rows_match_reference(spark):
    rng = random.Random(1)
    lengths = [rng.choice([21, rng.randint(1, 64)]) for _ in range(400)]
    rows = [
        (rng.choice([None, 1, idx]), 0, length) for idx, length in enumerate(lengths)
    ]
    pieces_df = table(spark, rows, PIECE_SCHEMA)
    packed = pack_pieces(pieces_df, 64).collect()
    assert Counter(row[:3] for row in packed) == Counter(rows)
    assert get_sequence_lengths(packed) == reference_pack(lengths, 64)
    assert Counter(pack_pieces(pieces_df.repartition(7), 64).collect()) == Counter(
        packed
    )
    assert Counter(pack_pieces(pieces_df, 64, seed=1).collect()) != Counter(packed)


def test_leaves_null_and_zero_lengths_unpacked_and_preserves_extra_columns(spark):
    rows = [(1, 0, None, "a", "b", 9), (2, 0, 0, "c", "d", 9), (3, 0, 5, "e", "f", 9)]
    pieces_df = table(
        spark, rows, f"{PIECE_SCHEMA}, number string, size string, offset long"
    )
    assert sorted(map(tuple, pack_pieces(pieces_df).collect())) == [
        (1, 0, None, "a", "b", None, None),
        (2, 0, 0, "c", "d", None, None),
        (3, 0, 5, "e", "f", 0, 0),
    ]


@pytest.mark.parametrize("length", [-1, 9])
def test_out_of_range_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(table(spark, [(1, 0, length), (2, 0, 8)], PIECE_SCHEMA), 8)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = table(spark, [(n, prose(n, n)) for n in range(60)])
    pieces_df = tokenize_and_split(
        docs_df, get_tokenizer_path(queries.PACKING_TOKENIZER), 100
    )
    packed_df = pack_pieces(pieces_df, 100)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (
            piece.offset in sequence.offsets
            and len(sequence.ids) == 4 * sequence.length <= 400
        )


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_and_split(
        table(spark, []), get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR):
        get_tokenizer_path(queries.PACKING_TOKENIZER)


def test_query_packs_all_sample_documents(spark, sample):
    docs = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    expected = list(expected_pieces(zip(*docs.values()), path, 4096))
    packed = queries.packed_sequences(spark, sample).collect()
    assert {row[:5] for row in packed} == {
        (*row[:4], zlib.crc32(row[4])) for row in expected
    }
    assert get_sequence_lengths(packed) == reference_pack(
        [row[3] for row in expected], 4096
    )
