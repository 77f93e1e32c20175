import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tableguard.llm import piece_lattice, sentence_pieces
from tableguard.llm.piece_lattice import PieceCodec
from tableguard.llm.queries import sampled_pieces
from tests.llm.corpus import prose, table


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL)


@pytest.fixture(scope="module")
def vocabulary(spark, model_path):
    return sentence_pieces.load_vocabulary(spark, f"file://{model_path}")


@pytest.fixture(scope="module")
def codec(vocabulary):
    return PieceCodec(vocabulary, alpha=0.2)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def enumerate_segmentations(text, piece_to_id):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in piece_to_id:
            yield from (
                (piece_to_id[text[:end]], *rest)
                for rest in enumerate_segmentations(text[end:], piece_to_id)
            )


@pytest.mark.parametrize("text", ["there", "été a", "  in"])
def test_sampled_segmentations_match_lattice_probabilities(vocabulary, codec, text):
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    weights = {
        path: math.exp(0.2 * vocabulary.log_probabilities[list(path)].sum())
        for path in enumerate_segmentations(f" {text}".encode(), piece_to_id)
    }
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, 40_000)
    counts = Counter(
        map(tuple, codec.sample(pa.array([text] * len(seeds)), seeds).to_pylist())
    )
    assert len(weights) > 3 and counts.keys() <= weights.keys()
    for path, weight in weights.items():
        assert counts[path] / len(seeds) == pytest.approx(
            weight / sum(weights.values()), abs=0.01
        )


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" a▁\n\r\0<s>é梦𝔘"), max_size=5))
def test_any_text_round_trips_through_both_decoders(codec, library, texts):
    ids = codec.sample(pa.array(texts, pa.string()), np.arange(len(texts)))
    assert codec.decode(ids).cast(pa.string()).to_pylist() == texts
    for text, piece_ids in zip(texts, ids.to_pylist()):
        assert not text or library.decode(piece_ids) == text


def test_sampling_is_independent_of_window_size(codec, monkeypatch):
    texts = [
        prose(1, 3000),
        None,
        "",
        "é" * 3000 + " end",
        "a " + "-" * 7001,
        prose(2, 500),
    ]
    texts, seeds = pa.array(texts), np.arange(len(texts))
    baseline = codec.sample(texts, seeds)
    monkeypatch.setattr(piece_lattice, "_WINDOW", piece_lattice.MAX_SEGMENT_LENGTH + 77)
    assert codec.sample(texts, seeds) == baseline
    assert codec.decode(baseline).cast(pa.string()) == texts


@pytest.mark.parametrize(
    "passage", ["-" * 100_000, prose(3, 15_000)], ids=["dashes", "prose"]
)
def test_peak_memory_is_bounded_for_large_text(codec, passage):
    text = pa.array([passage * 50], pa.binary())
    tracemalloc.start()
    try:
        assert codec.decode(codec.sample(text, np.arange(1))) == text
        assert tracemalloc.get_traced_memory()[1] < 100 * 2**20
    finally:
        tracemalloc.stop()


def test_sampling_is_deterministic_per_key_and_seed(spark, vocabulary):
    docs_df = table(spark, [(n, prose(n % 10, 200)) for n in range(30)])

    def collect_piece_ids(df, seed=0):
        encoded_df = sentence_pieces.encode(df, vocabulary, seed=seed)
        return {row.doc_id: row.piece_ids for row in encoded_df.collect()}

    baseline = collect_piece_ids(docs_df)
    assert collect_piece_ids(docs_df.where("doc_id > 6").repartition(3)) == {
        n: baseline[n] for n in range(7, 30)
    }
    assert (
        baseline[1] != baseline[11]
        and collect_piece_ids(docs_df, seed=1)[1] != baseline[1]
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "no id"),
        (4, "twice ▁"),
        (4, "twice ▁"),
    ]
    rows += [(5, prose(5, 400_000)), (6, "a" * 5000)]
    schema = "doc_id long, text string, seed string, piece_ids string"
    docs_df = table(spark, [(*row, "mine", "mine") for row in rows], schema)
    encoded_df = sentence_pieces.encode(docs_df, vocabulary, verify=True)
    decoded_df = sentence_pieces.decode(encoded_df, vocabulary).select(
        "doc_id", "text", "lossless"
    )
    assert Counter(map(tuple, decoded_df.collect())) == Counter(
        (*row, True) for row in rows
    )
    assert sentence_pieces.encode(docs_df.limit(0), vocabulary).collect() == []


def test_decode_skips_control_and_invalid_ids(spark, vocabulary, library):
    ids = [1, None, -4, 10**6, *library.encode("fine"), vocabulary.byte_ids[0xFF], 2]
    encoded_df = table(spark, [(ids,)], "piece_ids array<int>")
    assert sentence_pieces.decode(encoded_df, vocabulary).first().text == "fine�"


def test_sampled_pieces_query_is_lossless(spark, sample, library):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    rows = sampled_pieces(spark, sample).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count()
    assert all(
        row.lossless and library.decode(row.piece_ids) == row.text for row in rows
    )
