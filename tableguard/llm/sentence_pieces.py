"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Each segmentation of a text into the model's pieces is a path through a lattice. Forward filtering
and backward sampling (Kudo, 2018) selects a path with probability proportional to the product of
its piece probabilities raised to ``alpha``. Random numbers are a hash of the row key and the byte
position, so the output is deterministic across batches, tasks and retries.
"""

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.types import ArrayType, IntegerType

from tableguard.llm.batches import chunks
from tableguard.llm.piece_lattice import PieceCodec, Vocabulary
from tableguard.llm.tokenizer_files import get_tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"
_CHUNK_BYTES = 2**22


def load_vocabulary(spark: SparkSession, model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece vocabulary, by default from ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    Unigram model scores are log probabilities. BPE models only rank their pieces, so probabilities
    are assigned by Zipf's law. The model must have byte fallback so that any text can be encoded.
    """
    model_path = model_path or get_tokenizer_path(DEFAULT_MODEL)
    if os.path.isfile(model_path):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    else:
        file_row = spark.read.format("binaryFile").load(model_path).first()
        model = sentencepiece.SentencePieceProcessor(
            model_proto=bytes(file_row.content)
        )

    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{model_path} has no byte fallback, so decoding could not be lossless"
        )
    special_predicates = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    special_mask = np.any(
        [predicate(list(ids)) for predicate in special_predicates], axis=0
    )
    pieces = [
        b"" if is_special else piece.replace(_SPACE_MARKER, " ").encode()
        for piece, is_special in zip(model.id_to_piece(list(ids)), special_mask)
    ]
    scores = np.array(model.get_score(list(ids)))
    if np.array_equal(scores, scores.round()):
        frequencies = 1 / np.arange(1, len(pieces) + 1)
        scores = np.log(frequencies / frequencies[~special_mask].sum())
    return Vocabulary(pieces, scores, byte_ids)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Tokenize each row of ``docs``, returning its ``key_columns``, ``piece_ids`` and ``n_pieces``.

    An ``alpha`` of 0 samples segmentations uniformly, while a large value almost always picks the
    most likely one. Change ``seed`` to resample, for example per epoch. With ``verify``, the pieces
    are decoded and a ``lossless`` column reports whether the text round-trips.

    Texts are never normalised. As in SentencePiece, a space is prepended to each text. Characters
    with no piece, and the space marker U+2581 itself, use byte fallback. Empty text has no pieces,
    and null text has null ``piece_ids`` and an ``n_pieces`` of 0. A null key seeds the sampler like
    any other, and rows with the same key and text get the same pieces. Empty input gives empty
    output, and other columns are ignored.

    A very long text is processed in windows and needs about eight times its size in memory. Spans
    of thousands of bytes with no natural segment boundary are split at forced boundaries, so the
    few paths that cross those boundaries are never sampled.
    """
    input_df = docs.select(
        struct(*key_columns).alias("key"),
        col("text").cast("string").cast("binary").alias("text"),
        xxhash64(lit(seed), *key_columns).alias("seed"),
    )
    schema = input_df.select("key").schema.add("piece_ids", ArrayType(IntegerType()))
    schema = schema.add("n_pieces", "long")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(vocabulary, alpha)
        for batch in batches:
            for chunk in chunks(batch, pc.binary_length(batch["text"]), _CHUNK_BYTES):
                ids = codec.sample(chunk["text"], chunk["seed"].to_numpy())
                counts = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
                columns = {"key": chunk["key"], "piece_ids": ids, "n_pieces": counts}
                if verify:
                    columns["lossless"] = pc.equal(
                        codec.decode(ids), chunk["text"]
                    ).fill_null(True)
                yield pa.record_batch(columns)

    encoded_df = input_df.mapInArrow(
        encode_batches, schema.add("lossless", "boolean") if verify else schema
    )
    return encoded_df.select("key.*", *encoded_df.columns[1:])


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, replacing any existing column of that name.

    Null ``piece_ids`` give null text. Control pieces and null or unknown IDs are skipped. Invalid
    UTF-8, which ``encode`` never produces, is replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(vocabulary)
        for ids in batches:
            id_chunks = chunks(ids, pc.list_value_length(ids), _CHUNK_BYTES)
            yield pa.concat_arrays([codec.decode(chunk) for chunk in id_chunks])

    return encoded_df.withColumn(
        "text", make_valid_utf8(decode_udf("piece_ids").cast("string"))
    )
