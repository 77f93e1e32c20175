"""Corpus pipeline from raw documents to sampled token ids: filter, clean, deduplicate, mix, encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra columns with arbitrary names. No stage
truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tableguard.llm import line_dedup, mixing, quality, sentence_pieces, simhash
from tableguard.llm.queries import SOURCE_WEIGHTS
from tableguard.llm.rows import pack, unpack_columns
from tableguard.sources.parquet import read_table
from tableguard.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are kept or dropped together, ids may be null, and other columns pass through.
    """
    return quality.drop_low_quality(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in many documents and recompute ``n_chars``.

    All rows are kept, including duplicates and those with null or empty text. Other columns pass
    through, even if their names collide with the operator's count columns.
    """
    cleaned = line_dedup.drop_common_lines(pack(docs, docs["doc_id"], docs["text"]))
    text = cleaned["text"]
    updated_cols = (
        {"n_chars": length(text).cast("bigint")} if "n_chars" in docs.columns else {}
    )
    return unpack_columns(cleaned, text=text, **updated_cols)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    Identical rows count as duplicates, as do all null and empty texts. Null ids sort last, and
    other columns pass through.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, under the same id, to match the source weights.

    A null source is its own group, null or empty texts have zero weight, and duplicate rows count
    separately. Other columns pass through.
    """
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each row into ``doc_id``, sampled ``piece_ids``, ``n_pieces`` and ``lossless``.

    Null text yields null pieces and empty text yields no pieces. Duplicate rows get identical
    pieces, and other columns are dropped.
    """
    vocabulary = sentence_pieces.load_vocabulary(spark, model_path)
    return sentence_pieces.encode(docs, vocabulary, verify=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    If ``model_path`` is omitted, the SentencePiece model is loaded from ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = {"model_path": model_path} if stage is encode else {}
        docs = materialize(stage(spark, docs, sf_dir, **options))
    return docs
