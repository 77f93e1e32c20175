"""Queries that run the operators on the tables in a source directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    call_function,
    col,
    crc32,
    format_string,
    get,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tableguard.llm import mixing, neighbours, packing, sentence_pieces, warc
from tableguard.llm.capture_index import build_capture_index
from tableguard.llm.columns import or_empty, word_count
from tableguard.llm.hard_negatives import mine_hard_negatives
from tableguard.llm.html_extraction import extract_main_text
from tableguard.llm.licenses import scan_licenses
from tableguard.llm.line_dedup import drop_common_lines
from tableguard.llm.periodic_runs import collapse_periodic_runs
from tableguard.llm.quality import assess_quality
from tableguard.llm.simhash import find_near_duplicate_groups
from tableguard.llm.tokenizer_files import get_tokenizer_path
from tableguard.llm.toxicity import score_toxicity, train_toxicity_model
from tableguard.sources.parquet import read_table
from tableguard.sources.scratch import materialize, scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
PACKING_TOKENIZER = "word_bpe_49k.json"


def sampled_pieces(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and verify that it round-trips."""
    vocabulary = sentence_pieces.load_vocabulary(spark, model_path)
    return sentence_pieces.encode(
        read_table(spark, source, "documents"), vocabulary, verify=True
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the words sampled per document for a data mix with cyclic source weights 5, 2, 1."""
    docs = read_table(spark, source, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count(or_empty("text")).alias("size"))
    )
    plan_df = mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS), col("size")
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, source, "pages"))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an ID divisible by 20."""
    embeddings = read_table(spark, source, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search(index, embeddings.where("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    model = train_toxicity_model(docs, labels.where(~_is_held_out()))
    scores_df = score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score"
    )
    return scores_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Drop lines that appear in three or more documents and hash each document's remaining text."""
    deduplicated_df = drop_common_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    digest = sha2(or_empty("text"), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def archived_pages(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Write every page to WARC archives, read them back and index the captures by URL and time."""
    archives = warc.write_warc(
        read_table(spark, source, "pages"), dest or scratch_path(spark)
    )
    records_df = materialize(
        warc.read_warc(archives, with_payload=False).drop("payload")
    )
    return build_capture_index(materialize(warc.resolve_revisits(records_df))).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's quality signals and whether it passes the quality filter."""
    return assess_quality(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """List the licenses whose notices appear in each document."""
    return scan_licenses(read_table(spark, source, "documents"))


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_sequences(
    spark: SparkSession, source: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, source, "documents")
    pieces_df = packing.tokenize_and_split(
        docs, tokenizer_path or get_tokenizer_path(PACKING_TOKENIZER)
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, longest run, and hashes of its runs and collapsed text."""
    fields = ("start", "length", "period")

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", *(run[name] for name in fields))

    lengths = col("runs.length")
    longest_run = get(
        "runs", (array_position(lengths, array_max(lengths)) - 1).cast("int")
    )
    exponent = call_function("div", 1000 * longest_run["length"], longest_run["period"])
    return collapse_periodic_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        *(longest_run[name].alias(name) for name in fields),
        exponent.alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def hard_negative_triples(embeddings: DataFrame) -> DataFrame:
    """Mine three hard negatives for five positives of each anchor with an ID divisible by 50."""
    return mine_hard_negatives(embeddings, col("vec_id") % 50 == 0)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
