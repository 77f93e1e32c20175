"""Document toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights: an insult combined with the name
of a group can score higher than the two separately. Each term has a presence feature, so that a
long text cannot dilute an abusive passage, and a second feature indicating high term frequency.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    size,
    xxhash64,
)

from tableguard.llm.batches import chunks
from tableguard.llm.columns import or_empty
from tableguard.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tableguard.sources.scratch import materialize

# Word prefixes of these lengths are also used as terms, to cover inflections and compounds.
STEM_LENGTHS = (3, 4, 5, 7)
# A term is frequent in a text if it occurs at least twice, and at least once per this many words.
TERM_FREQUENCY_WORDS = 250
# Terms are hashed into 2 ** BUCKET_BITS buckets, each with a presence and a frequency feature.
BUCKET_BITS = 22
_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 2**19
_EXAMPLES_PER_PAGE = 4096


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    n_factors: int = 8,
    penalty: float = 0.15,
) -> FactorizationMachine:
    """Fit a model on up to ``max_examples`` hash-sampled ids, using ``labels.toxic`` as the target.

    Texts are not truncated. Training collects four bytes per distinct feature of each example to
    the driver, so the cost of a very long text is bounded by its vocabulary size.

    Null ids and null labels are dropped, and null texts are treated as empty. Identical texts are
    deduplicated and count as toxic if any of their labels is toxic. Unless both classes are present
    (e.g. with empty input), every text gets the same score. Other columns are ignored.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    texts = docs.select("doc_id", _valid_utf8_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = texts.groupBy(xxhash64("text").alias("text_hash"), "text")
    examples = examples.agg(F.max("toxic").alias("toxic"))

    @arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        feature_chunks = extract_term_features(texts)
        return pa.concat_arrays(
            [pa.ListArray.from_arrays(r.borders, r.features) for r in feature_chunks]
        )

    training_df = materialize(
        examples.select("text_hash", "toxic", featurize("text").alias("features"))
    )
    return fit_factorization_machine(
        *_collect_examples(training_df, max_examples), n_factors, penalty
    )


def _collect_examples(
    examples: DataFrame, max_examples: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels of the first examples by hash, paging features into one array.

    The limit is reapplied because one id may have any number of distinct texts.
    """
    metadata = examples.select(
        "text_hash", size("features"), col("toxic").cast("bigint")
    )
    metadata = metadata.orderBy("text_hash").limit(max_examples).toArrow()
    hashes, sizes, labels = (column.to_numpy() for column in metadata.columns)
    offsets = np.append(0, np.cumsum(sizes))
    features = np.empty(offsets[-1], np.int32)
    for start in range(0, len(hashes), _EXAMPLES_PER_PAGE):
        end = min(start + _EXAMPLES_PER_PAGE, len(hashes))
        page = examples.where(
            col("text_hash").between(int(hashes[start]), int(hashes[end - 1]))
        )
        feature_lists = page.toArrow().sort_by("text_hash")["features"]
        features[offsets[start] : offsets[end]] = pc.list_flatten(
            feature_lists
        ).to_numpy()
    return SparseRows(features, offsets), labels


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a ``score`` column: the probability that the row is toxic, based only on its full ``text``.

    Every row is scored, including null and empty texts, and identical texts get identical scores. A
    very long text needs about 60 bytes of memory per character. Empty input produces empty output.
    Other columns pass through, except that an existing ``score`` column is overwritten.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([*map(model.probability, extract_term_features(texts))])
        )

    return docs.withColumn("score", score(_valid_utf8_text()))


def extract_term_features(texts: pa.Array) -> Iterator[SparseRows]:
    """Yield the sparse features of the texts, one chunk at a time.

    A presence feature's index is the term's bucket index. Frequent terms get a second feature at
    that index plus the number of buckets.
    """
    for chunk in chunks(texts, pc.binary_length(texts), _CHUNK_BYTES):
        row_indices, hashes, n_words = hash_terms(chunk)
        feature_bits = BUCKET_BITS + 1
        packed_keys, counts = np.unique(
            row_indices << feature_bits | hash_to_bucket(hashes), return_counts=True
        )
        is_frequent = (counts > 1) & (
            counts * TERM_FREQUENCY_WORDS >= n_words[packed_keys >> feature_bits]
        )
        packed_keys = np.sort(
            np.append(packed_keys, packed_keys[is_frequent] + 2**BUCKET_BITS),
            kind="stable",
        )
        offsets = np.searchsorted(
            packed_keys, np.arange(len(chunk) + 1) << feature_bits
        )
        yield SparseRows((packed_keys % 2**feature_bits).astype(np.int32), offsets)


def hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    """Map each term hash to its bucket index."""
    return (hashes.view(np.uint64) * _HASH_BASE >> 64 - BUCKET_BITS).astype(np.int64)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and the word count of each text.

    Words are lowercased alphanumeric sequences. Terms use a 64-bit polynomial hash of their code
    points, so all hashes can be derived from a single prefix sum.
    """
    lowercased = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *lowercased, ""]).encode("utf-32-le"), np.uint32
    )
    boundaries = np.flatnonzero(np.diff(np.strings.isalnum(code_points.view("U1"))))
    pre_starts = boundaries[::2]
    ends = boundaries[1::2]
    powers, inverse_powers = (
        np.cumprod(np.full(len(code_points), pow(_HASH_BASE, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.cumsum(code_points * powers)
    word_rows = np.searchsorted(
        np.cumsum([len(text) + 1 for text in lowercased]), pre_starts, side="right"
    )

    terms = [
        (
            word_rows,
            (prefix_sums[ends] - prefix_sums[pre_starts]) * inverse_powers[pre_starts],
        )
    ]
    for stem_length in STEM_LENGTHS:
        long_words = np.flatnonzero(ends - pre_starts >= stem_length)
        pos = pre_starts[long_words]
        terms.append(
            (
                word_rows[long_words],
                (prefix_sums[pos + stem_length] - prefix_sums[pos])
                * inverse_powers[pos]
                + 1,
            )
        )
    term_rows, hashes = map(np.concatenate, zip(*terms))
    return (
        term_rows,
        hashes.view(np.int64),
        np.bincount(word_rows, minlength=len(texts)),
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(or_empty("text"))
