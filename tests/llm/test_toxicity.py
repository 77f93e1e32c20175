import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tableguard.llm import toxicity
from tableguard.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tableguard.llm.queries import toxicity_scores
from tableguard.llm.toxicity import hash_terms, score_toxicity, train_toxicity_model
from tests.llm.corpus import prose, table

LABEL_SCHEMA = "doc_id long, toxic int"
# Both words are made up for the tests.
INSULT, GROUP = "wazzock", "xylonians"


def to_sparse_rows(matrix):
    return SparseRows(
        np.nonzero(matrix)[1], np.append(0, np.cumsum(matrix.sum(axis=1)))
    )


def reference_score(model, text):
    """Score a single text by explicitly summing its feature weights and pairwise interactions."""

    def hash_term(term, is_stem):
        total = is_stem + sum(
            ord(c) * toxicity._HASH_BASE ** (i + 1) for i, c in enumerate(term)
        )
        return int(toxicity.hash_to_bucket(np.array([total % 2**64], np.uint64))[0])

    words = re.findall(r"[^\W_]+", (text or "").lower())
    counts = Counter(hash_term(word, False) for word in words)
    counts.update(
        hash_term(w[:n], True)
        for w in words
        for n in toxicity.STEM_LENGTHS
        if len(w) >= n
    )
    frequent_buckets = (
        b
        for b, n in counts.items()
        if n > 1 and n * toxicity.TERM_FREQUENCY_WORDS >= len(words)
    )
    active_features = {
        *counts,
        *(bucket + 2**toxicity.BUCKET_BITS for bucket in frequent_buckets),
    }
    indices = [
        i for i, feature in enumerate(model.features) if feature in active_features
    ]
    pairwise_term = sum(
        model.factors[a] @ model.factors[b]
        for a, b in itertools.combinations(indices, 2)
    )
    return 1 / (
        1 + np.exp(-(model.bias[0] + model.weights[indices].sum() + pairwise_term))
    )


def test_pairwise_term_equals_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(6, 3))
    model = FactorizationMachine(np.arange(6), np.ones(1), weights, factors)
    row = rng.integers(2, size=6)
    pairwise_term = np.triu(factors @ factors.T * np.outer(row, row), 1).sum()
    assert model.log_odds(to_sparse_rows(row[None])) == pytest.approx(
        1 + row @ weights + pairwise_term
    )


def test_factorization_machine_learns_xor_unlike_linear_model():
    features = np.random.default_rng(1).integers(2, size=(1500, 20))
    labels = features[:, 3] ^ features[:, 11]

    def compute_accuracy(n_factors):
        model = fit_factorization_machine(
            to_sparse_rows(features[:1000]), labels[:1000], n_factors, penalty=0.3
        )
        return np.mean(
            (model.probability(to_sparse_rows(features[1000:])) > 0.5) == labels[1000:]
        )

    assert compute_accuracy(4) > 0.98 and compute_accuracy(0) < 0.65


def test_model_learns_two_word_interaction_in_full_vocabulary(spark):
    corpus_df = spark.read.parquet(
        f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet"
    )
    rng, docs, labels = random.Random(0), [], []
    for doc_id, row in enumerate(
        corpus_df.where("lang = 'en'").orderBy("doc_id").take(1200)
    ):
        injected_words = [word for word in (INSULT, GROUP) if rng.random() < 0.5]
        docs.append((doc_id, " ".join([row.text, *injected_words])))
        labels.append((doc_id, len(injected_words) % 2))
    docs = table(spark, docs)

    def compute_accuracy(n_factors):
        model = train_toxicity_model(
            docs, table(spark, labels[:900], LABEL_SCHEMA), n_factors=n_factors
        )
        scored_rows = score_toxicity(docs.where("doc_id >= 900"), model).collect()
        return np.mean(
            [(row.score > 0.5) == labels[row.doc_id][1] for row in scored_rows]
        )

    assert compute_accuracy(8) >= 0.95 and compute_accuracy(0) < 0.7


def test_scores_match_reference_implementation(spark):
    texts = [None, "", "Ab ab, AB! 12 é_é", *(prose(n, 20 * n) for n in range(1, 6))]
    (term_features,) = toxicity.extract_term_features(pa.array(texts[1:]))
    features = np.unique(term_features.features)[::2]
    rng = np.random.default_rng(2)
    params = rng.normal(0, 0.05, (len(features), 4))
    model = FactorizationMachine(features, np.ones(1), params[:, 0], params[:, 1:])
    scored_rows = score_toxicity(table(spark, list(enumerate(texts))), model).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [reference_score(model, t) for t in texts]
    )


def test_term_hash_is_independent_of_position():
    row_indices, hashes, n_words = hash_terms(
        pa.array(["", "Élan, ab", "“éLAN”\nélans"])
    )
    first, second = (set(hashes[row_indices == i]) for i in (1, 2))
    assert (len(first), len(second), len(first & second)) == (4, 5, 3)
    assert n_words.tolist() == [0, 2, 2]


def test_insult_is_toxic_only_with_group_term_at_any_distance(spark):
    def make_text(n, n_words=40):
        return " ".join([GROUP * (n % 2), prose(n, n_words), INSULT * (n // 2 % 2)])

    docs_df = table(
        spark, [(n, make_text(n)) for n in range(600)] + [(None, "no id"), (0, None)]
    )
    labels = [(n, int(n % 4 == 3)) for n in range(600)] + [(None, 1), (1, None), (3, 1)]
    model = train_toxicity_model(docs_df, table(spark, labels, LABEL_SCHEMA))

    unseen_rows = [(n, make_text(n), "x") for n in range(600, 700)] + [
        (703, make_text(703, 150_000), "x")
    ]
    unseen_rows += [(704, None, "x"), (708, "", "x"), (708, "", "x")]
    scored_df = score_toxicity(
        table(spark, unseen_rows, "doc_id long, text string, score string"), model
    )
    predictions = sorted(
        (row.doc_id, row.score > 0.5) for row in scored_df.drop("text").collect()
    )
    assert predictions == [(n, n % 4 == 3) for n, _, _ in unseen_rows]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_low_without_positive_labels(spark, labels):
    docs_df = table(spark, [(1, "some text"), (2, "more text")])
    model = train_toxicity_model(docs_df, table(spark, labels, LABEL_SCHEMA))
    (score,) = {row.score for row in score_toxicity(docs_df, model).collect()}
    assert 0 <= score < 0.3
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(("size", "least_recall"), [("sf0.01", 0.6), ("sf0.1", 0.88)])
def test_toxicity_query_meets_held_out_precision_and_recall(
    spark, tmp_path, size, least_recall
):
    """The smaller dataset has only a few toxic examples in three of its four languages."""
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    labels_df = spark.read.parquet(f"{source_dir}/labels.parquet")
    # Invert the held-out labels so that any leakage into training shows up in the metrics.
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")

    rows = toxicity_scores(spark, str(tmp_path)).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.toxic for row in held_out if row.predicted]) >= 0.9
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= least_recall
