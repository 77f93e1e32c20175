import math
import random
import re
from collections import Counter

import pytest

from tableguard.llm import quality
from tableguard.llm.queries import quality_verdicts
from tableguard.sources.parquet import read_table
from tests.llm.corpus import prose, plan_uses_python, table, words

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def reference_style_counts(text):
    tokens = words(text)
    return {
        "n_capitals": sum(map(str.isupper, text)),
        "n_marks": sum(not character.isalnum() for character in "".join(tokens)),
        "n_mark_runs": len(re.findall(r"([^\w\s.])\1+", text)),
        "n_letterless_words": sum(not any(map(str.isalnum, word)) for word in tokens),
        "n_odd_endings": sum(
            bool(re.search(r"([#|]|(?<!\w)!)$", word)) for word in tokens
        ),
        "n_echoes": sum(
            word == next_word for word, next_word in zip(tokens, tokens[1:])
        ),
    }


def junk(seed):
    """Generate low-quality text by corrupting prose in one of three ways."""
    tokens = prose(seed, 60).split()
    return ("!! ".join(tokens).upper(), " | ".join(tokens), "$$$ ".join(tokens))[
        seed % 3
    ]


def test_base_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n\t",
        "a b c d e",
        "a " * 6,
        "x\nx\n\n\n x\nx\r",
        "😀\xa0é <b>|&\x0b#",
    ]
    texts += ["ab c d e f a bc d e f", prose(1, 60_000) + "\n" + prose(1, 500)]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(60)))
        for _ in range(80)
    ]
    docs_df = table(spark, list(enumerate(texts)))
    result = (
        quality.assess_quality(docs_df)
        .orderBy("doc_id")
        .select(*BASE_COLUMNS)
        .collect()
    )
    assert [tuple(row) for row in result] == [
        reference_base_counts(text) for text in texts
    ]
    assert not plan_uses_python(quality.compute_text_signals(docs_df))


def test_style_counts_match_reference(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abé    \t\nAÉ7!!.,#|", k=n)) for n in range(150)]
    texts += [" " * 200_000, " " + "a" * 200_000, "ab " * 100_000]
    signals_df = quality.compute_text_signals(
        table(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    counts = [
        row.asDict() for row in signals_df.select(*reference_style_counts("")).collect()
    ]
    assert counts == [reference_style_counts(text) for text in texts]


def test_expectation_maximisation_recovers_accuracies():
    rng = random.Random(2)
    accuracies = (0.95, 0.85, 0.75, 0.65, 0.9)

    def simulate_votes(label):
        noisy_votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        return tuple(vote * (rng.random() < 0.8) for vote in noisy_votes)

    patterns = Counter(
        simulate_votes(1 if rng.random() < 0.7 else -1) for _ in range(60_000)
    )
    model = quality.fit_label_model(patterns)
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.02)


def test_rejects_low_quality_text_but_tolerates_single_negative_vote(spark):
    texts = [
        prose(0, 80).upper(),
        *(prose(n, 80) for n in range(1, 60)),
        *map(junk, range(12)),
    ]
    result = (
        quality.assess_quality(table(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in result] == [True] * 60 + [False] * 12
    assert result[0].votes.count(quality.AGAINST) == 1
    assert result[0].quality < result[1].quality


def test_scores_and_verdicts_match_bayes_posterior(spark, sample):
    result = quality.assess_quality(read_table(spark, sample, "documents")).collect()
    model = quality.fit_label_model(Counter(tuple(row.votes) for row in result))

    def compute_vote(rule, row):
        ratio = row[rule.count] / max(row[rule.total], 1)
        return (row[rule.total] >= rule.min_total) * (
            (ratio <= rule.good) - (ratio > rule.bad)
        )

    def likelihood(votes, accuracies, label):
        return math.prod(
            p if vote == label else 1 - p for vote, p in zip(votes, accuracies) if vote
        )

    for row in result:
        votes = [compute_vote(rule, row) for rule in quality.QUALITY_RULES]
        joint_good = model.prior * likelihood(votes, model.right_on_good, quality.FOR)
        joint_bad = (1 - model.prior) * likelihood(
            votes, model.right_on_bad, quality.AGAINST
        )
        assert (row.votes, row.quality) == (
            votes,
            pytest.approx(joint_good / (joint_good + joint_bad)),
        )
        assert row.kept == (joint_good >= joint_bad and not row.base_failed)


def test_warns_when_fit_does_not_converge(monkeypatch, caplog):
    monkeypatch.setattr(quality, "_MAX_ITERATIONS", 1)
    quality.fit_label_model({(1, 1): 9, (-1, -1): 2})
    assert "still moving" in caplog.text


def test_filter_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    good_rows = [(1, prose(1, 40), False, "a"), (1, prose(1, 40), False, "a")]
    good_rows.append((None, prose(2, 40), None, None))
    bad_rows = [(1, junk(0), True, "b"), (None, None, True, "c"), (2, "", True, "d")]
    docs_df = table(
        spark,
        good_rows + bad_rows,
        "doc_id long, text string, kept boolean, text_hash string",
    )
    assert Counter(map(tuple, quality.drop_low_quality(docs_df).collect())) == Counter(
        good_rows
    )
    assert quality.drop_low_quality(docs_df.limit(0)).collect() == []


def test_verdicts_agree_with_held_out_labels(spark, sample):
    verdicts_df = (
        quality_verdicts(spark, sample).where("n_words >= 10").select("doc_id", "kept")
    )
    rows = verdicts_df.join(read_table(spark, sample, "labels"), "doc_id").collect()
    assert sum(row.kept == row.quality for row in rows) >= 0.97 * len(rows)
