"""Document quality filtering with heuristic rules combined by weak supervision.

Each rule votes for a document, votes against it, or abstains. A label model estimates each rule's
accuracy from agreement between rules across the corpus, without labelled data (Dawid and Skene,
1979; Ratner et al., 2016), and a document is kept if it is more likely good than bad. A single
outlier signal therefore does not reject a good document, as it would if every rule had to pass.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    col,
    equal_null,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    zip_with,
)

from tableguard.functions import let
from tableguard.llm.columns import (
    WORD_PATTERN,
    or_empty,
    spaced,
    split_on_spaces,
    ngram_hashes,
)
from tableguard.llm.rows import (
    DOCUMENT_KEY,
    document_key_columns,
    join_on_document_key,
    unpack_columns,
)
from tableguard.sources.scratch import materialize

FOR, ABSTAIN, AGAINST = 1, 0, -1
REPEAT_WINDOW = 5
BASELINE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# Runs of lowercase Latin words do not affect punctuation or uppercase counts, so strip them first.
# The JVM matches an explicit character list by table lookup, much faster than a Unicode class.
_PLAIN_WORDS_PATTERN = f" [ {''.join(filter(str.islower, map(chr, range(256))))}]* "

# Bounds on the estimates: rules are no worse than chance and never certain, and most documents are
# good. Without these bounds, even a clean corpus would be split into two classes.
_LEAST, _MOST = 0.5, 0.99
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 1000
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityRule:
    """A labelling function on the defect ratio ``count / total``, both SQL over the signal columns.

    It votes for a document if the ratio is at most ``good`` and against it if the ratio exceeds
    ``bad``. It abstains in between, and when ``total`` is below ``min_total``.
    """

    name: str
    count: str
    total: str
    good: float
    bad: float
    min_total: int = 1

    def vote(self) -> Column:
        """Return the rule's vote as an expression over the signal columns."""
        total = expr(self.total)
        ratio = when(total >= self.min_total, try_divide(expr(self.count), total))
        return (
            when(ratio <= self.good, FOR)
            .when(ratio > self.bad, AGAINST)
            .otherwise(ABSTAIN)
        )


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.03, 0.15),
    QualityRule("punctuation", "n_marks", "word_chars", 0.07, 0.18),
    QualityRule("capitals", "n_capitals", "word_chars", 0.15, 0.4),
    QualityRule("punctuation_runs", "n_mark_runs", "n_words", 0.03, 0.2),
    QualityRule("letterless_words", "n_letterless_words", "n_words", 0.05, 0.2),
    QualityRule("odd_word_endings", "n_odd_endings", "n_words", 0.05, 0.2),
    QualityRule("repeated_lines", "n_dup_lines", "n_text_lines", 0.1, 0.4, min_total=3),
    QualityRule(
        "repeated_passages", "n_repeat_words", "n_words", 0.05, 0.2, min_total=10
    ),
    QualityRule("repeated_words", "n_echoes", "n_words", 0.05, 0.25, min_total=10),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy on good and bad ones."""

    prior: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good versus bad) for each possible vote."""
        return [
            {
                FOR: math.log(good / (1 - bad)),
                ABSTAIN: 0.0,
                AGAINST: math.log((1 - good) / bad),
            }
            for good, bad in zip(self.right_on_good, self.right_on_bad)
        ]

    def prior_log_odds(self) -> float:
        """Return the prior log odds that a document is good."""
        return math.log(self.prior / (1 - self.prior))

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds())
        for rule_index, weights in enumerate(self.evidence()):
            weight = when(votes[rule_index] == FOR, weights[FOR])
            log_odds += weight.when(
                votes[rule_index] == AGAINST, weights[AGAINST]
            ).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the ``compute_text_signals`` columns and a quality decision for each row of ``docs``.

    ``votes`` holds one vote per rule, and ``quality`` is the probability that the text is good.
    ``base_failed`` flags texts with fewer than 10 words or more than 20% of their words in repeated
    passages. ``kept`` is true for the other texts if ``quality`` is at least ``min_probability``.

    Null text is treated as empty and fails the baseline check. IDs do not affect the result: null
    and duplicate IDs pass through, and identical texts get identical results. Memory per text is
    linear in its word count. Empty input gives empty output, and other columns are ignored.
    """
    votes = array(*(rule.vote() for rule in rules))
    votes_df = materialize(compute_text_signals(docs)).withColumn("votes", votes)
    # Safe to collect: there are at most 3 ** len(rules) vote patterns, regardless of corpus size.
    pattern_counts = votes_df.groupBy("votes").count().collect()
    model = fit_label_model({tuple(votes): count for votes, count in pattern_counts})
    scored_df = votes_df.withColumns(
        {
            "quality": model.posterior(col("votes")),
            "base_failed": expr(BASELINE_FAILURE_CONDITION),
        }
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns and duplicates."""
    rejected_df = assess_quality(docs, rules, min_probability).where("NOT kept")
    return unpack_columns(
        join_on_document_key(
            docs, rejected_df.select(*DOCUMENT_KEY).distinct(), "left_anti"
        )
    )


def fit_label_model(pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
    """Fit the label model by expectation-maximisation on the document count per vote pattern."""
    sorted_counts = sorted(pattern_counts.items())
    n_rules = len(sorted_counts[0][0]) if sorted_counts else 0
    model = LabelModel(0.8, (0.9,) * n_rules, (0.6,) * n_rules)
    for _ in range(_MAX_ITERATIONS):
        vote_weights, good_counts, bad_counts = model.evidence(), {}, {}
        for votes, count in sorted_counts:
            log_odds = model.prior_log_odds() + sum(map(dict.get, vote_weights, votes))
            good_counts[votes] = count / (1 + math.exp(-log_odds))
            bad_counts[votes] = count - good_counts[votes]
        previous_model = model
        model = LabelModel(
            _smoothed_rate(sum(good_counts.values()), sum(bad_counts.values())),
            tuple(_estimate_rule_accuracy(good_counts, i, FOR) for i in range(n_rules)),
            tuple(
                _estimate_rule_accuracy(bad_counts, i, AGAINST) for i in range(n_rules)
            ),
        )
        if (
            math.dist(_flatten_parameters(previous_model), _flatten_parameters(model))
            < _TOLERANCE
        ):
            return model
    _LOG.warning(
        "The rules' accuracies were still moving after %d steps", _MAX_ITERATIONS
    )
    return model


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality rules, along with ``doc_id`` and a hash of the text.

    ``word_chars``, ``n_capitals``, ``n_marks`` (non-alphanumeric) and ``n_symbols`` (any of
    ``#*$%&|<>``) count characters in words. ``n_mark_runs`` counts punctuation runs such as ``!!``.
    Of the ``n_words`` words, ``n_letterless_words`` have no letters or digits, ``n_odd_endings``
    end in a character unusual in prose, ``n_echoes`` repeat the previous word, and
    ``n_repeat_words`` belong to a 5-gram that occurs more than once. Of the ``n_text_lines`` lines
    that contain a word, ``n_dup_lines`` duplicate an earlier line.
    """
    text = or_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed_df = docs.select(
        *document_key_columns(), lines.alias("lines"), spaced(text).alias("spaced")
    )
    parsed_df = parsed_df.select(
        *DOCUMENT_KEY,
        *_line_signals(col("lines")),
        let(split_on_spaces(col("spaced")), _word_signals).alias("words"),
        regexp_replace("spaced", _PLAIN_WORDS_PATTERN, " ").alias("unusual"),
    )
    # Collapse each alphanumeric run to a single "a" so that the regexes scan far less text.
    parsed_df = parsed_df.withColumn(
        "outline", regexp_replace("unusual", r"[\p{L}\p{M}\p{N}]+", "a")
    )
    signals_df = parsed_df.select(
        "*",
        "words.*",
        *_punctuation_signals(col("outline")),
        *_to_count_columns(
            n_capitals=_count_matching_chars(col("unusual"), r"\p{Lu}+")
        ),
    )
    return _count_repeat_words(signals_df.drop("words", "unusual", "outline"))


def _word_signals(found: Column) -> Column:
    counts = _to_count_columns(
        n_words=size(found),
        word_chars=length(array_join(found, "")),
        n_echoes=size(array_remove(_zip_with_next(found, equal_null), False)),
    )
    return struct(*counts, ngram_hashes(found, REPEAT_WINDOW).alias("windows"))


def _line_signals(lines: Column) -> list[Column]:
    n_duplicates = size(lines) - size(array_distinct(lines))
    return _to_count_columns(n_text_lines=size(lines), n_dup_lines=n_duplicates)


def _punctuation_signals(outline: Column) -> list[Column]:
    punctuation = replace(replace(outline, lit("a")), lit(" "))
    return _to_count_columns(
        n_symbols=_count_matching_chars(punctuation, "[#*$%&|<>]+"),
        n_marks=length(punctuation),
        n_mark_runs=regexp_count(outline, lit(r"([^a. ])\1++")),
        n_letterless_words=regexp_count(outline, lit(r"[^a ](?<!\S\S)[^a ]*+(?!\S)")),
        n_odd_endings=regexp_count(outline, lit(r"[#*$%&|<>@^~=+_\\/!](?<!a!)(?!\S)")),
    )


def _count_repeat_words(rows: DataFrame) -> DataFrame:
    """Replace the n-gram hashes in ``windows`` with the ``n_repeat_words`` count.

    Sorting makes duplicate n-grams adjacent. Texts with no duplicates, the common case, skip this
    work. Each step is a separate column because expressions inside a lambda do not use codegen.
    """
    ngrams = col("windows")
    sorted_ngrams = col("ranked")
    unique_ngrams = col("single")
    has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
    duplicates = _zip_with_next(
        sorted_ngrams, lambda ngram, next_ngram: when(ngram == next_ngram, ngram)
    )
    n_covered = let(unique_ngrams, lambda unique: _count_covered_words(ngrams, unique))
    return (
        rows.withColumn("ranked", when(has_duplicates, sort_array(ngrams)))
        .withColumn("single", array_except(ngrams, duplicates))
        .select(
            "*",
            *_to_count_columns(
                n_repeat_words=when(unique_ngrams.isNull(), 0).otherwise(n_covered)
            ),
        )
        .drop("windows", "ranked", "single")
    )


def _count_covered_words(ngrams: Column, unique_ngrams: Column) -> Column:
    """Count the words covered by ``ngrams`` that are not in the subsequence ``unique_ngrams``.

    Uses a two-pointer scan, where ``gap`` is the distance back to the last duplicated n-gram.
    """

    def make_state(unique_index: Column, gap: Column, covered: Column) -> Column:
        return struct(
            unique_index.alias("passed"), gap.alias("gap"), covered.alias("covered")
        )

    def update_state(acc: Column, ngram: Column) -> Column:
        unique_index = acc["passed"]
        gap = acc["gap"]
        covered = acc["covered"]
        when_unique = when(
            ngram == get(unique_ngrams, unique_index),
            make_state(unique_index + 1, gap + 1, covered),
        )
        newly_covered = least(gap, lit(REPEAT_WINDOW))
        return when_unique.otherwise(
            make_state(unique_index, lit(1), covered + newly_covered)
        )

    return aggregate(
        ngrams, make_state(lit(0), lit(REPEAT_WINDOW), lit(0)), update_state
    )["covered"]


def _zip_with_next(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    return zip_with(items, F.slice(items, 2, size(items)), combine)


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(text) - length(regexp_replace(text, pattern, ""))


def _to_count_columns(**counts: Column) -> list[Column]:
    return [count.cast("bigint").alias(name) for name, count in counts.items()]


def _estimate_rule_accuracy(
    documents: Mapping[tuple[int, ...], float], rule_index: int, correct_vote: int
) -> float:
    def count_votes(vote: int) -> float:
        return sum(
            count for votes, count in documents.items() if votes[rule_index] == vote
        )

    return _smoothed_rate(count_votes(correct_vote), count_votes(-correct_vote))


def _smoothed_rate(successes: float, failures: float) -> float:
    return min(max((successes + 1) / (successes + failures + 1), _LEAST), _MOST)


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return model.prior, *model.right_on_good, *model.right_on_bad
