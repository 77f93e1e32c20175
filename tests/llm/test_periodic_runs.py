"""Test detected runs and collapsed texts against a brute-force search over all periods and positions."""

import random
from hashlib import sha256

import pytest

from tableguard.llm import queries
from tableguard.llm.periodic_runs import collapse_periodic_runs
from tests.llm.corpus import prose, table, words


def brute_force_runs(tokens, min_words=12):
    runs = []
    for period in range(1, len(tokens) // 2 + 1):
        mismatches = [
            pos for pos, (a, b) in enumerate(zip(tokens, tokens[period:])) if a != b
        ]
        for prev_mismatch, end in zip(
            [-1, *mismatches], [*mismatches, len(tokens) - period]
        ):
            if end - prev_mismatch - 1 >= max(min_words - period, period):
                run = tokens[prev_mismatch + 1 : end + period]
                if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                    runs.append((prev_mismatch + 1, len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(tokens, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(tokens) if pos not in dropped)


def expected_report(doc_id, tokens):
    runs = brute_force_runs(tokens)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed(tokens, runs))
    )
    return doc_id, len(runs), *longest_stats, *digests


def tangled(seed):
    """Generate nested repeats over a tiny vocabulary, interspersed with random words."""
    rng, tokens = random.Random(seed), []
    while len(tokens) < 20 + seed % 150:
        tokens += rng.choices("aAé"[: 2 + seed % 2], k=rng.randrange(4))
        repeated_suffix = tokens[-rng.randint(1, 25) :] * 8
        tokens += repeated_suffix[: rng.randrange(45)]
    return tokens


def make_fibonacci_words(n_words):
    previous, current = ["b"], ["a"]
    while len(current) < n_words:
        previous, current = current, current + previous
    return current


def collect_runs(spark, texts, **options):
    rows = collapse_periodic_runs(
        table(spark, list(enumerate(texts))), **options
    ).collect()
    return [(list(map(tuple, row.runs)), row.collapsed) for row in sorted(rows)]


@pytest.mark.parametrize("min_words", [2, 5, 12, 13])
def test_nested_repeats_match_brute_force(spark, min_words):
    texts = [
        *map(tangled, range(400)),
        make_fibonacci_words(300),
        make_fibonacci_words(300),
    ]
    expected = [
        (runs := brute_force_runs(text, min_words), collapsed(text, runs))
        for text in texts
    ]
    assert collect_runs(spark, map(" ".join, texts), min_words=min_words) == expected


def test_run_requires_twelve_words_and_two_periods(spark):
    seven_words = "a b c d e f g "
    texts = [
        "x " * 11,
        "x " * 12,
        "a b c d e f " * 2,
        seven_words + seven_words[:-2],
        f"so {seven_words * 2}a end",
    ]
    assert [runs for runs, _ in collect_runs(spark, texts)] == [
        [],
        [(0, 12, 1)],
        [(0, 12, 6)],
        [],
        [(1, 15, 7)],
    ]


def test_splits_words_on_ascii_whitespace_only(spark):
    texts = ["\n x\tx\x0bx\x0cx\rx  x " * 2, "x " * 20, "x\x1c" * 20]
    assert collect_runs(spark, texts) == [
        ([(0, 12, 1)], "x"),
        ([], texts[1]),
        ([], texts[2]),
    ]


def test_long_runs_take_linear_time(spark):
    sentence = "the cat and the dog "
    long_text = prose(1, 50_000)
    texts = [
        "a " * 400_000,
        f"{sentence * 40_000}stop {sentence * 30_000}",
        f"{long_text} " * 3,
    ]
    assert collect_runs(spark, texts) == [
        ([(0, 400_000, 1)], "a"),
        (
            [(0, 200_000, 5), (200_001, 150_000, 5)],
            f"{sentence}stop {sentence}".strip(),
        ),
        ([(0, 150_000, 50_000)], " ".join(words(long_text))),
    ]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [(None, None, 1, 2, 3), (1, "", 1, 2, 3), *[(2, "no " * 12, 1, 2, 3)] * 2]
    docs_df = table(
        spark, rows, "doc_id long, text string, runs int, found int, row int"
    )
    assert list(map(tuple, collapse_periodic_runs(docs_df).collect())) == [
        (None, None, [], 2, 3, ""),
        (1, "", [], 2, 3, ""),
        *[(2, "no " * 12, [(0, 12, 1)], 2, 3, "no")] * 2,
    ]
    assert collapse_periodic_runs(docs_df.limit(0)).collect() == []


def test_report_describes_first_longest_run(spark):
    texts = [
        None,
        "",
        "x " * 14 + "y z " * 7,
        *(" ".join(tangled(seed)) for seed in range(50)),
    ]
    report = queries.periodic_run_report(table(spark, list(enumerate(texts)))).collect()
    assert sorted(map(tuple, report)) == [
        expected_report(n, words(text)) for n, text in enumerate(texts)
    ]
