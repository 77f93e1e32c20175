import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableguard.llm import mixing
from tableguard.llm.queries import source_mix
from tests.llm.corpus import table, words

DOC_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining, uncapped = (
            sum(sizes.values()) - sum(targets.values()),
            sizes.keys() - targets.keys(),
        )
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 200),
)
def test_subset_sum_matches_brute_force_optimum(length_counts, budget):
    lengths, counts = (
        np.array(list(values), np.int64)
        for values in (length_counts, length_counts.values())
    )
    selected = mixing.solve_subset_sum(
        lengths, counts, budget, np.random.default_rng(0)
    )
    subsets = itertools.product(*(range(count + 1) for count in counts))
    min_error = min(abs(lengths @ subset - budget) for subset in subsets)
    assert abs(lengths @ selected - budget) == min_error
    assert ((0 <= selected) & (selected <= counts)).all()


@settings(deadline=None, max_examples=150)
@given(st.sampled_from([40, 60_000, 3_000_000]), st.data())
def test_budgets_of_any_size_match_brute_force_optimum(max_length, data):
    length_counts = data.draw(
        st.dictionaries(st.integers(0, max_length), st.integers(0, 9), max_size=3)
    )
    budget = data.draw(st.integers(0, 12 * max_length))
    seed = data.draw(st.integers(0, 9))
    lengths, counts = (
        np.array(list(values), np.int64)
        for values in (length_counts, length_counts.values())
    )
    subsets = itertools.product(*(range(count + 1) for count in counts))
    min_error = min(abs(lengths @ subset - budget) for subset in subsets)
    sampled = mixing.sample_to_budget(
        lengths, counts, budget, np.random.default_rng(seed)
    )
    for selected in (
        sampled,
        mixing.solve_subset_sum_by_digits(lengths, counts, budget),
    ):
        assert abs(lengths @ selected - budget) == min_error
        assert ((0 <= selected) & (selected <= counts)).all()


@pytest.mark.parametrize(
    ("stock", "budget", "miss"),
    [
        ({45_000: 2, 50_000: 1}, 90_000, 0),
        ({1: 3, 1000: 10**9}, 10**11 + 400, 397),
        ({2047: 10**9, 2048: 10**9}, 10**12 + 1001, 0),
    ],
)
def test_long_documents_and_unreachable_budgets(stock, budget, miss):
    lengths = np.array(list(stock))
    counts = np.array(list(stock.values()))
    for seed in range(10):
        selected = mixing.sample_to_budget(
            lengths, counts, budget, np.random.default_rng(seed)
        )
        assert abs(lengths @ selected - budget) == miss


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = np.maximum(10**9 // lengths**3, 1)
    budget = int(lengths @ counts * 0.37)
    selected = mixing.sample_to_budget(
        lengths, counts, budget, np.random.default_rng(1)
    )
    assert lengths @ selected == budget
    assert selected[10_000:].mean() == pytest.approx(0.37, abs=0.03)


def test_edge_case_sources_reach_capped_targets_deterministically(spark):
    rng = random.Random(2)
    rows = [(n, "w " * rng.randint(1, 30), "big") for n in range(300)]
    rows += [(n, "one", "\U0001f600") for n in range(300, 700)]
    rows += [(n, "a b c"[: n % 6], None) for n in range(700, 800)]
    rows += [(800, "tiny source", "Z"), (801, None, "～"), (802, "", "～")]
    rows += [(None, "no id", "big"), (5, "twice", "big"), (5, "twice", "big")]
    docs_df = table(spark, rows, DOC_SCHEMA)
    weights_df = mixing.assign_cyclic_weights(docs_df, (5, 2, 1))
    plan = mixing.plan_mix(docs_df, weights_df).collect()

    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        assert row.size == len(words(row.text)) and 0 <= row.copies <= 3
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    assert Counter(row[:3] for row in plan) == Counter(rows)
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(
        reference_targets(sizes)
    )
    assert (
        sampled_sizes == pytest.approx(reference_targets(sizes), abs=0.5)
        and sampled_sizes["Z"] == 6
    )
    assert Counter(
        mixing.plan_mix(docs_df.repartition(5), weights_df).collect()
    ) == Counter(plan)


def test_mix_upsamples_and_drops_rows_and_preserves_conflicting_columns(spark):
    rows = [(1, "a b", "wanted", "x", 9), (2, "a b c d", "unweighted", "y", 9)]
    docs_df = table(spark, rows, f"{DOC_SCHEMA}, size string, copies int")
    weights_df = table(
        spark, [("wanted", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    assert [
        tuple(row) for row in mixing.mix_sources(docs_df, weights_df).collect()
    ] == [rows[0]] * 3


def test_texts_are_shuffled_once(spark, configured, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    weights_df = table(spark, [("src1", 1.0)], "source string, weight double")
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            mixing.mix_sources(docs_df, weights_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.count("Exchange") == 1, plan_above_scan


def test_empty_input(spark):
    docs_df = table(spark, [], DOC_SCHEMA)
    assert (
        mixing.mix_sources(
            docs_df, mixing.assign_cyclic_weights(docs_df, (1,))
        ).collect()
        == []
    )


def test_query_meets_targets_within_tolerance(spark, sample):
    rows = source_mix(spark, sample).collect()
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.taken
    targets = reference_targets({row.source: row.source_size for row in rows})
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
