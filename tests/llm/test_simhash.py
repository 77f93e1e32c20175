import itertools
import random
from collections import Counter

import pytest
import xxhash

from tableguard.llm import simhash
from tableguard.llm.queries import simhash_groups
from tableguard.sources.parquet import read_table
from tests.llm.corpus import ascii_lower, prose, table, words


def reference_fingerprint(text):
    tokens = words(ascii_lower(text or ""))
    starts = range(max(len(tokens) - 3, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64(" ".join(tokens[i : i + 4]).encode(), 42).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_pairs(fingerprints, radius=4):
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def test_simhash_groups_query_matches_brute_force(spark, sample):
    docs = read_table(spark, sample, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    components = find_connected_components(
        fingerprints.values(), brute_force_pairs(set(fingerprints.values()))
    )
    expected = {
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                n
                for n, other in fingerprints.items()
                if other in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    }
    assert set(map(tuple, simhash_groups(spark, sample).collect())) == expected


@pytest.mark.parametrize("slice_rows", [1024, 16])
def test_components_match_brute_force_for_chains_and_skewed_buckets(spark, slice_rows):
    rng = random.Random(3)

    def flip_bits(value, n_bits, bit_positions=range(63)):
        return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))

    values = [rng.randrange(-(2**63), 2**63) for _ in range(40)]
    for _ in range(300):
        values.append(flip_bits(rng.choice(values[-3:]), rng.randint(3, 5)))
    values = list({*values, *(flip_bits(values[0], 6, range(24)) for _ in range(400))})
    fingerprints_df = table(spark, [(value,) for value in values], "fingerprint long")
    forests_df = simhash.link_fingerprints(fingerprints_df, 4, slice_rows=slice_rows)
    edges = simhash.merge_forests(
        forests_df.repartition(3), task_edges=slice_rows
    ).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, brute_force_pairs(values)
    )


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**10, 10**13])
def test_at_least_one_block_mask_is_unaffected_by_four_bit_flips(n_fingerprints):
    masks = simhash.build_block_masks(n_fingerprints, 4)
    rng = random.Random(4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "a B c", "a b c d e", "É\xa0é\x1c x\x0by z w", prose(5, 9000)],
    ids=len,
)
def test_fingerprints_match_reference_implementation(text):
    assert simhash.simhash(text.encode(), 4) % 2**64 == reference_fingerprint(text)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = prose(1, 4000)
    short_text = prose(2, 50)
    retained = [
        (1, long_text + " more", "a"),
        (4, None, "b"),
        (6, short_text, "c"),
        (None, prose(3, 50), "d"),
    ]
    duplicates = [
        (2, long_text, "e"),
        (None, long_text, "f"),
        (5, " ", "g"),
        (6, short_text, "c"),
        (6, short_text, "z"),
    ]
    docs_df = table(
        spark, duplicates + retained, "doc_id long, text string, fingerprint string"
    )
    assert Counter(
        map(tuple, simhash.drop_near_duplicates(docs_df).collect())
    ) == Counter(retained)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(table(spark, [])).collect() == []
