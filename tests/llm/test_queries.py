"""Run every query on empty Parquet tables and on tables with edge-case rows and extra columns."""

from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableguard.llm import queries
from tableguard.sources.scratch import run_concurrently
from tests.llm.corpus import prose

IDS = [0, 20, 20, -7, 2**62, None, 3, 4]
TEXTS = [
    prose(0, 30_000),
    *[prose(1, 40)] * 2,
    "",
    None,
    None,
    " \n",
    "All rights reserved.",
]
TABLES = {
    "documents": {"doc_id": IDS, "text": TEXTS, "source": ["a", None, None, ""] * 2},
    "labels": {"doc_id": IDS, "toxic": [0, 1, 1, None, 0, 1, None, 0]},
    "pages": {
        "page_id": IDS,
        "url": ["http://example.org/a", "example.org/b", "example.org/b", None] * 2,
        "html": [text and f"<p>{text}" for text in TEXTS],
    },
    "embeddings": {
        "vec_id": IDS,
        "embedding": [
            [1.0, 0],
            [2, 1],
            [2, 1],
            [2, 1],
            None,
            [1, 1],
            [0, 0],
            [1, None],
        ],
    },
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "cell copies count digest fingerprint held_out host kept key lines lists n_chars n_words page "
    "path payload position rank row score shingles size start target text_hash vector votes words"
).split()
ROW_PRESERVING_QUERIES = (
    queries.sampled_pieces,
    queries.source_mix,
    queries.page_texts,
    queries.toxicity_scores,
    queries.deduplicated_lines,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.simhash_groups,
)
OTHER_QUERIES = (
    queries.license_notices,
    queries.nearest_embeddings,
    queries.packed_sequences,
)
QUERIES = (*ROW_PRESERVING_QUERIES, *OTHER_QUERIES)


def run_queries(spark, folder, n_rows):
    for name, columns in TABLES.items():
        arrow_table = pa.table(
            columns | dict.fromkeys(CONFLICTING_COLUMNS, ["x"] * len(IDS))
        )
        pq.write_table(arrow_table.slice(0, n_rows), folder / f"{name}.parquet")

    def collect_query(query):
        return query(spark, str(folder)).collect()

    tasks = (partial(collect_query, query) for query in QUERIES)
    return dict(zip(QUERIES, run_concurrently(spark, *tasks)))


@pytest.fixture(scope="module")
def odd_results(spark, tmp_path_factory):
    return run_queries(spark, tmp_path_factory.mktemp("odd"), len(IDS))


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES)
def test_query_returns_one_row_per_input_row(odd_results, query):
    assert Counter(row[0] for row in odd_results[query]) == Counter(IDS)
    assert not any("x" in tuple(row) for row in odd_results[query])


def test_packing_includes_every_document_within_sequence_length(odd_results):
    pieces = odd_results[queries.packed_sequences]
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(IDS)
    assert all(row.offset + row.length <= 4096 for row in pieces)


def test_license_notices_returns_only_matching_documents(odd_results):
    actual = [row[:3] for row in odd_results[queries.license_notices]]
    assert actual == [(4, "LicenseRef-All-Rights-Reserved", 1.0)]


def test_nearest_embeddings_skips_invalid_vectors_and_breaks_ties_by_lowest_id(
    odd_results,
):
    actual = sorted(row[:4] for row in odd_results[queries.nearest_embeddings])
    assert actual == [
        (0, 1, -7, 2.0),
        (0, 2, 20, 2.0),
        (20, 1, -7, 5.0),
        (20, 2, 0, 2.0),
    ]


def test_empty_tables_return_empty_results(spark, tmp_path):
    assert run_queries(spark, tmp_path, 0) == dict.fromkeys(QUERIES, [])
