from collections import Counter, defaultdict

import duckdb

from tableguard.jobs import equivalent_sql
from tableguard.llm.line_dedup import drop_common_lines
from tableguard.llm.queries import deduplicated_lines
from tests.llm.corpus import ascii_lower, prose, plan_uses_python, table

BANNER = "Subscribe to our weekly letter"


def reference_dedup_lines(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def test_edge_case_rows_match_reference(spark):
    rows = [
        (1, f"{BANNER}\nown line\n \t{BANNER.upper()}\r\n"),
        (2, BANNER),
        (2, BANNER),
        (2, f"another text under the same id\n{BANNER}"),
        (9, f"{BANNER}\n{BANNER}"),
        (None, f"\n\n{BANNER}"),
        (3, None),
        (4, ""),
        (5, "\n".join([BANNER, prose(5, 3)] * 20_000)),
        # Length is measured in code points, not bytes, and case folding is ASCII-only.
        *(
            (doc_id, "é" * 19 + "\n" + "É" * doc_id + "é" * (30 - doc_id))
            for doc_id in (6, 7, 8)
        ),
        *((doc_id, "only two documents hold this line\n" * 3) for doc_id in (10, 11)),
        *(
            (-doc_id, "😀" * 20 + "\n\xa0" + BANNER[: 20 + doc_id])
            for doc_id in (1, 2, 3)
        ),
    ]
    deduped_df = drop_common_lines(table(spark, rows))
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        reference_dedup_lines(rows)
    )
    assert not plan_uses_python(deduped_df)


def test_preserves_extra_columns_with_conflicting_names(spark):
    schema = (
        "doc_id long, text string, dropped string, row int, `a.b` int, N_LINES string"
    )
    docs_df = table(
        spark, [(n, BANNER, "mine", 7, 8, "stale") for n in range(3)], schema
    )
    assert tuple(drop_common_lines(docs_df).orderBy("doc_id").first()) == (
        0,
        "",
        "mine",
        7,
        8,
        1,
        1,
    )


def test_empty_input(spark):
    assert drop_common_lines(table(spark, [])).collect() == []


def test_query_matches_equivalent_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = conn.sql(equivalent_sql(deduplicated_lines)).fetchall()
    assert sorted(map(tuple, deduplicated_lines(spark, sample).collect())) == sorted(
        expected
    )
    assert any(n_dropped for _, _, n_dropped, _ in expected)
