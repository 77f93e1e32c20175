import base64
import gzip
import hashlib
import itertools
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from tableguard.llm import warc
from tableguard.llm.capture_index import build_capture_index, loser_tree_merge
from tableguard.llm.queries import archived_pages
from tableguard.llm.urls import url_key
from tableguard.sources.scratch import materialize
from tests.llm.corpus import prose, table

PAGE_SCHEMA = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(itertools.chain(*runs))


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic inputs that mimic the start of a WARC record and an injected header.
    forged_record = "\r\n\r\nWARC/1.1\r\n\r\n\0é"
    injected_url = "http://a.example/ é\r\nWARC-Type: x"
    long_html = prose(1, 300_000)
    rows = [
        (1, "http://a.example/1", "same"),
        (7, injected_url, "same"),
        (None, None, "same"),
    ]
    rows += [
        (2, "u", None),
        (3, "u", ""),
        (4, "u", forged_record),
        (4, "u", forged_record),
        (-5, "u", long_html),
    ]
    pages_df = table(
        spark, [(*row, "x") for row in rows], f"{PAGE_SCHEMA}, digest string"
    ).coalesce(2)
    archives_df = warc.write_warc(pages_df, str(tmp_path / "a b%"), max_file_bytes=500)
    records = warc.resolve_revisits(materialize(warc.read_warc(archives_df))).collect()

    refers_to = {1: 7, None: 7, 2: 3}
    assert Counter(
        (row.page_id, row.payload_bytes, row.payload_digest, row.refers_to)
        for row in records
    ) == Counter(
        (n, len((h or "").encode()), digest(h), refers_to.get(n)) for n, _, h in rows
    )
    payloads = {
        row.page_id: bytes(row.payload)
        for row in records
        if row.record_type == "response"
    }
    assert payloads == {
        7: b"same",
        3: b"",
        4: forged_record.encode(),
        -5: long_html.encode(),
    }
    assert archives_df.count() > 2
    for row in records:
        gzip_member = Path(row.path.removeprefix("file:")).read_bytes()[row.offset :][
            : row.length
        ]
        assert row.record_id.encode() in gzip.decompress(gzip_member)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGE_SCHEMA,
    )
    captured_at = timestamp_micros(col("page_id") * 1_000_001)
    records_df = warc.read_warc(
        warc.write_warc(pages_df, str(tmp_path), captured_at, min_revisit_bytes=3)
    )
    actual = records_df.select(unix_micros("captured_at"), "record_type").collect()
    assert dict(actual) == {
        n * 1_000_001: "revisit" if n == 3 else "response" for n in (1, 2, 3, 4)
    }


def test_reads_third_party_archives_and_raises_on_truncation(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record) * 2)
    # Intentionally truncated.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-9])
    records = warc.read_warc(warc.find_archives(spark, f"{tmp_path}/whole*")).collect()
    assert [(row.record_type, bytes(row.payload)) for row in records] == [
        ("resource", b"hi")
    ] * 2
    with pytest.raises(PythonException, match="ends inside"):
        warc.read_warc(warc.find_archives(spark, f"{tmp_path}/cut*")).collect()


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "HTTPS://user@www.Example.org:443/A/?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        None: "",
    }
    urls_df = table(spark, [(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected


def test_capture_index_is_sorted_across_ranges_with_skewed_url(spark):
    rng = random.Random(2)
    start = datetime(2020, 1, 1, tzinfo=timezone.utc)
    urls = (
        ["http://hot.example/"] * 20
        + [f"http://{n}.example/é" for n in range(20)]
        + [None]
    )
    timestamps = [start + timedelta(hours=hours) for hours in range(50)] + [None]
    rows = [
        (rng.choice(urls), rng.choice(timestamps), str(n), "p", n, "x")
        for n in range(900)
    ]
    rows += rows[:5]
    schema = (
        "url string, captured_at timestamp, record_id string, path string, offset long"
    )
    records_df = table(spark, rows, f"{schema}, position string").repartition(7)
    index_rows = (
        build_capture_index(records_df, range_rows=60).orderBy("position").collect()
    )
    assert [row.position for row in index_rows] == list(range(1, len(rows) + 1))
    assert Counter(row.offset for row in index_rows) == Counter(row[4] for row in rows)
    sort_keys = [(row.url_key, row.captured_at or datetime.min) for row in index_rows]
    assert sort_keys == sorted(sort_keys)


def test_empty_input_returns_empty_index(spark, tmp_path):
    archives_df = warc.write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert (
        build_capture_index(
            warc.resolve_revisits(warc.read_warc(archives_df))
        ).collect()
        == []
    )


def test_archived_pages_query_round_trips_every_page(spark, sample):
    pages = spark.read.parquet(f"{sample}/pages.parquet").collect()
    actual_df = archived_pages(spark, sample).select(
        "page_id", "payload_bytes", "payload_digest"
    )
    expected = [
        (page.page_id, len(page.html.encode()), digest(page.html)) for page in pages
    ]
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_archived_pages_query_revisits_match_brute_force(spark, tmp_path):
    rng = random.Random(7)
    payloads = [None, "", *["<p>common"] * 20, *(f"<p>é{n}" for n in range(40))]
    pages = {
        page_id: rng.choice(payloads) for page_id in rng.sample(range(-500, 500), 150)
    }
    rows = [
        (page_id, f"http://example.org/{page_id % 9}", html)
        for page_id, html in pages.items()
    ]
    table(spark, rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")

    def build_expected_record(page_id, html):
        canonical_id = max(
            other_id
            for other_id, other_html in pages.items()
            if (other_html or "") == html
        )
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        return page_id, len(html.encode()), digest(html), *type_and_reference

    actual = sorted(row[:5] for row in archived_pages(spark, str(tmp_path)).collect())
    assert actual == sorted(
        build_expected_record(page_id, html or "") for page_id, html in pages.items()
    )
