import html
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableguard.llm.html_blocks import LineRole, extract_page_lines
from tableguard.llm.html_extraction import (
    longest_common_subsequence,
    extract_main_text,
    find_nearest_siblings,
)
from tableguard.llm.queries import page_texts
from tests.llm.corpus import prose, table

PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(section, text):
    """Build a page with no semantic markup to distinguish its template from its content."""
    lines = [
        f"Welcome to {section}",
        *text.split("\n"),
        f"All about {section}",
        "Goodbye",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def collect_page_texts(spark, rows, schema=PAGE_SCHEMA):
    result = extract_main_text(table(spark, rows, schema)).collect()
    assert all(row.n_chars == len(row.text) for row in result)
    return Counter((row.page_id, row.text) for row in result)


@pytest.mark.parametrize(
    "page, content",
    [
        ("<p>a &amp;lt; <b>b</b>c&#233;\n\t d</p>e<br>f", ["a &lt; bcé d", "e", "f"]),
        (
            '<title>t</title><script>"</p>"</script><STYLE>p{}</STYLE><!-- <p>x -->y',
            ["y"],
        ),
        (
            '<p title="a > b">1 < 2</p><p hidden>x<p style="display: none">y<p>z',
            ["1 < 2", "z"],
        ),
        ("<nav><ul><li>a<li>b</nav><aside>c</aside><form>d</form>e<footer>f", ["e"]),
        (
            "<header><h1>a</h1></header><article><header><h1>b</h1>by c</header>d",
            ["b", "d"],
        ),
        (
            "<div class='top ad'>a</div><div id=comments><p>b</div><div class=read>c",
            ["c"],
        ),
        ('<div class="has-sidebar">a<span class="share">b</span></i></div>', ["a"]),
        (
            "<div><a>Home</a> | <a>News</a></div><p>See <a>this</a> too",
            ["See this too"],
        ),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";<p", ["�"]),
    ],
    ids=range(10),
)
def test_parses_markup_like_a_browser(page, content):
    assert [
        text for text, role in extract_page_lines(page) if role != LineRole.FURNITURE
    ] == content


@pytest.mark.parametrize("wrapper", ["<form id=page>", "<div class=page-sidebar-wrap>"])
def test_extracts_article_from_boilerplate_like_wrapper(wrapper):
    article = (
        "<h1>Title</h1><p>First<div id=comments><article>Reply</article></div><p>Last"
    )
    page = (
        f"Skip{wrapper}<article>Teaser</article><article>{article}</article><aside>More"
    )
    content = [
        text for text, role in extract_page_lines(page) if role != LineRole.FURNITURE
    ]
    assert content == ["Title", "First", "Last"]


@pytest.mark.parametrize(
    "page, content",
    [
        (
            "<div class=sidebar><article><h1>Teaser</h1></article></div>The story",
            ["The story"],
        ),
        ("<div id=comments><article><h3>Reader</h3><p>A reply</article></div>", []),
    ],
)
def test_excludes_boilerplate_articles(page, content):
    assert [
        text for text, role in extract_page_lines(page) if role != LineRole.FURNITURE
    ] == content


@pytest.mark.parametrize(
    "piece",
    ["<", "<a b='", "<div>", "<!--", "</b>", "<p><b>", "<a =  ", "<article><h1>"],
)
def test_malformed_markup_parses_in_subquadratic_time(piece):
    assert len(extract_page_lines(piece * 100_000)) <= 1


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    lengths = Counter()
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            matched = lengths[i - 1, j - 1] + (left_item == right_item)
            lengths[i, j] = max(matched, lengths[i - 1, j], lengths[i, j - 1])
    positions = longest_common_subsequence(np.array(left, int), np.array(right, int))
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[pos] in right_iter for pos in positions
    )
    assert len(positions) == lengths[len(left) - 1, len(right) - 1]


def test_siblings_are_independent_of_range_partitioning(spark, configured):
    rng = random.Random(1)
    keys = {(rng.choice("hhhi"), "".join(rng.choices("ab/", k=6))) for _ in range(200)}
    keys = sorted(keys | {("alone", "/")})
    rows = [(*key, [idx]) for idx, key in enumerate(keys)]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        paths_df = table(spark, rows, "host string, path string, outline array<long>")
        actual = {
            (row.host, row.path): row.siblings
            for row in find_nearest_siblings(paths_df).collect()
        }
    for idx, (host, path) in enumerate(keys):
        sibling_indices = (idx + offset for offset in (-1, 1, -2, 2))
        sibling_indices = [
            n for n in sibling_indices if 0 <= n < len(keys) and keys[n][0] == host
        ]
        sibling_indices.sort(
            key=lambda n: -len(os.path.commonprefix([path, keys[n][1]]))
        )
        assert actual[host, path] == [[n] for n in sibling_indices]


def test_sibling_diff_removes_templates_without_semantic_markup(spark):
    sections = ["news", "news", "news", "shop", "shop"]
    rows = [
        (
            n,
            f"https://Site.example/{section}/{n}?page={n}",
            make_non_semantic_page(section, prose(n, 30)),
        )
        for n, section in enumerate(sections)
    ]
    duplicates = [(5, "http://www.site.example/news/1/print", rows[1][2]), rows[0]]
    other_host_row = (
        6,
        "https://other.example/news/6",
        make_non_semantic_page("news", "Alone"),
    )
    expected = Counter((n, prose(n, 30)) for n in (0, 0, 1, 2, 3, 4))
    expected.update(
        [(5, prose(1, 30)), (6, "Welcome to news\nAlone\nAll about news\nGoodbye")]
    )
    assert collect_page_texts(spark, [*rows, *duplicates, other_host_row]) == expected


def test_keeps_shared_prose_in_articles_and_handles_edge_case_rows(spark):
    def make_page(unique_text):
        return f"<p>Outside {unique_text}</p><article><p>Quoted</p><p>{unique_text}</p><div>Print</div></article>"

    long_text = prose(1, 200_000)
    rows = [
        (1, "http://a.example/1", make_page("One")),
        (2, "http://a.example/2", make_page("Two 😀")),
    ]
    rows += [
        (3, "http://a.example/3", None),
        (4, None, "Bare"),
        (None, "not a url", ""),
    ]
    rows += [(5, "http://a.example/5", "<p>" + long_text.replace("\n", "<p>"))]
    expected = [(1, "Quoted\nOne"), (2, "Quoted\nTwo 😀"), (3, ""), (4, "Bare")]
    expected += [(None, ""), (5, long_text)]
    conflicting_schema = f"{PAGE_SCHEMA}, text string, host string"
    assert collect_page_texts(
        spark, [(*row, "x", "y") for row in rows], conflicting_schema
    ) == Counter(expected)


def test_keeps_content_when_class_or_id_only_contains_boilerplate_keyword(spark):
    story = "<h1>Title</h1><p>Body of the story"
    pages = [
        f'<article class="post comments-open">{story}</article>',
        '<article><h1>Title</h1><section id="social-security"><p>Body of the story</section>',
        '<article><h2 id="related-work">Title</h2><div class="css-1ad9x">Body of the story</div>',
        f'<form><div id="content">{story}</div><input><button>Go</button></form>',
        f"<div>{story}</div><article><h3>Teaser</h3></article>",
        f"<article><header>{story}</header></article>",
        f"Skip<div class=content-sidebar-wrap><article>{story}</article><aside>More",
        f'<div class="cookie-bar">OK?</div>{story}<div id="comment-12">Hi</div><p id=site_footer>',
    ]
    actual = collect_page_texts(
        spark, [(page_id, None, page) for page_id, page in enumerate(pages)]
    )
    assert actual == Counter(
        (page_id, "Title\nBody of the story") for page_id in range(len(pages))
    )


def test_alignment_removes_notices_from_main_content_and_preserves_print_views(spark):
    notices = "<p>We use cookies.</p><p>Copyright Example</p>"
    rows = [
        (n, f"a.example/{n}", f"<main><p>{prose(n, 9)}</p>{notices}</main>")
        for n in range(3)
    ]
    rows += [
        (n, f"b.example/{n}", f"<article><p>{prose(n, 9)}</p>{notices}")
        for n in range(3, 6)
    ]
    rows += [
        (n, f"c.example/index.php?id={n}", make_non_semantic_page("php", prose(n, 9)))
        for n in range(6, 9)
    ]
    expected = [(n, prose(n, 9)) for n in range(9)]
    for views, path in ((3, "story"), (4, "story/print")):
        lines = ["Title", prose(9, 9), f"Seen {views} times"]
        rows.append(
            (9, f"d.example/{path}", "<h1>{}</h1><div>{}</div><div>{}".format(*lines))
        )
        expected.append((9, "\n".join(lines)))
    assert collect_page_texts(spark, rows) == Counter(expected)


def test_keeps_headline_shared_by_article_series(spark):
    rows = [
        (n, f"a.example/{n}", f"<article><h1>Digest</h1><p>{prose(n, 9)}")
        for n in range(4)
    ]
    assert collect_page_texts(spark, rows) == Counter(
        (n, f"Digest\n{prose(n, 9)}") for n in range(4)
    )


def reference_remove_template(pages):
    """Align each ``(host, path)`` page with its siblings and drop shared lines. Assumes unique lines per page."""

    def get_lcs_lines(page_lines, sibling_lines):
        dp_row = [[] for _ in range(len(sibling_lines) + 1)]
        for line in page_lines:
            prev_row, dp_row = dp_row, [[]]
            for j, sibling_line in enumerate(sibling_lines):
                matched = prev_row[j] + [line] * (line == sibling_line)
                dp_row.append(max(matched, prev_row[j + 1], dp_row[j], key=len))
        return set(dp_row[-1])

    for (host, path), lines in pages.items():
        paths = sorted(
            other_path for other_host, other_path in pages if other_host == host
        )
        sibling_indices = (paths.index(path) + offset for offset in (-1, 1, -2, 2))
        siblings = [paths[idx] for idx in sibling_indices if 0 <= idx < len(paths)]
        siblings.sort(key=lambda sibling: -len(os.path.commonprefix([path, sibling])))
        alignments = (
            get_lcs_lines(lines, pages[host, sibling]) for sibling in siblings
        )
        template_candidates = [
            lcs for lcs in alignments if len("".join(lcs)) < 0.85 * len("".join(lines))
        ][:2]
        template_lines = (
            set.intersection(*template_candidates) if template_candidates else ()
        )
        yield f"{host}{path}", "\n".join(
            line for line in lines if line not in template_lines
        )


def test_query_matches_reference_on_non_semantic_markup(spark, tmp_path):
    rng, pages, stories = random.Random(4), {}, {}
    for idx in range(300):
        host = f"{rng.choice('aaabcdefgh')}.example"
        section = rng.choice(["news", "shop"])
        story = prose(rng.randrange(200), 40).split("\n")
        story[2:2] = ["A much quoted saying."] * (rng.random() < 0.1)
        key = host, f"/{section}/{idx}"
        pages[key] = [f"Welcome to {host}", f"All about {section}", *story, "Goodbye"]
        stories["".join(key)] = "\n".join(story)
    rows = [(0, "".join(key), "<p>".join(["", *lines])) for key, lines in pages.items()]
    table(spark, rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    actual = {row.url: row.text for row in page_texts(spark, str(tmp_path)).collect()}
    assert actual == dict(reference_remove_template(pages))
    assert sum(actual[url] == story for url, story in stories.items()) >= 295


def test_empty_input(spark):
    assert not collect_page_texts(spark, [])


def test_query_returns_exact_article_text(spark, sample):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = spark.read.parquet(f"{sample}/pages.parquet").collect()
    actual = {row.page_id: row.text for row in page_texts(spark, sample).collect()}
    assert actual == {page.page_id: extract_article_text(page.html) for page in pages}
