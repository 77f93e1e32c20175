"""Extract the main text of web pages by removing the template shared with their nearest siblings.

Pages on the same host with similar paths come from the same template. Each page is paired with the
sibling whose path is nearest to its own, their lines are aligned by longest common subsequence
(LCS), and the aligned lines are removed. Two articles may quote the same paragraph, but three in a
row rarely do, so prose must also align with the second nearest sibling. Inside an ``article``, it
must align with all siblings and lie before or after the page's headline and unique prose. A sibling
that shares nearly all content is a near-duplicate and is skipped.

Markup heuristics handle only what diffing cannot detect. Ads, menus and reader comments vary from
page to page, so they are removed when the markup identifies them.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    lead,
    least,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    pandas_udf,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from tableguard.llm.columns import or_empty
from tableguard.llm.html_blocks import LineRole, extract_page_lines
from tableguard.llm.urls import url_host, url_path, url_query
from tableguard.operators.joins import lookup_join
from tableguard.sources.scratch import materialize

# Siblings compared on each side of a page; also how many must share a prose line to remove it.
SIBLINGS_PER_SIDE = 2
# A sibling is a near-duplicate if it shares this fraction of a page's content. The lower threshold
# applies when it also shares the headline.
COPY_SHARE, COPY_SHARE_WITH_HEADLINE = 0.85, 0.5

# ``outline`` holds the hashes of all lines; ``lines`` holds the non-boilerplate lines with their
# positions in the outline.
_LINE_TYPE = pa.struct({"position": pa.int32(), "text": pa.string(), "role": pa.int8()})
_PARSED_PAGE_TYPE = pa.struct(
    {"outline": pa.list_(pa.int32()), "lines": pa.list_(_LINE_TYPE)}
)
_ARTICLE_PROSE = LineRole.ARTICLE | LineRole.PROSE


class _Line(NamedTuple):
    number: int
    position: int
    size: int
    role: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each row of ``pages``.

    ``text`` has one line per block of ``html``, in page order. It is empty if the HTML is null,
    empty or has no content. A page with no URL, or with no other page on its host, is classified by
    markup alone. If there is only one sibling, it is enough to remove a line, except for prose in
    an ``article``. Rows with the same host, path and query are never paired, so duplicate rows get
    the same text.

    Memory use is proportional to page size. Ids are passed through and may be null. Empty input
    returns no rows, and other columns are ignored.
    """
    url = col("url").cast("string")
    parse_udf = arrow_udf(_parse_pages, from_arrow_type(_PARSED_PAGE_TYPE))
    parsed = pages.select(
        "page_id",
        url,
        nullif(url_host(url), lit("")).alias("host"),
        concat(url_path(url), url_query(url)).alias("path"),
        parse_udf(or_empty("html").cast("binary")).alias("page"),
    )
    with_row_ids = parsed.select(
        "*", "page.*", monotonically_increasing_id().alias("row")
    )
    with_sizes = with_row_ids.withColumn(
        "sizes", transform("lines.text", lambda text: length(text))
    )
    parsed = materialize(with_sizes.drop("page"), compression="zstd")

    lines = col("lines")
    retained_indices = col("kept")
    retained_lines = coalesce(
        transform(retained_indices, lambda index: lines[index]), lines
    )
    extracted = lookup_join(
        parsed, materialize(_find_retained_lines(parsed)), "row"
    ).select("page_id", "url", array_join(retained_lines["text"], "\n").alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def find_nearest_siblings(paths: DataFrame) -> DataFrame:
    """Return the adjacent ``siblings`` in path order for each distinct ``host`` and ``path``.

    Siblings are the ``outline`` values of up to ``SIBLINGS_PER_SIDE`` rows on each side, ordered by
    longest shared path prefix, then by distance, with the preceding row first on ties. Paths are
    range-partitioned and only the rows at partition boundaries are sorted together, so no task
    sorts an entire host.
    """
    partitioned = paths.repartitionByRange("host", "path").withColumn(
        "range", spark_partition_id()
    )
    offsets = [
        sign * distance
        for distance in range(1, SIBLINGS_PER_SIDE + 1)
        for sign in (-1, 1)
    ]

    def add_siblings(df: DataFrame, window: WindowSpec) -> DataFrame:
        neighbors = (
            lead(struct("path", "outline"), offset).over(window) for offset in offsets
        )
        return df.withColumn("siblings", array_compact(array(*neighbors)))

    range_window = Window.partitionBy("host", "range").orderBy("path")
    row_number = F.row_number().over(range_window)
    range_size = count("*").over(Window.partitionBy("host", "range"))
    with_depth = materialize(partitioned).withColumn(
        "depth", least(row_number, range_size + 1 - row_number)
    )
    boundary_rows = with_depth.where(col("depth") <= 2 * SIBLINGS_PER_SIDE)
    is_boundary = col("depth") <= SIBLINGS_PER_SIDE
    with_siblings = add_siblings(with_depth, range_window).where(~is_boundary)
    with_siblings = with_siblings.union(
        add_siblings(boundary_rows, range_window.partitionBy("host")).where(is_boundary)
    )

    def add_sort_key(sibling: Column, index: Column) -> Column:
        outline = sibling["outline"].alias("outline")
        return struct(-_shared_prefix_length(sibling["path"]), index, outline)

    siblings = sort_array(transform("siblings", add_sort_key))["outline"]
    return with_siblings.select("host", "path", siblings.alias("siblings"))


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``.

    Uses Hirschberg's algorithm, which needs linear memory. Each step first strips items missing
    from the other side and the common prefix and suffix, which leaves nothing for most pages.
    """
    shared = set(left.tolist()) & set(right.tolist())
    positions = np.array(
        [i for i, item in enumerate(left.tolist()) if item in shared], np.int64
    )
    if len(positions) <= 1:
        return positions.tolist()
    left, right = left[positions], np.array(
        [item for item in right.tolist() if item in shared]
    )
    prefix_len = _matching_prefix_length(left, right)
    suffix_len = _matching_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    if prefix_len or suffix_len:
        middle = longest_common_subsequence(
            left[prefix_len : len(left) - suffix_len],
            right[prefix_len : len(right) - suffix_len],
        )
        indices = [
            *range(prefix_len),
            *(prefix_len + i for i in middle),
            *range(len(left) - suffix_len, len(left)),
        ]
    else:
        mid = len(left) // 2
        lengths = (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        split = int(lengths.argmax())
        second_half = longest_common_subsequence(left[mid:], right[split:])
        indices = [
            *longest_common_subsequence(left[:mid], right[:split]),
            *(mid + i for i in second_half),
        ]
    return positions[indices].tolist()


def _find_retained_lines(parsed: DataFrame) -> DataFrame:
    """Return the retained indices into ``lines`` as ``kept``, for each ``row`` that drops any."""
    pairable = parsed.where("host IS NOT NULL AND size(outline) > 0")
    paths = materialize(
        pairable.groupBy("host", "path").agg(F.min("outline").alias("outline"))
    )
    pages = parsed.select(
        "row", "host", "path", "outline", "lines.position", "sizes", "lines.role"
    )
    paired = lookup_join(pages, find_nearest_siblings(paths), ["path", "host"])
    subtract_udf = pandas_udf(
        _subtract_sibling_templates, "array<int>"
    ).asNondeterministic()
    retained_indices = subtract_udf(
        "outline", coalesce("siblings", array()), "position", "sizes", "role"
    )
    return paired.select("row", retained_indices.alias("kept")).where(
        "kept IS NOT NULL"
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    def parse_page(page: pa.Scalar) -> dict:
        lines = extract_page_lines(page.as_py().decode(errors="replace"))
        hashes = [
            xxhash.xxh32_intdigest(text.encode(), role) - 2**31 for text, role in lines
        ]
        content = [
            (position, text, role)
            for position, (text, role) in enumerate(lines)
            if role
        ]
        return {"outline": hashes, "lines": content}

    return pa.array(map(parse_page, pages), _PARSED_PAGE_TYPE)


def _subtract_sibling_templates(
    outlines: pd.Series,
    siblings: pd.Series,
    places: pd.Series,
    sizes: pd.Series,
    roles: pd.Series,
) -> pd.Series:
    def get_retained_indices(
        outline: np.ndarray, sibling_outlines: np.ndarray, *columns: np.ndarray
    ) -> list[int] | None:
        rows = zip(*(column.tolist() for column in columns))
        lines = [_Line(index, *row) for index, row in enumerate(rows)]
        retained = _select_main_content(
            _drop_shared_lines(lines, outline, sibling_outlines)
        )
        return (
            [line.number for line in retained] if len(retained) < len(lines) else None
        )

    return pd.Series(
        map(get_retained_indices, outlines, siblings, places, sizes, roles),
        dtype=object,
    )


def _drop_shared_lines(
    lines: list[_Line], outline: np.ndarray, siblings: np.ndarray
) -> list[_Line]:
    """Drop the template lines shared with the nearest siblings, ignoring near-duplicates."""
    shared_by_sibling = []
    for sibling in siblings:
        aligned = set(longest_common_subsequence(outline, sibling))
        shared = [line for line in lines if line.position in aligned]
        duplicate_threshold = (
            COPY_SHARE_WITH_HEADLINE if _has_headline(shared) else COPY_SHARE
        )
        if _size(shared) < duplicate_threshold * _size(lines):
            shared_by_sibling.append(set(shared))
        if shared_by_sibling and not shared_by_sibling[0]:
            break
    if not (shared_by_sibling and shared_by_sibling[0]):
        return lines

    shared_by_all = (
        set.intersection(*shared_by_sibling)
        if len(shared_by_sibling) >= SIBLINGS_PER_SIDE
        else set()
    )
    article_prose = [line for line in lines if _ARTICLE_PROSE in LineRole(line.role)]
    body_indices = [
        line.number
        for line in article_prose
        if line not in shared_by_all or line.role & LineRole.HEADLINE
    ]

    def is_template(line: _Line) -> bool:
        if _ARTICLE_PROSE in LineRole(line.role):
            return (
                bool(body_indices)
                and not body_indices[0] <= line.number <= body_indices[-1]
            )
        required_matches = SIBLINGS_PER_SIDE if line.role & LineRole.PROSE else 1
        return all(line in shared for shared in shared_by_sibling[:required_matches])

    return [line for line in lines if not is_template(line)]


def _select_main_content(lines: list[_Line]) -> list[_Line]:
    """Select the marked lines and headline, unless they are teasers beside an unmarked article."""
    marked = [line for line in lines if line.role & LineRole.MARKED]
    unmarked = [line for line in lines if not line.role & LineRole.MARKED]
    if not marked or _has_headline(marked):
        return marked or unmarked
    if _size(unmarked) > _size(marked) * (1 if _has_headline(unmarked) else 3):
        return [line for line in lines if not line.role & LineRole.ARTICLE]
    return [line for line in lines if line.role & (LineRole.MARKED | LineRole.HEADLINE)]


def _has_headline(lines: list[_Line]) -> bool:
    return any(line.role & LineRole.HEADLINE for line in lines)


def _size(lines: list[_Line]) -> int:
    return sum(line.size for line in lines)


def _shared_prefix_length(other_path: Column) -> Column:
    """Return the length of the common prefix of the ``path`` column and ``other_path``."""
    char_matches = zip_with(F.split("path", ""), F.split(other_path, ""), equal_null)
    return array_position(char_matches, False) - 1


def _matching_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] == right[:min_length], False).argmin())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row
