"""Split an HTML page into lines of text and classify each line by its enclosing markup."""

import html
import re
from enum import IntFlag
from typing import NamedTuple

# Tag names grouped by their role in the HTML content model.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p li dt dd td th pre blockquote caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body br center details dialog div dl fieldset figure footer form "
    "header hgroup hr html main menu nav ol section summary table tr ul".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in class, id and role attributes that mark boilerplate, and values that mark content.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_NAMES = set(
    "article article-body article-content articlebody content entry-content main main-content "
    "post post-body post-content story story-body".split()
)
# Layout words are ignored, and a name is boilerplate only if all its other words are boilerplate
# keywords: "cookie-bar" matches, but "social-security" does not.
_LAYOUT_KEYWORDS = set(
    "area bar block bottom box buttons container form global item left links list main page posts "
    "primary right secondary section site slot top unit wrap wrapper".split()
)

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class LineRole(IntFlag):
    """A line's role, inferred from markup alone.

    Boilerplate is ``FURNITURE``. Every other line has ``CONTENT`` set, and possibly more flags.
    """

    FURNITURE = 0
    CONTENT = 1
    # MARKED: inside an element marked as main content. ARTICLE: specifically in an ``article``.
    MARKED = 2
    ARTICLE = 4
    PROSE = 8
    HEADLINE = 16


class _ElementContext(NamedTuple):
    """The parser state inside an open element."""

    name: str = ""
    block: str = ""
    invisible: bool = False
    furniture: bool = False
    header: bool = False
    marked: bool = False
    article: bool = False
    link: bool = False


def extract_page_lines(page: str) -> list[tuple[str, LineRole]]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed.

    Any string is accepted. Unclosed elements end with their parent, and unmatched end tags are
    ignored.

    Some sites wrap the whole page in a form, or in an element named after its sidebar. So if no
    headline survives, the section containing the headline is parsed on its own, and is used instead
    of the full page if it yields more content.
    """
    lines = _read(page)
    if any(role & LineRole.HEADLINE for _, role in lines):
        return lines
    return max(lines, _read(_find_headline_section(page)), key=_content_length)


def _find_headline_section(page: str) -> str:
    """Return the HTML of the first article, or else form, with its own ``h1``; empty if none."""
    for container in ("article", "form"):
        open_offsets = []
        section_start = None
        section_end = len(page)
        for tag in _MARKUP_PATTERN.finditer(page):
            name = (tag["name"] or "").lower()
            if name == "h1" and open_offsets and section_start is None:
                section_start = open_offsets[-1]
            elif name == container and not tag["end"]:
                open_offsets.append(
                    tag.start() if container == "article" else tag.end()
                )
            elif (
                name == container
                and open_offsets
                and open_offsets.pop() == section_start
            ):
                section_end = tag.start()
                break
        if section_start is not None:
            return page[section_start:section_end]
    return ""


def _content_length(lines: list[tuple[str, LineRole]]) -> int:
    return sum(len(text) for text, role in lines if role != LineRole.FURNITURE)


def _read(page: str) -> list[tuple[str, LineRole]]:
    lines, fragments, stack, open_counts = [], [], [_ElementContext()], {}
    position = 0

    def close_element(name: str) -> None:
        while open_counts.get(name):
            closed_name = stack.pop().name
            open_counts[closed_name] -= 1
            if closed_name == name:
                break

    for tag in _MARKUP_PATTERN.finditer(page):
        if tag.start() > position and not stack[-1].invisible:
            fragments.append((page[position : tag.start()], stack[-1]))
        position = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if fragments and name in _BLOCK_TAGS:
            lines.append(_build_line(fragments))
            fragments = []
        if tag["end"]:
            close_element(name)
            continue
        while name in _IMPLICITLY_CLOSED_BY.get(stack[-1].block, ()):
            close_element(stack[-1].block)
        if name not in _VOID_TAGS and not tag["rest"].endswith("/"):
            stack.append(_build_child_context(stack[-1], name, tag["rest"]))
            open_counts[name] = open_counts.get(name, 0) + 1
    if not stack[-1].invisible:
        fragments.append((page[position:], stack[-1]))
    return [line for line in (*lines, _build_line(fragments)) if line[0]]


def _build_child_context(
    parent: _ElementContext, name: str, raw_attrs: str
) -> _ElementContext:
    identifiers, is_invisible = (), name in _INVISIBLE_TAGS
    if raw_attrs and name not in ("html", "body"):
        attrs = {
            match[0]: "".join(match[1:])
            for match in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
        }
        # Skip heading ids, which are anchors generated from the heading text.
        keys = ("class", "role", "itemprop", *(() if name in _HEADING_TAGS else ["id"]))
        identifiers = " ".join(attrs.get(key, "") for key in keys).split()
        is_invisible = (
            is_invisible
            or "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
    keyword_sets = [
        set(re.split(r"[-_\d]+", identifier)) - _LAYOUT_KEYWORDS - {""}
        for identifier in identifiers
    ]
    is_boilerplate = name in _BOILERPLATE_TAGS or any(
        words and words <= _BOILERPLATE_KEYWORDS for words in keyword_sets
    )
    return _ElementContext(
        name,
        name if name in _BLOCK_TAGS else parent.block,
        parent.invisible or bool(is_invisible),
        (parent.furniture or is_boilerplate) and name != "main",
        parent.header or name == "header" or {"header"} in keyword_sets,
        parent.marked
        or name in ("article", "main")
        or not _CONTENT_NAMES.isdisjoint(identifiers),
        parent.article or name == "article",
        parent.link or name == "a",
    )


def _build_line(fragments: list[tuple[str, _ElementContext]]) -> tuple[str, LineRole]:
    content = [fragment for fragment in fragments if not fragment[1].furniture]
    text = _normalize_text(content)
    if not text:
        return _normalize_text(fragments), LineRole.FURNITURE
    context = content[0][1]
    in_marked_prose = context.marked and context.block in _PROSE_TAGS
    link_chars = sum(
        len(fragment.strip()) for fragment, element in content if element.link
    )
    is_menu = 3 * link_chars > 2 * len(text) and context.block not in _HEADING_TAGS
    if (context.header or is_menu) and not in_marked_prose:
        return text, LineRole.FURNITURE
    return text, LineRole(
        LineRole.CONTENT
        + LineRole.MARKED * context.marked
        + LineRole.ARTICLE * context.article
        + LineRole.PROSE * (context.block in _PROSE_TAGS and not is_menu)
        + LineRole.HEADLINE * (context.block == "h1")
    )


def _normalize_text(fragments: list[tuple[str, _ElementContext]]) -> str:
    # Truncate numeric entities: Python rejects integers with thousands of digits, and eight digits
    # are already outside the Unicode range.
    decoded = (
        html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", fragment))
        for fragment, _ in fragments
    )
    return " ".join("".join(decoded).split())
