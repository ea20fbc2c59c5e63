"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

The standard library's parser streams a page into lines, one per block of text. A line's ratio is
its characters per tag, excluding text in links and in elements marked as boilerplate, such as
menus and ads. The ratios are smoothed with a Gaussian kernel and split into two clusters at a
threshold. The upper cluster marks the content, and its containing element defines the content
region, so that headings and short paragraphs inside an article are not lost.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from musterbook.llm.columns import sanitize_utf8
from musterbook.llm.workspace import ship_package

SIGMA = 1.0
# Minimum share of the content cluster's text that an element must contain to be the article.
_REGION_SHARE = 0.85
_PARSER_CHUNK_CHARS = 1 << 16

# HTML elements grouped by how they are handled.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply search share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Map each ``page_id, url, html`` row to ``page_id, url, text, n_chars`` without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. A null or empty page, or one without content, gives empty text.
    Malformed HTML is parsed on a best-effort basis. Null and duplicate ids and URLs pass through.
    """
    ship_package(pages.sparkSession)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract_page_text(html.as_py(), sigma) for html in batch["text"]]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    raw_pages = pages.select("page_id", "url", sanitize_utf8("html").alias("text"))
    extracted = raw_pages.mapInArrow(extract_batches, raw_pages.schema.toNullable())
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, sigma: float = SIGMA) -> str:
    """Return the text of a page's content blocks in document order."""
    lines = _LineParser().read(html)
    _unmark_content_wrapper(lines)
    if not any(line.weight for line in lines):
        return ""
    ratios = np.log1p([line.weight / max(line.tags, 1) for line in lines])
    smoothed = gaussian_smooth(ratios, sigma)
    # Smoothing fills gaps within an article, but must not suppress a single-line article.
    dense_mask = np.maximum(smoothed, ratios) >= find_split_threshold(smoothed)
    region = _find_content_region(
        [line for line, is_dense in zip(lines, dense_mask) if is_dense and line.weight]
    )
    content_indices = [
        i for i, line in enumerate(lines) if region.holds(line.parent) and line.is_prose
    ]
    if region.tag in ("", "html", "body"):
        # The article has no container of its own, so trim to the first and last dense lines.
        dense_indices = [i for i in content_indices if dense_mask[i]] or [-1]
        content_indices = [
            i for i in content_indices if dense_indices[0] <= i <= dense_indices[-1]
        ]
    return "\n\n".join(
        lines[i].text for i in _include_preceding_headings(lines, content_indices)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Compute a Gaussian moving average, renormalizing the weights at the edges."""
    radius = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    smoothed = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return smoothed[radius:-radius]


def find_split_threshold(values: np.ndarray) -> float:
    """Return the midpoint between two cluster centroids, with the lower one fixed at zero."""
    descending = np.sort(values)[::-1]
    sizes = np.arange(1, len(values) + 1)
    means = np.cumsum(descending) / sizes
    return means[np.argmax(sizes * means**2)] / 2


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element, numbered in preorder; ``last`` is the highest number in its subtree."""

    tag: str
    parent: "_Element | None"
    number: int
    unseen: bool = False
    # The nearest enclosing element marked as boilerplate, which may be this element itself.
    furniture: "_Element | None" = None
    linked: bool = False
    in_article: bool = False
    in_heading: bool = False
    last: float = float("inf")

    def holds(self, other: "_Element") -> bool:
        return self.number <= other.number <= self.last


@dataclass(slots=True)
class _Line:
    """A block of text with its parent element and the number of tags since the previous line."""

    text: str
    parent: _Element
    tags: int
    unlinked_chars: int

    @property
    def weight(self) -> int:
        return 0 if self.parent.furniture else self.unlinked_chars

    @property
    def is_prose(self) -> bool:
        if self.parent.furniture:
            return False
        return self.parent.tag == "h1" or 3 * self.unlinked_chars >= len(self.text)


class _LineParser(HTMLParser):
    """Converts parser events into lines, tracking open elements without building a DOM tree."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._lines: list[_Line] = []
        self._current = self._block = _Element("", None, 0)
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._elements = self._tags = self._unlinked_chars = 0

    def read(self, html: str) -> list[_Line]:
        # Truncate numeric character references: eight digits already exceed the Unicode range,
        # and Python raises an error when parsing an integer with thousands of digits.
        html = _OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html)
        for start in range(0, len(html), _PARSER_CHUNK_CHARS):
            self.feed(html[start : start + _PARSER_CHUNK_CHARS])
        self.close()
        self._end_line()
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (
                tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ())
                and not self._hides_blocks()
            ):
                self._close_through(self._block.tag)
        self._tags += 1
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS:
            self._current = self._new_element(tag, dict(attrs))
            self._open[tag] += 1
            if tag in _BLOCK_TAGS:
                self._block = self._current

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        current = self._current
        if current.unseen or current.furniture is not self._block.furniture:
            return
        self._pieces.append(data)
        if not current.linked:
            self._unlinked_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def _hides_blocks(self) -> bool:
        return self._current.unseen and not self._block.unseen

    def _new_element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._current
        self._elements += 1
        is_article = tag in ("article", "main") or attrs.get("role") == "main"
        element = _Element(
            tag,
            parent,
            self._elements,
            unseen=parent.unseen
            or tag in _NON_TEXT_TAGS
            or bool(attrs and _is_hidden(attrs)),
            furniture=parent.furniture,
            linked=(parent.linked and not is_article)
            or (tag == "a" and "href" in attrs),
            in_article=parent.in_article or is_article,
            in_heading=parent.in_heading or tag in _HEADING_TAGS,
        )
        boilerplate_ancestor = parent.furniture
        if tag in _BOILERPLATE_TAGS or (attrs and _has_boilerplate_name(tag, attrs)):
            element.furniture = element
        elif boilerplate_ancestor and _is_wrapped_content(
            element, boilerplate_ancestor
        ):
            element.furniture = boilerplate_ancestor.parent.furniture
        return element

    def _close_through(self, tag: str) -> None:
        while True:
            closed = self._current
            if closed is self._block:
                self._end_line()
                self._block = closed.parent
                while self._block.parent and self._block.tag not in _BLOCK_TAGS:
                    self._block = self._block.parent
            self._current = closed.parent
            closed.last = self._elements
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            unlinked_chars = min(self._unlinked_chars, len(text))
            self._lines.append(_Line(text, self._block, self._tags, unlinked_chars))
            self._tags = 0
        self._pieces.clear()
        self._unlinked_chars = 0


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "") is not None
    )


def _has_boilerplate_name(tag: str, attrs: dict[str, str | None]) -> bool:
    # Names on page-level elements describe the layout, and a heading's id only repeats its text.
    if tag in ("html", "body", "main") or tag in _HEADING_TAGS:
        return False
    names = " ".join(attrs.get(key) or "" for key in ("class", "id", "role"))
    words = _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
    return any(word.lower() in _BOILERPLATE_WORDS for word in words)


def _is_wrapped_content(element: _Element, wrapper: _Element) -> bool:
    """Check for content in a boilerplate wrapper, such as a page-wide form or article header."""
    if element.tag == "main" or element.tag == "article":
        return element.tag == "main" or wrapper.tag in ("form", "header", "nav")
    return element.tag == "h1" and wrapper.in_article


def _unmark_content_wrapper(lines: list[_Line]) -> None:
    """Unmark a boilerplate element (e.g. ``sidebar-left``) that has the title and most of the text."""
    chars_by_wrapper: Counter[_Element | None] = Counter()
    for line in lines:
        chars_by_wrapper[line.parent.furniture] += line.unlinked_chars
    for wrapper, wrapper_chars in chars_by_wrapper.most_common(1):
        if not wrapper or 2 * wrapper_chars <= chars_by_wrapper.total():
            return
        if any(
            line.parent.tag == "h1" and wrapper.holds(line.parent) for line in lines
        ):
            for line in lines:
                if line.parent.furniture is wrapper:
                    line.parent.furniture = None


def _find_content_region(content_lines: list[_Line]) -> _Element:
    """Return the innermost container with nearly all of the content, or its enclosing article."""
    article_lines = [line for line in content_lines if line.parent.in_article]
    weights: Counter[_Element] = Counter()
    for line in article_lines or content_lines:
        weights[line.parent] += line.weight
    min_weight = _REGION_SHARE * sum(weights.values())
    for element in list(weights):
        while (element := element.parent) and element not in weights:
            weights[element] = 0
    innermost_first = sorted(weights, key=lambda element: -element.number)
    for element in innermost_first[:-1]:
        weights[element.parent] += weights[element]

    candidates = [
        element for element in innermost_first if weights[element] >= min_weight
    ]
    for tags in (("article",), ("main",), _CONTAINER_TAGS):
        for element in candidates:
            if element.tag in tags:
                return element
    return candidates[-1]


def _include_preceding_headings(lines: list[_Line], indices: list[int]) -> list[int]:
    """Prepend the indices of headings that directly precede the selected lines."""
    heading_start = content_start = indices[0] if indices else 0
    while (
        heading_start
        and lines[heading_start - 1].parent.in_heading
        and lines[heading_start - 1].weight
    ):
        heading_start -= 1
    has_title = indices and lines[content_start].parent.tag == "h1"
    return indices if has_title else [*range(heading_start, content_start), *indices]
