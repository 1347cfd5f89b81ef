"""Main text of web pages by text density.

A streaming parser turns a page into lines, one per block of text, and notes
how many tags each line took. The ratio of text to tags, smoothed along the
page, is high over the article and low over menus and link lists. Lines above
the threshold between the two clusters mark the content region: the smallest
element that holds all of them, or the whole article or main element around it.
Everything in that region is kept, headings and short paragraphs too, except elements that say they are something else
(menus, notices, adverts, forms, comments).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
NEVER_TEXT = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title video audio".split()
)
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Class names and ids of elements that are not part of the article.
BOILERPLATE = re.compile(
    r"(?:(?:site|page|main|top|global|reader|user|post|article|blog)[-_]?)?"
    r"(?:ads?|advert\w*|adslot|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disclaimer|disqus|footer|gdpr|header|hidden|login|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|notification|pagination|paywall|popup|privacy|promo\w*|recommended|related|replies|respond|search|shar(?:e|ing)|side-?bar|"
    r"signup|skip|social|sponsor\w*|subscri\w+|toolbar|widget)(?:[-_].*|\d*)?",
    re.IGNORECASE,
)
#: Ids of sections in an article that are not part of it. Others name what a section is about, whatever the word.
EMBEDDED = re.compile(
    r"(?:(?:reader|user|post|article)[-_]?)?(?:comments?|commentlist|disqus(?:_thread)?|replies|respond|recommended|related(?:[-_](?:posts|articles|links))?|newsletter|share|side-?bar)",
    re.IGNORECASE,
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
SMOOTHING = 1.5


class PageLines(HTMLParser):
    """Collects a page's lines: text, share of it in links, tags, and the elements around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, int, bool]] = []
        self.articles: set[int] = set()
        self.elements = self.tags = self.link_chars = self.links = self.skipped = 0
        self.parts: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.close_implied(tag)
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        self.tags += 1
        self.links += tag == "a"
        if tag in VOID or tag in ("p", "li", "a"):
            if tag in ("p", "li") and self.is_boilerplate(tag, attrs):
                self.push(tag, True)
            return
        if tag in BLOCKS or tag in NEVER_TEXT or attrs:
            self.push(tag, self.is_boilerplate(tag, attrs))

    def close_implied(self, tag: str) -> None:
        """A paragraph ends where the next block begins, a list item where the next one does, with or without an end tag."""
        for depth in range(len(self.open) - 1, -1, -1):
            other = self.open[depth][0]
            if other == "p" or other == tag == "li":
                self.leave(depth)
            elif other in BLOCKS:
                break

    def leave(self, depth: int) -> None:
        self.skipped -= sum(skip for _, _, skip in self.open[depth:])
        del self.open[depth:]

    def push(self, tag: str, skip: bool) -> None:
        self.elements += 1
        self.open.append((tag, self.elements, skip))
        if tag in ("article", "main"):
            self.articles.add(self.elements)
        self.skipped += skip

    def is_boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in NEVER_TEXT:
            return True
        if tag in ("html", "body", "article", "main"):
            return tag == "article" and any(k == "class" and re.search(r"\bcomment", v or "", re.IGNORECASE) for k, v in attrs)
        in_article = any(t in ("article", "main") for t, _, _ in self.open)
        if tag == "header":
            return not in_article
        for name, value in attrs:
            value = value or ""
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
                return True
            if name == "style" and re.search(r"display\s*:\s*none", value, re.IGNORECASE):
                return True
            if name == "id" and in_article and (tag in HEADINGS or tag == "section"):
                if tag == "section" and EMBEDDED.fullmatch(value):
                    return True
            elif name in ("class", "id") and any(map(BOILERPLATE.fullmatch, value.split())):
                return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("td", "th"):
            self.parts.append(" ")
        self.links = max(0, self.links - (tag == "a"))
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.leave(depth)
                break
            if tag not in BLOCKS and self.open[depth][0] in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data.strip())

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.link_chars, self.tags + 1, tuple(e for _, e, _ in self.open)))
            self.tags = 0
        self.parts, self.link_chars = [], 0


def content_lines(html: str) -> list[str]:
    """The lines of the main text, in page order."""
    parser = PageLines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return []
    plain = np.array([max(0, len(text) - linked) for text, linked, _, _ in lines], float)
    chosen = dense(plain / np.array([tags for _, _, tags, _ in lines], float))
    around = [set(lines[i][3]) for i in np.flatnonzero(chosen & (plain > 0))]
    shared = set.intersection(*around) if around else set()
    region = min(shared & parser.articles, default=max(shared, default=None))  # numbered from the outside inwards
    inside = [line for line in lines if region is None or region in line[3]]
    if region in parser.articles:
        return [line[0] for line in inside]  # lists of links in an article are references
    linked = [2 * part > len(text) for text, part, _, _ in inside] + [False] * 2
    menu = [linked[i] and any(all(linked[k] for k in range(max(0, j), j + 3)) for j in range(i - 2, i + 1) if j >= 0) for i in range(len(inside))]
    return [line[0] for line, skip in zip(inside, menu, strict=True) if not skip]


def dense(ratio: np.ndarray) -> np.ndarray:
    """Which lines have a ratio, their own or the smoothed one, in the upper of two clusters of smoothed ratios."""
    reach = np.arange(-4, 5)
    weight = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    smooth = np.convolve(ratio, weight, "full")[4:-4] / np.convolve(np.ones(len(ratio)), weight, "full")[4:-4]
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        centres = smooth[~upper].mean(), smooth[upper].mean()
        if centres == (low, high):
            break
        low, high = centres
    return upper | (ratio >= (low + high) / 2)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row; a null or empty page has an empty text."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(content_lines(html or "")) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {kind}, url string, text string, n_chars long")
