"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block element becomes a line; what can never
belong to an article (menus, forms, scripts, sidebars, notices and the like)
leaves a gap of empty lines, unless it stands between paragraphs of one block.
Text lengths are summed over a sliding window of lines. The sum surges where
running text begins and dives to nothing where it ends; the text between such
points is a stretch. If the page marks its article, all stretches in it are
kept. Otherwise the stretch with most text outside links is the article, with
its neighbours of comparable weight.

Defined cases: a null, empty or text-free page gives an empty text. Unclosed
elements end with the element around them. Rows repeat as they come; input
columns other than those asked for are ignored.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Lines whose text lengths are summed.
WINDOW = 3
#: A stretch of an unmarked page is part of the article from this share of the heaviest stretch's weight on.
NEIGHBOUR_SHARE = 0.25

#: Elements whose content is not text of the page.
_RAW = "script|style|noscript|template|textarea|title|iframe|svg|select|object|canvas|audio|video|xmp"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>(?:.*?</(?P=raw)\s*>|.*\Z)|<!\[CDATA\[(?P<data>.*?)\]\]>"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attrs>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>|</?[a-z!?][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
#: Elements around menus, footers, sidebars and forms. A header is one only outside the article.
_ASIDE = frozenset(("nav", "footer", "aside", "form", "menu", "dialog", "button", "head"))
_ARTICLE = frozenset(("article", "main"))
#: Elements within a line of text; all others begin a new line.
_INLINE = frozenset((
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "rb", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
))
#: Elements that are parts of a block of text; others, such as div, section or td, hold blocks.
_PARTS = frozenset((
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "figure", "figcaption", "picture",
))
_WITHIN = _PARTS | _INLINE
_VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
#: Words in a class, id or role that mark an element as no part of an article. After has-, no- or with- they describe a layout.
_ASIDE_WORDS = re.compile(
    r"(?:class|id|role|aria-label)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?<!\bhas[-_])(?<!\bno[-_])(?<!\bwith[-_])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|"
    r"popup|modal|newsletter|subscribe|subscription|signup|login|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side-bar|footer|masthead|topbar|"
    r"comments?|comment-?list|disqus|replies|respond|share|sharing|social|related|recommended|widgets?|pagination|pager|search|complementary|contentinfo)(?![a-z])",
    re.I,
)

#: Words of reader comments, which are no part of an article however long they are.
_COMMENT_WORDS = re.compile(r"(?:class|id|role|aria-label)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?:comments?|comment-?list|disqus|replies|respond)(?![a-z])", re.I)
#: Elements inside an article that look like asides, but hold more than this share of its text together, are its layout.
LAYOUT_SHARE = 0.5


def _without_asides(lines: list[str], plain: list[int], marked: list[int], doubts: list[tuple[str, ...]]) -> None:
    """Empty the lines inside an article that lie in asides; ``doubts`` has for each line the marks of the doubtful elements around it."""
    total, held = sum(n for n, m in zip(plain, marked) if m), {}
    for n, around in zip(plain, doubts):
        for mark in set(around):
            held[mark] = held.get(mark, 0) + n
    for i, around in enumerate(doubts):
        if any(held[mark] <= LAYOUT_SHARE * total for mark in around):
            lines[i], plain[i], marked[i] = "", 0, 0


def page_lines(page: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(text, characters outside links, mark) of each line of a page.

    The mark is 2 inside an article, 1 inside an article within an element that looks like an aside, and 0 elsewhere.
    """
    lines: list[str] = []
    plain: list[int] = []
    marked: list[int] = []
    parts: list[str] = []
    open_tags: list[tuple[str, int]] = []  # name; 1: no part of an article, 2: article, 3: article within an aside, 4: doubtful part of an article, 0: none of these
    around: list[int] = []  # asides open around each article of kind 3
    doubts: list[tuple[str, ...]] = []
    doubtful: tuple[str, ...] = ()  # attributes of the elements of kind 4 that are open: asides or layout of an article
    aside = article = links = linked = at = 0
    removed = crossed = False  # since the last text: whether an aside was left out, and whether a block began or ended

    def end_line() -> None:
        nonlocal linked, removed, crossed
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            while removed and not crossed and lines and not lines[-1]:
                for column in (lines, plain, marked, doubts):
                    column.pop()
            removed = crossed = False
        lines.append(text)
        plain.append(max(0, len(text) - linked))
        marked.append(1 if around else 2 * (article > 0))
        doubts.append(doubtful)
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not aside:
            parts.append(text)
            linked += len(text) * (links > 0)

    for tag in _TAG.finditer(page):
        take(page[at : tag.start()])
        at = tag.end()
        if tag["data"]:
            take(html.escape(tag["data"]))
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in _INLINE and (parts or not aside):
            end_line()
        if name in _VOID:
            continue
        if not tag["end"]:
            kind = 2 if name in _ARTICLE else int(name in _ASIDE or (name == "header" and not (article or around)) or bool(tag["attrs"] and name not in ("html", "body") and _ASIDE_WORDS.search(tag["attrs"])))
            if kind == 1 and not aside and (article or around) and name not in _ASIDE and not _COMMENT_WORDS.search(tag["attrs"]):
                parts and end_line()
                kind, doubtful = 4, (*doubtful, tag["attrs"])
            if kind == 2 and aside:
                if any(k == 1 and n not in _ASIDE | {"header"} for n, k in open_tags):
                    kind = 3
                    around.append(aside)
                else:
                    while any(k == 1 for _, k in open_tags):  # an article ends a menu or header left open before it
                        open_tags.pop()
                aside = 0
            if kind == 1 and not aside:
                parts and end_line()
                removed = True
                lines += [""] * WINDOW
                plain += [0] * WINDOW
                marked += [0] * WINDOW
                doubts += [doubtful] * WINDOW
            open_tags.append((name, kind))
            aside, article, links = aside + (kind == 1), article + (kind == 2), links + (name == "a")
            crossed |= not aside and name not in _WITHIN
        elif any(n == name for n, _ in open_tags[::-1]):
            while True:
                closed, kind = open_tags.pop()
                aside, article, links = aside - (kind == 1), article - (kind == 2), links - (closed == "a")
                if kind == 3:
                    aside = around.pop()
                if kind == 4:
                    parts and end_line()
                    doubtful = doubtful[:-1]
                crossed |= not aside and kind != 1 and closed not in _WITHIN
                if closed == name:
                    break
    take(page[at:])
    end_line()
    _without_asides(lines, plain, marked, doubts)
    return lines, np.array(plain), np.array(marked)


def stretches(lengths: np.ndarray, window: int = WINDOW) -> list[tuple[int, int]]:
    """Line ranges between each surge and dive of the text lengths summed over ``window`` lines."""
    sums = np.convolve(lengths, np.ones(window, np.int64))[: len(lengths)]  # of a line and those before it
    on = np.concatenate([[0], (sums > 0).astype(np.int8), [0]])
    surges, dives = np.flatnonzero(np.diff(on) == 1), np.flatnonzero(np.diff(on) == -1)
    return list(zip(surges.tolist(), dives.tolist()))


def main_text(page: str | None, window: int = WINDOW) -> str:
    """The article of a page, its blocks joined by one space."""
    if not page:
        return ""
    lines, plain, marked = page_lines(page)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    # an article in what looks like an aside is a teaser or comment, unless the page has no other and less text around it
    level = 2 if lengths[marked == 2].any() else int(plain[marked == 1].sum() > plain[marked == 0].sum())
    inside = marked == level
    found = stretches(lengths * inside, window)
    if not level:
        weights = [int((plain * inside)[a:b].sum()) for a, b in found]
        least = max(weights, default=0) * NEIGHBOUR_SHARE
        found = [s for s, w in zip(found, weights) if w >= least and w]
    return " ".join([lines[i] for a, b in found for i in range(a, b) if lines[i] and inside[i]])


def extract_main_text(pages: DataFrame, keep: Sequence[str] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The columns ``keep`` of each page with its article as ``text`` and its length in code points as ``n_chars``."""
    source = pages.select(*[pages[c].alias(f"c{i}") for i, c in enumerate(keep)], pages[html_col].alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(keep))]
            columns = {f"c{i}": batch.column(i) for i in range(len(keep))}
            yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string()), "n_chars": pa.array(list(map(len, texts)), pa.int64())})

    kinds = [f"c{i} {source.schema[f'c{i}'].dataType.simpleString()}" for i in range(len(keep))]
    out = source.mapInArrow(run, ", ".join([*kinds, "text string", "n_chars bigint"]))
    return out.toDF(*keep, "text", "n_chars")
