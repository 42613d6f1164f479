"""Main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote opens a value only after an equals sign; other attribute text ends where the next tag begins.
_ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^<>])*+"""
# Comments and programs, which may hold anything, even tags.
_PROGRAMS = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
_TAG = re.compile(rf"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})>|<[!?/][^<>]*>")
# Elements whose content is never text. One that is never closed hides nothing.
_HIDDEN = frozenset("button iframe noscript object select svg template textarea title".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements around an article rather than in it.
_AROUND = frozenset("nav footer aside form menu dialog".split())
_AROUND_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ad|ads|advert\w*|banner|breadcrumbs?|comment(?!ary)\w*|complementary|consent|cookies?|disqus|footer|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])""",
    re.IGNORECASE,
)
_ARTICLES = frozenset(["article", "main"])
_WHOLE_PAGE = _ARTICLES | {"html", "body"}
# Elements that hold paragraphs which belong together.
_CONTAINERS = frozenset("article center div main section td".split())

# Lines summed by the sliding window, and the share of the densest stretch's
# text that another stretch needs to count as part of the article.
WINDOW = 3
STRETCH_SHARE = 0.1


class _Page:
    """The tags of a page, where its elements end, and which of them hold the main text."""

    def __init__(self, page: str):
        self.tags = [(tag, bool(tag.group(1)), (tag.group(2) or "").lower()) for tag in _TAG.finditer(page)]
        self.ends: dict[int, int] = {}  # an element that is never closed has none, and hides nothing
        opened: dict[str, list[int]] = {}
        for i, (_, closing, name) in enumerate(self.tags):
            if not closing:
                opened.setdefault(name, []).append(i)
            elif opened.get(name):
                self.ends[opened[name].pop()] = i
        self._text, at, hidden_to = [0], 0, -1  # text before each tag
        for i, (tag, _, name) in enumerate(self.tags):
            self._text.append(self._text[-1] + (len(page[at : tag.start()].strip()) if i > hidden_to else 0))
            at = tag.end()
            if name in _HIDDEN:
                hidden_to = max(hidden_to, self.ends.get(i, -1))
        self._total = self._text[-1] + len(page[at:].strip())
        articles = [i for i, (_, closing, name) in enumerate(self.tags) if name in _ARTICLES and not closing]
        # Comments and teasers are often articles too.
        self.articles = [i for i in articles if not _AROUND_NAMES.search(self.tags[i][0].group(3) or "")] or articles
        covered = -1
        around = [i for i in self.ends if self._looks_around(i, 0)]
        ends = iter(sorted(around))
        nearest = next(ends, None)
        self._free = False  # whether an article stands outside all such elements
        for article in self.articles:
            while nearest is not None and nearest < article:
                covered = max(covered, self.ends[nearest])
                nearest = next(ends, None)
            self._free |= article > covered

    def _looks_around(self, i: int, in_article: int) -> bool:
        tag, closing, name = self.tags[i]
        if closing or not name or name in _VOID or name in _WHOLE_PAGE:
            return False
        return name in _AROUND or name == "header" and in_article < 1 or bool(_AROUND_NAMES.search(tag.group(3) or ""))

    def is_around(self, i: int, in_article: int) -> bool:
        """Whether an element stands around the main text; one that holds an article or most of the text does not."""
        if i not in self.ends or not self._looks_around(i, in_article):
            return False
        if self.tags[i][2] in _AROUND - {"form"}:
            return True
        end = self.ends[i]
        following = bisect_right(self.articles, i)
        if following < len(self.articles) and self.articles[following] < end:
            return False
        return self._free or 2 * (self._text[end + 1] - self._text[i + 1]) <= self._total


def _lines(page: str) -> tuple[list[str], list[int], list[int], set[int]]:
    """The text of each block in page order; what is stripped outside an article leaves ``WINDOW`` empty lines.

    Also each line's container, each container's parent (0 is the page), and the containers that are articles."""
    lines, parts = [], []
    parsed = _Page(page)
    holders, parents, articles, marked = [], [0], set(), set(parsed.articles)
    inside = [(len(parsed.tags), 0)]  # the end and number of each container around the current tag
    skipped_to, in_article, at = -1, 0, 0

    def end_block() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if line:
            lines.append(line)
            holders.append(inside[-1][1])

    for i, (tag, closing, name) in enumerate(parsed.tags):
        if i <= skipped_to:
            at = tag.end()
            continue
        parts.append(page[at : tag.start()])
        at = tag.end()
        if name in _HIDDEN:
            skipped_to = parsed.ends.get(i, i)
            continue
        if name == "br":
            parts.append(" ")
        elif name and name not in _INLINE:
            end_block()
            if name in _ARTICLES:
                in_article += -1 if closing else 1
        while inside[-1][0] <= i:
            inside.pop()
        if name in _CONTAINERS and i in parsed.ends:
            if i in marked:
                articles.add(len(parents))
            parents.append(inside[-1][1])
            inside.append((parsed.ends[i], len(parents) - 1))
        if parsed.is_around(i, in_article):
            skipped_to = parsed.ends[i]
            if in_article < 1:
                lines += [""] * WINDOW
                holders += [0] * WINDOW
    parts.append(page[at:])
    end_block()
    return lines, holders, parents, articles


def _belongs(lengths: np.ndarray, holders: list[int], parents: list[int], articles: set[int]) -> list[bool]:
    """For each container, whether it is in an article or beside the text whose lines have these ``lengths``."""
    held = [0] * len(parents)
    for length, holder in zip(lengths.tolist(), holders):
        held[holder] += length
    for i in range(len(parents) - 1, 0, -1):
        held[parents[i]] += held[i]
    own = max(i for i, length in enumerate(held) if 2 * length > held[0])  # the innermost, as inner ones come later
    found = [own == 0]
    for i in range(1, len(parents)):
        found.append(found[parents[i]] or i in articles or i == own or i == parents[own])
    return found


def main_text(page: str | None) -> str:
    """The text between surge and dive points of the distribution of text over lines.

    Where the sum over ``WINDOW`` lines rises from nothing, text surges;
    where it falls back to nothing, it dives. A stretch between the two is
    kept whole, unless it is short beside the longest one and shares neither
    an article nor a container with it."""
    lines, holders, parents, articles = _lines(_PROGRAMS.sub("", page or ""))
    lengths = np.array([len(line) for line in lines])
    if not lengths.sum():
        return ""
    sums = np.convolve(lengths, np.ones(WINDOW, int))  # sums[i] covers lines i - WINDOW + 1 to i
    changes = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]])))
    stretches = [(surge, dive - WINDOW + 1) for surge, dive in zip(changes[::2], changes[1::2])]
    totals = [lengths[surge:dive].sum() for surge, dive in stretches]
    surge, dive = stretches[int(np.argmax(totals))]
    belongs = _belongs(lengths[surge:dive], holders[surge:dive], parents, articles)
    kept = [
        lines[surge:dive]
        for (surge, dive), total in zip(stretches, totals)
        if total >= STRETCH_SHARE * max(totals) or any(belongs[holder] for holder in holders[surge:dive])
    ]
    return "\n".join(line for stretch in kept for line in stretch if line)


def page_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Main text of every page of ``pages``.

    Markup, scripts, forms and the elements around an article are stripped.
    Each remaining block is a line; text lengths are summed over a sliding
    window of lines, and the stretches between surge and dive are kept whole.

    Returns the id, ``url``, ``text`` and ``n_chars`` (code points). A null
    or empty page, or one without text, has the empty text. Repeated rows are
    all returned; other columns are ignored. An empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "url", "text", "n_chars"])

    chosen = pages.select(F.col(id_col).cast("long"), F.col("url").cast("string"), F.col(html_col).cast("string"))
    return chosen.mapInArrow(extract, f"`{id_col}` long, url string, text string, n_chars long")
