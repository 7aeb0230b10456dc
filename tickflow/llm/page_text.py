"""Main text of web pages, by comparing pages that are neighbours in their site.

Pages are ordered by host and URL path, so neighbours mostly share a template.  The
text lines of a page are aligned with those of the pages beside it by their longest
common subsequence.  Lines that are shared belong to the template and go, unless they
stand in the page's article: copies of an article, and quotations, share real text.
Lines in elements made for something else (menus, adverts, comments) go as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARTICLE, OPEN, ASIDE = 2, 1, 0
#: An article within a side part: the page's own if the page has no other and less text around it.
WITHIN = -1

#: Elements that end no line.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is no part of an article.
APART = frozenset(
    "head nav header footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu".split()
)
#: Class names, ids and roles of such parts, as whole names or before the first hyphen.
APART_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer header menu modal nav navbar navigation newsletter notice popup promo related replies share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)


class _Lines(HTMLParser):
    """Collects (text, part of the page) for each line of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.open: list[tuple[str, int]] = []
        self.counts: dict[str, int] = {}
        self.part, self.text = OPEN, []

    def end_line(self) -> None:
        if self.text:
            line = " ".join("".join(self.text).split())
            if line:
                self.lines.append((line, self.part))
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        part = self.part
        if part == ASIDE:
            if tag in ("article", "main") and not any(p in (ARTICLE, WITHIN) for _, p in self.open):
                part = WITHIN
        else:
            named = tag not in ("html", "body")
            names = {n for key, value in attrs if named and key in ("class", "id", "role") and value for n in value.lower().split()}
            if tag in APART or names & APART_NAMES or any(n.partition("-")[0] in APART_NAMES for n in names):
                part = ASIDE
            elif tag in ("article", "main") and part != WITHIN:
                part = ARTICLE
        if tag not in INLINE or part != self.part:
            self.end_line()
        if tag not in VOID:
            self.open.append((tag, self.part))
            self.counts[tag] = self.counts.get(tag, 0) + 1
            self.part = part

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        while self.counts.get(tag):
            name, part = self.open.pop()
            self.counts[name] -= 1
            if part != self.part:
                self.end_line()
                self.part = part
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """(line, part) of a page in order, white space folded; nothing for null or empty pages."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    size = {part: sum(len(line) for line, p in parser.lines if p == part) for part in (ARTICLE, OPEN, WITHIN)}
    within = ARTICLE if not size[ARTICLE] and size[WITHIN] > size[OPEN] else ASIDE
    return [(line, within if part == WITHIN else part) for line, part in parser.lines]


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    Rows of the alignment are whole numbers used as bit sets, so long pages stay cheap.
    """
    known, mine = set(other), set(own)
    places = [i for i, line in enumerate(own) if line in known]
    other = [line for line in other if line in mine]
    match: dict[str, int] = {}
    for j, line in enumerate(other):
        match[line] = match.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1
    rows = [full]  # a zero bit: the common length grows at this line of ``other``
    for i in places:
        hit = rows[-1] & match[own[i]]
        rows.append(((rows[-1] + hit) | (rows[-1] - hit)) & full)
    shared, j = set(), len(other) - 1
    for row in range(len(places), 0, -1):
        while j >= 0 and rows[row] >> j & 1:
            j -= 1
        if j < 0:
            break
        if rows[row - 1] >> j & 1:  # the growth came with this line
            shared.add(places[row - 1])
            j -= 1
    return shared


def main_lines(lines: list[tuple[str, int]], neighbours: list[list[tuple[str, int]]]) -> list[str]:
    """The lines of a page that are its main text."""
    own = [line for line, _ in lines]
    template: set[int] = set()
    for other in neighbours:
        shared = shared_lines(own, [line for line, _ in other])
        if len(shared) < len(own):  # a copy of the page says nothing about its template
            template |= shared
    least = ARTICLE if any(part == ARTICLE for _, part in lines) else OPEN
    return [line for i, (line, part) in enumerate(lines) if part >= least and (part == ARTICLE or i not in template)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every page.

    Pages are range-partitioned by host, path and page_id, so a host of any size is
    spread over tasks; a page at the edge of a partition has one neighbour there.
    Null and empty pages, and pages without main text, give an empty text.  Pages
    without a URL are neighbours of each other.  Repeated rows count as copies.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    site = F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    rows = pages.select(F.lower(site).alias("host"), path.alias("path"), "page_id", "url", F.col("html").cast("string").alias("html"))
    order = ["host", "path", "page_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed() -> Iterator[tuple]:
            for batch in batches:
                for low in range(0, len(batch), 64):
                    part = batch.slice(low, 64).to_pydict()
                    for host, page, url, html in zip(*(part[c] for c in ("host", "page_id", "url", "html")), strict=True):
                        yield host, page, url, page_lines(html)
            yield None, None, None, []

        done: list[tuple] = []
        size, before, page = 0, None, None
        for after in parsed():
            if page:
                beside = [x[3] for x in (before, after) if x and x[0] == page[0]]
                text = " ".join(main_lines(page[3], beside))
                done.append((page[1], page[2], text, len(text)))
                size += len(text)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), kinds, strict=True)], names)
                    done, size = [], 0
            before, page = page, after
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), kinds, strict=True)], names)

    names = ["page_id", "url", "text", "n_chars"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64()]
    rows = rows.withColumn("page_id", F.col("page_id").cast("long")).withColumn("url", F.col("url").cast("string"))
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
