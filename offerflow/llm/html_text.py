"""Main text of web pages, with site templates removed.

Element subtrees are hashed by their source and counted per host. Subtrees that
recur on several different pages of a host are its template and are deleted,
wherever they stand. A tag or class that is usual for menus, adverts or notices
deletes nothing by itself: such a subtree only needs to recur on fewer pages.
Headings and paragraphs of an article may be quoted elsewhere; they are template
only if they stand on most pages of the host. Of a page whose article or main
elements hold a quarter of its text or more, the text is what they hold.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.llm.arrays import mix, span_hashes
from offerflow.llm.tables import BROADCAST_ROWS, materialize, read

_TOKEN = re.compile(rb"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""", re.S)
_WORD = re.compile(rb"[a-z]+")
_NAMED = re.compile(rb"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_QUOTED = re.compile(rb""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(rb"(?:^|\s)hidden(?:[\s=/]|$)", re.I)
_UNSEEN = re.compile(rb"""\bstyle\s*=\s*(?:"[^"]*|'[^']*|)\bdisplay\s*:\s*none""", re.I)

RAW = {b"script", b"style", b"textarea", b"title", b"noscript", b"template", b"iframe", b"xmp"}
VOID = {b"area", b"base", b"br", b"col", b"embed", b"hr", b"img", b"input", b"link", b"meta", b"source", b"track", b"wbr"}
INLINE = {b"a", b"abbr", b"b", b"bdi", b"bdo", b"big", b"cite", b"code", b"data", b"del", b"dfn", b"em", b"font", b"i", b"img", b"ins", b"kbd", b"label", b"mark", b"q", b"s", b"samp", b"small", b"span", b"strike", b"strong", b"sub", b"sup", b"time", b"tt", b"u", b"var", b"wbr", b"br"}
#: Elements that hold no text of the page.
DROPPED = RAW | {b"head", b"button", b"select", b"svg", b"object", b"canvas"}
#: Elements that often belong to a template, and words in class, id or role that do.
ASIDE = {b"nav", b"footer", b"aside", b"form", b"dialog", b"menu", b"header"}
MARKS = {b"ad", b"ads", b"advert", b"adverts", b"advertisement", b"sponsor", b"sponsored", b"promo", b"banner", b"cookie", b"cookies", b"consent", b"notice", b"popup", b"modal", b"sidebar", b"complementary", b"comment", b"comments", b"disqus", b"nav", b"navbar", b"navigation", b"menu", b"breadcrumb", b"breadcrumbs", b"footer", b"contentinfo", b"related", b"share", b"sharing", b"social", b"newsletter", b"subscribe", b"pagination"}
MAIN = {b"article", b"main"}
TEXT = MAIN | {b"p", b"h1", b"h2", b"h3", b"h4", b"h5", b"h6"}
PROSE = {b"p", b"h1", b"h2", b"h3", b"h4", b"h5", b"h6", b"blockquote", b"pre", b"figcaption", b"li", b"dt", b"dd", b"td", b"th"}
#: What a start tag ends if it is still open: an item ends at the next one.
ENDS = {b"li": {b"li"}, b"dt": {b"dt", b"dd"}, b"dd": {b"dt", b"dd"}, b"tr": {b"tr", b"td", b"th"}, b"td": {b"td", b"th"}, b"th": {b"td", b"th"}, b"option": {b"option"}}
SCOPE = {b"ul", b"ol", b"dl", b"table", b"body", b"html", b"article", b"main", b"section", b"div", b"aside", b"nav", b"footer", b"header", b"form"}


@dataclass(frozen=True)
class Settings:
    #: A template stands on at least so many different pages of its host.
    pages: int = 5
    #: Pages that are enough for a subtree whose tag or class is usual for templates.
    marked_pages: int = 2
    #: Up to so many templates are sent to every task; more are joined to the subtrees of the pages.
    sent: int = BROADCAST_ROWS


#: Bytes of text from which on a paragraph, item or cell does not recur by chance, as "Yes" or "Summary" do.
LEAST_PROSE = 20


@dataclass
class Page:
    """Elements (tag, start, end, parent, dropped, named like a template) and text
    runs (start, end, element, block) of a page; blocks are numbered in page order."""

    source: bytes
    tags: list[bytes] = field(default_factory=lambda: [b""])
    starts: list[int] = field(default_factory=lambda: [0])
    ends: list[int] = field(default_factory=lambda: [0])
    parents: list[int] = field(default_factory=lambda: [0])
    dropped: list[bool] = field(default_factory=lambda: [False])
    named: list[bool] = field(default_factory=lambda: [False])
    in_main: list[bool] = field(default_factory=lambda: [False])
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)


def parse(source: bytes) -> Page:
    page, open_, at, block = Page(source), [0], 0, 0
    page.ends[0] = len(source)

    def close(to: int, end: int) -> None:
        while len(open_) > to:
            page.ends[open_.pop()] = end

    def find(tags: set[bytes]) -> int:
        """Place among the open elements of the nearest one with such a tag, or 0."""
        for k in range(len(open_) - 1, 0, -1):
            if page.tags[open_[k]] in tags:
                return k
            if page.tags[open_[k]] in SCOPE:
                return 0
        return 0

    # After the last bracket no tag ends, so none is looked for there.
    last = source.rfind(b">") + 1
    match = _TOKEN.search(source, 0, last)
    while match:
        if match.start() > at:
            page.runs.append((at, match.start(), open_[-1], block))
        at = match.end()
        if match[2]:
            tag = match[2].lower()
            if tag not in INLINE:
                block += 1
            if match[1]:
                for k in range(len(open_) - 1, 0, -1):
                    if page.tags[open_[k]] == tag:
                        close(k, at)
                        break
            else:
                if tag not in INLINE and (k := find({b"p"} | ENDS.get(tag, set()))):
                    close(k, match.start())
                if tag == b"br":
                    page.runs.append((match.start(), match.start(), open_[-1], block))
                elif tag not in VOID:
                    above = open_[-1]
                    words = {w for named in _NAMED.findall(match[3]) for w in _WORD.findall(named.lower())} if b"=" in match[3] else set()
                    inside = page.in_main[above] or tag in MAIN
                    hidden = bool(match[3]) and bool(_HIDDEN.search(_QUOTED.sub(b"", match[3])) or _UNSEEN.search(match[3]))
                    page.tags.append(tag)
                    page.starts.append(match.start())
                    page.ends.append(len(source))
                    page.parents.append(above)
                    page.dropped.append(page.dropped[above] or tag in DROPPED or hidden)
                    page.named.append(tag in ASIDE or bool(words & MARKS))
                    page.in_main.append(inside)
                    if tag in RAW:
                        end = re.compile(rb"</" + re.escape(tag) + rb"\s*>", re.I).search(source, at)
                        at = end.end() if end else len(source)
                        page.ends[-1] = at
                    else:
                        open_.append(len(page.tags) - 1)
        elif match[0].startswith(b"<!--") and not match[0].endswith(b"-->"):
            at = len(source)
        match = _TOKEN.search(source, at, last)
    if at < len(source):
        page.runs.append((at, len(source), open_[-1], block))
    return page


def marked(page: Page) -> list[bool]:
    """Whether an element's name, or that of one around it, is usual for templates.
    Names say nothing of elements that hold an article, a heading or a paragraph."""
    holds = [tag in TEXT for tag in page.tags]
    for k in range(len(holds) - 1, 0, -1):
        holds[page.parents[k]] |= holds[k]
    found = [False]
    for k in range(1, len(holds)):
        found.append(found[page.parents[k]] or (page.named[k] and not holds[k]))
    return found


#: Kinds of subtrees: usual, with a name that is usual for templates, prose of an article, and the host itself.
USUAL, MARKED, OWN, HOST = range(4)


def subtrees(page: Page) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The elements that can be a template, their hashes and their kinds. Equal
    subtrees of different kinds have different hashes."""
    marks, size = marked(page), [0] * len(page.tags)
    for start, end, element, _ in page.runs:
        size[element] += end - start
    for k in range(len(size) - 1, 0, -1):
        size[page.parents[k]] += size[k]
    found = np.array([k for k in range(1, len(page.tags)) if not page.dropped[k] and page.tags[k] not in INLINE | {b"html", b"body"}
                      and (marks[k] or page.tags[k] not in PROSE or size[k] >= LEAST_PROSE)], np.int64)
    own = np.array([page.in_main[k] and page.tags[k] in PROSE for k in found.tolist()], bool)
    kinds = np.where(np.array(marks)[found], MARKED, np.where(own, OWN, USUAL))
    hashes = span_hashes(np.frombuffer(page.source, np.uint8), np.array(page.starts)[found], np.array(page.ends)[found])
    return found, mix(hashes + kinds.astype(np.uint64)).view(np.int64), kinds


def main_text(page: Page, removed: Iterable[int] = ()) -> str:
    """The text of a page without the elements `removed`."""
    dropped = page.dropped.copy()
    for k in removed:
        dropped[k] = True
    for k in range(1, len(dropped)):
        dropped[k] = dropped[k] or dropped[page.parents[k]]
    # An article beside a longer text is a teaser. Elements whose names are usual for templates do not count.
    marks, inside, outside = marked(page), 0, 0
    for start, end, element, _ in page.runs:
        if not dropped[element]:
            inside += (end - start) * page.in_main[element]
            outside += (end - start) * (not page.in_main[element] and not marks[element])
    only_main = 3 * inside >= outside and inside > 0
    blocks: dict[int, list[bytes]] = {}
    for start, end, element, block in page.runs:
        if not dropped[element] and (page.in_main[element] or not only_main):
            blocks.setdefault(block, []).append(page.source[start:end] or b" ")
    texts = (" ".join(html.unescape(b"".join(parts).decode(errors="replace")).split()) for parts in blocks.values())
    return "\n\n".join(text for text in texts if text)


def text_key(page: Page) -> int:
    """Equal for pages of the same text, whatever stands in their marked elements."""
    text = np.frombuffer((main_text(page, np.flatnonzero(marked(page)).tolist()) or main_text(page)).encode(), np.uint8)
    return int(span_hashes(text, np.array([0]), np.array([len(text)])).view(np.int64)[0])


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.xxhash64(host).alias("host"))


def on_host(subtree: np.ndarray, host: int) -> np.ndarray:
    """Hashes of subtrees that differ between hosts."""
    return mix(subtree.view(np.uint64) ^ mix(np.array([host]).view(np.uint64))).view(np.int64)


def site_templates(pages: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Hashes (`subtree`, of host and source) of the subtrees that recur on a
    host: on a number of pages, or for an article's prose on more than half of
    them. Pages with the same main text count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                page = parse(source.as_py().encode())
                _, values, kinds = subtrees(page)
                values, first = np.unique(np.append(on_host(values, host), host), return_index=True)
                kinds = np.append(kinds, HOST)[first]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), host)), pa.array(values), pa.array(kinds, pa.int32()), pa.array(np.full(len(values), text_key(page)))], ["host", "subtree", "kind", "page"])

    counts = materialize(_with_host(pages).select("host", "html").mapInArrow(run, "host long, subtree long, kind int, page long")
                         .distinct().groupBy("host", "subtree", "kind").agg(F.count(F.lit(1)).alias("n"))
                         .where(F.col("n") >= F.when(F.col("kind") == HOST, 1).when(F.col("kind") == MARKED, settings.marked_pages).otherwise(settings.pages)))
    own = counts.where(F.col("kind") == OWN).join(counts.where(F.col("kind") == HOST).select("host", F.col("n").alias("pages")), "host").where("2 * n > pages")
    return counts.where(F.col("kind").isin(USUAL, MARKED)).select("subtree").unionByName(own.select("subtree"))


def with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """`pages` (with host) and the `templates` that stand on each. Pages are known
    by a hash of their source, so repeated ones share a list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, host, source in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                values = np.unique(on_host(subtrees(parse(source.encode()))[1], host))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), key)), pa.array(values)], ["source", "subtree"])

    pages = pages.withColumn("source", F.xxhash64("host", "html"))
    found = pages.select("source", "host", "html").mapInArrow(run, "source long, subtree long").join(templates, "subtree")
    return pages.join(found.groupBy("source").agg(F.collect_set("subtree").alias("templates")), "source", "left")


def extract_text(pages: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per row of `pages`: page_id, url, text and n_chars. Character
    references are decoded, white space within a block is one blank, and blocks
    are joined by an empty line. A page without main text, a null or an empty
    page has an empty text; pages without a host share one template count."""
    templates, pages = materialize(site_templates(pages, settings)), _with_host(pages)
    few = templates.count() <= settings.sent
    sent = np.sort(templates.toArrow().column(0).to_numpy()) if few else np.zeros(0, np.int64)
    pages = pages.withColumn("templates", F.lit(None).cast("array<long>")) if few else with_templates(pages, templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, host, listed in zip(*(batch.column(k) for k in (2, 3, 4)), strict=True):
                page = parse(source.as_py().encode())
                elements, values, _ = subtrees(page)
                known, values = sent if few else np.sort(np.array(listed.as_py() or [], np.int64)), on_host(values, host.as_py())
                recurs = np.searchsorted(known, values, "right") > np.searchsorted(known, values)
                texts.append(main_text(page, elements[recurs].tolist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html", "host", "templates").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, data_dir, "pages"))
