"""Main text of web pages by minimum-cut labelling.

**Classifier.**  A page is cut into blocks of text at its block-level tags.  What
surrounds a block (tag names, class and id words), how much of it is links and
how long it is give it a cost for being called content and one for being called
boilerplate.

**Cut.**  These costs are the capacities from the source and to the sink of a
graph whose nodes are the blocks.  Blocks that follow each other, and more so
those in the same element, are joined by smoothness edges.  The minimum cut,
found by maximum flow, separates content from boilerplate at the least total
cost.  Short text without links says little by itself, so its neighbours decide:
a short paragraph between long ones stays, a list of links between them goes.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(script|style)\b([^>]*)>|<[!?/][^>]*>""",
    re.S | re.I,
)
#: Elements without text of the page.  Inside the first ones all is text up to the end tag, even if that is missing.
RAW = frozenset("script style iframe textarea title".split())
SKIPPED = RAW | frozenset("noscript template svg object select head".split())
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that start a block of text; others, such as links and line breaks, are inside one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph or a sibling of the same kind.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
CONTENT_TAGS = frozenset("article main".split())
OTHER_TAGS = frozenset("nav header footer aside menu button dialog".split())
#: Elements whose names say how the page looks, not what they hold.
UNNAMED = frozenset("html body main article".split())
#: A class or id tells something if all its parts, split at hyphens and the like, are known words.
CONTENT_WORDS = frozenset("article content entry main post story text body".split())
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
#: Words that no article bears, whatever its length.
CERTAIN_WORDS = frozenset("ad ads advert adverts advertisement advertising consent cookie cookies gdpr newsletter sponsored".split())
OTHER_WORDS = COMMENT_WORDS | CERTAIN_WORDS | frozenset(
    "banner breadcrumb breadcrumbs contentinfo footer login masthead menu modal nav navbar navigation notice pagination popup promo promos promotion related search share sharing sidebar signup social sponsor "
    "sponsors subscribe tag tags toolbar widget widgets".split()
)
FILLERS = frozenset("area bar bottom box button buttons container footer form global inner left links list nav outer page primary right secondary section site top wrap wrapper".split())
SITE_HEADERS = frozenset(("header", "site-header", "main-header", "global-header", "top-header"))

#: What a block is inside of: the first four come from class and id words and forms, the others from elements.
NAMED_CONTENT, NAMED_OTHER, CERTAIN, COMMENTS, CONTENT, OTHER, ASIDE = range(1, 8)
NAMED_COST, CERTAIN_COST = 3.0, 8.0


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the page's main text, to every page.

    Blocks are joined by a line feed in page order; white space inside a block
    becomes one space and character references are decoded.  A null or empty
    page, or one without content, gets an empty text.  Pages are read one by
    one, so null and equal ids need no care.  A ``text`` column of ``pages`` is
    replaced.
    """
    pages = pages.drop("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(html_col)
            texts = [main_text(x.as_py() or "") for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return pages.mapInArrow(extract, StructType([*pages.schema.fields, StructField("text", StringType())]))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def main_text(page: str) -> str:
    """The main text of one page."""
    # Menus and the like say nothing about the text next to them, so they take no part in the cut.
    blocks = [block for block in _blocks(page) if block[1] < OTHER]
    marked = any(kind == CONTENT for _, kind, _, _ in blocks)
    sure = sum(len(text) for _, kind, text, _ in blocks if kind in (CERTAIN, COMMENTS))
    if not marked and 2 * sure > sum(len(text) for _, _, text, _ in blocks):
        # A form or a misleading name around most of the page, and nothing that says where else the text would be.
        blocks = [(container, NAMED_OTHER if kind == CERTAIN else kind, text, linked) for container, kind, text, linked in blocks]
    nodes = [(container, *_costs(kind, len(text), linked, marked)) for container, kind, text, linked in blocks]
    return "\n".join(text for (_, _, text, _), keep in zip(blocks, _content_side(nodes), strict=True) if keep)


def _blocks(page: str) -> Iterator[tuple[int, int, str, int]]:
    """Yield (container number, kind, text, characters inside links) for each block.

    The kind is 0 or one of the numbers from ``NAMED_CONTENT`` to ``ASIDE``.  The
    innermost telling element decides, so an article inside a block with the
    class ``sidebar`` is content again.  Articles inside comments and asides are
    comments and teasers, and class words inside a menu or the like change nothing.
    """
    path: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, kind, container
    parts: list[str] = []
    linked = containers = at = 0

    def block() -> Iterator[tuple[int, int, str, int]]:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield path[-1][2], path[-1][1], text, linked
        parts.clear()
        linked = 0

    endless: set[str] = set()
    while found := MARKUP.search(page, at):
        parts.append(page[at : found.start()])
        if len(path) > 1 and any(tag == "a" for tag, _, _ in path[-3:]):
            linked += found.start() - at
        at = found.end()
        closing, tag, attributes = found[1] or "", (found[2] or found[4] or "").lower(), found[3] or found[5] or ""
        if not tag:
            continue
        if tag in SKIPPED and not closing:
            if tag in RAW or not attributes.endswith("/") and tag not in endless:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in RAW:
                    at = len(page)
                else:
                    endless.add(tag)
            continue
        if tag in BLOCKS:
            yield from block()
        if closing:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth][0] == tag:
                    del path[depth:]
                    break
                if path[depth][0] in BLOCKS and tag not in BLOCKS:
                    break
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in BLOCKS:
                while path[-1][0] not in BLOCKS and len(path) > 1 or path[-1][0] in CLOSES.get(tag, {"p"}):
                    path.pop()
            _, kind, container = path[-1]
            if tag in BLOCKS:
                kind = _kind(tag, attributes, kind)
            if tag in BLOCKS and tag not in ("p", "li", "td", "th", "tr", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"):
                containers += 1
                container = containers
            path.append((tag, kind, container))
    parts.append(page[at:])
    yield from block()


def _kind(tag: str, attributes: str, around: int) -> int:
    """The kind of an element inside one of the kind ``around``."""
    if tag == "main" or tag == "article" and around not in (COMMENTS, ASIDE):
        return CONTENT
    if tag in OTHER_TAGS and not (tag == "header" and around in (CONTENT, NAMED_CONTENT)):
        return ASIDE if tag == "aside" or around == ASIDE else OTHER
    if around in (OTHER, ASIDE):
        return around
    named = 0
    if attributes and tag not in UNNAMED:
        named = max((_named(x) for names in NAMES.findall(attributes) for x in "".join(names).split()), default=0)
    if tag == "form":
        named = max(named, CERTAIN)
    if around in (CERTAIN, COMMENTS):
        return max(around, named)
    return around if named == 0 or named == NAMED_CONTENT and around else named


@lru_cache(maxsize=10_000)
def _named(name: str) -> int:
    """What one class or id says about its element."""
    parts = re.sub(r"(?<=[a-z])(?=[A-Z])|[_-]+", "-", name).lower().strip("-").split("-")
    if "-".join(parts) in SITE_HEADERS:
        return NAMED_OTHER
    if not all(x in OTHER_WORDS or x in CONTENT_WORDS or x in FILLERS or x.isdigit() for x in parts):
        return 0
    if not COMMENT_WORDS.isdisjoint(parts):
        return COMMENTS
    if not CERTAIN_WORDS.isdisjoint(parts):
        return CERTAIN
    return NAMED_OTHER if not OTHER_WORDS.isdisjoint(parts) else 0 if CONTENT_WORDS.isdisjoint(parts) else NAMED_CONTENT


def _costs(kind: int, size: int, linked: int, marked: bool) -> tuple[float, float]:
    """Cost of calling a block boilerplate, and of calling it content.

    Content elements all but decide, and so do forms and the names of comments, adverts and
    the like; other class words count as much as ``NAMED_COST`` hundred characters of
    prose, so long text outweighs a misleading name.  If the page
    has marked its content (``marked``), short text elsewhere is less likely to be some.
    """
    if kind == CONTENT:
        return CERTAIN_COST, 0.0
    if kind in (CERTAIN, COMMENTS):
        return 0.0, CERTAIN_COST
    links = min(1.0, linked / size)
    prose = max(10, min(size, 600)) / 100 * (1 - links)
    return prose + NAMED_COST * (kind == NAMED_CONTENT), marked + 3 * links + NAMED_COST * (kind == NAMED_OTHER)


def _content_side(nodes: list[tuple[int, float, float]]) -> list[bool]:
    """Which nodes the minimum cut leaves on the source's side."""
    n = len(nodes)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    last_in: dict[int, int] = {}
    for i, (container, content, other) in enumerate(nodes):
        room[source][i], room[i][source] = content, 0.0
        room[i][sink], room[sink][i] = other, 0.0
        for j, smooth in ((i - 1, 0.5), (last_in.get(container, -1), 1.0)):
            if j >= 0:
                room[i][j] = room[j][i] = room[i].get(j, 0.0) + smooth
        last_in[container] = i
    while True:
        level = {source: 0}
        line = deque([source])
        while line:
            at = line.popleft()
            for to, free in room[at].items():
                if free > 1e-9 and to not in level:
                    level[to] = level[at] + 1
                    line.append(to)
        if sink not in level:
            return [i in level for i in range(n)]
        edges = {at: iter(room[at].items()) for at in level}
        path = [source]
        while path:
            at = path[-1]
            if at == sink:
                flow = min(room[a][b] for a, b in zip(path, path[1:], strict=False))
                for a, b in zip(path, path[1:], strict=False):
                    room[a][b] -= flow
                    room[b][a] += flow
                full = next(i for i, (a, b) in enumerate(zip(path, path[1:], strict=False)) if room[a][b] <= 1e-9)
                del path[full + 1 :]
                continue
            for to, _ in edges[at]:
                if level.get(to, -1) == level[at] + 1 and room[at][to] > 1e-9:
                    path.append(to)
                    break
            else:
                path.pop()
