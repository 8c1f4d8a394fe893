"""Main text of web pages, told from its surroundings by what the pages of a site have in common.

The pages of a host are laid over each other as one style tree: elements in the same place with the same class are one node. A node
matters if its contents, or the way its children are arranged, differ from page to page; menus and notices repeat, articles
don't. Both are measured as entropy, over distinct articles, so an article that many pages carry isn't taken for a notice. Hosts with few pages lean on the tree of all hosts. Branches that don't matter are taken out of
each page, but never an article as a whole or its headings, as are elements whose tag or class says that they aren't part of the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.operators.joins import BROADCAST_ROWS, join_small

#: Comments, declarations and tags. Quotes only enclose a value right after "=". A tag that never ends reaches to the end of the page, so
#: no part of a page is read more than a few times.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*+)(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WHITE = re.compile(r"\s+")
#: Elements nest so deep at most; deeper ones stand beside each other, much as in browsers.
_DEPTH = 128

#: Elements whose contents aren't markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements without contents.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements within a line of text; all others start and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that never hold the text of a page.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "option", "dialog", "menu", "template", "svg", "canvas", "object",
         "audio", "video", "map"} | RAW
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Classes, ids and roles of an article's parts that may be the same on many pages.
BYLINES = {"author", "byline", "caption", "credit", "date", "dateline", "lead", "section", "standfirst", "summary", "topic"}
#: Classes, ids and roles of the main text.
MAIN = {"main", "main-content", "maincontent"}
#: Classes, ids and roles of surroundings. Only whole names count: "has-sidebar" may well stand at the main text.
SURROUNDINGS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
                "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
                "notices", "notification", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social",
                "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Start tags that end an open element of the first kind, unless one of the second kind lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


class _Element:
    __slots__ = ("tag", "node", "hidden", "named", "beside", "article", "judged", "heading", "text", "children")

    def __init__(self, tag: str, parent: _Element | None, marks: str):
        words = re.findall(r"[a-z]+", marks.lower())
        self.tag, self.text, self.children = tag, 0, 0
        self.node = crc32(f"{tag}.{' '.join(words)}".encode(), parent.node if parent else 0)
        names = set(marks.lower().split())
        inside = bool(parent and parent.article)
        main = tag in ("article", "main") or not MAIN.isdisjoint(names)
        self.article = inside or main
        self.heading = inside and (parent.heading or tag in HEADINGS or not BYLINES.isdisjoint(names))
        #: Whether its style node may take it out: not above or at an article, nor in its headings.
        self.judged = not main and not self.heading
        self.hidden = bool(parent and parent.hidden) or tag in ASIDE or (tag == "header" and not self.article)
        #: Hidden by a name, its own or one above; ``beside`` if that name stands outside the article.
        own = not main and not self.heading and tag not in ("html", "body") and not SURROUNDINGS.isdisjoint(names)
        self.named = own or bool(parent and parent.named)
        self.beside = not own and bool(parent and parent.named and (parent.beside or not inside)) and self.article


def parse(page: str) -> tuple[list[tuple[list[int], bool, bool, str]], list[tuple[int, int, int]]]:
    """Blocks of text (style nodes above it, whether its elements hide it, whether it is in an article, text) and a row per element: its
    style node, a hash of its text, and one of its children's arrangement."""
    root = _Element("#", None, "")
    stack, blocks, elements, words = [root], [], [], []
    beside: list[int] = []
    held: Counter[str] = Counter()  # open elements by tag

    def innermost(tag: str) -> int:
        return next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag) if held[tag] else 0

    def end_block() -> None:
        text = _WHITE.sub(" ", html.unescape("".join(words))).strip()
        words.clear()
        if text:
            above, top = crc32(text.encode("utf-8", "replace")), stack[-1]
            for element in stack:
                element.text = crc32(above.to_bytes(4, "little"), element.text)
            if top.beside and not top.hidden:
                beside.append(len(blocks))
            judged = [e.node for e, above in zip(stack[1:], stack) if e.judged and above.article == top.article]
            blocks.append((judged, top.hidden or top.named, top.article, text))

    def close(depth: int) -> None:
        while len(stack) > depth:
            if stack[-1].tag not in INLINE:
                end_block()
            done = stack.pop()
            held[done.tag] -= 1
            if done.text:
                elements.append((done.node, done.text, done.children))

    at, end = 0, len(page)
    while at < end:
        found = _TOKEN.search(page, at)
        words.append(page[at:found.start() if found else end])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            opened = innermost(tag)
            if opened:
                close(opened)
            elif tag not in INLINE:
                end_block()
            continue
        if tag in RAW:
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*+(?:>|\Z)", re.I).search(page, at)
            at = closing.end() if closing else end
            continue
        if tag not in INLINE:
            end_block()
            paragraph = innermost("p")
            if paragraph:
                close(paragraph)
        if tag in _ENDS:
            ended, within = _ENDS[tag]
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in within:
                    break
                if stack[i].tag in ended:
                    close(i)
                    break
        if tag == "br":
            words.append(" ")
        if tag in VOID or found[3].endswith("/") and tag not in INLINE and tag not in ("p", "div"):
            continue
        marks = " ".join("".join(m[1:]) for m in _NAMED.findall(found[3])) if found[3] else ""
        close(min(len(stack), _DEPTH))
        element = _Element(tag, stack[-1], marks)
        stack[-1].children = crc32(element.node.to_bytes(4, "little"), stack[-1].children)
        stack.append(element)
        held[tag] += 1
    end_block()
    close(1)
    if not any(article and not hidden for _, hidden, article, _ in blocks):
        for i in beside:  # the only articles of the page stand in an element named like surroundings
            blocks[i] = (blocks[i][0], False, True, blocks[i][3])
    return blocks, elements


def _main_key(blocks: list[tuple[list[int], bool, bool, str]]) -> int:
    """A hash of the article's text, or of all that isn't hidden on a page without one."""
    shown = [(article, text) for _, hidden, article, text in blocks if not hidden]
    inside = [text for article, text in shown if article] or [text for _, text in shown]
    return crc32("\n".join(inside).encode("utf-8", "replace"))


_VARIED = 20
_BLOCK = "struct<nodes:array<long>,hidden:boolean,article:boolean,text:string>"
_ELEMENT = "struct<node:long,content:long,look:long,main:long>"

_ARROW = {
    "blocks": pa.list_(pa.struct([("nodes", pa.list_(pa.int64())), ("hidden", pa.bool_()), ("article", pa.bool_()), ("text", pa.string())])),
    "elements": pa.list_(pa.struct([("node", pa.int64()), ("content", pa.int64()), ("look", pa.int64()), ("main", pa.int64())]))}


def _parsed(what: str):
    """The last column, a page, replaced by its ``blocks`` or its ``elements``."""
    names = [field.name for field in _ARROW[what].value_type]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                pages = [parse(page) for page in part.column(part.num_columns - 1).to_pylist()]
                if what == "blocks":
                    pages = [blocks for blocks, _ in pages]
                else:
                    pages = [[(*e, main) for e in elements] for (_, elements), main in zip(pages, [_main_key(blocks) for blocks, _ in pages])]
                found = pa.array([[dict(zip(names, values)) for values in page] for page in pages], _ARROW[what])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], names=[*part.schema.names[:-1], what])

    return run


def _importance(seen: DataFrame, keys: list[str], name: str) -> DataFrame:
    """How much a style node varies over its occurrences: entropy of contents or arrangement, from 0 to 1. As much as
    ``_VARIED`` equally frequent ones is 1, however many pages there are; fewer occurrences are held against their own number."""
    varied = []
    for what in ("content", "look"):
        counts = seen.groupBy(*keys, what).agg(F.sum("n").alias("n"))
        total = F.sum("n")
        entropy = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(F.least(total, F.lit(_VARIED)))
        varied.append(counts.groupBy(*keys).agg(total.alias(f"{name}_n"), F.when(total > 1, F.least(entropy, F.lit(1.0))).otherwise(1.0).alias(what)))
    both = varied[0].join(varied[1].drop(f"{name}_n"), keys)
    return both.select(*keys, f"{name}_n", F.greatest("content", "look").alias(name))


def main_text(pages: DataFrame, least: float = 0.35, least_in_article: float = 0.05, enough: int = 8) -> DataFrame:
    """``pages`` with ``text``: the blocks of the main text in page order, a line each, with character references decoded.

    Needs ``url`` and ``html``. Style nodes that vary less than ``least`` are left out, or ``least_in_article`` inside an article or main element, where
    a node needs ``enough`` occurrences to be judged; headings and bylines stay there. If a page has an article or main element with text, only what is inside counts. A null
    or empty page has an empty text. A column ``text`` is replaced, ``html`` is left out.
    """
    row = F.struct(*(F.col(c) for c in pages.columns if c not in ("text", "html"))).alias("row")  # names of ``pages`` must not clash
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))
    kept = pages.select(row, host.alias("_host"), F.coalesce("html", F.lit("")).alias("_html"))

    # Pages are parsed twice, which costs less than to keep or move their texts. Pages with the same article count once for a node's content.
    elements = kept.select("_host", "_html").mapInArrow(_parsed("elements"), f"_host string, elements array<{_ELEMENT}>")
    seen = elements.select("_host", F.explode("elements").alias("e")).select("_host", "e.*").distinct().groupBy(
        "_host", "node", "content", "look").agg(F.count("*").alias("n"))
    seen = stage(seen, "elements")

    site, everywhere = _importance(seen, ["_host", "node"], "site"), _importance(seen, ["node"], "all")
    weight = F.col("site_n") / (F.col("site_n") + enough)
    nodes = site.join(everywhere, "node").where(F.col("all_n") >= enough).select(
        "_host", "node", (weight * F.col("site") + (1 - weight) * F.col("all")).alias("importance")).where(F.col("importance") < least)
    dull = stage(nodes.groupBy("_host").agg(
        F.collect_list("node").alias("dull"), F.collect_list(F.when(F.col("importance") < least_in_article, F.col("node"))).alias("same")), "unimportant")
    few = dull.agg(F.coalesce(F.sum(F.size("dull")), F.lit(0))).first()[0] <= BROADCAST_ROWS

    def shown(block: F.Column) -> F.Column:
        out = F.when(block["article"], F.col("same")).otherwise(F.col("dull"))
        return ~block["hidden"] & ~F.coalesce(F.arrays_overlap(block["nodes"], out), F.lit(False))

    article = F.exists("blocks", lambda b: b["article"] & ~b["hidden"])
    text = F.array_join(F.transform(F.filter("blocks", lambda b: shown(b) & (b["article"] | ~article)), lambda b: b["text"]), "\n")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_html")
    blocks = kept.mapInArrow(_parsed("blocks"), f"{columns}, blocks array<{_BLOCK}>")
    return blocks.join(F.broadcast(dull) if few else dull, "_host", "left").select("row", text.alias("text")).select("row.*", "text")
