"""Extract the main text of web pages by the ratios of their tag paths.

A page is read as blocks of text, each with the path of tags that leads to it.
For every path the length of its texts and their punctuation are aggregated;
both ratios are smoothed in page order and multiplied, less the share of linked
text. Paths that reach the threshold mark the content: the deepest element that
holds nearly all of their text is the article, and all its blocks are returned,
short headings and list items too. Parts that say themselves what they are
(menus, page headers and footers, sidebars, adverts, notices, forms, reader
comments) take no part in this and are left out.

Markup is read as it comes: tags may be unclosed, crossed or cut off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.work import map_batches

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never text of the page; it ends only at their own end tag.
UNREAD = frozenset("iframe noembed noframes script style template textarea title xmp".split())
# Elements that an opening tag of the second kind ends, if it stands in none of the third.
ENDED = {
    **{tag: ({"p"}, {"td", "th", "caption"}) for tag in BLOCKS - {"caption", "tbody", "td", "tfoot", "th", "thead", "tr"}},
    "li": ({"li"}, {"ol", "ul", "menu"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
}
# What page parts outside the article are called, by element or by a word of class, id or role.
OUTSIDE_TAGS = frozenset("aside dialog footer form menu nav search".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo respond sidebar sponsor sponsored subscribe".split()
)
TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[a-z0-9]+")
MARKS = re.compile(r"[.,;:!?…。，、；：！？]")

MOST_NESTED = 256
# Share of the marked text that the article element holds.
ARTICLE_SHARE = 0.8
# Blocks of a path with more linked text than this are lists of links.
MOST_LINKED = 0.8


@dataclass
class Block:
    """A text with the path of elements around it, and how many of its characters are links."""

    path: tuple[str, ...]
    text: str
    linked: int


@dataclass
class Element:
    tag: str
    name: str
    outside: bool


def _opened(tag: str, attributes: str, around: list[Element]) -> Element:
    """An element as a step of a path: its tag and the words it is called by."""
    words = [] if tag in ("html", "body") else WORD.findall(" ".join(NAMED.findall(attributes)).lower())
    in_article = any(e.tag in ("article", "main") for e in around)
    outside = tag in OUTSIDE_TAGS or (tag == "header" and not in_article) or not OUTSIDE_WORDS.isdisjoint(words)
    return Element(tag, ".".join([tag, *words]), outside or (bool(around) and around[-1].outside))


def blocks(html: str) -> Iterator[Block]:
    """The texts of a page in order, but for those in parts outside the article. Time grows with the page's length."""
    around: list[Element] = []
    pieces: list[tuple[str, bool]] = []
    linked = False
    at = 0

    def finished() -> Iterator[Block]:
        words = " ".join("".join(text for text, _ in pieces).split())
        if words and not (around and around[-1].outside):
            yield Block(tuple(e.name for e in around), words, sum(len(text) for text, link in pieces if link))
        pieces.clear()

    while at < len(html):
        opens = html.find("<", at)
        if opens != at:
            pieces.append((unescape(html[at:opens if opens >= 0 else len(html)]), linked))
            if opens < 0:
                break
        following = html[opens + 1:opens + 3]
        if following == "!-" and html.startswith("<!--", opens):
            closes = html.find("-->", opens + 4)
            at = closes + 3 if closes >= 0 else len(html)
            continue
        if not re.match(r"[A-Za-z!?]|/.", following, re.S):
            pieces.append(("<", linked))
            at = opens + 1
            continue
        found = TAG.match(html, opens)
        if found is None:
            # A declaration, or a tag with a quote that never ends.
            closes = html.find(">", opens)
            at = closes + 1 if closes >= 0 else len(html)
            continue
        at = found.end()
        ends, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in UNREAD and not ends:
            closing = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
            at = closing.start() if closing else len(html)
        elif tag == "a":
            linked = not ends
        elif tag == "br":
            pieces.append((" ", linked))
        elif tag in BLOCKS:
            yield from finished()
            linked = False
            targets, limits = ({tag}, ()) if ends else ENDED.get(tag, ((), ()))
            for i in range(len(around) - 1, -1, -1):
                if around[i].tag in targets:
                    del around[i:]
                    break
                if around[i].tag in limits:
                    break
            if not ends and tag != "hr":
                # Deeper elements stand beside each other, as in browsers.
                del around[MOST_NESTED - 1:]
                around.append(_opened(tag, attributes, around))
    yield from finished()


def main_blocks(found: list[Block]) -> list[Block]:
    """The blocks that belong to the article."""
    if not found:
        return []
    paths = {path: i for i, path in enumerate(dict.fromkeys(b.path for b in found))}
    which = np.array([paths[b.path] for b in found])
    chars = np.array([len(b.text) for b in found], float)
    marks = np.array([len(MARKS.findall(b.text)) for b in found], float)
    links = np.minimum(np.array([b.linked for b in found], float), chars)
    n, length = np.bincount(which), np.bincount(which, chars)
    linked = np.bincount(which, links) / length
    # Each block takes its path's ratios, smoothed with those of the blocks beside it.
    smoothed = [
        np.convolve(np.pad(ratio[which], 1, mode="edge"), [0.25, 0.5, 0.25], "valid")
        for ratio in (length / n, np.bincount(which, marks) / n + 1)
    ]
    score = np.bincount(which, smoothed[0] * smoothed[1]) / n * (1 - linked)
    marked = score >= min(score[which].std(), score.max())
    inside: dict[tuple[str, ...], float] = {}
    for path, i in paths.items():
        for depth in range(len(path) if marked[i] else 0):
            inside[path[:depth]] = inside.get(path[:depth], 0) + length[i]
    article = max((p for p, held in inside.items() if held >= ARTICLE_SHARE * length[marked].sum()), key=len, default=())
    return [b for b, i in zip(found, which) if b.path[:len(article)] == article and (linked[i] <= MOST_LINKED or marked[i])]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``key`` and main ``text`` of every row of ``pages`` (``key``, ``html``).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line ends. Null and empty pages and pages
    without an article give an empty text; repeated rows stay.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(b.text for b in main_blocks(list(blocks(html.as_py() or "")))) for html in batch.column("html")]
            yield pa.record_batch({"key": batch.column("key"), "text": pa.array(texts, pa.string())})

    chosen = pages.select("key", "html")
    return map_batches(chosen, extracted, f"key {chosen.schema['key'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    found = extract_main_text(pages.select(F.struct("page_id", "url").alias("key"), "html"))
    return found.select("key.*", "text", F.length("text").cast("long").alias("n_chars"))
