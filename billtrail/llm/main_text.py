"""Main text of web pages, told from boilerplate by a minimum cut.

A page is cut into blocks of text.  Each block has a cost for calling it
content and one for calling it boilerplate; blocks that follow one another or
have one parent element cost extra if they are labelled apart.  The labelling
with the lowest total cost is a minimum cut between two terminals, found as a
maximum flow.  A block without clear signs of its own thus goes with its
neighbours.

Costs come from two sources: elements whose meaning is plain (``article``,
``nav``, a class such as ``cookie-notice``), and a logistic model of a block's
words, links, punctuation and place.  The model is fitted to a sample of the
same pages, on blocks whose elements tell what they are.
"""

from __future__ import annotations

import html
import itertools
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)([^>]*+)>", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

# Elements whose content is not text of the page.  Those of the first kind run to the end of the page if they have no
# end tag.  Those of the second then hide only the text directly in them, until the element around them ends.
RAW = {"script", "style", "title", "textarea", "template", "noscript", "iframe"}
UNSEEN = {"svg", "select", "button", "object", "canvas", "audio", "video", "datalist", "option", "optgroup",
          "annotation", "annotation-xml"}
UNSEEN_TAGS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(RAW))})(?=[\s/>]).*?(?:</\1|\Z)"
    rf"|<(/?)({'|'.join(sorted(UNSEEN))})(?=[\s/>])[^<>]*", re.DOTALL | re.IGNORECASE)
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
          "math", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded",
          "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup",
          "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}
# An opening tag ends these elements if they are still open within the nearest of the containers.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"div", "section", "article", "main", "table", "ul", "ol", "dl", "td", "th", "body", "aside", "nav",
              "header", "footer", "form", "blockquote", "figure"}

BOILERPLATE_ELEMENTS = {"nav", "footer", "aside", "form", "dialog", "menu"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "disclaimer",
    "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "notices", "pager", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "respond",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
    "widget"}
# Texts of others than the page's author: these never hold the main text, however long they are.
FOREIGN_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "comment", "comments", "promo",
                 "promotion", "recommended", "related", "replies", "respond", "sponsor", "sponsored"}
# What follows these words in a class tells of a layout, not of the element: ``with-sidebar``.
LAYOUT_WORDS = {"has", "no", "with", "without"}
CONTENT_NAMES = {"article", "articlebody", "content", "entry", "main", "post", "story"}

# Weights of the block model before fitting, for the features in ``Block.features``.
FIRST_WEIGHTS = np.array([-2.0, 1.0, -4.0, 1.0, 0.5, -0.5, 0.5, 0.0])
SAMPLE_PAGES = 300
SAMPLE_CHARS = 200_000
PLAIN_COST = 4.5       # cost of a label against the elements' meaning; the model and both neighbours outweigh it
MODEL_COST = 3.0       # most that the model may add
NEXT_COST, PARENT_COST = 1.0, 0.5


@dataclass
class Block:
    text: str
    sign: int          # 1 content, -1 boilerplate, 0 not told by its elements
    parent: int        # number of the element that it and its siblings lie in
    element: str
    linked: int        # characters inside links
    place: float = 0.0

    def features(self) -> list[float]:
        words = self.text.count(" ") + 1
        return [1.0, math.log(words), self.linked / max(1, len(self.text)),
                float(self.text[-1] in ".!?:;\"”»…"), float(self.element == "p"), float(self.element == "li"),
                float(self.element[:1] == "h" and self.element[1:].isdigit()), self.place]


def _names(attributes: str) -> set[str]:
    """Words of an element's classes, id and role that tell what it is."""
    names: set[str] = set()
    for _, value in NAMES.findall(attributes):
        for name in value.lower().split():
            words = re.findall(r"[a-z]+", name)
            names.update(itertools.takewhile(lambda word: word not in LAYOUT_WORDS, words))
    return names


def _sign(element: str, names: set[str], around: int) -> int:
    """What an element says about its text, given what the elements around it say."""
    if element in ("html", "body"):
        return 0
    if element == "main" or "main" in names and not names & BOILERPLATE_NAMES:
        return 1
    if element == "article" and around >= 0 and not names & FOREIGN_NAMES:
        return 1
    if element in BOILERPLATE_ELEMENTS or element == "header" and around <= 0:
        return -1
    if names & BOILERPLATE_NAMES and not re.fullmatch(r"h[1-6]", element):
        return -1
    if around >= 0 and names & CONTENT_NAMES:
        return 1
    return around


def _unseen_ends(page: str) -> dict[int, int]:
    """Where each of the ``UNSEEN`` elements that have an end tag ends, by the place where it starts."""
    ends: dict[int, int] = {}
    started: dict[str, list[int]] = {}
    for tag in UNSEEN_TAGS.finditer(page):
        name = (tag[3] or "").lower()
        if name and not tag[2]:
            if not tag[0].endswith("/"):
                started.setdefault(name, []).append(tag.start())
        elif started.get(name):
            ends[started[name].pop()] = tag.end() + page.startswith(">", tag.end())
    return ends


def page_blocks(page: str, wide: frozenset[int] = frozenset()) -> list[Block]:
    """Blocks of text in page order, white space as single spaces and references decoded.

    A form or an element with a class such as ``search`` may be wrapped around
    the whole page.  If one holds most of the text, the page is read again with
    its number in ``wide``, and what the element is called counts for nothing.
    """
    blocks: list[Block] = []
    unseen_ends: dict[int, int] | None = None
    length, content = 0, 0                         # characters so far, and those in content elements
    wrappers: dict[int, tuple[bool, int, int]] = {}  # by number: whether a form, and both counts at its start
    page_wide: list[tuple[int, bool, int, int]] = []  # number, whether a form, and both counts within
    # Name, sign, number, and of the nearest element that is not inline: name, number, number of its parent.
    open_elements = [("", 0, 0, ("", 0, 0))]
    depths: dict[str, list[int]] = {}  # where elements of each name are open
    count, links, at = 0, 0, 0
    pieces: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked, length, content
        text = " ".join("".join(pieces).split())
        if text:
            length += len(text)
            content += len(text) if open_elements[-1][1] > 0 else 0
            _, sign, _, (name, _, parent) = open_elements[-1]
            blocks.append(Block(text, sign, parent, name, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def leave(depth: int) -> None:
        for name, _, number, _ in open_elements[depth:]:
            depths[name].pop()
            if number in wrappers:
                form, before, content_before = wrappers.pop(number)
                page_wide.append((number, form, length - before, content - content_before))
        del open_elements[depth:]

    def close(names: set[str], within: set[str]) -> None:
        """End the innermost of the named elements and all inside it."""
        nonlocal links
        depth = max((depths[name][-1] for name in names if depths.get(name)), default=0)
        if depth == 0 or any(depths[name][-1] > depth for name in within if depths.get(name)):
            return
        if any(e[0] not in INLINE or e[1] != open_elements[depth - 1][1] for e in open_elements[depth:]):
            flush()
        links -= sum(e[0] == "a" for e in open_elements[depth:])
        leave(depth)

    def add(text: str) -> None:
        nonlocal linked
        if open_elements[-1][3][0] in UNSEEN:
            return
        text = html.unescape(text)
        pieces.append(text)
        linked += len(text) if links else 0

    last = page.rfind(">") + 1  # markup cannot end later, so no search runs past it
    while found := MARKUP.search(page, at, last):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        ending, name, attributes = (found[i] or found[i + 3] or "" for i in (1, 2, 3))
        name = name.lower()
        if not name:
            continue
        if ending:
            if name not in INLINE:
                flush()
            close({name}, set())
            continue
        if name in RAW:
            flush()
            if not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(name)}\\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in UNSEEN:
            unseen_ends = _unseen_ends(page) if unseen_ends is None else unseen_ends
            if found.start() in unseen_ends or attributes.endswith("/"):
                if name not in ("button", "select", "svg", "annotation", "annotation-xml"):
                    flush()
                at = max(at, unseen_ends.get(found.start(), at))
                continue
        if name in EMPTY:
            pieces.append(" " if name in INLINE else "")
            if name not in INLINE:
                flush()
        else:
            if name not in INLINE:
                flush()
                if name not in UNSEEN:
                    close({"p"}, CONTAINERS)
                close(ENDS.get(name, set()), CONTAINERS - ENDS.get(name, set()))
            count += 1
            names = _names(attributes)
            around = open_elements[-1][1]
            if count in wide:
                sign = _sign("div" if name == "form" else name, names - BOILERPLATE_NAMES, around)
            else:
                sign = _sign(name, names, around)
            if sign != around:
                flush()
            if name == "form" or names & BOILERPLATE_NAMES and name not in BOILERPLATE_ELEMENTS:
                if not names & FOREIGN_NAMES:
                    wrappers[count] = name == "form", length, content
            links += name == "a"
            block = open_elements[-1][3]
            if name not in INLINE:  # a text in a container is a sibling of the elements there
                block = name, count, count if name in CONTAINERS else block[1]
            depths.setdefault(name, []).append(len(open_elements))
            open_elements.append((name, sign, count, block))
    add(page[at:].partition("<!--")[0])
    flush()
    leave(1)
    # A wrapper other than a form must also leave no content element outside: a long footer is none.
    around_page = frozenset(number for number, form, held, content_held in page_wide
                            if 2 * held > length and (form or content_held == content))
    if around_page and not wide:
        return page_blocks(page, around_page)
    for number, block in enumerate(blocks):
        block.place = number / len(blocks)
    return blocks


def fit_weights(pages: list[str], first: np.ndarray = FIRST_WEIGHTS, turns: int = 20) -> np.ndarray:
    """Logistic weights from blocks whose elements tell their label, drawn towards ``first``."""
    told = [block for page in pages for block in page_blocks(page) if block.sign]
    weights = first.copy()
    if told:
        x = np.array([block.features() for block in told])
        y = np.array([block.sign > 0 for block in told], float)
        for _ in range(turns):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (p - y) + (weights - first)
            weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(first)), slope)
    return weights


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label every node so that the sum of the costs paid is lowest.

    A positive cost is paid if the node is labelled False, a negative one (its
    amount) if it is labelled True, and an edge's if its ends differ.  Flow is
    sent along shortest ways until none is left; nodes that the second
    terminal can no longer be reached from are True.
    """
    source, sink = len(costs), len(costs) + 1
    ways: list[list[int]] = [[] for _ in range(sink + 1)]
    heads: list[int] = []
    room: list[float] = []

    def connect(a: int, b: int, forth: float, back: float) -> None:
        ways[a].append(len(heads))
        ways[b].append(len(heads) + 1)
        heads.extend((b, a))
        room.extend((forth, back))

    for node, cost in enumerate(costs):
        connect(*((source, node) if cost >= 0 else (node, sink)), abs(cost), 0.0)
    for a, b, cost in edges:
        connect(a, b, cost, cost)
    tiny = 1e-9
    while True:
        level = [-1] * len(ways)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for way in ways[node]:
                if room[way] > tiny and level[heads[way]] < 0:
                    level[heads[way]] = level[node] + 1
                    queue.append(heads[way])
        if level[sink] < 0:
            break
        turn, path = [0] * len(ways), []
        node = source
        while True:
            if node == sink:
                least = min(room[way] for way in path)
                for way in path:
                    room[way] -= least
                    room[way ^ 1] += least
                full = next(i for i, way in enumerate(path) if room[way] <= tiny)
                node = heads[path[full] ^ 1]
                del path[full:]
            elif turn[node] < len(ways[node]):
                way = ways[node][turn[node]]
                if room[way] > tiny and level[heads[way]] == level[node] + 1:
                    path.append(way)
                    node = heads[way]
                else:
                    turn[node] += 1
            elif path:
                node = heads[path.pop() ^ 1]
                turn[node] += 1
            else:
                break
    reaches = [False] * len(ways)  # nodes from which the second terminal can still be reached
    reaches[sink] = True
    queue = deque([sink])
    while queue:
        node = queue.popleft()
        for way in ways[node]:
            if room[way ^ 1] > tiny and not reaches[heads[way]]:
                reaches[heads[way]] = True
                queue.append(heads[way])
    return [not reached for reached in reaches[:len(costs)]]


def main_text(page: str, weights: np.ndarray) -> str:
    """The content blocks of a page, one per line."""
    blocks = page_blocks(page)
    if not blocks:
        return ""
    scores = np.clip(np.array([block.features() for block in blocks]) @ weights, -MODEL_COST, MODEL_COST)
    costs = [float(score) + PLAIN_COST * block.sign for score, block in zip(scores, blocks)]
    edges = [(i, i + 1, NEXT_COST) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, PARENT_COST))
        last[block.parent] = i
    return "\n".join(block.text for block, content in zip(blocks, minimum_cut(costs, edges)) if content)


def extract_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    The block model is fitted to at most ``sample_pages`` pages of at most
    ``SAMPLE_CHARS`` characters.  Pages without
    text or markup, and null pages, give an empty text.  Repeated rows give
    repeated rows; other columns are not read.
    """
    sample = pages.where(F.length("html") <= SAMPLE_CHARS).select("html").limit(sample_pages).collect()
    weights = fit_weights([row["html"] for row in sample])

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([main_text(text.as_py() or "", weights) for text in texts], pa.string())

    return (pages.select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all stored web pages."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
