"""Main text of web pages, by the markup of a page and by what the pages of a host share.

A page is read into blocks of text, each with its place in the element tree. Navigation, footers,
forms, adverts, comments and the like are recognised by their elements and names. For the rest, a
wrapper is induced for each host: the trees of all its pages are matched with the most common one, and
nodes whose text is the same nearly everywhere are the host's template, not content.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .batches import append_columns

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split())
# Elements that never hold main text, and words in class, id or role that say the same.
NOISE_ELEMENTS = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg "
    "template textarea title".split())
NOISE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promoted recommended related "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# What can stand in the head of a page; anything else ends a head that is not closed.
HEAD_CONTENT = frozenset("base link meta noscript script style template title".split())
# The same where a form holds the page itself: what belongs to the form, but not the form.
IN_FORMS = NOISE_ELEMENTS - {"form"} | {"fieldset", "label", "legend"}
# Inside an article, names of sections and headings often come from their titles; these do not.
TITLED = frozenset("section h2 h3 h4 h5 h6".split())
REPLIES = frozenset("area comment comments disqus list respond section".split())
# Text inside these, directly below an article, is content even if other pages repeat it.
FLOW = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 header li ol p pre table tbody td tr ul".split())
CLOSED_BY_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
# A template's text fills its place on this share of the pages that have the place, and on so many
# pages, or on all of a smaller host.
TEMPLATE_SHARE = 0.9
TEMPLATE_PAGES = 5
# Tables of hosts up to this size are sent to every task; larger ones are joined by host.
BROADCAST_BYTES = 32_000_000


@dataclass
class Element:
    tag: str
    label: str
    noise: bool
    named: bool   # noise by nothing but names, its own or those around it
    inside: bool  # an article, or anything in one
    node: int = 0  # its number in the tree, once it holds text


@dataclass
class Blocks(HTMLParser):
    """Collects (tree node, inside an article, text) for every block outside noise.

    A main element counts whatever the elements around it are called; an article among such names, as
    in a list of comments or teasers, only if ``wrapped``. Text in forms counts only if ``formed``.
    """

    wrapped: bool = False
    formed: bool = False
    left_out: bool = False  # an article was taken for noise by names alone
    found: list[tuple[int, bool, str]] = field(default_factory=list)
    nodes: dict[tuple[int, str], int] = field(default_factory=dict)  # (parent, label) to number, from 1 on
    open: list[Element] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.found.append((self.node(), bool(self.open) and self.open[-1].inside, text))

    def node(self) -> int:
        """The tree node of the innermost open element; siblings with the same label are one node."""
        known = len(self.open)
        while known and not self.open[known - 1].node:
            known -= 1
        node = self.open[known - 1].node if known else 0
        for element in self.open[known:]:
            node = element.node = self.nodes.setdefault((node, element.label), len(self.nodes) + 1)
        return node

    def end_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self.open.pop()

    def parse_marked_section(self, i, report=1):
        """Read ``<![...>`` as browsers do: as a comment up to the next ``>``, whatever it holds."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_CONTENT:
            self.end_head()
        noisy = bool(self.open) and self.open[-1].noise
        if tag in VOID:
            if tag == "hr" and not noisy:
                self.finish_block()
            elif not noisy:
                self.parts.append(" " if tag == "br" else "")
            return
        values = {name: value or "" for name, value in attrs}
        names = " ".join(values.get(a, "") for a in ("class", "id", "role")).lower()
        words = set(re.split(r"[^a-z0-9]+", names)) if names.strip() else set()
        main = tag in ("article", "main") or "main" in words or "articlebody" in words
        if noisy and main and self.open[-1].tag in ("form", "nav") and not words & NOISE_NAMES:
            while self.open and self.open[-1].noise:
                self.open.pop()
            noisy = False
        inside = bool(self.open) and self.open[-1].inside
        bare = tag in ("html", "body", "h1")
        style = values.get("style", "").replace(" ", "").lower()
        noise_elements = IN_FORMS if self.formed else NOISE_ELEMENTS
        marked = not bare and (tag in noise_elements or (tag == "header" and not inside)
                               or "hidden" in values or "display:none" in style)
        called = not bare and bool(words & NOISE_NAMES) and not (
            inside and tag in TITLED and not words <= REPLIES | {""})
        named = not marked and (self.open[-1].named if noisy else called)
        if named and main:
            if tag == "main" or values.get("role") == "main" or self.wrapped:
                for element in self.open:
                    element.noise = element.named = False
                noisy = named = called = False
            else:
                self.left_out = True
        noise = noisy or marked or called
        if tag in BLOCKS and not noisy:
            self.finish_block()
            if self.open and self.open[-1].tag in CLOSED_BY_BLOCKS:
                self.open.pop()
        if noise or tag in BLOCKS:
            named_by = () if tag in ("html", "body") else sorted(words)
            label = tag + "".join(f".{w}" for w in named_by if w and not w.isdigit())
            self.open.append(Element(tag, label, noise, named, inside or (main and not noise)))

    def handle_endtag(self, tag):
        at = next((i for i in reversed(range(len(self.open))) if self.open[i].tag == tag), None)
        if at is not None:
            if not self.open[-1].noise:
                self.finish_block()
            del self.open[at:]

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not (self.open and self.open[-1].noise):
            self.parts.append(data)


def read_page(html: str | None) -> Blocks:
    """The text blocks of a page in order, and its tree; neither for a null or empty page.

    If the only articles are in elements named like noise, they count if they hold most of the text. So
    does a form around most of the text of a page without an article.
    """
    page = _read(html)
    if any(inside for _, inside, _ in page.found):
        return page
    if page.left_out:
        again = _read(html, wrapped=True)
        if _length(b for b in again.found if b[1]) > _length(page.found):
            return again
    if "<form" in (html or "").lower():
        again = _read(html, formed=True)
        if _length(again.found) > 2 * _length(page.found):
            return again
    return page


def _length(blocks) -> int:
    return sum(len(text) for _, _, text in blocks)


def _read(html: str | None, wrapped: bool = False, formed: bool = False) -> Blocks:
    reader = Blocks(wrapped=wrapped, formed=formed)
    reader.feed(html or "")
    reader.close()
    if not (reader.open and reader.open[-1].noise):
        reader.finish_block()
    return reader


class Tree:
    """The elements of a page that hold text: label and children of each node; node 0 is the page."""

    def __init__(self, nodes: Iterable[tuple[int, str]]):
        self.parents, self.labels = [0], [""]
        self.children: list[dict[str, int]] = [{}]
        for parent, label in nodes:
            self.children[parent][label] = len(self.labels)
            self.parents.append(parent)
            self.labels.append(label)
            self.children.append({})
        self.tags = [label.split(".")[0] for label in self.labels]

    def __str__(self) -> str:
        return "\n".join(f"{p} {label}" for p, label in zip(self.parents[1:], self.labels[1:]))

    @staticmethod
    @lru_cache(maxsize=256)
    def parse(written: str) -> Tree:
        lines = (line.split(" ") for line in written.splitlines())
        return Tree((int(parent), label) for parent, label in lines)


def match_children(a: Tree, ours: list[int], b: Tree, theirs: list[int]) -> list[tuple[int, int]]:
    """Simple tree matching of two rows of siblings: the pairs, in order and of equal tags, whose subtrees
    have the most nodes in common."""
    pairs = [(i, j) for i in ours for j in theirs if a.tags[i] == b.tags[j]]
    for i, j in pairs:  # grows while it is read: parents come before their children
        pairs += [(x, y) for x in a.children[i].values() for y in b.children[j].values() if a.tags[x] == b.tags[y]]
    sizes: dict[tuple[int, int], int] = {}
    for i, j in reversed(pairs):
        below = _common(list(a.children[i].values()), list(b.children[j].values()), sizes)
        sizes[i, j] = 1 + below[-1][-1]
    rows, found = _common(ours, theirs, sizes), []
    i, j = len(ours), len(theirs)
    while i and j:
        if rows[i][j] == rows[i - 1][j]:
            i -= 1
        elif rows[i][j] == rows[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append((ours[i], theirs[j]))
    return found[::-1]


def _common(ours: list[int], theirs: list[int], sizes: dict[tuple[int, int], int]) -> list[list[int]]:
    """For all beginnings of both rows, the most nodes that pairs in order can have in common."""
    rows = [[0] * (len(theirs) + 1)]
    for i in ours:
        above, row = rows[-1], [0]
        for at, j in enumerate(theirs):
            size = sizes.get((i, j), 0)
            row.append(max(above[at + 1], row[-1], above[at] + size if size else 0))
        rows.append(row)
    return rows


def align(tree: Tree, reference: Tree) -> list[int | None]:
    """For each node of ``tree`` its partner in ``reference``, or None.

    Siblings with the same label are partners. The others are matched by their tags and subtrees, so
    that class names which differ by page do not keep a template apart.
    """
    partner: list[int | None] = [None] * len(tree.labels)
    partner[0] = 0
    for node in range(len(tree.labels)):  # parents come before their children
        if partner[node] is None:
            continue
        own, other = tree.children[node], reference.children[partner[node]]
        for label in own.keys() & other.keys():
            partner[own[label]] = other[label]
        rest = [[n for label, n in row.items() if label not in not_in] for row, not_in in ((own, other), (other, own))]
        if all(rest):
            for mine, theirs in match_children(tree, rest[0], reference, rest[1]):
                partner[mine] = theirs
    return partner


@lru_cache(maxsize=256)
def node_places(tree: str, reference: str) -> list[tuple[str, str]]:
    """For each node of a tree its place in the host's reference tree, alone and with its label.

    A node without a partner there is placed by the labels that lead to it from the closest one with one.
    """
    own, places = Tree.parse(tree), []
    for node, partner in enumerate(align(own, Tree.parse(reference))):
        places.append(_signed(xxhash.xxh3_64(f"{places[own.parents[node]]} {own.labels[node]}"))
                      if partner is None else partner)
    return [(str(place), f"{place} {label}") for place, label in zip(places, own.labels)]


def node_texts(page: Blocks) -> dict[int, tuple[int, int]]:
    """For each node with text, a number for its text and the text's length."""
    found: dict[int, tuple[xxhash.xxh3_64, int]] = {}
    for node, _, text in page.found:
        digest, size = found.get(node) or (xxhash.xxh3_64(), 0)
        digest.update(text + "\n")
        found[node] = digest, size + len(text)
    return {node: (_signed(digest), size) for node, (digest, size) in found.items()}


def placed(key: str, text: int) -> int:
    """A number for a text at a place."""
    return _signed(xxhash.xxh3_64(f"{key} {text}"))


def _signed(digest: xxhash.xxh3_64) -> int:
    return int.from_bytes(digest.digest(), "big", signed=True)


def main_text(html: str | None, reference: str | None = None, constant: list[int] | None = None) -> str:
    """The content blocks of a page, joined by empty lines.

    If a page marks an article, only what is inside counts. ``constant`` holds the texts of the host's
    template, at their places in the ``reference`` tree.
    """
    page = read_page(html)
    if any(inside for _, inside, _ in page.found):
        page.found = [b for b in page.found if b[1]]
    if constant:
        fixed, flowing = set(constant), _flowing(page)
        places = node_places(str(Tree(page.nodes)), reference or "")
        template = {node for node, (text, _) in node_texts(page).items()
                    if any(placed(key, text) in fixed for key in places[node])}
        page.found = [b for b in page.found if (b[1] and flowing[b[0]]) or b[0] not in template]
    return "\n\n".join(text for _, _, text in page.found)


def _flowing(page: Blocks) -> list[bool]:
    """For each node whether only elements of running text lie between it and the article around it."""
    found = [True]
    for parent, label in page.nodes:
        article = re.match(r"article|main|.*\.(main|articlebody)\b", label)
        found.append(bool(article) or (found[parent] and label.split(".")[0] in FLOW))
    return found


def with_hosts(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``pages`` with the columns of ``hosts``, null for hosts that are not there."""
    hosts = materialize(hosts)
    size = hosts.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return pages.join(F.broadcast(hosts) if size <= BROADCAST_BYTES else hosts, "host", "left")


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, reference, constant) for every host of ``pages`` (host, html) that has a template.

    The reference is the most common tree among the host's pages; all of them are matched with it.
    Pages with the same longest text are copies of each other and say nothing about a template. Texts
    that most other pages of the host hold too, such as terms of use, are no sign of a copy.
    """
    def read():
        def run(pages_):
            found = [read_page(html) for html in pages_]
            texts = [node_texts(page) for page in found]
            return [[str(Tree(page.nodes)) for page in found], [list(page) for page in texts],
                    [[text for text, _ in page.values()] for page in texts],
                    [[size for _, size in page.values()] for page in texts]]
        return run

    def match():
        def run(*columns):
            found = []
            for tree, reference, nodes, texts, sizes in zip(*columns):
                places = node_places(tree, reference)
                # a text has its length only by its place, so that it counts once where the longest is sought
                found.append([(_signed(xxhash.xxh3_64(key)), placed(key, text), length)
                              for node, text, size in zip(nodes, texts, sizes)
                              for key, length in zip(places[node], (size, 0))])
            return [[[row[i] for row in rows] for rows in found] for i in range(3)]
        return run

    fields = {name: "array<bigint>" for name in ("places", "texts", "sizes")}
    trees = materialize(
        append_columns(pages.where("host != ''").select("host", "html"), ["html"],
                       {"tree": "string", "nodes": "array<int>", "texts": "array<bigint>", "sizes": "array<bigint>"},
                       read).where("size(texts) > 0").drop("html"))
    hosts = materialize(
        trees.groupBy("host", "tree").agg(F.count(F.lit(1)).alias("n")).groupBy("host").agg(
            F.sum("n").alias("pages"),
            F.min_by("tree", F.struct(-F.col("n"), F.length("tree"), "tree")).alias("reference"))
        .where("pages > 1"))
    read_all = materialize(
        append_columns(with_hosts(trees, hosts).where("pages > 1"), ["tree", "reference", "nodes", "texts", "sizes"],
                       fields, match).select("host", "pages", *fields))
    common = (read_all.select("host", "pages", F.explode("texts").alias("text"))
              .groupBy("host", "pages", "text").agg(F.count(F.lit(1)).alias("n"))
              .where("n - 2 > (pages - 2) / 2").groupBy("host").agg(F.collect_list("text").alias("common")))
    own = F.expr("array_max(filter(arrays_zip(sizes, texts), "
                 "t -> common IS NULL OR NOT array_contains(common, t.texts))).texts")
    constant = (
        with_hosts(read_all, common).withColumn("own", own)
        .select("host", "pages", "own", F.explode(F.arrays_zip("places", "texts")).alias("at"))
        .groupBy("host", "pages", F.col("at.places").alias("place"), F.col("at.texts").alias("text"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("own").alias("low"), F.max("own").alias("high"))
        .groupBy("host", "pages", "place")
        .agg(F.sum("n").alias("total"), F.max(F.struct("n", "text", "low", "high")).alias("top"))
        .where((F.col("top.n") >= TEMPLATE_SHARE * F.col("total")) & F.expr("top.low != top.high")
               & (F.col("top.n") >= F.least("pages", F.lit(TEMPLATE_PAGES))))
        .groupBy("host").agg(F.collect_list("top.text").alias("constant")))
    return constant.join(hosts.select("host", "reference"), "host")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars), one row per row of ``pages``.

    White space inside a block becomes one space; a null or empty page has an empty text. Pages
    without a url are read by their markup alone. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    both = with_hosts(hosted, host_templates(hosted))

    def start():
        def run(*columns):
            texts = [main_text(*page) for page in zip(*columns)]
            return [texts, [len(t) for t in texts]]
        return run

    return (append_columns(both, ["html", "reference", "constant"], {"text": "string", "n_chars": "bigint"}, start)
            .select("page_id", "url", "text", "n_chars"))
