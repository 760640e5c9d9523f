"""Main text of web pages, by a wrapper inferred for each host.

Pages of one host come from one template. Aligning their structures gives a wrapper: a
regular expression without alternatives over nested elements and text slots, in which
mismatches have become optional (``?``) or repeated (``+``) parts. Text that stays the same
from page to page belongs to the template, text that changes fills a slot. The wrapper tells
which slots can belong to the article; each page's text is read from these.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockcast.llm.staging import stored

#: Elements that shape a page; their names make up the place of a text.
CONTAINERS = frozenset("""article aside body details dialog div dl fieldset figure footer form header main menu nav ol
    section table ul""".split())
#: Elements that begin or end a block of text.
BLOCKS = CONTAINERS | frozenset("""address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li
    option p pre summary tbody td tfoot th thead tr""".split())
#: Elements whose content is never text of the page: code, which runs to the end of the page if it isn't
#: closed; elements that hold characters only; and elements that hold others.
CODE, RAW, HIDDEN = "script|style", "noscript|title|iframe|textarea", "template|svg|select|button|canvas|object"
#: Elements and words of class, id or role that mark what surrounds an article.
AROUND = frozenset("nav aside footer header form menu dialog".split())
AROUND_WORDS = frozenset("""ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices pagination popup promo
    promotion related replies reply share sharing sidebar social sponsor sponsored subscribe widget""".split())
ARTICLES = ("article", "main")
#: Pages of a host that must share a text at one place, at least, before it counts as part of the template.
TEMPLATE_PAGES = 3

_PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({CODE})(?=[\s/>])(?:[^>]*/>|[^>]*>.*?(?:</\1\s*>|\Z))"
    rf"|<({RAW})(?=[\s/>])[^>]*(?<!/)>(?:(?!<\2[\s/>]).)*?</\2\s*>|<(?P<hidden_end>/?)(?P<hidden>{HIDDEN})(?=[\s/>])[^>]*>"
    r"|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile("[a-z]+")
#: Class names such as "no-sidebar" tell what an element contains, not what it is.
_HAS = re.compile(r"\b(?:no|has|with|without)(?:[-_][a-z]+)+")
_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"

#: A node of a wrapper: label, mark ("", "?" or "+") and child nodes. "#" is a text slot.
Node = list


def label(tag: str, attributes: str) -> str:
    """An element's name, with the words that mark it as surroundings; the page and its article never are."""
    if not attributes or tag in ("body", *ARTICLES):
        return tag
    words = {w for m in _NAMES.finditer(attributes) for w in _WORD.findall(_HAS.sub("", m[1].lower()))} & AROUND_WORDS
    return ".".join([tag, *sorted(words)])


def hidden_parts(parts: list[re.Match]) -> dict[int, int]:
    """First and last part of each hidden element that has an end tag; others hide nothing but their own tag."""
    begun: dict[str, list[int]] = {}
    out = {}
    for i, m in enumerate(parts):
        if m["hidden"]:
            begins = begun.setdefault(m["hidden"].lower(), [])
            if not m["hidden_end"]:
                if not m[0].endswith("/>"):
                    begins.append(i)
            elif begins:
                out[begins.pop()] = i
    return out


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Raw texts of the blocks of a page, each with the labels of the elements around it."""
    path: tuple[str, ...] = ()
    held: list[str] = []
    at, hidden_to = 0, -1
    parts = list(_PART.finditer(page))
    hidden = hidden_parts(parts)
    for i, m in enumerate(parts):
        if m.start() > at and i > hidden_to:
            held.append(page[at:m.start()])
        at, hidden_to = m.end(), max(hidden_to, hidden.get(i, -1))
        if i > hidden_to and m["tag"] and (tag := m["tag"].lower()) in BLOCKS:
            if held:
                yield path, "".join(held)
                held = []
            if tag in CONTAINERS:
                if not m["end"]:
                    path += (label(tag, m["attributes"]),)
                else:  # an end tag closes the innermost element of its name, if one is open
                    for depth in range(len(path) - 1, -1, -1):
                        if path[depth].split(".")[0] == tag:
                            path = path[:depth]
                            break
    held.append(page[at:])
    yield path, "".join(held)


def structure(page: str) -> Node:
    """Nested elements and text slots of one page; equal neighbours are one repeated node."""
    return nested(blocks(page))


def nested(found: Iterable[tuple[tuple[str, ...], str]]) -> Node:
    """Blocks with their places as a tree."""
    root: Node = ["", "", []]
    stack: list[Node] = [root]
    last: tuple[str, ...] = ()
    for path, text in found:
        if not text.strip():
            continue
        same = next((i for i, (a, b) in enumerate(zip(path, last)) if a != b), min(len(path), len(last)))
        del stack[same + 1:]
        for name in path[same:]:
            stack[-1][2].append([name, "", []])
            stack.append(stack[-1][2][-1])
        if stack[-1][2] and stack[-1][2][-1][0] == "#":
            stack[-1][2][-1][1] = "+"
        else:
            stack[-1][2].append(["#", "", []])
        last = path
    return fold(root)


def fold(node: Node) -> Node:
    """Merge neighbours of the same label into one repeated node, from the inside out."""
    children: list[Node] = []
    for child in map(fold, node[2]):
        if children and children[-1][0] == child[0]:
            children[-1] = [child[0], "+", align(children[-1][2], child[2])]
        else:
            children.append(child)
    return [node[0], node[1], children]


def align(one: list[Node], two: list[Node]) -> list[Node]:
    """Children of two nodes as one list: common ones in order are merged, the others become optional."""
    if one == two:
        return one
    common = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
    for i in range(len(one) - 1, -1, -1):
        for j in range(len(two) - 1, -1, -1):
            common[i][j] = common[i + 1][j + 1] + 1 if one[i][0] == two[j][0] else max(common[i + 1][j], common[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(one) or j < len(two):
        if i < len(one) and j < len(two) and one[i][0] == two[j][0]:
            marks = {one[i][1], two[j][1]}
            mark = "*" if "*" in marks or marks >= {"+", "?"} else max(marks)
            out.append([one[i][0], mark, align(one[i][2], two[j][2])])
            i, j = i + 1, j + 1
        else:
            first = j >= len(two) or i < len(one) and common[i + 1][j] >= common[i][j + 1]
            name, mark, children = one[i] if first else two[j]
            out.append([name, {"": "?", "+": "*"}.get(mark, mark), children])
            i, j = i + first, j + (not first)
    return fold_labels(out)


def fold_labels(nodes: list[Node]) -> list[Node]:
    """After an alignment, neighbours of one label are one repeated node again."""
    out: list[Node] = []
    for node in nodes:
        if out and out[-1][0] == node[0]:
            out[-1] = [node[0], "*" if "?" in (out[-1][1] + node[1]) or "*" in (out[-1][1] + node[1]) else "+", align(out[-1][2], node[2])]
        else:
            out.append(node)
    return out


def expression(nodes: list[Node]) -> str:
    """A wrapper as text, such as ``nav(#)? article(#+)``; ``*`` is optional and repeated."""
    return " ".join(f"{name}{f'({expression(children)})' if children else ''}{mark}" for name, mark, children in nodes)


def surrounds(name: str) -> bool:
    tag, *marks = name.split(".")
    return tag in AROUND or bool(marks)


def article_places(wrapper: list[Node]) -> list[str]:
    """Places of the slots that can hold the article: all but those in menus, adverts and the like."""
    places: set[str] = set()

    def walk(nodes: list[Node], path: tuple[str, ...]) -> None:
        for name, _, children in nodes:
            if name == "#":
                places.add(">".join(path))
            elif not surrounds(name):
                walk(children, (*path, name))

    walk(wrapper, ())
    return sorted(places)


def host(url: str = "url") -> F.Column:
    """Host of an address in lower case, empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _HOST, 1))


def main_texts(found: Iterable[tuple[tuple[str, ...], str]]) -> tuple[bool, list[tuple[str, str]]]:
    """Places and texts outside menus, adverts and the like: only those inside an article or main element if
    there are any. The first value tells whether there are."""
    texts = [(path, " ".join(html.unescape(text).split())) for path, text in found if not any(map(surrounds, path))]
    texts = [(path, text) for path, text in texts if text]
    inside = [(path, text) for path, text in texts if any(name in ARTICLES for name in path)]
    return bool(inside), [(">".join(path), text) for path, text in inside or texts]


def text_key(place: str, text: str) -> int:
    """A text at its place as a signed 64-bit number."""
    return xxhash.xxh3_64_intdigest(f"{place}\n{text}") - 2**63


def page_parts(pages: DataFrame) -> DataFrame:
    """What each page of ``pages`` (host, html) adds to its host's wrapper.

    Rows with ``nodes`` hold the aligned structure of ``n`` pages, of which ``plain`` have no article element,
    with ``chars`` of text. Rows with ``key`` stand for a text of such a page, with its length in ``chars``.
    """
    names = ["host", "n", "plain", "chars", "nodes", "key"]
    schema = pa.schema(list(zip(names, [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()])))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}

        def shown() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"host": host, "n": n, "plain": plain, "chars": chars, "nodes": json.dumps(nodes)}
                                               for host, (n, plain, chars, nodes) in known.items()], schema=schema)

        for batch in batches:
            plain_texts = []
            for name, page in zip(batch["host"].to_pylist(), batch["html"]):
                found = list(blocks(page.as_py() or ""))
                nodes = nested(found)[2]
                entry = known.setdefault(name, [0, 0, 0, nodes])
                entry[0] += 1
                entry[3] = align(entry[3], nodes)
                marked, texts = main_texts(found)
                if texts and not marked:
                    entry[1] += 1
                    entry[2] += sum(len(text) for _, text in texts)
                    lengths = {text_key(*text): len(text[1]) for text in texts}
                    plain_texts += [{"host": name, "key": key, "chars": chars} for key, chars in lengths.items()]
            yield pa.RecordBatch.from_pylist(plain_texts, schema=schema)
            if len(known) > 10_000:
                yield shown()
                known = {}
        yield shown()

    return pages.mapInArrow(local, "host string, n long, plain long, chars long, nodes string, key long")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host of ``pages`` (url, html): host, n_pages, wrapper, places, template.

    Every page takes part. Each task aligns its own pages first, so a host with many pages sends one
    small structure per task. ``template`` holds the keys of texts that at least half of a host's pages, and
    no fewer than ``TEMPLATE_PAGES``, have at the same place. Only pages without an article element count there. If
    such texts make up half of all text, the pages are copies of one another, and none is template text. Pages
    without a url have no template in common.
    """
    def merge(key: tuple[pa.Scalar, ...], groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, plain, chars, wrapper = 0, 0, 0, None
        for batch in groups:
            n, plain, chars = (a + sum(batch[c].to_pylist()) for a, c in ((n, "n"), (plain, "plain"), (chars, "chars")))
            for nodes in map(json.loads, batch["nodes"].to_pylist()):
                wrapper = nodes if wrapper is None else align(wrapper, nodes)
        yield pa.RecordBatch.from_pylist([{"host": key[0].as_py(), "n_pages": n, "plain": plain, "chars": chars,
                                           "wrapper": expression(wrapper), "places": article_places(wrapper)}],
                                         schema=pa.schema([("host", pa.string()), ("n_pages", pa.int64()), ("plain", pa.int64()),
                                                           ("chars", pa.int64()), ("wrapper", pa.string()), ("places", pa.list_(pa.string()))]))

    parts = stored(page_parts(pages.select(host().alias("host"), "html")), "page_parts")
    wrappers = stored(parts.where("nodes IS NOT NULL").drop("key").groupBy("host").applyInArrow(
        merge, "host string, n_pages long, plain long, chars long, wrapper string, places array<string>"), "host_wrappers")
    # each text is on half of the pages, so a host has no more of them than two pages hold
    shared = (parts.where("key IS NOT NULL AND host != ''").groupBy("host", "key")
              .agg(F.count("*").alias("on_pages"), F.sum("chars").alias("shared_chars")).where(F.col("on_pages") >= TEMPLATE_PAGES)
              .join(wrappers.select("host", "plain", "chars"), "host").where("2 * on_pages >= plain")
              .groupBy("host").agg(F.collect_list("key").alias("template"), F.sum("shared_chars").alias("shared_chars"),
                                   F.first("chars").alias("all_chars")).where("2 * shared_chars < all_chars"))
    return wrappers.join(shared.select("host", "template"), "host", "left").select(
        "host", "n_pages", "wrapper", "places", F.coalesce("template", F.array().cast("array<long>")).alias("template"))


def page_text(page: str | None, places: frozenset[str], template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, joined by single spaces: those inside an article or main element if the
    page has any with text, else all in ``places`` whose text isn't part of the ``template``."""
    marked, texts = main_texts(blocks(page or ""))
    return " ".join(text for place, text in texts if place in places and (marked or not template or text_key(place, text) not in template))


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per page of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page has an empty text. Pages without a url share one wrapper. Repeated rows each give
    a row; other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    wrappers = stored(infer_wrappers(pages).select("host", "places", "template"), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(page.as_py(), frozenset(places), frozenset(template)) for page, places, template
                     in zip(batch["html"], batch["places"].to_pylist(), batch["template"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    # wrappers of few hosts are broadcast, by the size of their table
    return (pages.withColumn("host", host()).join(wrappers, "host").select("page_id", "url", "html", "places", "template")
            .mapInArrow(read, "page_id long, url string, text string, n_chars long"))
