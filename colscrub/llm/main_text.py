"""The main text of web pages, by the template that pages of one host share.

Tokens of a page are its block elements, named by their path and their place among equal
siblings, and the texts in them.  Tokens of a host that occur equally often on each of its
pages have the same occurrence vector and form an equivalence class.  A class is valid if it
covers enough pages and holds an element along with other tokens; valid classes nest by the
paths of their elements and make up the host's template.  What the template leaves open are
slots.  The main text fills the slots of one element, the innermost one that holds most of
the text of the host's pages, without links.  Fixed texts of the template are dropped there.

Markup decides about the rest.  If the element holds a marked article (or ``main``), only that
is read.  A marked article elsewhere is read in its place, whatever its wrappers are called, and
so is a page of a host without a template.  Menus, headers, footers, sidebars, notices, adverts,
forms, scripts, styles and reader comments are never part of the text; they are known by their
element, or by a class or id made up of such words only.

White space within a block becomes one space, and blocks are joined by an empty line.  Null
and empty pages give an empty text.  A page whose text is mostly fixed is a copy and keeps it.
A missing or odd URL puts a page under the host ``''``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from colscrub.llm.common import SLICE_ROWS, map_texts, materialise, quoted, read_table

#: Pages, and share of a host's pages, that a valid class covers.
LEAST_PAGES = 5
LEAST_SHARE = 0.5
#: Share of the text of a host's pages that the element with the main text holds.
LEAST_TEXT = 0.8
#: Share of free text below which a page counts as a copy and keeps its fixed texts.
LEAST_FREE = 0.2
#: Templates are sent to every executor up to this number of hosts; beyond it pages are joined by host.
MOST_SENT = 20_000

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is not markup, or never part of the text.
SKIPPED = set("script style noscript template svg iframe textarea title select object annotation annotation-xml".split())
OUTSIDE = set("head nav footer aside form button menu dialog".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br "
    "math semantics mi mn mo ms mtext mrow msup msub msubsup mfrac msqrt mroot munder mover munderover mtable mtr mtd mstyle mspace mpadded".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a block of text rather than other blocks.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr figcaption caption".split())
#: Words in class, id or role of elements that are not part of an article.
SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer newsletter subscribe signup share sharing social "
    "related recommended popup modal contentinfo complementary search alert".split()
)
#: The same, but inside an article they may hold its title.
TOP_WORDS = {"header", "banner", "masthead", "notice"}
COMMENT_WORDS = {"comment", "comments", "reply", "replies", "disqus"}
#: Words that may stand beside those in one name, as in ``share-bar``.
PART_WORDS = set(
    "bar box block list links link button buttons wrapper wrap container section area slot unit widget panel item items posts articles stories "
    "site page main global primary secondary top bottom left right inner outer form thread message text icons media".split()
)


@dataclass
class Node:
    """A piece of text: its block, the path of its element, how it is marked, and whether it is a link.

    Marks: 4 article, 3 main, 2 and 1 the same inside an element named like a sidebar, 0 none."""

    block: int
    path: str
    level: int
    linked: bool
    text: str


@lru_cache(maxsize=4096)
def marks(rest: str) -> tuple[str, set[str], bool]:
    """From the attributes of an element: its name in paths, which kinds of words name it, and whether it is an article's body."""
    found = {a.lower(): (b or c or d).lower() for a, b, c, d in _ATTRIBUTE.findall(rest)}
    kinds = set()
    for name in " ".join(found.get(a, "") for a in ("class", "id", "role")).split():
        words = set(re.findall("[a-z]+", name))
        for kind, known in (("side", SIDE_WORDS), ("top", TOP_WORDS), ("comment", COMMENT_WORDS)):
            if words & known and words <= known | PART_WORDS | SIDE_WORDS:
                kinds.add(kind)
    if found.get("role") == "main":
        kinds.add("main")
    label = re.sub(r"[0-9]+", "", f".{found.get('class', '')}#{found.get('id', '')}")
    return label, kinds, "articlebody" in found.get("itemprop", "").split()


def read_page(html: str) -> tuple[list[Node], Counter[str]]:
    """The texts of a page that may be content, and how often each path of a block element occurs."""
    nodes: list[Node] = []
    elements: Counter[str] = Counter()
    # Name, path, outside (1: by its name, 2: for good), level and whether in a link, of each open element.
    stack: list[tuple[str, str, int, int, bool]] = [("", "", 0, 0, False)]
    siblings: Counter[str] = Counter()
    block = at = 0
    while True:
        found = _MARKUP.search(html, at)
        _, path, outside, level, linked = stack[-1]
        if (end := found.start() if found else len(html)) > at and not outside:
            nodes.append(Node(block, path, level, linked, html[at:end]))
        if not found:
            return nodes, elements
        at = found.end()
        if not found["name"]:
            continue
        name = found["name"].lower()
        block += name not in INLINE
        if name == "br" and nodes:
            nodes.append(Node(block, path, level, linked, " "))
        if found["close"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
            continue
        if name in SKIPPED:
            closing = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = closing.end() if closing else len(html)
            continue
        if name in VOID or found["rest"].endswith("/") and name not in ("p", "div", "article"):
            continue
        if name not in INLINE:  # a new block ends an open paragraph
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == "p":
                    del stack[k:]
                    break
                if stack[k][0] not in INLINE:
                    break
            _, path, outside, level, linked = stack[-1]
        label, kinds, is_body = marks(found["rest"])
        if name not in INLINE:
            path = f"{path}/{name}{label}"
            siblings[path] += 1
            path = f"{path}[{siblings[path]}]"
            elements[path] += 1
        wanted = 4 if name == "article" or is_body else 3 if name == "main" or "main" in kinds else 0
        if name in OUTSIDE or "comment" in kinds:
            outside = 2
        elif wanted and outside < 2:
            level, outside = max(level, wanted - 2 * outside), 0
        elif name not in ("html", "body") and ("side" in kinds or level < 3 and (name == "header" or "top" in kinds)):
            outside = max(outside, 1)
        stack.append((name, path, outside, level, linked or name == "a"))


def fixed_token(node: Node) -> str:
    return f"{node.path}\n{' '.join(unescape(node.text).split())}"


def page_tokens(html: str | None) -> list[dict]:
    """The tokens of a page, how often each occurs, and the characters of text in an element outside links."""
    nodes, elements = read_page(html or "")
    nodes = [n for n in nodes if not n.text.isspace()]
    chars: Counter[str] = Counter()
    for n in nodes:
        if not n.linked:
            size, path = len(n.text), n.path
            while path:
                chars[path] += size
                path = path.rpartition("/")[0]
    inner = lambda path: re.match(r"\w+", path.rpartition("/")[2])
    out = [{"token": p, "is_element": True, "times": n, "chars": chars[p]} for p, n in elements.items() if (m := inner(p)) and m[0] not in TEXT_BLOCKS]
    return out + [{"token": t, "is_element": False, "times": n, "chars": 0} for t, n in Counter(fixed_token(n) for n in nodes if n.level < 3).items()]


def _length(nodes: Iterable[Node]) -> int:
    return sum(len(n.text) for n in nodes if not n.text.isspace())


def main_text(html: str | None, content: str | None = None, fixed: Iterable[str] = ()) -> str:
    """The main text of a page, given the element that holds it and the fixed texts by its host's template."""
    nodes, _ = read_page(html or "")
    if content is not None:
        inside = [n for n in nodes if n.path == content or n.path.startswith(f"{content}/")]
        best = lambda some: max((n.level for n in some if not n.text.isspace()), default=-1)
        if best(inside) >= min(best(nodes), 3):
            nodes = inside
    if fixed:
        known = set(fixed)
        free = [n for n in nodes if n.level >= 3 or n.text.isspace() or fixed_token(n) not in known]
        if _length(free) >= LEAST_FREE * _length(nodes):
            nodes = free
    by_level = {level: [n for n in nodes if n.level == level] for level in (4, 3)}
    marked = next((level for level, some in by_level.items() if _length(some)), 0)
    if not marked:  # articles in something called a sidebar are either the text or beside it
        nodes = max([n for n in nodes if not n.level], [n for n in nodes if n.level], key=_length)
    blocks: dict[int, list[str]] = {}
    for n in nodes:
        if n.level >= marked:
            blocks.setdefault(n.block, []).append(n.text)
    texts = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(t for t in texts if t)


def _host(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(quoted(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def host_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """For each ``host`` with a template, the element that holds the main text (``content``) and the ``fixed`` texts."""
    rows = pages.select(_host(url).alias("host"), F.xxhash64(quoted(url), quoted(html)).alias("page"), quoted(html).alias("html"))
    found = "tokens array<struct<token: string, is_element: boolean, times: int, chars: long>>"
    tokens = (
        map_texts(rows, "html", ["host", "page"], found, lambda texts: {"tokens": [page_tokens(t) for t in texts]})
        .select("host", "page", F.inline("tokens"))
        .select("host", "page", F.xxhash64("token").alias("id"), "token", "is_element", "times", "chars")
    )
    # Equal occurrence vectors have equal sums of page hashes; a hot host is summed up before the shuffle.
    vectors = (
        tokens.groupBy("host", "id", "is_element")
        .agg(F.any_value("token").alias("token"), F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.sum("chars").alias("chars"))
        .where(F.col("pages") >= LEAST_PAGES)
    )
    classes = vectors.groupBy("host", "pages", "vector").agg(
        F.count_if("is_element").alias("elements"), F.count("*").alias("members"), F.collect_list(F.struct("is_element", "token", "chars")).alias("tokens")
    )
    sizes = rows.groupBy("host").agg(F.count("*").alias("host_pages"))
    valid = (F.col("elements") > 0) & (F.col("members") > 1) & (F.col("pages") >= LEAST_SHARE * F.col("host_pages"))
    templates = classes.join(sizes, "host").where(valid).groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("tokens"))
    most = F.array_max(F.transform("tokens", lambda t: t.chars))
    large = F.filter("tokens", lambda t: t.is_element & (t.chars > 0) & (t.chars >= LEAST_TEXT * F.col("most")))
    # Elements with most of the text lie inside one another, so the one with the longest path is the innermost.
    innermost = F.array_max(F.transform(large, lambda t: F.struct(F.length(t.token).alias("depth"), t.token.alias("path")))).getField("path")
    fixed = F.transform(F.filter("tokens", lambda t: ~t.is_element), lambda t: t.token)
    return templates.withColumn("most", most).select("host", innermost.alias("content"), fixed.alias("fixed"))


def extract_main_text(pages: DataFrame, keep: list[str], url: str = "url", html: str = "html") -> DataFrame:
    """The ``keep`` columns with ``text``, the main text of each page."""
    templates = materialise(host_templates(pages, url, html), "templates")
    if templates.count() <= MOST_SENT:
        templates = F.broadcast(templates)
    keep = [c for c in keep if c != "text"]
    kept = [f"kept {i}" for i in range(len(keep))]
    source = pages.select(*[quoted(c).alias(k) for c, k in zip(keep, kept, strict=True)], quoted(html).alias("page html"), _host(url).alias("page host"))
    joined = source.join(templates, F.col("page host") == F.col("host"), "left").select(*kept, "page html", "content", "fixed")
    schema = StructType([*source.schema.fields[:-2], StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = zip(*(part.column(len(keep) + i).to_pylist() for i in range(3)), strict=True)
                texts = pa.array([main_text(page, content, fixed or ()) for page, content, fixed in rows], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], texts], names=[*kept, "text"])

    return joined.mapInArrow(run, schema).toDF(*keep, "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(read_table(spark, folder, "pages"), ["page_id", "url"])
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
