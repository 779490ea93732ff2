"""Main text of web pages by site template removal.

Element subtrees are hashed, and Spark counts on how many different pages of a host each
hash occurs.  Subtrees that recur on at least half of a host's pages are its template
and are deleted, wherever on the page they stand; the rest of the page is its text.
Markup decides only what counts cannot: menus, forms, adverts or comments that each page
fills with text of its own go by their tag, role or class, and on a host with too few
pages to count, the text is what the marked main element holds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import scratch_path, ship_package

#: A subtree is template from this share of a host's distinct pages on, and this many pages.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 5

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements that do not end the line of text they stand in.
FLOWING = INLINE | set("br img input script style noscript template iframe object svg canvas button select textarea".split())
#: Elements that never hold article text.
CHROME_TAGS = set(
    "head nav footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu".split()
)
CHROME_ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
#: Words in class and id names of page furniture, wherever it stands.
CHROME_NAMES = set(
    "ad ads advert adverts advertisement sponsored promo cookie cookies consent popup modal newsletter subscribe navbar "
    "breadcrumb breadcrumbs sidebar share sharing social comment comments disqus".split()
)
#: The same outside articles only; within one, they may name its own sections.
PAGE_NAMES = set("banner notice overlay nav navigation menu footer masthead related".split())


class Element:
    __slots__ = ("tag", "chrome", "main", "article", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None], article: bool = False) -> None:
        names = set(re.split(r"[^a-z]+", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()))
        role = (attrs.get("role") or "").lower()
        self.tag, self.children = tag, []
        named = names & CHROME_NAMES or not article and names & PAGE_NAMES
        self.chrome = (
            tag in CHROME_TAGS or role in CHROME_ROLES or "hidden" in attrs or bool(named and tag not in ("html", "body"))
            or tag == "header" and not article
        )
        self.main = 0 if self.chrome else 2 if tag == "article" else 1 if tag == "main" or role == "main" else 0
        self.article = article or self.main == 2


class _Tree(HTMLParser):
    """Lenient element tree: unclosed paragraphs and list items end where the next one starts."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("", {})
        self.open = [self.root]
        self.feed(html)
        self.close()
        self._box_lines()

    def _end(self, tag: str, within: int = 0) -> None:
        for at in range(len(self.open) - 1, within, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if tag in INLINE | {"p", "li"} and self.open[at].tag in ("article", "main", "section", "div", "ul", "ol", "table"):
                return

    def _box_lines(self) -> None:
        """Text that stands loose between blocks gets an element of its own, so that it can be counted."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            runs = [(flows, list(run)) for flows, run in groupby(node.children, lambda c: isinstance(c, str) or c.tag in FLOWING)]
            if node.tag not in INLINE and len(runs) > 1:
                node.children = []
                for flows, run in runs:
                    if flows:
                        line = Element("line", {})
                        line.children, run = run, [line]
                    node.children.extend(run)
            stack.extend(c for c in node.children if isinstance(c, Element) and c.children)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end("p")
        if tag == "li":
            self._end("li")
        element = Element(tag, dict(attrs), self.open[-1].article)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag)

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def _blocks(top: Element, drop: set[int]) -> list[str]:
    """Text blocks below ``top`` in page order, without chrome and ``drop`` subtrees (by id)."""
    blocks, line = [], []

    def flush() -> None:
        text = " ".join("".join(line).split())
        if text:
            blocks.append(text)
        line.clear()

    stack: list[Element | str | None] = [top]
    while stack:
        node = stack.pop()
        if node is None:
            flush()
        elif isinstance(node, str):
            line.append(node)
        elif node.tag == "br":
            line.append(" ")
        elif id(node) in drop:
            flush()
        elif not node.chrome or node is top:
            if node.tag not in INLINE:
                flush()
                stack.append(None)
            stack.extend(reversed(node.children))
    flush()
    return blocks


def _main_elements(root: Element) -> list[Element]:
    """Outermost articles, else main elements, else the page itself."""
    found: dict[int, list[Element]] = {1: [], 2: []}
    stack = [(root, 0)]
    while stack:
        node, above = stack.pop()
        if node.main > above:
            found[node.main].append(node)
        stack.extend((c, max(above, node.main)) for c in reversed(node.children) if isinstance(c, Element) and not c.chrome)
    return found[2] or found[1] or [root]


def subtree_hashes(root: Element) -> tuple[int | None, dict[int, int]]:
    """A hash of the page's text without chrome, and one of tag and text of every block subtree, by element id."""
    hashes: dict[int, int] = {}
    texts: dict[int, str] = {}
    stack: list[tuple[Element, bool]] = [(root, False)]
    while stack:
        node, done = stack.pop()
        if not done:
            stack.append((node, True))
            stack.extend((c, False) for c in node.children if isinstance(c, Element) and not c.chrome)
            continue
        inner = "".join(c if isinstance(c, str) else f"<{c.tag}:{texts[id(c)]}>" if id(c) in texts else " " for c in node.children)
        if not inner.strip():
            continue
        digest = hashlib.blake2b(f"{node.tag}|{' '.join(inner.split())}".encode("utf-8", "replace"), digest_size=8).digest()
        texts[id(node)] = digest.hex()
        if node.tag not in INLINE:
            hashes[id(node)] = int.from_bytes(digest, "little", signed=True)
    page = hashes.get(id(root))
    return page, {id_: digest for id_, digest in hashes.items() if digest != page}


def main_text(html: str | None, template: set[int] | None) -> str:
    """The page's text blocks outside the host's template, one per line; those of its main element if no template is known."""
    if not html:
        return ""
    root = _Tree(html).root
    if template is None:
        return "\n".join(block for main in _main_elements(root) for block in _blocks(main, set()))
    return "\n".join(_blocks(root, {element for element, digest in subtree_hashes(root)[1].items() if digest in template}))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    A null or empty page gives an empty text.  Pages without a readable url form one host.
    Pages of the same text count once for the template, so an article served under many
    addresses is not taken for one.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [subtree_hashes(_Tree(h).root) if h else (None, {}) for h in batch.column("html").to_pylist()]
            copies, marks = pa.array([page for page, _ in found], pa.int64()), [sorted(set(hashes.values())) for _, hashes in found]
            yield pa.RecordBatch.from_arrays([batch.column("host"), copies, pa.array(marks, pa.list_(pa.int64()))], ["host", "copy", "marks"])

    marked = rows.select("host", "html").mapInArrow(hashed, "host string, copy bigint, marks array<bigint>")
    path = scratch_path(spark, "page-subtrees")
    # A null mark stands for the page itself, so that one pass counts pages and subtrees.
    marks = marked.select("host", "copy", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "marks")).alias("mark"))
    marks.groupBy("host", "mark").agg(F.count_distinct("copy").alias("n")).where(f"n >= {TEMPLATE_PAGES}").write.parquet(path)
    counts = spark.read.parquet(path)
    pages_of = counts.where("mark IS NULL").select("host", F.col("n").alias("pages"))
    path = scratch_path(spark, "page-templates")
    # At least half of the pages hold each kept hash, so a host keeps at most twice an average page's subtrees.
    # A host with enough pages and nothing in common has an empty template; one with too few has none.
    recurring = F.when(F.col("n") >= TEMPLATE_SHARE * F.col("pages"), F.col("mark"))
    counts.join(pages_of, "host").groupBy("host").agg(F.collect_list(recurring).alias("template")).write.parquet(path)
    rows = rows.join(spark.read.parquet(path), "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, None if t is None else set(t)) for h, t in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows.select("page_id", "url", "html", "template").mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every crawled page and its length in characters."""
    pages = extract_pages(spark.read.parquet(f"{tables}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
