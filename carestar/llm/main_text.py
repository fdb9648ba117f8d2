"""Main text of web pages by a site style tree.

The pages of one host are laid over each other: elements at the same place of the layout
form one node of the site's tree. A node's importance is the entropy of what the pages
show there (content) and of how they arrange it (presentation). A menu or notice that is
alike on every page carries none and is cut from every page of the site. Presentation that
by its name is page furniture (navigation, adverts, forms, comments) has no importance
either, since its content may be random. What is left of a page's article is its text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.session import stager

LEAST_IMPORTANCE = 0.1
LEAST_PAGES = 10  # of a host, below which nothing can be told from repetition

# Elements that hold blocks of text, that are such blocks, and whose text is never shown.
CONTAINERS = frozenset(
    "html head body div section article main nav aside header footer form ul ol dl table thead tbody tfoot tr "
    "figure blockquote details dialog fieldset menu center".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre figcaption caption summary address legend hr title option".split())
HIDDEN = ("script", "style", "noscript", "template", "iframe", "svg", "textarea", "select", "object", "canvas")
FURNITURE_TAGS = frozenset("head nav aside footer form dialog menu fieldset".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[-_ ])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|nav(?:bar|igation)?|menu|breadcrumbs?|"
    r"side-?bar|footer|site-?header|masthead|cookies?|consent|notice|alert|pop-?up|modal|overlay|newsletter|"
    r"subscribe|signup|login|search|share|sharing|social|related|recommended|comments?|respond|replies|disqus|"
    r"pagination|pager|widget|toolbar)(?:$|[-_ ])", re.I)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>" + "|".join(HIDDEN) + r")\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

Path = tuple[str, ...]


def blocks(page: str) -> Iterator[tuple[Path, str]]:
    """(path of element labels, text) of every block of a page, in page order.

    Broken markup is read as browsers do: unclosed elements end with their parent.
    """
    path: list[tuple[str, str]] = []
    leaf, text, at = "", [], 0

    def block() -> Iterator[tuple[Path, str]]:
        found = " ".join("".join(text).split())
        text.clear()
        if found:
            yield (*(label for _, label in path), leaf), found

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text.append(html.unescape(page[at : m.start()]))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag in CONTAINERS:
            yield from block()
            leaf = ""
            if not m["close"]:
                names = " ".join(filter(None, (a or b or c for a, b, c in _NAMES.findall(m["rest"]))))
                path.append((tag, f"{tag} {re.sub(r'[0-9]+', '', names)}".strip()))
            elif any(tag == t for t, _ in path):
                while path.pop()[0] != tag:
                    pass
        elif tag in BLOCKS:
            yield from block()
            leaf = "" if m["close"] else tag
    if at < len(page):
        text.append(html.unescape(page[at:]))
    yield from block()


def is_furniture(path: Path) -> bool:
    """Whether an element on the path is furniture by its tag or name."""
    in_article = False
    for label in path:
        tag, _, names = label.partition(" ")
        if tag in FURNITURE_TAGS or tag == "title" or tag == "header" and not in_article:
            return True
        if names and tag not in ("html", "body", "article", "main") and FURNITURE_NAMES.search(names):
            return True
        in_article = in_article or tag in ("article", "main")
    return False


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and node of the tree: digests of its content and of its presentation."""
    for batch in batches:
        rows: dict[str, list] = {"_host": [], "_node": [], "_content": [], "_style": []}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            nodes: dict[Path, tuple] = {}
            for path, text in blocks(page):
                if is_furniture(path):
                    continue
                for depth in range(1, len(path) + 1):
                    content, style = nodes.setdefault(path[:depth], (hashlib.blake2b(digest_size=8), []))
                    content.update(text.encode("utf-8", "replace") + b"\n")
                    style.append(" ".join(path[depth:]))
            for path, (content, style) in nodes.items():
                rows["_host"].append(host)
                rows["_node"].append("/".join(path))
                rows["_content"].append(int.from_bytes(content.digest(), "little", signed=True))
                styles = hashlib.blake2b("\n".join(style).encode(), digest_size=8).digest()
                rows["_style"].append(int.from_bytes(styles, "little", signed=True))
        yield pa.RecordBatch.from_pydict({
            "_host": pa.array(rows["_host"], pa.string()), "_node": pa.array(rows["_node"], pa.string()),
            "_content": pa.array(rows["_content"], pa.int64()), "_style": pa.array(rows["_style"], pa.int64())})


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, cut in zip(batch.column("_html").to_pylist(), batch.column("_cut").to_pylist()):
            found = [(path, text) for path, text in blocks(page or "") if not is_furniture(path)]
            inside = [b for b in found if any(x.split(" ")[0] in ("article", "main") for x in b[0])]
            found = inside or found
            low = set(cut or ())
            kept = [text for path, text in found if not low or not any(
                "/".join(path[:depth]) in low for depth in range(1, len(path) + 1))]
            # Where the whole site shows one text, repetition says nothing about it.
            texts.append("\n\n".join(kept or [text for _, text in found]))
        rest = batch.drop_columns(["_html", "_cut"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string())], names=[*rest.schema.names, "text"])


def main_texts(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The id, url and main ``text`` of every page.

    Blocks are joined by an empty line; white space inside a block is one space. A missing
    or empty page has an empty text. Pages without a url form one site. Repeated rows get
    equal results.
    """
    stage = stager(pages.sparkSession, "main-text")
    nodes = pages.where(F.col(html_column).isNotNull()).select(_host(url_column).alias("_host"), F.col(html_column)).mapInArrow(
        _branches, "_host string, _node string, _content long, _style long")
    nodes = stage(nodes.groupBy("_host", "_node", "_content", "_style").agg(F.count("*").alias("_many")))

    def entropies(column: str) -> DataFrame:
        counts = nodes.groupBy("_host", "_node", column).agg(F.sum("_many").alias("_n"))
        total = counts.groupBy("_host", "_node").agg(
            F.sum("_n").alias("_pages"), F.sum(F.col("_n") * F.log("_n")).alias("_s"))
        # -sum p log p over the pages, in units of log(pages): 0 if all are alike, 1 if none are.
        share = F.try_divide(F.col("_s"), F.col("_pages") * F.log("_pages"))
        return total.select("_host", "_node", "_pages", (1 - F.coalesce(share, F.lit(0.0))).alias(column))

    importance = entropies("_content").join(entropies("_style").drop("_pages"), ["_host", "_node"])
    low = importance.where(
        (F.col("_pages") >= LEAST_PAGES) & (F.greatest("_content", "_style") < LEAST_IMPORTANCE))
    # Staged, so that its size is known before the pages are joined with it.
    cut = stage(low.groupBy("_host").agg(F.collect_set("_node").alias("_cut")))
    id_type, url_type = (pages.schema[c].dataType.simpleString() for c in (id_column, url_column))
    rows = pages.select(
        F.col(id_column), F.col(url_column), F.col(html_column).alias("_html"), _host(url_column).alias("_host"))
    return rows.join(cut, "_host", "left").drop("_host").mapInArrow(
        _extract, f"`{id_column}` {id_type}, `{url_column}` {url_type}, text string")
