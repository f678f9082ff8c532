"""Extract the main text of web pages with wrappers learned per host.

A host's wrapper is what its pages have in common: the texts that stand on most of them in
the same slot, the place named by the enclosing elements.  Texts are counted one by one over
all pages of the host, so a slot may hold fixed text next to text that changes.

Menus, headers, footers, sidebars, notices, adverts, forms and comments are known by
their elements and names.  If a page has an article, its slots are the main text; if not,
the main text is everything else that isn't part of the wrapper.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride._shipping import ship_by_value
from keystride.llm._tables import stored
from keystride.llm.urls import host_and_path

ship_by_value(__name__)

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<svg\b(?:[^<>"']|"[^"]*"|'[^']*')*+(?<=/)>
    |<(?P<raw>script|style|noscript|template|svg|textarea|select|iframe|title|button)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^<>"']|"[^"]*"|'[^']*')*+)>
    |<[!?/a-z][^>]*>""", re.I | re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_NO_CONTENT = frozenset("nav aside footer header form head fieldset dialog".split())
_BOILERPLATE = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo
    cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo related search share
    sharing sidebar social sponsor sponsored subscribe""".split())
#: Words that say where or how something stands; a name is boilerplate if it has no other words beside those above.
_LAYOUT = frozenset("""area article articles bar block bottom box button buttons container content entry global group inner item items left
    link links list main mobile outer page panel post posts primary right secondary section site sticky text top widget widgets wrap
    wrapper""".split())
_ADVERTS = frozenset("ad ads advert advertisement adverts sponsor sponsored".split())
#: Names of containers whose articles are seldom the page's own.
_OF_OTHERS = _ADVERTS | {"comment", "comments", "disqus", "promo", "related"}
#: Elements within a line that may hold an advert.
_INLINE = frozenset("a b em i ins label small span strong".split())
_SPACE = re.compile(r"\s+")
_CLOSED_BY_BLOCK = frozenset(["p", "h1", "h2", "h3", "h4", "h5", "h6"])


def _boilerplate(attrs: str) -> set[str]:
    """The boilerplate words of an element's names.  ``site-footer`` has one, ``share-price`` speaks of something else."""
    found: set[str] = set()
    for name in " ".join(map("".join, _NAMES.findall(attrs))).lower().split():
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if words <= _BOILERPLATE | _LAYOUT:
            found |= words & _BOILERPLATE
    return found


def _short(path: str) -> str:
    return path if len(path) < 200 else "~" + xxhash.xxh64_hexdigest(path)


def slots(page: str) -> Iterator[tuple[str, str]]:
    """(slot, text) of every block of text in page order.

    A slot begins with 0 for boilerplate, 1 for other text and 2 for text of an article.  Names alone
    don't make an article boilerplate, since layout containers bear them too: an article in a container
    with such a name is an article, or begins with 3 if the name speaks of comments, adverts or related
    pages.  In containers known by name only, slots begin with - or, for the latter names, with =.
    """
    stack, text, at = [("", "1", "")], [], 0  # tag, level, path
    linked = plain = 0
    in_link = False
    advert, depth = "", 0  # the inline element that holds one, and how many of its kind are open

    def block() -> Iterator[tuple[str, str]]:
        nonlocal linked, plain
        line = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if line:
            _, level, path = stack[-1]
            yield level + path + ("@" if linked and not plain else ""), line
        linked = plain = 0

    for token in _TOKEN.finditer(page):
        piece = page[at:token.start()]
        at = token.end()
        if piece and not advert:
            text.append(piece)
            if not piece.isspace():
                linked, plain = linked + in_link, plain + (not in_link)
        tag = (token["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not token["end"]
        if tag not in _BLOCKS:
            if advert and tag == advert:
                depth += -1 if token["end"] else 1
                advert = advert if depth else ""
            elif tag in _INLINE and not advert and not token["end"] and _boilerplate(token["attrs"]) & _ADVERTS:
                advert, depth = tag, 1
            continue
        advert = ""
        yield from block()
        if token["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if stack[i][0] == "article" and tag in _CLOSED_BY_BLOCK:
                    break
        elif tag != "hr":
            if stack[-1][0] in _CLOSED_BY_BLOCK or tag == "li" == stack[-1][0]:
                stack.pop()
            _, level, path = stack[-1]
            names = " ".join(map("".join, _NAMES.findall(token["attrs"]))).lower()
            article = tag in ("article", "main")
            named = _boilerplate(token["attrs"])
            if level in "23":
                named -= {"header"}
            if tag in _NO_CONTENT and not (level in "23" and tag == "header"):
                level = "0"
            elif article and level != "0":
                level = "3" if level in "=3" else "2"
            elif named and tag not in ("html", "body") and level != "0":
                level = "=" if level in "=3" or named & _OF_OTHERS else "-"
            stack.append((tag, level, _short(f"{path}/{tag}.{names}" if names else f"{path}/{tag}")))
    if not advert:
        text.append(page[at:])
    yield from block()


def _is_open(slot: str) -> bool:
    """Whether the host's other pages decide if a slot's text is main text: neither boilerplate, article nor links alone."""
    return slot[0] == "1" and slot[-1] != "@"


def _mark(slot: str, line: str) -> int:
    """A signed 64-bit hash of a text and its slot."""
    return int.from_bytes(xxhash.xxh64_digest(f"{slot}\0{line}"), "big", signed=True)


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, marks = [], []
        for host, page in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            # a null mark counts the page itself
            found = [None, *{_mark(slot, line) for slot, line in slots(page.as_py() or "") if _is_open(slot)}]
            hosts += [host] * len(found)
            marks += found
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(marks, pa.int64())], ["host", "mark"])


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from rows of (host, html).

    The wrapper lists the marks of all texts that stand on several and on more than half of the host's pages,
    so it has fewer than twice as many entries as an average page has texts.
    """
    marks = pages.select("host", "html").mapInArrow(_marks, "host string, mark long")
    counts = stored(marks.groupBy("host", "mark").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "wrapper-counts")
    hosts = counts.where("mark IS NULL").select(F.col("host").alias("_host"), F.col("held").alias("pages"))
    fixed = counts.where("mark IS NOT NULL").join(hosts, F.col("host") == F.col("_host")).where("held * 2 > pages")
    return fixed.groupBy("host").agg(F.collect_list("mark").alias("wrapper"))


def main_text(page: str, wrapper: Collection[int]) -> str:
    """The main text of a page; ``wrapper`` holds the marks of texts that most pages of its host have."""
    found = list(slots(page))
    others = [(slot, line) for slot, line in found if _is_open(slot)]
    article = [line for slot, line in found if slot[0] == "2"] or [line for slot, line in found if slot[0] == "3" and not others]
    if article:
        return "\n\n".join(article)
    own = [line for slot, line in others if _mark(slot, line) not in wrapper] if wrapper else []
    # a page that the host serves under many addresses has no text of its own, and keeps all
    return "\n\n".join(own or [line for _, line in others])


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by an empty line.  A null or empty page has an empty text.  Pages without a host share a
    wrapper.  Broken markup is read as far as it goes; unclosed elements end with the page.
    """
    placed = pages.select("page_id", "url", host_and_path(F.col("url"))[0].alias("host"), "html")
    # written first, so that their size decides how they are joined and a busy host can be split
    wrappers = stored(learn_wrappers(placed).withColumnRenamed("host", "_host"), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", frozenset(wrapper.as_py() or ()))
                     for page, wrapper in zip(batch["html"], batch["wrapper"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    joined = placed.join(wrappers, F.col("host") == F.col("_host"), "left").select("page_id", "url", "html", "wrapper")
    return joined.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(spark.read.parquet(f"{base}/pages.parquet"))
