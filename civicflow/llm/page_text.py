"""Main text of web pages, without the parts that a site repeats on its pages.

Each page is parsed into elements, and each element's subtree is hashed. Spark
counts, for every host, under how many different parents a subtree appears; one
that recurs widely is part of the site's template and is deleted, unless that
would take most of the article, as with one published on many pages. What a tag or
class name declares to be a menu, footer, advert or the like goes as well, so
pages of hosts with few pages come out clean too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civicflow.llm.common import text_key, written

#: Different parents under which a subtree must appear on a host's pages to count as its template.
MIN_PARENTS = 10
#: Least number of these parents as a share of the host's different pages.
MIN_PAGE_SHARE = 0.01

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("script style noscript template head title nav footer aside form button select textarea iframe "
                    "object svg canvas menu dialog".split())
BLOCKS = frozenset("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th "
                   "thead tr ul".split())
#: Elements that may hold a part of a site's template.
CONTAINERS = frozenset("div section header table ul ol dl p span figure details".split()) | DROPPED
#: Text in these is the article's own prose even if other pages quote it.
PROSE = frozenset("p ul ol dl table figure span details".split())
#: Elements that are never text to read, whatever they hold.
UNREAD = frozenset("script style noscript template head title select textarea iframe object svg canvas button".split())
#: Words of a class or id that declare something other than the article, if all others of the name only say where it is.
LABELS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                   "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo "
                   "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
PLACES = frozenset("area bar block blog bottom box buttons container content entry first footer global group icons inner item items "
                   "last left links list local main outer page post primary right secondary section site sticky text thread top "
                   "wrap wrapper".split())
#: Open elements that a start tag ends: itself, or those named.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "tbody": {"tr", "td", "th", "thead"}}
_PART = re.compile(r"[-_]+")


class Element:
    """A tag with its children: texts and elements in page order."""

    __slots__ = ("tag", "labels", "children", "digest", "size", "holds_article")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]] = ()):
        self.tag, self.children, self.digest, self.size, self.holds_article = tag, [], 0, 0, False
        self.labels = set()
        for name in (x for k, v in attrs if k in ("class", "id") and v for x in v.lower().split()):
            parts = {x for x in _PART.split(name) if x}
            if parts <= LABELS | PLACES:
                self.labels |= parts & LABELS

    def measure(self) -> None:
        """Count the text outside links, and look for an article or main heading; its elements are measured already."""
        below = [x for x in self.children if isinstance(x, Element)]
        is_comment = not {"comment", "comments"}.isdisjoint(self.labels)
        self.holds_article = not is_comment and (self.tag in ("article", "main", "h1") or any(x.holds_article for x in below))
        if self.tag != "a" and self.tag not in UNREAD:
            self.size = sum(x.size for x in below) + sum(len("".join(x.split())) for x in self.children if isinstance(x, str))

    def is_declared(self, in_article: bool) -> bool:
        """If its tag or names say that this isn't part of the article.

        What holds the article itself is kept, as with a page that is one large form.
        """
        if self.tag in UNREAD:
            return True
        if self.tag in ("html", "body", "main") or (
                self.holds_article and self.tag != "article" and (self.tag == "form" or not in_article)):
            return False
        if self.tag in DROPPED or self.tag == "header" and not in_article:
            return True
        names = {"comment", "comments"} if self.tag == "article" else LABELS - {"header"} if in_article else LABELS
        return not names.isdisjoint(self.labels)


class TreeBuilder(HTMLParser):
    """Builds elements from markup as browsers do in the main: unclosed paragraphs and list items end by themselves."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("#page")]

    def handle_starttag(self, tag, attrs):
        ended = ENDS.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in ended:
                del self.open[i:]
                break
            if self.open[i].tag in BLOCKS:
                break
        node = Element(tag, attrs)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    """The page as a tree, each element with the digest of its subtree."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    page = builder.open[0]
    order = [page]
    for node in order:  # grows while it is read: parents come before children
        order += [x for x in node.children if isinstance(x, Element)]
    for node in reversed(order):
        parts = [node.tag]
        for x in node.children:
            parts.append(f"<{x.digest}>" if isinstance(x, Element) else " ".join(x.split()))
        node.digest = xxhash.xxh3_64_intdigest("\0".join(parts)) - (1 << 63)
        node.measure()
    for node in order:
        if node.tag == "form" and 2 * node.size > page.size:
            node.holds_article = True
    return page


def removable(page: Element) -> Iterator[tuple[int, int]]:
    """(digest, parent's digest) of each subtree that could belong to the site rather than to the article."""
    todo = [(page, False)]
    while todo:
        node, inside = todo.pop()
        inside = inside or node.tag in ("article", "main")
        for x in node.children:
            if isinstance(x, Element):
                if x.tag in CONTAINERS and x.children and not (inside and x.tag in PROSE):
                    yield x.digest, node.digest
                todo.append((x, inside))


def is_site_part(x: Element, inside: bool, template: frozenset[int] | set[int]) -> bool:
    """If ``x`` is in the site's template; ``inside`` an article, prose never is."""
    return x.digest in template and x.tag in CONTAINERS and not (inside and x.tag in PROSE)


def is_mostly_template(page: Element, template: frozenset[int] | set[int]) -> bool:
    """If the template covers most of the article, or of the body if none is marked; links don't count as text."""
    total, covered = [0, 0], [0, 0]
    todo: list[tuple] = [(page, False, False)]
    while todo:
        node, inside, hidden = todo.pop()
        for x in node.children:
            if isinstance(x, str):
                size = len("".join(x.split()))
                total[inside] += size
                covered[inside] += size * hidden
            elif x.tag != "a" and not x.is_declared(inside):
                todo.append((x, inside or x.tag in ("article", "main"), hidden or is_site_part(x, inside, template)))
    marked = total[True] > 0
    return 2 * covered[marked] > total[marked]


def main_text(page: Element, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The blocks of the article, or of the whole body if none is marked, joined by line breaks."""
    if template and is_mostly_template(page, template):
        template = frozenset()
    blocks: list[str] = []
    parts: list[str] = []
    marked: list[tuple[int, int]] = []

    def end_block() -> None:
        if text := " ".join("".join(parts).split()):
            blocks.append(text)
        parts.clear()

    todo: list[tuple] = [(page, False)]
    while todo:
        x, inside = todo.pop()
        if x is None:
            end_block()
            if inside is not False:
                marked.append((inside, len(blocks)))
        elif isinstance(x, str):
            parts.append(x)
        elif x.tag == "br":
            parts.append(" ")
        elif not x.is_declared(inside) and not is_site_part(x, inside, template):
            begins = x.tag in ("article", "main") and not inside
            if x.tag in BLOCKS:
                end_block()
                todo.append((None, len(blocks) if begins else False))
            todo += [(child, inside or begins) for child in reversed(x.children)]
    end_block()
    if marked:
        blocks = [b for start, end in marked for b in blocks[start:end]]
    return "\n".join(blocks)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(host, key, *pair) for host, key, html in zip(*(c.to_pylist() for c in batch.columns))
                 for pair in dict.fromkeys(removable(parse(html)))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(zip(*found) if found else [()] * 4, (pa.string(), pa.binary(), pa.int64(), pa.int64()))],
            names=["host", "key", "digest", "parent"])


@F.pandas_udf(StringType())
def _extract(html: pd.Series, template: pd.Series) -> pd.Series:
    return pd.Series([main_text(parse(h), frozenset(t if t is not None else ())) for h, t in zip(html, template)])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every page; the text is empty if a page has none, or no markup at all.

    Pages without a host share one. Equal pages of a host come out alike, and
    null or repeated ids stay as they are.
    """
    host = F.lower(F.coalesce(F.regexp_extract(pages[url_col], r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), host.alias("host"),
                        text_key(pages[html_col]).alias("key"), pages[html_col].alias("html"))
    subtrees = written(rows.where("html is not null").select("host", "key", "html").mapInArrow(
        _subtrees, "host string, key binary, digest long, parent long"), "page_subtrees")
    sizes = subtrees.select("host", "key").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    template = (subtrees.select("host", "digest", "parent").distinct().groupBy("host", "digest")
                .agg(F.count(F.lit(1)).alias("parents")).where(F.col("parents") >= MIN_PARENTS).join(sizes, "host")
                .where(F.col("parents") >= MIN_PAGE_SHARE * F.col("pages")).select("host", "digest"))
    found = (subtrees.join(written(template, "site_templates"), ["host", "digest"]).groupBy("host", "key")
             .agg(F.collect_set("digest").alias("template")))
    text = _extract(F.coalesce("html", F.lit("")), "template")
    return rows.join(found, ["host", "key"], "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text"))
