"""The main text of web pages, without what their site puts around it.

Site style tree: the pages of a host are laid over each other. For each place in them (the
path of element names and classes from the root) it is counted how often each arrangement of
child elements and each content comes up. The entropy of these counts is the place's
importance: an article differs from page to page, a menu or a notice comes back. Branches of
low importance are removed from each page, as are elements whose name or class says that they
are not the article. What a page marks as its article is kept even if the site repeats it, but
for parts whose names say share, related or the like.

The counts are aggregated by host and place before anything is joined, so a host with a third
of all pages is no more work for a task than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements beside the article: those that also end a block of text, and those within one.
BESIDE_BLOCKS = {"aside", "dialog", "footer", "form", "head", "header", "menu", "nav", "title"}
BESIDE_PARTS = {"audio", "button", "canvas", "iframe", "math", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "video"}
#: Elements that end a block of text, and elements without an end tag.
BLOCKS = BESIDE_BLOCKS | {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words of a class, id or role that name something beside the article, even if it is an <article>.
BESIDE_ALWAYS = {"ad", "ads", "advert", "advertisement", "comment", "comments", "sponsored"}
BESIDE = BESIDE_ALWAYS | {
    "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "subscribe", "toolbar", "widget",
}
#: Of these, the words that also hold within an article; a header or a share of something may be its own.
BESIDE_WITHIN = BESIDE - {"footer", "header", "promo", "related", "search", "share", "sharing", "social", "sponsor", "widget"}
#: What a name such as has-header begins with, and what one such as comment-list ends with.
ABOUT, PARTS = {"has", "hide", "no", "show", "with", "without"}, {"area", "bar", "box", "buttons", "form", "links", "list", "posts", "section"}
#: Elements that a start tag ends if they are open, up to the nearest of the second set.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


def _words(value: str) -> set[str]:
    return set("".join(c if c.isalnum() else " " for c in value.lower()).split())


def _named(value: str) -> set[str]:
    """What the names of a class, id or role call an element: a sidebar, but not a wrapper or neighbour of one."""
    found = set()
    for name in value.lower().split():
        words = "".join(c if c.isalnum() else " " for c in name).split()
        if words and words[0] not in ABOUT:
            found.add(words[0] if len(words) == 2 and words[1] in PARTS else words[-1])
    return found


class Page(HTMLParser):
    """Blocks of a page's text with the places they lie in, and what each place holds."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Name, place, beside the article (1 if only by its name, 2 if for sure), judged by the site.
        self.open: list[tuple[str, str, int, bool]] = [("", "", 0, False)]
        self.blocks: list[tuple[list[str], str]] = []
        self.held: dict[str, list[str]] = {}
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            places = [place for _, place, _, judged in self.open[1:] if judged]
            if not self._in_article():
                places = [place for _, place, *_ in self.open[1:]]
            self.blocks.append((places, text))
            self.held.setdefault(self.open[-1][1], []).append(text)

    def _in_article(self) -> bool:
        return any(name in ("article", "main") for name, *_ in self.open)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            ended, within = ENDS.get(tag, ({"p"}, {"table", "td", "th", "li"}))
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in within:
                    break
                if self.open[i][0] in ended:
                    del self.open[i:]
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        given = dict(attrs)
        names = _named(" ".join(given.get(name) or "" for name in ("class", "id", "role")))
        hidden = "hidden" in given or given.get("aria-hidden") == "true"
        _, place, beside, _ = self.open[-1]
        if tag in BLOCKS:
            label = ".".join([tag, *sorted(_words(given.get("class") or ""))])
            self.held.setdefault(place, []).append(label)
            place = f"{place}/{label}" if len(place) < 1000 else place  # deeper elements count to their ancestor
        # A heading within the article may be called a header; the one at the top of the page is not in it.
        other = tag in BESIDE_PARTS or tag in BESIDE_BLOCKS and not (tag == "header" and self._in_article())
        # Some names within it may be the article's own, such as entry-header; there they only let the site's other pages decide.
        within = self._in_article()
        article = tag in ("article", "main")
        sure = other or hidden or bool(names & BESIDE_ALWAYS) and tag not in ("html", "body")
        named = not article and tag not in ("html", "body") and bool(names & (BESIDE_WITHIN if within else BESIDE))
        judged = within and tag in BLOCKS and bool(names & BESIDE)
        # An article counts whatever the name of what it lies in.
        self.open.append((tag, place, 2 if sure or beside == 2 else int(named or beside == 1 and not article), judged))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if any(name in ("svg", "math") for name, *_ in self.open):  # only there does a closing slash close
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if any(name in BLOCKS for name, *_ in self.open[i:]):
                    self._end_block()
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)


def _host(url: F.Column) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def style_tree(pages: DataFrame, least: int = 8) -> DataFrame:
    """(host, place, importance) of the places that at least `least` pages of a host share.

    `pages` has host and html. Importance is the entropy of what the place holds on these
    pages, its text or its arrangement of elements, as a share of the greatest possible; it is
    1 where no two pages agree and 0 where all do. Copies of a page count as one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                page = xxhash.xxh3_64_intdigest(html or "") - 2**63
                for place, held in Page(html or "").held.items():
                    rows.append((host, page, place, xxhash.xxh3_64_intdigest("\n".join(held)) - 2**63))
            types = (pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True) if rows else ((),) * 4, types, strict=True)], ["host", "page", "place", "held"])

    held = pages.select("host", "html").mapInArrow(run, "host string, page long, place string, held long").distinct()
    counts = held.groupBy("host", "place", "held").agg(F.count("*").alias("n"))
    places = counts.groupBy("host", "place").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("same")).where(F.col("pages") >= least)
    return places.select("host", "place", (1 - F.col("same") / (F.col("pages") * F.log2("pages"))).alias("importance"))


def main_text(pages: DataFrame, threshold: float = 0.2, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """page_id, url and text: the article of each page, its blocks joined by an empty line.

    Character references are decoded and white space within a block is one blank. A branch is
    removed if its importance on its host is under `threshold` and all places within it are as
    well. Without a host, or on one with a few pages, only
    elements beside the article are. A null or empty page has an empty text. Rows are treated one by one, so null or repeated ids do no harm; an empty
    table gives no rows.
    """
    narrow = pages.select(pages[id_column].alias("page_id"), pages[url_column].alias("url"), _host(pages[url_column]).alias("host"), pages[html_column].cast("string").alias("html"))
    tree = style_tree(narrow.where("host <> ''"))
    # Branches of low importance: the greatest importance of a place and all within it.
    parts = F.split("place", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    branches = tree.select("host", "importance", F.explode(above).alias("place")).groupBy("host", "place").agg(F.max("importance").alias("importance"))
    low = branches.where(F.col("importance") < threshold).groupBy(F.col("host").alias("of")).agg(F.collect_set("place").alias("low"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, places in zip(batch.column("html").to_pylist(), batch.column("low").to_pylist(), strict=True):
                removed = set(places or ())
                texts.append("\n\n".join(text for within, text in Page(html or "").blocks if removed.isdisjoint(within)))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = narrow.join(low, F.col("host") == F.col("of"), "left").select("page_id", "url", "html", "low")
    types = {field.name: field.dataType.simpleString() for field in narrow.schema}
    return joined.mapInArrow(run, f"page_id {types['page_id']}, url {types['url']}, text string")


def main_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
