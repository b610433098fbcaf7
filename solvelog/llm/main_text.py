"""The main text of web pages, found by composite text density.

Every element of a page gets a density: its characters per tag, lowered where many of its characters
or tags belong to links. The element whose children's densities add up to the most is the core of the
article. The lowest density on the way from it up to the body is a threshold: every part of the body
that is as dense stays, and so do short parts such as headlines; what is less dense and mostly links
is a list of links and goes. If the core lies in an <article> or <main>, only such elements stay, with
a headline that stands before them.
Elements that say what they are (menus, forms, adverts, comments and the like) go beforehand, unless
they lie around the article: a layout may be named after its sidebar, and a page may be one form.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog.sources.tables import read_table

#: Quotes only count after an equals sign: a tag may hold an apostrophe.
TAG = re.compile(r"""<!--(?:(?s:.)*?-->|(?s:.)*\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""")
#: A tag that the page's end cuts off.
CUT_OFF = re.compile(r"<[a-zA-Z/!?][^>]*\Z")
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that are no part of an article's text.
OTHER = frozenset("head nav footer aside form button select dialog template svg object audio video canvas menu".split())
ARTICLE = frozenset(("article", "main"))
#: Words by which elements say that they are no part of the article, in class, role or id. The ids of headings,
#: and of sections of an article, name their subject instead.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar".split()
)
#: Words that may stand beside these in a name; with any other word it is another name.
BESIDE = frozenset(
    "area articles bar block bottom box buttons container content footer form global header inner left links list main "
    "module outer page panel policy posts primary right secondary section side site slot sticky thread top unit widget "
    "widgets wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: An element that starts while one of these is open, closes it.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
#: What an implied end doesn't reach beyond.
SCOPE = frozenset("table ul ol dl article section div body html td th blockquote main".split())


def is_label(name: str) -> bool:
    """Whether one class, id or role says that the element is no part of the article."""
    words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())) - {""}
    words = words - {"side", "bar"} | {"sidebar"} if {"side", "bar"} <= words else words
    return bool(words & LABELS) and words <= LABELS | BESIDE


class Page:
    """A page's elements in page order, with their text. Elements are numbered; 0 is the page."""

    def __init__(self, source: str):
        self.names, self.parents, self.in_link, self.text = [""], [-1], [False], []
        self._open = [0]
        self._places: dict[str, list[int]] = {}  # of open elements in the list of these, by name
        self._apart: set[int] = set()  # elements that say that they are no part of the article
        at, last = 0, source.rfind(">") + 1  # no tag ends beyond that
        if "<!--" in source[last:]:
            last = len(source)
        while found := TAG.search(source, at, last):
            self._add(source[at : found.start()])
            at = found.end()
            ends, name = found[1], (found[2] or "").lower()
            if not name:
                continue
            if name not in INLINE or name == "br":
                self.text.append((self._open[-1], " " if name == "br" else None))
            if ends:
                self._close(name)
            else:
                self._start(name)
                if name not in VOID and name not in RAW and self._is_apart(name, found[3]):
                    self._apart.add(self._open[-1])
                if name in RAW:
                    end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(source, at)
                    at = end.end() if end else len(source)
                    self._close(name)
                elif name in VOID:
                    self._close(name)
        self._add(CUT_OFF.sub("", source[at:]))
        self._leave_out()

    def _add(self, text: str) -> None:
        if text:
            self.text.append((self._open[-1], html.unescape(text)))

    def _place(self, names) -> int:
        """The place of the innermost open element with one of these names; 0 if there is none."""
        return max((self._places[name][-1] for name in names if self._places.get(name)), default=0)

    def _leave(self, place: int) -> None:
        """Close the open elements from this place on."""
        for k in self._open[place:]:
            self._places[self.names[k]].pop()
        del self._open[place:]

    def _start(self, name: str) -> None:
        closes = CLOSED_BY.get(name) or (() if name in INLINE else ("p",))
        place = self._place(closes)
        if place and place >= self._place(SCOPE):
            self._leave(place)
        self.names.append(name)
        self.parents.append(self._open[-1])
        self.in_link.append(name == "a" or self.in_link[self._open[-1]])
        self._places.setdefault(name, []).append(len(self._open))
        self._open.append(len(self.names) - 1)

    def _close(self, name: str) -> None:
        if place := self._place((name,)):
            self._leave(place)

    def _is_apart(self, name: str, attributes: str) -> bool:
        if name in OTHER:
            return True
        if name in ("html", "body"):
            return False
        if name == "header":
            return not self._place(ARTICLE)
        found = NAMES.findall(attributes) if attributes else ()
        subject = name in HEADINGS or (name == "section" and self._place(("article",)))
        return any(
            is_label(label) for kind, *values in found if kind.lower() != "id" or not subject
            for label in "".join(values).split()
        )

    def _leave_out(self) -> None:
        """Take out the text of elements that are no part of the article."""
        count = len(self.names)
        size = [0] * count  # characters outside links
        for k, text in self.text:
            if text and not self.in_link[k]:
                size[k] += len(text.strip())
        for k in range(count - 1, 0, -1):
            size[self.parents[k]] += size[k]
        articles = {k for k in range(count) if self.names[k] in ARTICLE and size[k]}
        articles = articles - self._apart or articles  # comments may be articles too
        holders = {self._article_above(self.parents[k]) for k in articles}
        innermost = articles - holders or articles
        around = {max(innermost, key=lambda k: (size[k], k))} if articles else set()  # the longest article
        longest = next(iter(around), 0)
        while around and (up := self.parents[min(around)]) > 0:
            around.add(up)
        gone, within = [False] * count, [not articles] * count
        for k in range(1, count):
            up = self.parents[k]
            gone[k], within[k] = gone[up], within[up] or k == longest
            if k in self._apart and k not in articles and k not in around:
                # Long comments below a short article are most of the text too.
                gone[k] |= 2 * size[k] <= size[0] or not within[k] or self.names[k] in OTHER - {"form"}
        self.articles = {k for k in articles if not gone[k]}
        self.text = [(k, text) for k, text in self.text if text is None or not gone[k]]
        headed = {self._article_above(k) for k in range(count) if self.names[k] == "h1" and size[k]}
        beside = {self.parents[k] for k in around} if longest and longest not in headed else set()
        #: Headlines that stand before the article instead of in it.
        self.headlines = {
            k for k in range(1, longest) if self.names[k] == "h1" and self.parents[k] in beside and not gone[k] and k not in around
        }

    def _article_above(self, k: int) -> int:
        while k > 0 and self.names[k] not in ARTICLE:
            k = self.parents[k]
        return k


def densities(page: Page) -> tuple[list[float], list[float], list[int], list[int]]:
    """For each element: its density, the sum of its children's, its characters, and those in links."""
    count = len(page.names)
    chars, tags, link_chars, link_tags = ([0] * count for _ in range(4))
    for k, text in page.text:
        size = len(text.strip()) if text else 0
        chars[k] += size
        link_chars[k] += size * page.in_link[k]
    for k in range(count - 1, 0, -1):
        up = page.parents[k]
        chars[up] += chars[k]
        link_chars[up] += link_chars[k]
        tags[up] += tags[k] + 1
        link_tags[up] += link_tags[k] + page.in_link[k]
    share = link_chars[0] / max(1, chars[0])
    density, sums = [0.0] * count, [0.0] * count
    for k in range(count - 1, -1, -1):
        if chars[k]:
            linked, other = max(1, link_chars[k]), max(1, chars[k] - link_chars[k])
            base = math.log(chars[k] / other * linked + share * chars[k] + math.e)
            ratio = chars[k] / linked * max(1, tags[k]) / max(1, link_tags[k])
            density[k] = chars[k] / max(1, tags[k]) * math.log(max(1.0, ratio)) / math.log(base)
        if k:
            sums[page.parents[k]] += density[k]
    return density, sums, chars, link_chars


def main_text(source: str) -> str:
    """The article of a page: one line per block, without markup. Empty if the page has no text."""
    page = Page(source)
    density, sums, chars, link_chars = densities(page)
    best = max(range(len(sums)), key=lambda k: (sums[k], k))
    if not sums[best]:
        best = 0
    threshold, up, article = density[best], best, 0
    while up > 0:
        threshold = min(threshold, density[up])
        if page.names[up] in ARTICLE:
            article = up
        up = page.parents[up]
    inside = [k == article for k in range(len(page.names))]
    for k in range(1, len(page.names)):
        links = density[k] < threshold and 2 * link_chars[k] > chars[k] and page.names[k] not in INLINE
        inside[k] = inside[k] or (article > 0 and (k in page.articles or k in page.headlines)) or (inside[page.parents[k]] and not links)
    blocks = "".join("\0" if text is None else text.replace("\0", " ") for k, text in page.text if text is None or inside[k])
    lines = (" ".join(block.split()) for block in blocks.split("\0"))
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """pages(html, ...) with text, the main text. A null or empty html has an empty text. Repeated rows each get
    theirs; very long and malformed pages take time in proportion to their length. Other columns stay; a
    column named text is replaced."""
    kept = [name for name in pages.columns if name not in ("text", "html")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source or "") for source in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.string())], [*kept, "text"])

    return pages.select(*kept, "html").mapInArrow(extract, pages.select(kept).schema.add("text", "string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    found = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
