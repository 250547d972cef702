"""Main text of web pages, by comparing each with its neighbour."""

from __future__ import annotations

import os.path
import re
from bisect import bisect_left
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleswright.llm.storage import stored
from saleswright.operators.ordering import dense_keys

#: Elements that hold no text for readers.
_SILENT = {"script", "style", "noscript", "template", "iframe", "object", "svg", "head", "title", "select", "textarea", "button"}
#: Elements around the article: menus, headers, footers, sidebars, forms.
_AROUND = {"nav", "footer", "aside", "form", "dialog", "menu"}
_MAIN = {"article", "main"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Classes, ids and roles that mark such parts in other elements.
_PART_NAMES = set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice
    popup modal overlay newsletter subscribe signup login menu navbar nav navigation breadcrumb breadcrumbs sidebar related
    recommended share sharing social comment comments disqus footer masthead copyright toolbar pagination pager""".split()
)
#: Words that may stand beside them in a name, as in ``ad-slot`` or ``comments-area``; ``has-sidebar`` names no such part.
_BESIDE = set("area bar block box button buttons container content form inner item label link links list message section slot text unit widget wrap wrapper".split())
_NAME_WORD = re.compile(r"[a-z]+")
#: Elements whose end tag may be left out, and the elements that end when one of them starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"}}
_CUT_OFF = re.compile(r"<(?:!--(?:(?!-->).)*|[a-zA-Z/!][^<>]*)\Z", re.S)
_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)"


def _names_part(attrs) -> bool:
    """Whether a class, id or role names an advert, menu, notice or the like."""
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            for name in value.lower().split():
                words = set(_NAME_WORD.findall(name))
                if words & _PART_NAMES and words <= _PART_NAMES | _BESIDE:
                    return True
    return False


class _Lines(HTMLParser):
    """Text blocks of a page in order, without silent and surrounding parts.

    ``lines`` holds each block's text, whether it lies in an element that the
    page itself marks as its article, and the number of the article that lies
    in a surrounding part, or 0. A main element is never in such a part.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, int]] = []
        self.open: list[tuple[str, bool, bool, int]] = []
        self.text: list[str] = []
        self.enclosed = 0

    def _state(self) -> tuple[bool, bool, int]:
        return self.open[-1][1:] if self.open else (False, False, 0)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, *self._state()[1:]))
        self.text = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in _INLINE or tag in _VOID:
            return
        self.end_line()
        ended = _ENDS.get(tag, ())
        while self.open and (self.open[-1][0] == "p" or self.open[-1][0] in ended):
            self.open.pop()
        hidden, main, enclosed = self._state()
        hidden = hidden or tag in _SILENT or tag in _AROUND or (tag == "header" and not main) or (tag not in ("html", "body") and _names_part(attrs))
        if tag in _MAIN and not any(name in _SILENT for name, *_ in self.open):
            if tag == "main":
                enclosed = 0
            elif hidden:
                self.enclosed = enclosed = self.enclosed + 1
            hidden, main = False, True
        self.open.append((tag, hidden, main, enclosed))

    def handle_startendtag(self, tag, attrs):
        if tag not in _INLINE:
            self.end_line()

    def handle_endtag(self, tag):
        if tag in _INLINE or tag in _VOID:
            return
        self.end_line()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data):
        if not self._state()[0]:
            self.text.append(data)


def text_lines(html: str | None) -> list[tuple[str, bool]]:
    """The text blocks of a page outside menus, forms and the like.

    An article inside such a part, or named like one, is the page's own if it
    is longer than the text outside; else it is a comment or a teaser. A tag or
    comment that is cut off at the end of the page is dropped.
    """
    parser = _Lines()
    parser.feed(_CUT_OFF.sub("", html or ""))
    parser.close()
    parser.end_line()
    outside = [(text, main) for text, main, enclosed in parser.lines if not enclosed]
    marked = any(main for _, main in outside)
    sizes = Counter({0: sum(len(text) for text, main in outside if main or not marked)})
    for text, _, enclosed in parser.lines:
        sizes[enclosed] += len(text) if enclosed else 0
    return [(text, main) for text, main, enclosed in parser.lines if not enclosed or sizes[enclosed] > sizes[0]]


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(other):
        places.setdefault(line, []).append(j)
    ends: list[int] = []
    chain: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(own):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, chain[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chain.append(link)
            else:
                ends[k], chain[k] = j, link
    found, link = set(), chain[-1] if chain else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _parse(batches):
    """Per page, each in one string: the lines that may be its text, and those that belong to the site if another page has them too."""
    for batch in batches:
        marked, lines, site = [], [], []
        for html in batch.column("html"):
            found = text_lines(html.as_py())
            article = [text for text, main in found if main]
            own = article or [text for text, _ in found]
            inside = set(article)
            marked.append(bool(article))
            lines.append("\n".join(own))
            site.append("\n".join(text for text, main in found if not main and text not in inside))
        kept = [batch.column(name) for name in ("page_id", "url", "host", "path")]
        columns = [*kept, pa.array(marked, pa.bool_()), pa.array(lines, pa.string()), pa.array(site, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "host", "path", "marked", "lines", "site"])


def _compare(batches):
    """The lines of each page that the nearer of its neighbours shares, by their places."""
    for batch in batches:
        shared = []
        for row in batch.to_pylist():
            place = row["place"]
            near = [side for side in (row["before"], row["after"]) if side and (side["host"], side["marked"]) == (place["host"], place["marked"])]
            near = max(near, key=lambda side: len(os.path.commonprefix([side["path"], place["path"]])), default={"site": []})
            shared.append(sorted(shared_lines(row["lines"], near["site"])))
        places = batch.column("place")
        yield pa.RecordBatch.from_arrays([places.field("host"), places.field("page"), pa.array(shared, pa.list_(pa.int32()))], names=["host", "page", "shared"])


def _hashes(lines: str) -> Column:
    return F.transform(F.split(lines, "\n"), lambda line: F.xxhash64(line))


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    The different texts are sorted by host and URL path, pages that mark their
    article in the markup apart from others, and each is compared with the
    neighbour of its host whose path is most alike. What both have in common,
    aligned by longest common subsequence, belongs to the site and is deleted.
    Of a marked article, only lines that the neighbour has outside its own
    article are deleted, such as notices: a line that two articles share stays.
    Pages of a host with equal text, such as one article under several URLs,
    count as one and get the same result. Null and empty pages, and pages
    without text, give an empty text. White space in a block becomes one space,
    and so does the gap between blocks.

    Pages are parsed twice, so that only hashes of their lines are stored and sorted.
    """
    parts = [F.coalesce(F.regexp_extract("url", _URL, k), F.lit("")) for k in (1, 2)]
    keyed = pages.select("page_id", "url", F.lower(parts[0]).alias("host"), parts[1].alias("path"), "html")
    parsed = keyed.mapInArrow(_parse, "page_id long, url string, host string, path string, marked boolean, lines string, site string")
    parsed = parsed.withColumn("page", F.unhex(F.sha2(F.concat_ws("\n\n", F.col("marked").cast("string"), "lines", "site"), 256)))

    hashed = parsed.select("host", "marked", "path", "page", _hashes("lines").alias("lines"), _hashes("site").alias("site"))
    different = hashed.groupBy("host", "marked", "page").agg(F.min("path").alias("path"), F.first("lines").alias("lines"), F.first("site").alias("site"))
    numbered = stored(dense_keys(different.select(F.struct("host", "marked", "path", "page").alias("place"), "lines", "site"), "place", "number"), "page-order")
    side = lambda name, step: numbered.select((F.col("number") + step).alias("number"), F.struct("place.host", "place.marked", "place.path", "site").alias(name))
    beside = numbered.drop("site").join(side("before", 1), "number", "left").join(side("after", -1), "number", "left").drop("number")
    shared = stored(beside.mapInArrow(_compare, "host string, page binary, shared array<int>").where("size(shared) > 0"), "shared-lines")

    own = F.filter(F.split("lines", "\n"), lambda line, place: ~F.array_contains("shared", place))
    text = F.when(F.col("shared").isNull(), F.translate("lines", "\n", " ")).otherwise(F.array_join(own, " "))
    texts = parsed.join(shared, ["host", "page"], "left").select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
