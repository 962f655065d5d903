"""Main text of web pages: site templates are found by subtrees that recur on a host and removed."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.llm.storage import stored

#: A subtree is part of a template once it stands in this many different surroundings of one host.
MIN_SURROUNDINGS = 10
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd tr".split())
#: Elements that never hold main text.
CHROME = frozenset(
    "aside button canvas datalist dialog fieldset footer form head iframe input menu nav noscript object script select style "
    "svg template textarea title".split()
)
#: Words in class, id or role that mark an element as something beside the main text.
CHROME_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog disclaimer footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
CONTAINERS = ("article", "main")
#: Open elements that a new one closes, as its end tag may be left out.
CLOSED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
COMMENT = re.compile(r"<!--(?:-?>|[\s\S]*?(?:--!?>|\Z))")
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    __slots__ = ("tag", "parent", "start", "end", "chrome", "digests", "digest", "holds")

    def __init__(self, tag: str, parent: int, start: int, chrome: bool, names: str):
        self.tag, self.parent, self.start, self.end, self.chrome = tag, parent, start, start, chrome
        self.digests, self.digest, self.holds = [f"{tag} {names}".encode()], 0, False


class Page(HTMLParser):
    """The elements of a page in document order, each with its range of text pieces and subtree hash."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str | None] = []
        self.elements = [Element("", -1, 0, False, "")]
        self.open = [0]
        self.feed(html)
        self.close()
        while self.open:
            self._end()

    # The whole page is at hand, so markup without its end goes up to the next ">" or else to the end of the page.

    def _until(self, start: int, end: int) -> int:
        return end if end >= 0 else self.rawdata.find(">", start) + 1 or len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        return self._until(i, super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._until(i, super().parse_endtag(i))

    def parse_pi(self, i: int) -> int:
        return self._until(i, -1)

    def parse_html_declaration(self, i: int) -> int:
        return self._until(i, -1)

    def parse_comment(self, i: int, report: bool = True) -> int:
        return COMMENT.match(self.rawdata, i).end()

    def _end(self) -> None:
        element = self.elements[self.open.pop()]
        if element.tag in BLOCKS:
            self.pieces.append(None)
        element.end = len(self.pieces)
        element.digest = xxhash.xxh3_64_intdigest(b"\0".join(element.digests)) - (1 << 63)
        if self.open:
            parent = self.elements[element.parent]
            parent.digests.append(b"%d" % element.digest)
            parent.holds |= element.holds or (element.tag in CONTAINERS and not element.chrome)

    def _end_open(self, tags: str, within: frozenset[str]) -> None:
        """End the innermost open element among ``tags`` and all inside it, if no ``within`` lies between."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[depth]].tag
            if tag in tags.split():
                while len(self.open) > depth:
                    self._end()
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_open("p", BLOCKS - {"p"})
        if tag in CLOSED_BY:
            self._end_open(CLOSED_BY[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        chrome = tag in CHROME or any(n.lower() in CHROME_NAMES for n in NAME.findall(names))
        if tag in VOID:
            self.pieces.append(None if tag in BLOCKS else " " if tag == "br" else "")
            return
        self.pieces.append(None if tag in BLOCKS else " " if tag in ("td", "th") else "")
        self.elements.append(Element(tag, self.open[-1], len(self.pieces), chrome, names))
        self.open.append(len(self.elements) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end_open(tag, frozenset())

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if data.strip():
            self.elements[self.open[-1]].digests.append(" ".join(data.split()).encode("utf-8", "replace"))

    def main_elements(self) -> dict[int, bool]:
        """Numbers of the elements outside menus, adverts and the like, and whether each lies in an article.

        If the page has an article (or else a main element), only what it holds is main text. What holds
        an article is never dropped for its name, and a header goes unless it is an article's own.
        """
        kept: dict[int, bool] = {}
        wanted = next((c for c in CONTAINERS if any(e.tag == c and not e.chrome for e in self.elements)), None)
        for number, element in enumerate(self.elements):
            if number and element.parent not in kept:
                continue
            inside = element.tag == wanted or kept.get(element.parent, False)
            if element.holds or not (element.chrome or (element.tag == "header" and not inside)):
                kept[number] = inside
        return kept if wanted is None else {n: inside for n, inside in kept.items() if inside}

    def text_length(self, element: Element) -> int:
        return sum(len(p) for p in self.pieces[element.start : element.end] if p)

    def text(self, templates: frozenset[int]) -> str:
        """Blocks of the main text without subtrees in ``templates``, joined by an empty line.

        A subtree with more than half of the text is the page's own, however often it recurs.
        """
        kept = self.main_elements()
        tops = [self.elements[n] for n in kept if self.elements[n].parent not in kept]
        whole = sum(map(self.text_length, tops)) if templates else 0
        shown = bytearray(len(self.pieces))
        for number, element in enumerate(self.elements):
            if element.digest in templates and 2 * self.text_length(element) <= whole:
                kept.pop(number, None)
            elif number in kept and element not in tops and element.parent not in kept:
                del kept[number]
            shown[element.start : element.end] = (b"\1" if number in kept else b"\0") * (element.end - element.start)
        blocks, current = [], []
        for piece, visible in zip([*self.pieces, None], [*shown, 0], strict=True):
            if piece is None:
                blocks.append(" ".join("".join(current).split()))
                current = []
            elif visible:
                current.append(piece)
        return "\n\n".join(b for b in blocks if b)

    def candidates(self) -> list[tuple[int, int]]:
        """Subtree hashes that may belong to a template, with the hash of what they stand in.

        Paragraphs, headings and the like inside an article are its own text and never candidates.
        """
        kept = self.main_elements()
        return [
            (e.digest, self.elements[e.parent].digest)
            for n, e in enumerate(self.elements)
            if e.tag in BLOCKS and e.tag not in (*CONTAINERS, "body", "html") and len(e.digests) > 1 and not (kept.get(n) and e.tag in PROSE)
        ]


def host_of(url: str = "url"):
    """Lower-cased host of a URL column; null without one."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[^/?#]*://([^/?#]*)", 1), F.lit("")))


def site_templates(pages: DataFrame, min_surroundings: int = MIN_SURROUNDINGS) -> DataFrame:
    """Hashes of the subtrees that recur on each host: ``host``, ``templates`` (array).

    Surroundings are counted, not pages: all parts of an article that a host serves many times stand
    in the same surroundings each time, so copies of an article do not make it a template.
    """

    @F.pandas_udf("array<struct<digest: bigint, around: bigint>>")
    def subtrees(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: [{"digest": d, "around": a} for d, a in Page(html).candidates()])

    found = pages.select(host_of().alias("host"), "html").where("host is not null and html is not null")
    rows = found.select("host", F.explode(subtrees("html")).alias("s")).select("host", "s.*").distinct()
    often = rows.groupBy("host", "digest").count().where(F.col("count") >= min_surroundings)
    return often.groupBy("host").agg(F.collect_list("digest").alias("templates"))


def extract_main_text(pages: DataFrame, min_surroundings: int = MIN_SURROUNDINGS) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (code points). White space inside a block is
    one space, and blocks are joined by an empty line. A null or empty page gives an empty text. Pages
    without a host take part in no template. Repeated rows are returned as often as they occur.
    """
    templates = stored(site_templates(pages, min_surroundings), "site_templates")

    @F.pandas_udf("string")
    def main_text(html: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([Page(h or "").text(frozenset(t if t is not None else ())) for h, t in zip(html, templates, strict=True)], dtype=object)

    rows = pages.select("page_id", "url", "html", host_of().alias("host")).join(templates, "host", "left")
    return rows.select("page_id", "url", main_text("html", "templates").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
