"""Main text of web pages: the article without the page around it.

A page is read as a sequence of text blocks.  A first pass judges each block on its
own: by the part of the page that it stands in, the share of its letters that are
links, its length, and the density of stop words, which running text has and lists of
names have not.  Blocks too short or too unusual to judge stay open.  A second pass
gives those the label of the nearest judged blocks around them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from frostline.llm.tables import read

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this
to was we were which will with you
aber als am an auch auf aus bei das dass dem den der des die durch ein eine einem einen einer es für hat ich im in ist
mit nach nicht oder sein sich sie sind so und vom von vor war wie wird zu zum zur über
au aux avec ce ces cette dans de des du elle en est et il ils la le les leur mais ne nous on ou par pas plus pour que
qui sa se ses son sont sur un une vous à
al como con de del el ella en entre era es esta este ha la las lo los más no o para pero por que se sin sobre son su
sus también un una y ya
""".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section
summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is never shown as text.
UNSEEN = frozenset("audio button canvas head iframe noscript object script select style svg template textarea title "
                   "video".split())
#: Elements that hold the page's main text.
MAIN = frozenset(("article", "main"))
#: Elements that hold what surrounds it. A header inside an article belongs to the article.
AROUND = frozenset("aside dialog footer form menu nav search".split())
HEADERS = frozenset(("header", "masthead"))
#: Words in class names, ids and roles that mark such parts where the elements don't.
AROUND_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices pager
pagination popup promo promoted recommended related search share sharing sidebar signup social sponsor sponsored
subscribe toolbar widget""".split())
#: Names that begin so describe the part's neighbours ("has-sidebar").
DESCRIBING = frozenset(("has", "no", "not", "with", "without"))

#: Shorter blocks, in characters, are left to the second pass.
SHORT = 70
#: Least share of stop words in running text.
DENSITY = 0.2
#: Greatest share of letters inside links in running text.
LINKED = 1 / 3

WORD = re.compile(r"[^\W\d_]+")
#: A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"</?[a-zA-Z][^<>]*\Z")


@dataclass
class Block:
    main: bool
    around: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Blocks(HTMLParser):
    """Cuts a page into blocks and notes which part of the page each one stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = [Block(False, False)]
        self.main = 0
        # The surrounding part that is open, if any, and the elements of interest opened within it.
        self.around: str | None = None
        self.named = False
        self.inner: Counter[str] = Counter()
        self.unseen: str | None = None
        self.link: Block | None = None

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def cut(self) -> None:
        state = bool(self.main), self.around is not None
        if self.blocks[-1].parts or (self.blocks[-1].main, self.blocks[-1].around) != state:
            self.blocks.append(Block(*state))

    def leave(self) -> None:
        self.around, self.inner = None, Counter()

    def is_around(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether an element surrounds the main text, and whether only its names say so."""
        if tag in AROUND or (tag in HEADERS and not self.main):
            return True, False
        if tag in MAIN or tag in ("html", "body"):
            return False, False
        for key, value in attrs:
            if key in ("class", "id", "role"):
                for name in (value or "").lower().split():
                    first, *rest = re.split(r"[^a-z]+", name)
                    words = {first, *rest}
                    if first not in DESCRIBING and (words & AROUND_NAMES or words & HEADERS and not self.main):
                        return True, True
        return False, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            # A page may leave its head open.
            if not (self.unseen == "head" and tag == "body"):
                return
            self.unseen = None
        if tag in UNSEEN:
            self.unseen = tag
        elif tag == "a":
            self.link = self.blocks[-1]
        elif tag == "br":
            self.handle_data(" ")
        elif tag in BLOCKS:
            if self.around == "p" or self.named and tag in MAIN and not self.main:
                self.leave()  # a paragraph ends where the next block begins
            if self.around:
                self.inner[tag] += tag == self.around or tag in MAIN
            elif tag != "hr":
                surrounds, self.named = self.is_around(tag, attrs)
                if surrounds:
                    self.around = tag
                self.main += tag in MAIN
            self.cut()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag in BLOCKS:
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = None if tag == self.unseen else self.unseen
        elif tag == "a":
            self.link = None
        elif tag in BLOCKS:
            if self.link is self.blocks[-1]:
                self.link = None
            if self.around and self.inner[tag]:
                self.inner[tag] -= 1
            elif tag == self.around:
                self.leave()
            elif tag in MAIN and self.main:
                self.leave()
                self.main -= 1
            self.cut()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.blocks[-1].parts.append(data)
            if self.link is not None:
                self.blocks[-1].linked += len("".join(data.split()))


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page that hold text, in page order, with white space made single spaces."""
    parser = _Blocks()
    parser.feed(CUT_TAG.sub("", html))
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
    return [block for block in parser.blocks if block.text]


def judge(block: Block, has_main: bool) -> bool | None:
    """First pass: whether a block is main text, or None where that is open."""
    if block.around or has_main and not block.main:
        return False
    letters = len(block.text) - block.text.count(" ")
    if block.linked > LINKED * letters:
        return False
    if len(block.text) < SHORT:
        return False if block.linked and not block.main else None
    words = WORD.findall(block.text.lower())
    if sum(word in STOP_WORDS for word in words) >= DENSITY * max(len(words), 1):
        return True
    # Inside an article, text of an unusual kind may still belong to it.
    return None if block.main else False


def settle(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Second pass: open blocks take the label of the nearest judged ones.

    In an article, one such neighbour of main text on either side is enough, and
    parts set apart from it, such as adverts, don't count. Elsewhere the nearer one
    decides, and of two equally near ones the later, as a heading belongs to what
    follows it. Without any neighbour the block is main text.
    """
    has_main = any(block.main for block in blocks)

    def neighbours(order: range) -> list[tuple[int, bool] | None]:
        found, last = [None] * len(blocks), None
        for k in order:
            if labels[k] is None:
                found[k] = last
            elif not (blocks[k].around and has_main):
                last = k, labels[k]
        return found

    before, after = neighbours(range(len(blocks))), neighbours(range(len(blocks) - 1, -1, -1))
    out = []
    for k, label in enumerate(labels):
        near = [n for n in (after[k], before[k]) if n and blocks[n[0]].main == blocks[k].main]
        if label is not None:
            out.append(label)
        elif blocks[k].main or not near:
            out.append(not near or any(good for _, good in near))
        else:
            out.append(min(near, key=lambda n: abs(n[0] - k))[1])
    return out


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by spaces; empty if there is none."""
    blocks = read_blocks(html or "")
    has_main = any(block.main and not block.around for block in blocks)
    kept = settle(blocks, [judge(block, has_main) for block in blocks])
    return " ".join(block.text for block, keep in zip(blocks, kept) if keep)


@F.arrow_udf(StringType())
def _main_texts(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in pages:
        yield pa.array((main_text(html.as_py()) for html in batch), pa.string())


def with_main_text(pages: DataFrame, html: Column) -> DataFrame:
    """Add ``text``, the main text of the page in ``html``, and ``n_chars``, its length in characters.

    A null or empty page has an empty text. Repeated rows and nulls in other columns stay as they are.
    """
    return pages.withColumn("text", _main_texts(html)).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, tables, "pages").select("page_id", "url", "html")
    return with_main_text(pages, F.col("html")).select("page_id", "url", "text", "n_chars")
