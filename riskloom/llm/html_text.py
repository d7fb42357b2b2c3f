"""Main text of web pages by differencing each page with its nearest neighbour.

Pages of one host share their furniture.  Pages are ordered by host and URL
path, each is paired with the nearest page of other content, and their text lines
are aligned by a longest common subsequence: shared lines are furniture and go.
Copies of a page, such as print views, share its content and tell nothing.  Markup
that names its purpose is taken at its word: lines of menus, headers, footers,
adverts and the like always go, and lines of an article always stay, even if
the neighbour carries the same article.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import read_table

#: Elements whose content is never main text.
DROPPED = frozenset("script style noscript template svg math iframe object canvas head title nav header footer aside form "
                    "button select textarea dialog menu audio video".split())
#: Pages that share more than this part of the longer one's text have the same content.
SAME_TEXT = 0.9
#: Elements that hold nothing and have no end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
                   "hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that may stand in a head; the start of any other one ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: End tags that may be left out: the start of the first elements ends open ones of the
#: second kind, but none that lie outside an element of the third kind.
OPTIONAL_ENDS = [
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("td th", "td th", "tr table"), ("tr", "tr td th", "table"),
    ("thead tbody tfoot", "caption thead tbody tfoot tr td th", "table"),
    ("address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
     "nav ol p pre section table ul", "p", "table td th caption button"),
]
ENDS = {tag: (frozenset(ended.split()), frozenset(within.split())) for tags, ended, within in OPTIONAL_ENDS for tag in tags.split()}
#: Words in class, id or role that mark furniture and reader comments.
FURNITURE = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|complementary|disqus|footer|"
                       r"header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|search|share|sharing|"
                       r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.IGNORECASE)

#: Classes and roles that mark furniture inside an article, where only whole names count.
IN_ARTICLE = re.compile(r"(?:^|\s)(?:ad|ads|advert\w*|breadcrumbs?|comments?|consent|contentinfo|cookies?|complementary|disqus|menu|nav|navbar|"
                        r"navigation|newsletter|(?:[\w-]+-)?notice|popup|promo|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|"
                        r"widget)(?=$|\s)", re.IGNORECASE)
#: Elements whose ids are often made from the words of a heading.
TITLED = frozenset("section h1 h2 h3 h4 h5 h6".split())


class PageLines(HTMLParser):
    """Text blocks of a page in order, each as (text, inside an article?)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.open: list[tuple[str, bool, bool]] = []  # name, dropped, in an article
        self.text: list[str] = []

    def _end_block(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, bool(self.open) and self.open[-1][2]))
        self.text = []

    def _end_open(self, tag: str) -> None:
        """Close the elements that the start of ``tag`` ends."""
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.open.pop()
        ended, within = ENDS.get(tag, (frozenset(), frozenset()))
        outermost = None
        for i in range(len(self.open) - 1 if ended else -1, -1, -1):
            if self.open[i][0] in within:
                break
            if self.open[i][0] in ended:
                outermost = i
        if outermost is not None:
            del self.open[outermost:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self._end_block()
        elif tag == "br":
            self.text.append(" ")
        self._end_open(tag)
        if tag in VOID:
            return
        _, dropped, article = self.open[-1] if self.open else ("", False, False)
        if tag not in ("html", "body", "article", "main"):
            named = ("class", "role") if article or tag in TITLED else ("class", "id", "role")
            marks = " ".join(v for k, v in attrs if k in named and v)
            furniture = IN_ARTICLE if article else FURNITURE
            # Highlighted program code has comments of its own.
            code = any(name in ("pre", "code") for name, _, _ in self.open)
            # An article's own heading may stand in a header.
            dropped = dropped or (tag in DROPPED and not (tag == "header" and article)) or bool(
                marks and not code and furniture.search(marks))
        self.open.append((tag, dropped, article or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` that a longest common subsequence with ``b`` uses."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    mine, other = a[start:len(a) - end], b[start:len(b) - end]
    common = set(mine) & set(other)
    # Lines that only one page has can't be shared.
    left, right = [i for i, x in enumerate(mine) if x in common], [x for x in other if x in common]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if mine[left[i]] == right[j] else max(best[i + 1][j], best[i][j + 1])
    found, i, j = set(range(start)) | set(range(len(a) - end, len(a))), 0, 0
    while i < len(left) and j < len(right):
        if mine[left[i]] == right[j]:
            found.add(start + left[i])
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return found


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page: ``key``, ``url``, ``text`` and ``n_chars``.

    Blocks are joined by line feeds and white space inside a block is one space.
    A null or empty page has the empty text.  A page whose URL is null, or that
    has no neighbour of other content on its host, keeps all lines that its markup allows.
    Neighbours are looked for among the pages of a task, which hold a stretch of
    the URL order; a page with the same URL is no neighbour.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[dict] = []  # the last page of the host, and before it the last one that differs from it
        waiting: list[dict] = []  # copies that have not met other content yet
        texts: dict = {}  # their lines, each kept once however many copies wait
        done: list[tuple] = []

        def finish(page, gone=frozenset()):
            plain = [i for i, (_, inside) in enumerate(page["lines"]) if not inside]
            gone = {plain[i] for i in gone}
            text = "\n".join(x for i, (x, _) in enumerate(page["lines"]) if i not in gone)
            done.append((page["key"], page["url"], text, len(text)))

        def furniture(page, other):
            """Places of the lines shared with ``other``; None if that has the same content."""
            if page["url"] == other["url"]:
                return None
            places = shared_lines(page["plain"], other["plain"])
            same = sum(len(page["plain"][i]) for i in places)
            return None if same > SAME_TEXT * max(sum(map(len, p["plain"])) for p in (page, other)) else places

        def release():
            for page in waiting:
                finish(page)
            waiting.clear()
            texts.clear()

        def wait(page):
            """Keep a copy; equal pages share their lists and others their lines."""
            lines = tuple(texts.setdefault(line, line) for line in page["lines"])
            page["lines"], page["plain"] = texts.setdefault(lines, (lines, [x for x, inside in lines if not inside]))
            waiting.append(page)

        for batch in batches:
            for row in batch.to_pylist():
                lines = page_lines(row["html"])
                page = {**row, "html": None, "lines": lines, "plain": [x for x, inside in lines if not inside]}
                if not page["plain"] or not page["host"]:
                    finish(page)
                    continue
                if seen and seen[-1]["host"] != page["host"]:
                    release()
                    seen.clear()
                gone = furniture(page, seen[-1]) if seen else None
                if gone is not None:
                    for other in waiting:
                        finish(other, furniture(other, page) or frozenset())
                    waiting.clear()
                    texts.clear()
                    seen[:-1] = []
                elif len(seen) == 2:
                    gone = furniture(page, seen[0])
                    seen.pop()
                elif seen:
                    seen.pop()
                seen.append(page)
                if gone is not None:
                    finish(page, gone)
                else:
                    wait(page)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else [()] * 4, types, strict=True)], names)
            done.clear()
        release()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types, strict=True)], names)

    names, types = [key, url, "text", "n_chars"], [pa.int64(), pa.string(), pa.string(), pa.int64()]
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z]+://(?:www\.)?([^/?#]+)", 1)
    path = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z]+://[^/?#]+([^?#]*)", 1)
    ordered = (pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.col(html).alias("html"),
                            F.lower(host).alias("host"), path.alias("path"))
               .repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key"))
    return ordered.mapInArrow(extract, f"{key} bigint, {url} string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(read_table(spark, data_dir, "pages"))
