"""Main text of web pages by differencing pages of nearby addresses.

Pages of one host share a template. Each page is compared with the page whose URL path
lies next to its own: both become lists of lines, the longest common subsequence aligns
them, and lines that both have are template and go. Markup that names itself as
navigation, footer, advert, form or the like goes in any case.

Articles on one subject share lines too. So a paragraph of an article goes only if the pages on
both sides have it, and headings and labels stay. If two pages share most of their article text, one is a
copy of the other, which says nothing about paragraphs.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold article text.
DROPPED = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select",
           "textarea", "iframe", "svg", "object", "dialog", "menu"}
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a block of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
#: Blocks that are text of an article by their own markup.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "pre", "blockquote", "figcaption"}
#: Of these, headings and labels, which articles of one kind have in common.
LABELS = {"h1", "h2", "h3", "h4", "h5", "h6", "dt", "th"}
#: Elements that hold the page or its article, whatever their names say.
HOLDERS = {"html", "body", "main", "article"}
#: Whole names in class, id and role of elements that are not article text. Names of a state, like has-sidebar, are others.
NAMES = re.compile(r"""(?i)(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
SIDE_NAME = re.compile(
    r"""(?i)(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|post|article|entry|user)[-_]?)?"""
    r"""(?:ads?|advert\w*|banner|promo(?:tions?)?|sponsor(?:ed|s)?|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"""
    r"""nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|comments?|disqus|replies|share|sharing|social|related|search|"""
    r"""login|complementary|contentinfo)"""
    r"""(?:[-_]?(?:\d|bar|box|banner|area|block|button|buttons|container|content|form|inner|items?|links?|list|menu|notice|"""
    r"""panel|posts?|section|signup|slot|thread|unit|widget|wrap|wrapper))*""")
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)


def named_aside(name: str, attributes: str) -> bool:
    """Whether a block names itself as something beside the article."""
    if name in HOLDERS or name in INLINE:
        return False
    return any(SIDE_NAME.fullmatch(token) for found in NAMES.findall(attributes) for token in "".join(found).split())


#: How far markup vouches for a block as article text.
PARAGRAPH, LABEL = 1, 2


def page_lines(page: str) -> list[tuple[str, int]]:
    """The blocks of text outside dropped elements, each with ``PARAGRAPH``, ``LABEL`` or 0.

    If the page has an article or main element, only blocks inside one count. References
    are decoded, white space inside a block becomes one space, empty blocks go.
    """
    lines: list[tuple[str, bool, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool]] = []  # open elements and whether they are dropped
    open_names: Counter[str] = Counter()
    article = dropped = prose = 0

    def close_block() -> None:
        nonlocal prose
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, article > 0, prose if article else 0))
        parts.clear()
        prose = 0

    def pop() -> None:
        nonlocal article, dropped
        name, side = stack.pop()
        open_names[name] -= 1
        dropped -= side
        article -= name in ("article", "main")

    at, size = 0, len(page)
    while at < size:
        mark = MARKUP.search(page, at)
        if not dropped:
            parts.append(page[at:mark.start() if mark else size])
        if not mark:
            break
        at = mark.end()
        if not mark[2]:
            continue
        name = mark[2].lower()
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            close_block()
        if mark[1]:
            if open_names[name]:
                while stack[-1][0] != name:
                    pop()
                pop()
        elif name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
        elif name not in VOID and not mark[3].endswith("/"):
            if name in PROSE and stack and stack[-1][0] == name:
                pop()  # a new paragraph ends an open one
            side = name in DROPPED or bool(mark[3] and named_aside(name, mark[3]))
            side |= name == "header" and not article
            stack.append((name, side))
            open_names[name] += 1
            dropped += side
            article += name in ("article", "main")
            if name not in INLINE:
                prose = LABEL if name in LABELS else PARAGRAPH if name in PROSE else 0
    close_block()
    inside = any(line[1] for line in lines)
    return [(text, sure) for text, within, sure in lines if within or not inside]


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Positions in ``own`` that a longest common subsequence with ``other`` matches.

    Lines of one side only and equal ends of both sides need no table. Its rows are kept
    as differences in the bits of one integer each.
    """
    both = set(own).intersection(other)
    places = [i for i, line in enumerate(own) if line in both]
    own, other = [own[i] for i in places], [line for line in other if line in both]
    start = end = 0
    while start < min(len(own), len(other)) and own[start] == other[start]:
        start += 1
    while end < min(len(own), len(other)) - start and own[-1 - end] == other[-1 - end]:
        end += 1
    middle = slice(start, len(own) - end)
    inner = aligned(own[middle], other[start:len(other) - end])
    return {*places[:start], *(places[start + i] for i in inner), *places[len(own) - end:]}


def aligned(own: list[int], other: list[int]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence."""
    where: dict[int, int] = {}
    for j, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << j
    ones = (1 << len(other)) - 1
    rows = [ones]
    for line in own:
        row = rows[-1]
        hit = row & where.get(line, 0)
        rows.append(((row + hit) | (row - hit)) & ones)
    matched, i, j = set(), len(own), len(other)

    def length(i: int, j: int) -> int:
        return j - (rows[i] & ((1 << j) - 1)).bit_count()

    while i and j:
        if own[i - 1] == other[j - 1]:
            i, j = i - 1, j - 1
            matched.add(i)
        elif length(i - 1, j) >= length(i, j - 1):
            i -= 1
        else:
            j -= 1
    return matched


def _hashes(lines: list[tuple[str, int]]) -> list[int]:
    return [xxhash.xxh64_intdigest(text) >> 1 for text, _ in lines]


def article_size(lines: list[tuple[str, int]]) -> int:
    return sum(len(text) for text, sure in lines if sure)


def own_text(lines: list[tuple[str, int]], near: list[tuple[list[int], int]]) -> str:
    """The page's own lines; all, if it has none.

    ``near`` holds the hashes of lines and the size of the article of up to two pages, the nearest first. A
    paragraph is shared if all of them have it, but for copies; these share over half of the shorter article.
    """
    if not near:
        return "\n".join(text for text, _ in lines)
    hashes = _hashes(lines)
    shared = [shared_lines(hashes, near_lines) for near_lines, _ in near]
    others = [found for found, (_, size) in zip(shared, near, strict=True)
              if 2 * article_size([lines[i] for i in found]) <= min(article_size(lines), size)]
    repeated = set.intersection(*others) if others else set()
    gone = {0: shared[0], PARAGRAPH: repeated, LABEL: set()}
    return "\n".join([text for i, (text, sure) in enumerate(lines) if i not in gone[sure]] or [text for text, _ in lines])


def nearest_pages(pages: DataFrame, id_col: str, url_col: str) -> DataFrame:
    """Each page's id with the ids of its neighbours by path within the host, and their ``place``.

    Pages are sorted once by host, path and id over the whole cluster and numbered; numbers
    one apart are joined. The neighbour sharing the longer start of the path has the smaller
    place, or else the one before. Pages without an address have no neighbours.
    """
    spark = pages.sparkSession
    address = F.regexp_extract(F.lower(F.coalesce(F.col(url_col), F.lit(""))), r"^(?:[a-z]+://)?(?:www\.)?([^?#]*)", 1)
    line = pages.select(address.alias("address"), F.col(id_col).alias("id")).where("address != ''").orderBy("address", "id")
    numbered = spark.createDataFrame(
        line.rdd.zipWithIndex().map(lambda row: (row[0][1], row[0][0], row[1])),
        f"id {line.schema['id'].dataType.simpleString()}, address string, number long")
    near = numbered.select(F.col("id").alias("near_id"), F.col("address").alias("near_address"), "number")
    both = numbered.join(near.withColumn("number", F.col("number") + 1), "number").select("id", "address", "near_id", "near_address")
    back = both.select(F.col("near_id").alias("id"), F.col("near_address").alias("address"),
                       F.col("id").alias("near_id"), F.col("address").alias("near_address"))

    @F.pandas_udf("int")
    def common(a, b):
        def shared(x: str, y: str) -> int:
            if x.partition("/")[0] != y.partition("/")[0]:
                return -1
            return next((i for i, (c, d) in enumerate(zip(x, y, strict=False)) if c != d), min(len(x), len(y)))
        return a.combine(b, shared)

    pairs = both.withColumn("after", F.lit(0)).unionByName(back.withColumn("after", F.lit(1)))
    pairs = pairs.withColumn("common", common("address", "near_address")).where("common >= 0")
    return pairs.select("id", "near_id", F.struct(-F.col("common"), "after").alias("place"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: its id, url and text, blocks joined by line feeds.

    Null and empty pages give an empty text. Of the neighbours only the hashes of lines and
    the size of the article travel. If all lines of a page are shared, the pages are copies and
    nothing is deleted. Ids shall be unique; other columns
    are left out.
    """
    kind = pages.schema[id_col].dataType.simpleString()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [page_lines(page.as_py()) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_hashes(page) for page in lines], pa.list_(pa.int64())),
                 pa.array([article_size(page) for page in lines], pa.int64())], names=["near_id", "near_lines", "near_size"])

    def text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, near in zip(batch.column("html"), batch.column("near"), strict=True):
                templates = [(each["near_lines"], each["near_size"]) for each in near.as_py() or []]
                texts.append(own_text(page_lines(page.as_py() or ""), templates))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=[id_col, "url", "text"])

    signatures = pages.select(id_col, html_col).where(F.length(html_col) > 0).mapInArrow(
        described, f"near_id {kind}, near_lines array<long>, near_size long")
    templates = nearest_pages(pages, id_col, url_col).join(signatures, "near_id").groupBy(F.col("id").alias("page")).agg(
        F.sort_array(F.collect_list(F.struct("place", "near_lines", "near_size"))).alias("near"))  # two at most
    whole = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return whole.join(templates, "page", "left").mapInArrow(text, f"`{id_col}` {kind}, url string, text string")
