"""Main text of web pages, found by comparing each page with its nearest neighbour."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.following import in_order

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)>|<[!?/][^>]*>", re.S
)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_WORD = re.compile(r"[a-z]+")
#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "math", "object"}
#: Elements that hold something other than the article.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Words in a class, id or role that say the same.
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer masthead menu menubar nav navbar navigation"
    " newsletter notice notices popup promo promoted related search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
HEADER_WORDS = {"header", "banner", "masthead"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}

#: How many pages on each side are looked at for one with other text.
_AROUND = 16

#: What the markup says of a line: nothing, part of the article, or not part of it.
UNKNOWN, INSIDE, OUTSIDE = 0, 1, 2


def page_lines(page: str) -> list[tuple[str, int]]:
    """The text lines of a page in order, each with what the markup says of it.

    Block elements and line breaks end a line. Character references are decoded, white space
    inside a line becomes one space. Unclosed elements end with the element around them.
    """
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = []
    state, at = UNKNOWN, 0

    def end_line() -> None:
        if parts:
            if line := " ".join(html.unescape("".join(parts)).split()):
                lines.append((line, state))
            parts.clear()

    while match := _TOKEN.search(page, at):
        if match.start() > at and state != OUTSIDE:
            parts.append(page[at : match.start()])
        at = match.end()
        name = match[2].lower() if match[2] else ""
        if not name:
            continue
        if name not in INLINE:
            end_line()
        if match[1]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if depth is not None and stack[depth][1] != state:
                end_line()
            if depth is not None:
                state = stack[depth][1]
                del stack[depth:]
        elif name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page) if name in ("script", "style") else at
        elif name == "body":
            stack.clear()
            state = UNKNOWN
        elif name not in VOID:
            if name in ("p", "li") and stack and stack[-1][0] == name:
                state = stack.pop()[1]
            new = state if state == OUTSIDE else _said(name, match[3], state)
            if new != state or name not in INLINE:
                stack.append((name, state))
            if new != state:
                end_line()
                state = new
    if state != OUTSIDE:
        parts.append(page[at:])
    end_line()
    return lines


def _said(name: str, attributes: str, state: int) -> int:
    """What an element says of its content, inside content of the given state."""
    if name in ASIDE or name == "header" and state != INSIDE:
        return OUTSIDE
    if attributes:
        if _HIDDEN.search(attributes):
            return OUTSIDE
        words = {w for m in _NAMED.finditer(attributes) for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower())}
        if name not in ("html", "body") and words & ASIDE_WORDS and name not in ARTICLE:
            return OUTSIDE
        if state != INSIDE and words & HEADER_WORDS and name not in ("html", "body"):
            return OUTSIDE
    return INSIDE if name in ARTICLE else state


def shared_lines(own: Sequence[str], other: Sequence[str]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence of lines.

    Equal beginnings and ends are matched first. Of the rest, each line extends the shortest-ending
    common subsequence of every length that it can.
    """
    n = min(len(own), len(other))
    head = next((k for k in range(n) if own[k] != other[k]), n)
    tail = next((k for k in range(n - head) if own[-1 - k] != other[-1 - k]), n - head)
    places = defaultdict(list)
    for k in range(len(other) - tail - 1, head - 1, -1):
        places[other[k]].append(k)
    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(head, len(own) - tail):
        for k in places.get(own[i], ()):
            length = bisect_left(ends, k)
            chain = (i, chains[length - 1] if length else None)
            if length == len(ends):
                ends.append(k)
                chains.append(chain)
            elif k < ends[length]:
                ends[length], chains[length] = k, chain
    found = {*range(head), *range(len(own) - tail, len(own))}
    chain = chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def differs(lines: list[tuple[str, int]], other: list[tuple[str, int]]) -> bool:
    """Whether a page has text of its own against another, and not just a new date or advert.

    Long lines decide, because menus have short ones: the other must lack a tenth of what they have
    beyond 40 characters. Pages without long lines differ in any line.
    """
    shared = shared_lines([x[0] for x in lines], [x[0] for x in other])
    weights = [max(0, len(line) - 40) for line, _ in lines]
    if not any(weights):
        return len(shared) < len(lines)
    return 10 * sum(weights[k] for k in shared) <= 9 * sum(weights)


def main_text(lines: list[tuple[str, int]], neighbour: list[tuple[str, int]] | None) -> str:
    """The lines of a page that are its own, joined by spaces.

    Lines that the neighbour has too are deleted unless the markup puts them into the article, so
    that copies of an article keep their text. If the page marks an article, only that counts.
    """
    if any(kind == INSIDE for _, kind in lines):
        lines = [x for x in lines if x[1] == INSIDE]
    if neighbour is None:
        return " ".join(line for line, _ in lines)
    shared = shared_lines([x[0] for x in lines], [x[0] for x in neighbour])
    return " ".join(x for k, (x, kind) in enumerate(lines) if kind == INSIDE or k not in shared)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Pages of a host are sorted by URL path; of the pages before and after, the one with the longer
    common path is the neighbour. Copies would delete each other, so they are passed over for the
    nearest page with other text; equal pages in a row count as one of the ``_AROUND`` looked at on
    each side. A page that finds none keeps all its lines. Null or empty html gives an empty text.
    Null URLs form a host of their own. At the border of two blocks a page may see only one side. A
    host may have any share of the pages.
    """
    address = F.coalesce(F.regexp_replace("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://", ""), F.lit(""))
    key = F.concat_ws(
        "\x01",
        F.lower(F.regexp_extract(address, r"^([^/?#]*)", 1)), F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1),
        F.coalesce(F.lpad(F.col("page_id").cast("string"), 20, "0"), F.lit("")),
    )
    rows = in_order(pages.select("page_id", "url", "html", key.alias("__url")), F.col("__url"), [F.xxhash64("html")])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for batch in batches:
                for page_id, url, page, place, block, ahead in zip(*batch.columns):
                    host, path = place.as_py().split("\x01")[:2]
                    yield page_id.as_py(), url.as_py(), page_lines(page.as_py() or ""), (block.as_py(), host), path, ahead.as_py()

        def texts() -> Iterator[tuple]:
            for _, rows in groupby(read(), key=lambda row: row[3]):
                for page, text in _host_texts(rows):
                    yield from ((row[0], row[1], text) for row in page if not row[2])

        chunk: list[tuple] = []
        for row in texts():
            chunk.append(row)
            if len(chunk) == 1000:
                yield _batch(chunk)
                chunk = []
        yield _batch(chunk)

    return rows.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def _host_texts(rows: Iterable[tuple]) -> Iterator[tuple[list[tuple], str]]:
    """The pages of one host in order, equal ones in a row together, with their main text."""
    pages: list[tuple] = []
    at = 0

    def text() -> str:
        lines, path, _ = pages[at]
        if any(kind == INSIDE for _, kind in lines):
            return main_text(lines, None)
        for step in range(1, _AROUND + 1):
            near = [pages[k] for k in (at - step, at + step) if 0 <= k < len(pages)]
            for other in sorted(near, key=lambda x: -len(commonprefix([x[1], path]))):
                if differs(lines, other[0]):
                    return main_text(lines, other[0])
        return main_text(lines, None)

    for page_id, url, lines, _, path, ahead in rows:
        if not pages or pages[-1][0] != lines:
            pages.append((lines, path, []))
            if len(pages) > at + _AROUND + 1:
                yield pages[at][2], text()
                at += 1
            if at > _AROUND:
                del pages[0]
                at -= 1
        pages[-1][2].append((page_id, url, ahead))
    while at < len(pages):
        yield pages[at][2], text()
        at += 1


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, urls, texts = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
        ["page_id", "url", "text", "n_chars"],
    )
