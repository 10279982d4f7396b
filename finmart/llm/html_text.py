"""The main text of web pages, by differencing pages that are near by URL.

Pages are sorted by host and path. Each is aligned, line by line, with the nearest
page on the same host that is no copy of it, by their longest common subsequence,
and lines that both have are the site's, not the page's. Marked-up articles are
kept whole: articles on one site may quote each other, and a line that they share
is text.
Elements that are no text wherever they stand are left out beforehand.
"""

from __future__ import annotations

import html
import pickle
import re
import tempfile
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is not text of the page.
SKIPPED = frozenset("head script style noscript template svg math iframe object canvas audio video button select textarea form dialog nav footer aside menu".split())
#: Elements whose content holds no markup.
RAW = frozenset("script style noscript template textarea iframe title".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Start tags that end an open paragraph.
AFTER_P = (BLOCKS | frozenset("aside dialog footer form menu nav".split())) - {"caption", "tbody", "td", "tfoot", "th", "thead", "tr"}
ROW_GROUPS = frozenset(("tbody", "tfoot", "thead"))
#: Elements whose end tag may be left out, with the start tags that then end them.
ENDED_BY = {"p": AFTER_P, "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
            "td": ROW_GROUPS | {"td", "th", "tr"}, "th": ROW_GROUPS | {"td", "th", "tr"}, "tr": ROW_GROUPS | {"tr"},
            **dict.fromkeys(ROW_GROUPS, ROW_GROUPS), "head": AFTER_P}
#: Elements in which such start tags belong to something else.
OWN_SCOPE = frozenset("button dl menu object ol table template ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Names in a class, id or role that mark an element as something else than text: such a word
#: alone, after others (``site-footer``) or before one for a box (``comments-list``).
NOT_TEXT = re.compile(r"(?:[a-z0-9]+[-_]+)*(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe)(?:[-_]+(?:area|bar|block|box|container|inner|links?|list|section|wrap|wrapper|[0-9]+))*", re.I)
#: Words with which a name tells what an element has or lacks beside its text (``has-sidebar``).
ABOUT = re.compile(r"(?:^|[-_])(?:has|hide|is|no|not|show|with|without)(?:[-_]|$)", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")


def is_side_matter(attributes: str) -> bool:
    """Whether an element's names mark it as something else than text."""
    names = (name for m in NAMES.finditer(attributes) for name in m[1].strip("\"'").split())
    return any(NOT_TEXT.fullmatch(name) and not ABOUT.search(name) for name in names)


def tags(page: str) -> Iterator[tuple[str, str, str, str, int]]:
    """Each tag with the text before it: text, slash of an end tag, name, attributes,
    place. At the end comes the last text, with no name.

    Every character is read a fixed number of times, however broken the page: what was
    looked for in vain is not looked for again.
    """
    at, last, tag, unclosed = 0, page.rfind(">"), TAG, set()
    parts = []
    while 0 <= (start := page.find("<", at)) < last:
        parts.append(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        found = tag.match(page, start)
        if not found and tag is TAG and page[start + 1:start + 2].isalpha():
            tag = PLAIN_TAG  # a quote is never closed, so quotes mean nothing from here on
            found = tag.match(page, start)
        if not found:
            is_markup = page[start + 1:start + 2] in ("!", "?", "/")
            at = page.find(">", start) + 1 if is_markup else start + 1
            if not is_markup:
                parts.append("<")
            continue
        name, at = found[2].lower(), found.end()
        yield "".join(parts), found[1], name, found[3], start
        parts = []
        if name in RAW and not found[1] and name not in unclosed:
            if end := re.compile(f"</{re.escape(name)}", re.I).search(page, at):
                at = end.start()
            else:
                unclosed.add(name)
    rest = page[at:]  # a tag that is begun but not ended is no text
    broken = re.search("<[!?/a-zA-Z]", rest)
    yield "".join(parts) + (rest[:broken.start()] if broken else rest), "", "", "", len(page)


def wrappers(page: str) -> set[int]:
    """Places of elements that are text in spite of their names: those that hold the
    page's article or main heading, or over nine tenths of its text."""
    seen, headings, inside, named = 0, 0, [], []
    for text, closing, name, attributes, place in tags(page):
        seen += len(text) - text.count(" ")
        if name in ("article", "h1", "main") and not closing:
            headings += 1
        if name not in ("div", "section"):
            continue
        if not closing:
            inside.append((place, seen, headings, is_side_matter(attributes)))
        elif inside:
            start, before, above, is_side = inside.pop()
            if is_side:
                named.append((start, seen - before, headings > above))
    named += [(start, seen - before, headings > above) for start, before, above, is_side in inside if is_side]
    return {start for start, size, has_heading in named if has_heading or 10 * size > 9 * seen}


class Line(NamedTuple):
    text: str
    in_article: bool


def page_lines(page: str) -> list[Line]:
    """The blocks of a page's visible text in order, white space made single."""
    lines: list[Line] = []
    parts: list[str] = []
    inside: list[str] = []  # open elements, of which the one at ``skipped`` is left out
    n_open: Counter[str] = Counter()
    skipped, articles, scopes = -1, 0, 0  # ``scopes``: open elements inside the one left out that have a scope of their own
    kept = wrappers(page)

    def end_block() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            lines.append(Line(text, articles > 0))
        parts.clear()

    def close(place: int) -> None:
        nonlocal scopes
        while len(inside) > place:
            name = inside.pop()
            n_open[name] -= 1
            scopes -= name in OWN_SCOPE and len(inside) > skipped >= 0

    for text, closing, name, attributes, start in tags(page):
        if skipped < 0:
            parts.append(text)
        if not name:
            break
        if closing and n_open[name]:
            place, least = len(inside) - 1, 0 if name in BLOCKS or name in SKIPPED else max(skipped, 0)
            while place >= least and inside[place] != name:
                place -= 1
            if place >= least:
                close(place)
            if place == skipped:
                skipped = -1
                continue
        elif not closing and skipped >= 0 and name in ENDED_BY.get(inside[skipped], ()) and not scopes:
            close(skipped)
        elif not closing and inside and name in ENDED_BY.get(inside[-1], ()):
            close(len(inside) - 1)
        if len(inside) <= skipped:
            skipped = -1
        if not closing and name not in VOID:
            inside.append(name)
            n_open[name] += 1
            scopes += skipped >= 0 and name in OWN_SCOPE
        if skipped >= 0:
            pass
        elif not closing and name not in VOID and start not in kept and (
                name in SKIPPED or name == "header" and not articles
                or (name not in ("html", "body", "article", "main") or name == "article" and articles) and is_side_matter(attributes)):
            if name in BLOCKS or name in SKIPPED:
                end_block()
            skipped, scopes = len(inside) - 1, 0
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            end_block()
            if name in ("article", "main"):
                articles = max(0, articles - 1) if closing else articles + 1
    end_block()
    return lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Which lines of ``a`` are in a longest common subsequence with ``b``."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    ends: list[int] = []  # the least end in b of a common subsequence of each length
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            ends[k:k + 1] = [j]
            chains[k:k + 1] = [(i, chains[k - 1] if k else None)]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def site_lines(lines: list[Line], other: list[Line] | None) -> set[int] | None:
    """Which lines a page shares with another; None if they are over half of its text.

    The other page is then a copy, which cannot tell the page's text from the site's.
    """
    if other is None:
        return None
    shared = common_lines([x.text for x in lines], [x.text for x in other])
    return shared if 2 * sum(len(lines[i].text) for i in shared) <= sum(len(x.text) for x in lines) else None


def main_text(lines: list[Line], shared: set[int] | None) -> str:
    """A page's own lines: its article's, or else those that are not shared."""
    own = [x for x in lines if x.in_article] or [x for i, x in enumerate(lines) if i not in (shared or ())]
    return "\n".join(x.text for x in own)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The id, URL and main text of every page; a null or empty page has none.

    A page of whose host its task has only copies is compared with none, and keeps
    all lines. Pages without a URL count as one host. Every row gives one row,
    repeated rows too.
    """
    parts = F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^(?:[a-zA-Z]+://)?([^/?#]*)([^?#]*)", 0)
    host = F.lower(F.regexp_extract(parts, r"^(?:[a-zA-Z]+://)?([^/]*)", 1))
    path = F.regexp_extract(parts, r"^(?:[a-zA-Z]+://)?[^/]*(.*)", 1)
    kinds = dict(pages.dtypes)
    schema = f"`{id_column}` {kinds[id_column]}, `{url_column}` string, text string"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site = before = other = last = None  # ``other`` is a page before ``before`` that is no copy of it
        kind, n_waiting = None, 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.string(), pa.string()))],
                                              names=[id_column, url_column, "text"])

        def compared(page: list[Line] | None) -> Iterator[pa.RecordBatch]:
            """The waiting pages' rows."""
            waiting.seek(0)
            for first in range(0, n_waiting, 100):
                pages = [pickle.load(waiting) for _ in range(min(100, n_waiting - first))]
                yield batch_of([(key, url, main_text(lines, site_lines(lines, page))) for key, url, lines in pages])
            waiting.seek(0)
            waiting.truncate()

        # Pages that had only copies before them; there may be more than memory holds.
        with tempfile.SpooledTemporaryFile(16 << 20) as waiting:
            for batch in batches:
                kind, rows = batch.schema.field(0).type, []
                for key, url, page, place in zip(*batch.columns[:4]):
                    key, url, place, lines = key.as_py(), url.as_py(), place.as_py(), page_lines(page.as_py() or "")
                    if place != site:
                        if n_waiting:
                            yield from compared(None)
                        site, before, other, n_waiting = place, None, None, 0
                    elif n_waiting and site_lines(last, lines) is not None:
                        yield from compared(lines)
                        n_waiting = 0
                    if not lines or any(x.in_article for x in lines):
                        other = other if lines == before else before
                        rows.append((key, url, main_text(lines, None)))
                    elif (shared := site_lines(lines, before)) is not None:
                        other = before
                        rows.append((key, url, main_text(lines, shared)))
                    elif (shared := site_lines(lines, other)) is not None:
                        rows.append((key, url, main_text(lines, shared)))
                    else:
                        pickle.dump((key, url, lines), waiting)
                        last, n_waiting = lines, n_waiting + 1
                    before = lines
                yield batch_of(rows)
            if n_waiting:
                yield from compared(None)

    return (pages.select(id_column, F.col(url_column).cast("string"), html_column, host.alias("_host"), path.alias("_path"))
            .repartitionByRange("_host", "_path", id_column).sortWithinPartitions("_host", "_path", id_column)
            .mapInArrow(extract, schema))
