"""Main text of web pages: markup where it speaks, a host suffix array where it doesn't.

The pages of a host repeat their boilerplate.  Their token streams, end to end,
are put in suffix order to the depth of ``RUN`` tokens, enough to tell whether a
long substring occurs on distinct pages: suffixes that begin alike meet under one
(host, beginning), where the least and the greatest page are kept.  Runs so
covered are removed and unique runs stay.

Articles repeat too, as copies and in passages they share.  So text inside an
article element is never judged by repetition, and pages with one title (without
titles: one longest block) are one page to the suffix order, whose article is no
boilerplate.  Menus, footers, forms and the like go by their markup even where
they are unique.  The suffix order decides all other text: what a ``main`` element
holds beside the article, or the whole page where neither element is there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.corpus import read_table, ship_package
from lodgekit.llm.wordhash import Words
from lodgekit.session import materialize, run_dir

#: Tokens of a substring that counts as long; a shorter block counts as a whole.
RUN = 8

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe|object)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)>
      | <[!?][^>]*>""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CHROME = set("nav footer aside form menu dialog button".split())
#: Words in class names and ids that mark an element as something else than the article.
CHROME_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "footer form menu modal nav navbar navigation newsletter notice notices popup promo recommended related "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that end an open paragraph, whose own end tag may be left out.
ENDS_PARAGRAPH = HEADINGS | set(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form "
    "header hr li main menu nav ol p pre section summary table ul".split()
)
_TABLE = {"table"}
#: What an element without an end tag is ended by: its next sibling, looked for up to the element around both.
ENDS_SIBLING = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, _TABLE),
    "td": ({"td", "th"}, _TABLE | {"tr"}),
    "th": ({"td", "th"}, _TABLE | {"tr"}),
}
_CELLS = {"table", "td", "th", "caption", "button"}

#: Elements nested deeper follow each other instead, as in browsers.
DEPTH = 512

OUTSIDE, MAIN, ARTICLE = range(3)


class Block(NamedTuple):
    """A run of text no block element interrupts, and where on the page it stands."""

    text: str
    place: int
    chrome: bool


class _Open(NamedTuple):
    name: str
    place: int
    chrome: bool


def _end(stack: list[_Open], names: set[str], around: set[str] | None) -> None:
    """Close the innermost open element of ``names`` and all in it, unless one of ``around`` (None: any block) lies between."""
    for i in range(len(stack) - 1, -1, -1):
        if stack[i].name in names:
            del stack[i:]
            return
        if stack[i].name not in INLINE if around is None else stack[i].name in around:
            return


def _opened(name: str, rest: str, outer: _Open) -> _Open:
    """The state inside an element that opens inside ``outer``."""
    words = set()
    if "=" in rest and name not in ("html", "body"):
        words = set(re.split(r"[^a-z0-9]+", " ".join("".join(m) for m in _NAMES.findall(rest)).lower()))
    place = outer.place
    if name == "article" or "articlebody" in words:
        place = ARTICLE
    elif name == "main" or "main" in words:
        place = max(place, MAIN)
    heads_page = outer.place == OUTSIDE and (name in ("header", "head") or "header" in words and name not in HEADINGS)
    chrome = name in CHROME or heads_page or bool(words & CHROME_WORDS)
    # Layout wrappers are often named after the sidebar beside the main element.
    return _Open(name, place, chrome or outer.chrome and name != "main")


def page_blocks(html: str) -> tuple[str, list[Block]]:
    """The title of a page and its blocks in page order."""
    title = ""
    blocks: list[Block] = []
    stack: list[_Open] = []
    held: list[str] = []
    here = page = _Open("", OUTSIDE, False)

    def flush() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append(Block(text, here.place, here.chrome))

    at = 0
    for tag in _TAG.finditer(html):
        held.append(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            if tag["raw"]:
                held.append(" ")
                if tag["raw"].lower() == "title" and not title:
                    title = " ".join(unescape(re.sub(r"<[^>]*>", " ", tag.group())).split())
            continue
        if name in VOID and name != "hr":
            if name != "wbr":
                held.append(" ")
            continue
        inline = name in INLINE
        if not inline:
            flush()
        if tag["close"]:
            if inline:
                _end(stack, {name}, None)
            else:
                _end(stack, {name}, ENDS_SIBLING[name][1] if name in ENDS_SIBLING else _CELLS if name == "p" else set())
        else:
            if name in ENDS_PARAGRAPH:
                _end(stack, {"p"}, _CELLS)
            if name in ENDS_SIBLING:
                _end(stack, *ENDS_SIBLING[name])
            if name != "hr":
                inner = _opened(name, tag["rest"], stack[-1] if stack else page)
                if len(stack) == DEPTH:
                    stack.pop()
                stack.append(inner)
        now = stack[-1] if stack else page
        if now[1:] != here[1:]:
            flush()
        here = now
    held.append(re.sub(r"<[a-zA-Z/!?][^<>]*\Z", "", html[at:]))
    flush()
    return title, blocks


def article_parts(blocks: list[Block]) -> tuple[list[str], list[bool]]:
    """The blocks that may belong to the article, in page order, and which of them repetition has to judge."""
    found = {b.place for b in blocks if not b.chrome}
    least = MAIN if found & {MAIN, ARTICLE} else OUTSIDE
    parts = [b for b in blocks if not b.chrome and b.place >= least]
    return [b.text for b in parts], [b.place != ARTICLE for b in parts]


def _key(*texts: str) -> int:
    return int.from_bytes(blake2b("\0".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _beginnings(blocks: list[str]) -> list[np.ndarray]:
    """For every block, the hashed beginnings of its suffixes."""
    windows, bounds = Words(blocks).windows(RUN)
    return [windows[a:b].view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


PARSED = "page_id long, url string, text string, parts array<string>, judged array<boolean>, content long, page long, suffixes array<long>"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages by their parts; those with nothing to judge have their text already."""
    for batch in batches:
        rows = []
        for html in batch.column(2).to_pylist():
            title, blocks = page_blocks(html or "")
            parts, judged = article_parts(blocks)
            beside = [b.text for b in blocks if b.chrome or b.place != ARTICLE]
            suffixes = np.unique(np.concatenate(_beginnings(beside))) if beside else []
            page = _key(title or max(parts, key=len, default=""))
            if any(judged):
                rows.append((None, parts, judged, _key(*parts), page, suffixes))
            else:
                rows.append((" ".join(parts), None, None, None, page, suffixes))
        types = (pa.string(), pa.list_(pa.string()), pa.list_(pa.bool_()), pa.int64(), pa.int64(), pa.list_(pa.int64()))
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            ["page_id", "url", "text", "parts", "judged", "content", "page", "suffixes"],
        )


def _unique_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of pages without the tokens that repeated runs cover."""
    for batch in batches:
        texts = []
        for parts, judged, repeated in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
            kept = []
            known = np.array(repeated or [], np.int64)
            for part, is_judged, starts in zip(parts, judged, _beginnings(parts), strict=True):
                tokens = part.split(" ")
                covered = np.zeros(len(tokens) + RUN, bool)
                if is_judged:
                    for start in np.flatnonzero(np.isin(starts, known)):
                        covered[start : start + RUN] = True
                kept += [t for t, c in zip(tokens, covered, strict=False) if not c]
            texts.append(" ".join(kept))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, work_folder: str) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``; null and empty html give an empty text.

    Pages without a readable host form one group of their own.  Repeated rows and
    rows without a ``page_id`` are judged like all others, each giving one row;
    further columns are left out.  Parsed pages are kept in ``work_folder``, so
    nothing is parsed twice.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    parsed = materialize(rows.mapInArrow(_parse, PARSED), work_folder)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    parsed = parsed.withColumn("host", host)
    repeated = (
        parsed.select("page", "host", F.explode("suffixes").alias("beginning"))
        .groupBy("host", "beginning")
        .agg(F.min("page").alias("least"), F.max("page").alias("most"))
        .where(F.col("least") < F.col("most"))
        .select("host", "beginning")
    )
    undecided = parsed.where(F.col("text").isNull())
    covered = (
        undecided.select("host", "content", F.explode("suffixes").alias("beginning"))
        .join(repeated, ["host", "beginning"])
        .groupBy("host", "content")
        .agg(F.collect_set("beginning").alias("repeated"))
    )
    judged = undecided.join(covered, ["host", "content"], "left").select("page_id", "url", "parts", "judged", "repeated")
    return parsed.where(F.col("text").isNotNull()).select("page_id", "url", "text").unionAll(
        judged.mapInArrow(_unique_runs, "page_id long, url string, text string")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_main_text(read_table(spark, folder, "pages"), f"{run_dir(spark, 'page-text')}/parsed")
    return found.withColumn("n_chars", F.length("text").cast("long"))
