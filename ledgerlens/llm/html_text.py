"""Main text of web pages, with site boilerplate found across the pages of a host.

A page is cut into blocks. Markup settles most of them: menus, headers,
footers, sidebars, forms, adverts and comments are left out, and the blocks of
an ``article`` or ``main`` element are the text. What markup leaves open, in
pages without such an element, is settled by the host's suffix array: the
suffixes of all its pages' token streams are sorted by their first
``run_words`` words, and suffixes of distinct pages that agree there mark a
repeated run. Words that repeated runs cover are boilerplate; unique runs stay.
All pages of the host take part with what lies outside their main elements, so a
menu is known by its words from pages whose markup names it. Main text does not:
an article that a second page prints again is no boilerplate.

Sorting whole suffixes would need a host's pages in one place. Only the first
``run_words`` words decide whether two suffixes share a run of that length, so
Spark groups the suffixes by a hash of them, and a host with very many pages is
spread over all tasks like any other.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import free_name, saved

RUN_WORDS = 8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*+)>",
    re.S,
)
_MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements whose content is no text of the page.
_RAW = frozenset("script style title textarea noscript template iframe svg math object select".split())
# Elements that hold no main text.
_ASIDE = frozenset("nav footer aside form button dialog menu head".split())
_MAIN = frozenset(("article", "main"))
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Words in class, id or role that mark boilerplate.
_BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)


def _is_boilerplate(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in _ASIDE or (tag == "header" and not in_main):
        return True
    if tag in _MAIN or tag in ("html", "body") or "=" not in attributes:
        return False
    marks = " ".join(m.strip("\"'") for m in _MARKS.findall(attributes)).lower()
    return not _BOILERPLATE.isdisjoint(re.split(r"[\s_-]+", marks))


def page_blocks(page: str | None) -> tuple[list[str], bool, list[str]]:
    """Text blocks of a page in order, whether a main element settled them, and the text around them.

    White space inside a block is one space, character references are decoded,
    and empty blocks are left out. With a main element only its blocks count. The
    text around them is what markup left out, without scripts and the like.
    """
    blocks: list[tuple[bool, str]] = []
    piece: list[str] = []
    left_out: list[str] = []
    skipped, depth, main, found = "", 0, 0, False
    at, page = 0, page or ""

    def flush() -> None:
        text = " ".join("".join(piece).split())
        piece.clear()
        if text:
            blocks.append((main > 0, text))

    while at < len(page):
        m = _TOKEN.search(page, at)
        end = m.start() if m else len(page)
        if end > at:
            text = page[at:end]
            (left_out if skipped else piece).append(html.unescape(text) if "&" in text else text)
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if tag in _RAW and not closing:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if skipped:
            if tag in _BLOCKS or tag == "br":
                left_out.append(" ")
            if tag == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
            continue
        if tag in _BLOCKS:
            flush()
        elif tag == "br":
            piece.append(" ")
        if tag in _MAIN:
            main = max(0, main - 1) if closing else main + 1
            found = True
        elif not closing and tag not in _EMPTY and _is_boilerplate(tag, m[3], main > 0):
            skipped, depth = tag, 1
            left_out.append(" ")
    flush()
    outside = [t for inside, t in blocks if found and not inside]
    around = [" ".join("".join(left_out).split()), " ".join(outside)]
    return [t for inside, t in blocks if inside or not found], found, [t for t in around if t]


def unique_text(blocks: list[str], repeated: set[int], run_words: int) -> str:
    """The blocks without the words that runs starting at ``repeated`` cover."""
    lines, place = [], 0
    covered = {i + k for i in repeated for k in range(run_words)}
    for block in blocks:
        words = block.split(" ")
        kept = [w for k, w in enumerate(words, place) if k not in covered]
        place += len(words)
        if kept:
            lines.append(" ".join(kept))
    return "\n".join(lines)


def _repeated_runs(parts: DataFrame, run_words: int) -> DataFrame:
    """``page`` and ``places``: where runs start in ``blocks`` that another page of the host has.

    ``blocks`` is null for pages whose main element settled them; their text ``around`` it counts.
    """
    undecided = F.struct(F.array_join("blocks", " ").alias("text"), F.lit(True).alias("undecided"))
    around = F.transform("around", lambda text: F.struct(text.alias("text"), F.lit(False).alias("undecided")))
    starts = F.when(
        F.size("words") >= run_words, F.sequence(F.lit(0), F.size("words") - run_words)
    ).otherwise(F.array().cast("array<int>"))
    suffixes = (
        parts.select("page", "host", F.explode(F.concat(F.array(undecided), around)).alias("stream"))
        .select("page", "host", "stream.undecided", F.split("stream.text", " ").alias("words"))
        .select("page", "host", "undecided", "words", F.explode(starts).alias("place"))
        .select("page", "host", "undecided", "place", F.xxhash64(F.slice("words", F.col("place") + 1, run_words)).alias("run"))
    )
    shared = (
        suffixes.groupBy("host", "run")
        .agg(F.min("page").alias("low"), F.max("page").alias("high"), F.max("undecided").alias("undecided"))
        .where("low < high and undecided")
        .select("host", "run")
    )
    return suffixes.where("undecided").join(shared, ["host", "run"]).groupBy("page").agg(F.collect_set("place").alias("places"))


def extract_text(pages: DataFrame, host: str, run_words: int = RUN_WORDS) -> tuple[DataFrame, str]:
    """``pages`` with a string column of their main text, and its name.

    ``pages`` has the column ``html`` and the column that ``host`` names. A
    null or empty page, or one of markup only, has an empty text. Pages with
    the same HTML count as one page when runs are compared, so copies keep
    their text.
    """

    @F.pandas_udf("blocks array<string>, settled boolean")
    def parsed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([page_blocks(t)[:2] for t in texts], columns=["blocks", "settled"])

    @F.pandas_udf("blocks array<string>, around array<string>")
    def compared(texts: pd.Series) -> pd.DataFrame:
        found = [page_blocks(t) for t in texts]
        return pd.DataFrame([(None if s else b, a) for b, s, a in found], columns=["blocks", "around"])

    @F.pandas_udf("string")
    def cleaned(blocks: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series(
            [
                "\n".join(b) if p is None else unique_text(list(b), set(p.tolist()), run_words)
                for b, p in zip(blocks, places)
            ],
            dtype=object,
        )

    name, key = free_name(pages, "main_text"), free_name(pages, "page_key")
    parts = (
        pages.select(F.xxhash64("html").alias("page"), F.col(host).alias("host"), compared("html").alias("p"))
        .select("page", "host", "p.*")
        .dropDuplicates(["page", "host"])
    )
    repeated = saved(_repeated_runs(parts, run_words), "repeated-runs").select(
        F.col("page").alias(key), F.col("places").alias(f"{key}_places")
    )
    with_blocks = pages.withColumn(name, parsed("html"))
    unsettled = F.when(~F.col(name)["settled"], F.xxhash64("html"))
    joined = with_blocks.join(repeated, unsettled == F.col(key), "left")
    return joined.withColumn(name, cleaned(F.col(name)["blocks"], F.col(f"{key}_places"))).select(
        *pages.columns, name
    ), name
