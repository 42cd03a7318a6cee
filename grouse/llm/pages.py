"""Main text of web pages.

Markup says which text is never part of an article (menus, footers, adverts, forms,
comments, ...) and, on many pages, which element holds the article. On the other pages,
what a site repeats is told from the article by runs of ``RUN_WORDS`` words: those on
``MANY_PAGES`` different pages of the site are taken out. In blocks of up to ``SHORT_WORDS``
words, two pages are enough; a longer block that shares a few words with another page is
taken for a quotation. In an article, only whole blocks of ``RUN_WORDS`` words or more go, if they
are on ``MANY_PAGES`` pages: articles share passages. These limits hold for sites of any size.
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

from grouse.llm.common import stored

RUN_WORDS, SHORT_WORDS, MANY_PAGES = 8, 20, 20

_NAMES = lambda text: frozenset(text.split())
BLOCKS = _NAMES(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody thead tfoot tr ul"
)
SPACES = _NAMES("br td th wbr img option")
VOID = _NAMES("area base br col embed hr img input link meta param source track wbr")
RAW = _NAMES("script style title textarea noscript iframe template svg")
DROPPED = _NAMES("head nav footer aside form button select menu dialog object canvas audio video map")
#: Class names, ids and roles that mark an element as something else than the article.
MARKS = _NAMES(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice menu nav navbar navigation breadcrumb breadcrumbs "
    "sidebar complementary widget comment comments disqus replies footer contentinfo newsletter subscribe popup modal share sharing social related masthead search"
)
#: Words that may stand beside those in a longer name, as in ``related-posts``.
PLAIN = _NAMES("area bar block box buttons container content global inner items links list main page post posts section site top bottom wrap wrapper")
#: Elements of running text: an id there is a link target, such as a heading's, and says nothing about the element.
TEXT = _NAMES("h1 h2 h3 h4 h5 h6 p li dt dd td th blockquote pre span")

#: Elements that may have no end tag, and what else ends them: the start of such an element outside of an inner list.
ENDED_BY = {
    "p": BLOCKS - _NAMES("body html tbody tfoot thead tr") | _NAMES("aside dialog footer form menu nav"),
    "li": _NAMES("li"),
    "dt": _NAMES("dd dt"),
    "dd": _NAMES("dd dt"),
}
LISTS = _NAMES("dl menu ol ul")

_TAG = re.compile(r"""<(?:!--.*?(?:-->|$)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>)""", re.S)
_MARKED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HOST = re.compile(r"[a-zA-Z][\w+.-]*://([^/?#]+)")
#: Class names that say what an element has or allows, not what it is.
_MODIFIER = re.compile(r"(?:has|with|no|without)[-_].*|.*[-_](?:enabled|disabled|on|off|open|closed)")
_PART = re.compile(r"[^a-z]+")


def _is_mark(name: str) -> bool:
    """Whether all of a name is known, and at least one part a mark: ``cookie-notice`` is, ``notice-of-meeting`` isn't."""
    parts = set(filter(None, _PART.split(name)))
    return not parts.isdisjoint(MARKS) and parts <= MARKS | PLAIN and not _MODIFIER.fullmatch(name)


def _is_marked(element: str, attributes: str) -> bool:
    named = (("".join(values), kind.lower()) for kind, *values in _MARKED.findall(attributes))
    return any(_is_mark(name) for value, kind in named if kind != "id" or element not in TEXT for name in value.lower().split())


def _is_over(dropped: str, name: str, end: str, inner: Counter[str]) -> bool:
    """Whether a tag ends the ``dropped`` element without being its end tag; ``inner`` counts the elements open in it."""
    if end:
        # The end of an element that began outside.
        return (name in BLOCKS or name in DROPPED) and name not in ENDED_BY and not inner[name]
    return name in ENDED_BY[dropped] and not any(inner[x] for x in LISTS)


def page_blocks(page: str) -> tuple[list[str], list[str], bool]:
    """Blocks of text in the page's article and elsewhere, and whether it has an article element."""
    inside: list[str] = []
    outside: list[str] = []
    held: list[str] = []
    depth = at = 0
    has_article = False
    skipped, levels = "", 0
    inner: Counter[str] = Counter()

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            (inside if depth else outside).append(text)
        held.clear()

    while tag := _TAG.search(page, at):
        if not skipped:
            held.append(page[at : tag.start()])
        at = tag.end()
        end, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if skipped in ENDED_BY and _is_over(skipped, name, end, inner):
            skipped = ""
        if name == "svg" and attributes.endswith("/"):
            continue
        if not end and name in RAW:
            stop = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
        elif skipped in ENDED_BY:
            if end and name == skipped and not any(inner[x] for x in LISTS):
                skipped = ""
            elif name not in VOID:
                inner[name] = max(0, inner[name] + (-1 if end else 1))
        elif skipped:
            if name == skipped:
                levels += -1 if end else 1
                skipped = skipped if levels else ""
        elif not end and name not in VOID and (
            name in DROPPED or (name == "header" and not depth) or (name not in ("html", "body", "main") and (name != "article" or has_article) and attributes and _is_marked(name, attributes))
        ):
            if name in BLOCKS or name in DROPPED:
                close()
            skipped, levels = name, 1
            inner.clear()
        elif name in ("article", "main"):
            close()
            depth = max(0, depth - 1) if end else depth + 1
            has_article = True
        elif name in BLOCKS:
            close()
        elif name in SPACES:
            held.append(" ")
    if not skipped:
        held.append(page[at:])
    close()
    return inside, outside, has_article


def _digest(*texts: str) -> int:
    """A hash of 64 bits as a signed number."""
    return xxhash.xxh3_64_intdigest("\n".join(texts).encode()) - (1 << 63)


def word_runs(site: str, blocks: list[str]) -> list[tuple[int, bool]]:
    """Hash of the run that begins at each word of a page, and whether it lies in short blocks only."""
    words, long = [], [0]
    for block in blocks:
        own = block.split(" ")
        words += own
        long += [long[-1] + k * (len(own) > SHORT_WORDS) for k in range(1, len(own) + 1)]
    return [(_digest(site, " ".join(words[k : k + RUN_WORDS])), long[k + RUN_WORDS] == long[k]) for k in range(len(words) - RUN_WORDS + 1)]


def whole_blocks(site: str, blocks: list[str]) -> list[tuple[int, bool]]:
    """Hash of each block of an article, as ``word_runs`` gives them; 0 for a heading or another short line."""
    return [(_digest(site, "", block) if block.count(" ") + 1 >= RUN_WORDS else 0, False) for block in blocks]


def without_runs(site: str, blocks: list[str], repeated: set[int]) -> list[str]:
    """The blocks without the words of ``repeated`` runs."""
    gone = {k + i for k, (run, _) in enumerate(word_runs(site, blocks)) if run in repeated for i in range(RUN_WORDS)}
    at, left = 0, []
    for block in blocks:
        own = block.split(" ")
        left.append(" ".join(w for k, w in enumerate(own, at) if k not in gone))
        at += len(own)
    return [x for x in left if x]


def _site(url: str | None) -> str:
    found = _HOST.match(url or "")
    return found[1].lower() if found else ""


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` (blocks joined by an empty line) and ``n_chars``.

    Character references are decoded and white space in a block is one space. A null or
    empty page has an empty text. Pages without a host count as one site, and copies of a
    page as one page, or nothing would be left of them. Rows keep their number.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(x.as_py() or "") for x in batch.column(2)]
            blocks = [inside if whole else outside for inside, outside, whole in found]
            sites = [_site(str(x.as_py() or "")) for x in batch.column(1)]
            columns = [pa.array(sites, pa.string()), pa.array([w for *_, w in found], pa.bool_()), pa.array([_digest(s, *b) for s, b in zip(sites, blocks)], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns, pa.array(blocks, pa.list_(pa.string()))], names=["page_id", "url", "site", "whole", "page", "blocks"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, site, whole, blocks in zip(*(x.to_pylist() for x in batch.columns)):
                if found := sorted(set((whole_blocks if whole else word_runs)(site, blocks)) - {(0, False)}):
                    run, short = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array([page] * len(run)), pa.array(run), pa.array(short)], names=["page", "run", "short"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for site, whole, blocks, repeated in zip(*(x.to_pylist() for x in batch.columns[2:])):
                if repeated and whole:
                    blocks = [b for b, (run, _) in zip(blocks, whole_blocks(site, blocks)) if run not in repeated]
                elif repeated:
                    blocks = without_runs(site, blocks, set(repeated))
                texts.append("\n\n".join(blocks))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    keys = f"page_id {kinds[id_col]}, url {kinds[url_col]}"
    # Parsed anew for each use: that costs less than keeping all text on disk.
    found = pages.select(id_col, url_col, html_col).mapInArrow(parsed, f"{keys}, site string, whole boolean, page bigint, blocks array<string>")
    all_runs = found.select("page", "site", "whole", "blocks").mapInArrow(runs, "page bigint, run bigint, short boolean")
    # Stored first: a run of very many pages is then a skewed key of a plain join, which Spark can split.
    often = stored(all_runs.groupBy("run").agg(F.countDistinct("page").alias("pages")).where("pages >= 2"), "page-runs")
    repeated = all_runs.join(often, "run").where(F.col("short") | (F.col("pages") >= MANY_PAGES)).groupBy("page").agg(F.collect_set("run").alias("repeated"))
    rows = found.join(repeated, "page", "left").select("page_id", "url", "site", "whole", "blocks", "repeated")
    return rows.mapInArrow(cleaned, f"{keys}, text string").withColumn("n_chars", F.length("text").cast("bigint"))
