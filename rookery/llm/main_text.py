"""The main text of web pages by two passes of block rules.

A page is cut into text blocks at its block elements.  The first pass decides
blocks by their place in the page (menus, footers, adverts and the like are
boilerplate), link density, length and density of stop words.  Short blocks and
blocks without a clear sign stay open; in the second pass they take the label
of the nearest decided neighbour, looking first within the same article or
section.

Names such as ``has-sidebar`` or ``no-comments`` also stand on wrappers of the
whole page.  So a name doesn't count against an element that holds most of the
page's text, unless main text stands outside it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.textbytes import slices
from rookery.sources.lake import read_table

LONG_CHARS = 140
SHORT_CHARS = 60
MOST_LINKED = 0.5
STOP_SHARE = 0.2

# Frequent function words of English, German, Spanish and French.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this
to was we were which will with you
aber als am auch auf aus bei das dem den der des die durch ein eine einen er es für hat ich im ist mit nach nicht noch
oder sich sie sind um und von war wie wir zu zum zur
al como con de del el en es la las lo los más no o para pero por que se su sus un una y
au aux avec ce ces dans du elle est et il ils je le les leur mais ne nous ont ou par pas plus pour qui sa ses son sur
une vous
""".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|object|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?/][^>]*>", re.I | re.S)
UNCLOSED = re.compile(r"<(?=/?[a-z])(?!(?:script|style|noscript|template|textarea|svg|iframe|object|title)\b)", re.I)
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"\bhidden\b|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
BOILERPLATE = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|adsbygoogle|banner|sponsor(?:ed)?|promo(?:tion)?s?|cookies?"
    r"|consent|gdpr|notices?|alert|popup|modal|overlay|sidebar|side-?bar|menu|nav(?:bar|igation)?|breadcrumbs?|footer"
    r"|masthead|site-?header|page-?header|comments?|disqus|respond|repl(?:y|ies)|share|sharing|social|related|recommend(?:ed|ations)?"
    r"|newsletter|subscribe|signup|login|search|pagination|pager|widget|toolbar|complementary|contentinfo)(?![a-z])", re.I)
BOILERPLATE_TAGS = frozenset(("nav", "footer", "aside", "form", "button", "select", "head", "dialog", "menu"))
SECTION_TAGS = frozenset(("article", "main"))
BLOCK_TAGS = frozenset("""
address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table
tbody td tfoot th thead tr ul
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SELF_CLOSING = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "option"))


@dataclass
class Block:
    """A run of text with its linked characters and its place in the page.

    ``named`` has the number of each element around it whose name means
    boilerplate, outermost first, and the section in which that element stands.
    """

    text: str
    linked: int
    boilerplate: bool
    section: int
    named: tuple[tuple[int, int], ...] = ()


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, entities decoded and white space
    reduced to single blanks."""
    end = page.rfind(">") + 1
    page = page[:end] + UNCLOSED.sub("&lt;", page[end:])
    blocks: list[Block] = []
    pieces: list[str] = []
    linked = 0
    links = 0
    section = sections = names_seen = 0
    open_tags: list[tuple[str, bool, int, int]] = []

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, linked, any(t[1] for t in open_tags), section,
                                tuple((t[3], t[2]) for t in open_tags if t[3])))
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        pieces.append(raw)
        if links:
            linked += len(raw.strip())

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag, ending = m[3].lower(), bool(m[2])
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            links = 0 if ending else 1
        if tag not in BLOCK_TAGS and not (m[4] and NAMES.search(m[4])):
            if not ending:
                continue
            if not any(t[0] == tag for t in open_tags):
                continue
        elif tag in BLOCK_TAGS:
            close()
            links = 0
        if ending:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    if any(t[1] or t[3] for t in open_tags[k:]) and tag not in BLOCK_TAGS:
                        close()
                    section = open_tags[k][2]
                    del open_tags[k:]
                    break
        elif tag not in VOID_TAGS and not m[4].endswith("/"):
            if tag in SELF_CLOSING and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
            names = " ".join(x for found in NAMES.findall(m[4]) for x in found)
            away = tag in BOILERPLATE_TAGS or (tag == "header" and not section) or bool(HIDDEN.search(m[4]))
            named = tag not in ("html", "body", "article", "main") and bool(BOILERPLATE.search(names))
            if (away or named) and tag not in BLOCK_TAGS:
                close()
            names_seen += named
            open_tags.append((tag, away, section, names_seen if named else 0))
            if tag in SECTION_TAGS:
                sections += 1
                section = sections
    if at < len(page):
        add(page[at:])
    close()
    return blocks


def _first_label(block: Block, sectioned: bool) -> bool | None:
    """True for main text, False for boilerplate, None if open.  On a page that
    isn't ``sectioned`` long blocks count as if they stood in an article."""
    if block.boilerplate:
        return False
    size = len(block.text)
    if block.linked > MOST_LINKED * size:
        return None if block.section else False
    if size < SHORT_CHARS:
        return None
    words = block.text.lower().split()
    stop = sum(w in STOP_WORDS for w in words) / len(words)
    if stop >= STOP_SHARE or (size >= LONG_CHARS and (block.section or not sectioned)):
        return True
    return None


def _judge_names(blocks: list[Block], sectioned: bool) -> None:
    """Mark blocks in elements whose names mean boilerplate, but for elements
    that hold most of the page's text with no main text outside.  If articles
    begin inside an element, only text of other articles counts outside; if
    none does, all text of other articles counts."""
    free = [b for b in blocks if not b.boilerplate]
    sizes: dict[tuple[int, int], int] = {}
    for b in free:
        for name in b.named:
            sizes[name] = sizes.get(name, 0) + max(0, len(b.text) - b.linked)
    half = sum(max(0, len(b.text) - b.linked) for b in free) / 2
    cleared: set[tuple[int, int]] = set()
    for name in sorted(n for n, size in sizes.items() if size > half):
        nested = any(b.section != name[1] for b in free if name in b.named)
        outside = [b for b in free if name not in b.named and cleared.issuperset(b.named)]
        if not any(b.section and _first_label(b, sectioned) if nested else
                   b.section != name[1] or _first_label(b, sectioned) for b in outside):
            cleared.add(name)
    for b in free:
        b.boilerplate = not cleared.issuperset(b.named)


def _nearest_labels(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """For each open block, the label of the nearest decided block of its own
    section, main text winning a tie.  Without one, an open block in a section
    is text and any other follows the nearest decided block of the page."""
    best: list[dict[str, tuple[int, bool]]] = [{} for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[object, int] = {}
        for k in order:
            for kind, key in (("own", ("section", blocks[k].section)), ("any", None)):
                if labels[k] is None and key in last:
                    found = (abs(last[key] - k), not labels[last[key]])
                    best[k][kind] = min(best[k].get(kind, found), found)
            if labels[k] is not None:
                last[None] = k
                if not blocks[k].boilerplate:
                    last["section", blocks[k].section] = k
    return [not b["own"][1] if "own" in b else bool(block.section) or "any" not in b or not b["any"][1]
            for block, b in zip(blocks, best, strict=True)]


def main_text(page: str | None) -> str:
    """The page's main text, its blocks joined by line feeds."""
    blocks = page_blocks(page or "")
    sectioned = any(b.section for b in blocks)
    _judge_names(blocks, sectioned)
    labels = [_first_label(b, sectioned) for b in blocks]
    if True not in labels:
        labels = [True if label is None and b.linked <= MOST_LINKED * len(b.text) else label
                  for b, label in zip(blocks, labels, strict=True)]
    near = _nearest_labels(blocks, labels)
    kept = [block.text for block, label, other in zip(blocks, labels, near, strict=True)
            if (other if label is None else label)]
    return "\n".join(kept)


def _extract(batches):
    for batch in batches:
        for part in slices(batch, "html"):
            yield pa.record_batch({
                "page_id": part.column("page_id"), "url": part.column("url"),
                "text": pa.array([main_text(p) for p in part.column("html").to_pylist()], pa.string())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages``, from its whole
    ``html``.  Null and empty pages and pages without main text give an empty
    text.  Repeated rows get equal results; other columns are ignored."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page of ``pages``."""
    return extract_main_text(read_table(spark, root, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
