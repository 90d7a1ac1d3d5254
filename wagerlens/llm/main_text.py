"""The main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass decides clear
cases: a block that is mostly links is not text, and a longer block with enough
common words is. Short blocks and those with few common words stay open and
take the label of the nearest decided block in the second pass.

Markup helps where it says what a part is for: blocks inside menus, footers,
forms, adverts or reader comments are decided beforehand, and blocks of an
``article`` or ``main`` element look for neighbours inside it only. Where such
elements hold most of the text, nothing else counts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wagerlens.llm.spotsigs import ANCHORS
from wagerlens.llm.words import slices
from wagerlens.sources.tables import table_path

#: From this many characters on, a block can be decided by its words.
LONG = 70
#: Least share of common words in running text, and greatest share of linked characters.
COMMON, LINKED = 0.1, 0.5

_common = frozenset(ANCHORS) | frozenset("a i you he she we they his her il elle y o es war sich".split())

#: Elements that begin and end a block.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup hr li legend main menu nav ol p pre section summary table tbody td tfoot th thead
title tr ul
""".split())
#: Elements whose contents are never shown as text.
HIDDEN = frozenset("script style noscript template iframe textarea select object svg math canvas audio video head title".split())
#: Of these, those whose contents are not parsed as markup.
RAW = frozenset("script style iframe textarea title noscript".split())
#: Elements for what stands around the text. A ``header`` inside an article holds its heading.
AROUND = frozenset("nav footer aside menu dialog button".split())
#: Values of ``role`` with the same meaning.
AROUND_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
#: Words in ``class`` or ``id`` with the same meaning.
AROUND_NAMES = frozenset("""
ad ads advert adverts advertisement advertising adsense sponsor sponsored sponsors promo promotion promoted banner
nav navbar navigation menu submenu sidebar breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice
newsletter subscribe subscription signup login popup modal overlay share sharing social related recommended widget
pager pagination toolbar copyright search skip
""".split())
#: Words in ``class`` or ``id`` of what readers wrote.
READERS = frozenset("comment comments disqus respond replies commentlist".split())
#: A name such as ``has-sidebar`` tells about the whole page.
ABOUT = frozenset("has no with without is not hide".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)>""")
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)(?![\w-])(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?""", re.I)
NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORD = re.compile(r"[^\W\d_]+")
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

TEXT, NOT_TEXT = 1, -1


@dataclass(slots=True)
class Block:
    """A block's text, its linked characters, the article it is in (0: none), and what is known about it."""

    text: str
    linked: int
    article: int
    heading: bool
    form: bool
    label: int


def _meaning(attributes: str) -> str | None:
    """What the attributes say about an element: ``around``, ``readers``, ``hidden`` or nothing."""
    found = None
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and UNSEEN.search(value):
            return "hidden"
        if name == "role" and value.lower() in AROUND_ROLES:
            found = found or "around"
        elif name in ("class", "id"):
            for one in value.split():
                words = [w.lower() for w in NAMES.findall(one)]
                if words and words[0] not in ABOUT:
                    if not READERS.isdisjoint(words):
                        return "readers"
                    if not AROUND_NAMES.isdisjoint(words):
                        found = "around"
    return found


class _Page:
    """Cuts one page into blocks in a single pass over its tags."""

    def __init__(self, page: str):
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.links = self.breaks = self.articles = 0
        self.heading = False
        # Open elements with what held before them: (name, label, article, in a form).
        self.open: list[tuple[str, str | None, int, bool]] = []
        self.counts: dict[str, int] = {}
        self.state: tuple[str | None, int, bool] = (None, 0, False)
        self._read(page)
        self._end_block()

    def _read(self, page: str) -> None:
        at = 0
        while True:
            start = page.find("<", at)
            if start < 0:
                return self._text(page[at:])
            self._text(page[at:start])
            if page.startswith("<!--", start):
                end = page.find("-->", start + 4)
                at = end + 3
            elif page[start + 1:start + 2] in ("!", "?"):
                end = page.find(">", start)
                at = end + 1
            elif page[start + 1:start + 2].isalpha() or page[start + 1:start + 2] == "/" and page[start + 2:start + 3].isalpha():
                tag = TAG.match(page, start)
                end = tag.end() if tag else -1
                at = end
                if tag:
                    name = tag[2].lower()
                    if tag[1]:
                        self._close(name)
                    elif name in RAW:
                        # The contents end at the end tag alone, whatever they hold.
                        found = re.compile(f"</{re.escape(name)}(?![\\w-])", re.I).search(page, end)
                        at = end = found.start() if found else -1
                    else:
                        self._open(name, tag[3])
            else:
                self._text("<")
                at = end = start + 1
            if end < 0:
                return None  # a tag or comment that never ends takes the rest of the page with it

    def _text(self, text: str) -> None:
        if text and self.state[0] != "hidden":
            self.parts.append(text)
            if not text.isspace():
                self.breaks = 0
            if self.links:
                self.linked += len(text)

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join(html.unescape("".join(self.parts)).split())
            if text:
                meaning, article, form = self.state
                self.blocks.append(Block(text, self.linked, article, self.heading, form, NOT_TEXT if meaning else 0))
            self.parts.clear()
        self.linked = self.breaks = 0

    def _open(self, name: str, attributes: str) -> None:
        if name == "br":
            self.breaks += 1
            self.parts.append(" ")
            if self.breaks == 2:
                self._end_block()
            return
        if name == "a":
            self.links = 1
            return
        if name in BLOCKS:
            self._end_block()
            if self.counts.get("p"):
                self._close("p")  # a paragraph ends where the next block begins
            self.heading = name[0] == "h" and name[1:].isdigit()
        if name in VOID or attributes.endswith("/") and name in HIDDEN:
            return
        meaning, article, form = before = self.state
        said = None if name in ("html", "body") else _meaning(attributes) if attributes else None
        if name in HIDDEN or said == "hidden":
            meaning = "hidden"
        elif name in ("article", "main"):
            # What is left open before the text must not swallow it.
            if meaning == "around":
                meaning = None
            if said == "readers":
                meaning = said
            elif not article and not meaning:
                self.articles += 1
                article = self.articles
        elif meaning is None:
            meaning = "around" if name in AROUND or name == "header" and not article else said
        self.open.append((name, *before))
        self.counts[name] = self.counts.get(name, 0) + 1
        self.state = (meaning, article, form or name == "form")

    def _close(self, name: str) -> None:
        if name == "a":
            self.links = 0
            return
        if name in BLOCKS:
            self._end_block()
            self.heading = False
        if self.counts.get(name):
            while True:
                last, *before = self.open.pop()
                self.counts[last] -= 1
                self.state = tuple(before)
                if last == name:
                    break


def _first_pass(block: Block) -> int:
    """The label of a clear case, else 0."""
    if block.label:
        return block.label
    if block.linked > LINKED * len(block.text):
        return NOT_TEXT
    if len(block.text) < LONG:
        return 0
    words = WORD.findall(block.text.lower())
    if sum(w in _common for w in words) >= COMMON * len(words) > 0:
        return TEXT
    return 0 if block.article else NOT_TEXT


def _second_pass(blocks: list[Block], default: int) -> None:
    """Give open blocks the label of the nearest decided one: the next if both are as near, or for a heading."""
    before, last = [], None
    for i, block in enumerate(blocks):
        last = (i, block.label) if block.label else last
        before.append(last)
    after = None
    for i in range(len(blocks) - 1, -1, -1):
        block = blocks[i]
        if block.label:
            after = (i, block.label)
        elif after and (not before[i] or block.heading or after[0] - i <= i - before[i][0]):
            block.label = after[1]
        else:
            block.label = before[i][1] if before[i] else default


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by an empty line; empty if there is none."""
    blocks = _Page(page or "").blocks
    # A form around most of the page is how some sites are built, not something to fill in.
    inside = sum(len(b.text) for b in blocks if b.form and not b.label)
    forms = 2 * inside <= sum(len(b.text) for b in blocks if not b.label)
    articles: dict[int, list[Block]] = {}
    for block in blocks:
        if forms and block.form:
            block.label = NOT_TEXT
        if block.article and not block.label:
            articles.setdefault(block.article, []).append(block)
        block.label = _first_pass(block)
    for own in articles.values():
        _second_pass(own, TEXT)
    _second_pass(blocks, NOT_TEXT)
    found = [b for b in blocks if b.label == TEXT]
    if 2 * sum(len(b.text) for b in found if b.article) >= sum(len(b.text) for b in found) > 0:
        found = [b for b in found if b.article]
    return "\n\n".join(b.text for b in found)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in its place; a column of that name is replaced.

    The text is empty for a NULL or empty page and for one without any main
    text. Character references are decoded and white space inside a block is one
    space. Every row is judged on its own, so repeated rows give equal results.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = pa.array([main_text(p) for p in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), texts], [*kept, "text"])

    return pages.select(*kept, "html").mapInArrow(extract, pages.select(*kept).schema.add("text", "string"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every row of the ``pages`` table, with its length in characters."""
    pages = spark.read.parquet(table_path(base_dir, "pages")).select("page_id", "url", "html")
    return with_main_text(pages).selectExpr("page_id", "url", "text", "cast(length(text) AS long) AS n_chars")
