"""Main text of web pages by tag-path ratios.

A page is read as text blocks, each with the path of open tags above it. For
every path of the page the text length and the punctuation are added up over
all its blocks. Articles put long, punctuated text under few paths; lists of
links and notices spread short pieces over many. The two ratios are fused,
smoothed over neighbouring blocks, and compared with a threshold taken from
the page itself. The blocks above it mark the content: the article or main
element that holds all of them is the main text with all of its blocks, so short
paragraphs and headings inside it stay. Without such an element every block
that is not furniture belongs to the text, as introductions, lists and closing
sections often stand beside the container of the long paragraphs.

Elements that are a page's furniture by their tag, class, id or role
(navigation, footers, adverts, forms, comments of readers and so on) take no
part. A class or id does not count on an element that holds an article or, on
pages without one, most of the text, as layout wrappers are named after what
stands beside it.

Character references are decoded, white space inside a block becomes one
space, and blocks are joined by one space in page order. Null and empty pages,
and pages without text, give an empty string.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from driftwood.llm.textscan import pieces

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>\"']*(?:\"[^\"]*\"[^>\"']*|'[^']*'[^>\"']*)*)>|<[!?][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=\"'>/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
_NAME_PARTS = re.compile(r"[^a-z0-9]+")

#: Elements whose content is never text of the page.
RAW = frozenset("script style noscript template svg math iframe object canvas textarea title".split())
#: Elements that hold a page's furniture.
FURNITURE = frozenset("nav footer aside form menu button select dialog head".split())
#: The same as parts of class and id names, and as roles.
FURNITURE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices pager pagination
    popup promo promoted recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget complementary contentinfo search""".split()
)
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: An open element that ends where one of these starts.
_CLOSED_BY = {"p": _PARAGRAPH_ENDS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
#: Part of the page's mean ratio that a content block needs, and how many neighbours on each side smooth it.
THRESHOLD, NEIGHBOURS = 0.5, 1
#: Elements that hold an article.
_ARTICLES = frozenset(("article", "main"))


class _Block:
    """A run of text: the tags above it, the elements they opened, and its pieces."""

    __slots__ = ("path", "elements", "furniture", "named", "pieces")

    def __init__(self, open_tags: list[_Open]) -> None:
        blocks = [x for x in open_tags if x.tag not in INLINE]
        self.path, self.elements = tuple(x.tag for x in blocks), tuple(x.number for x in blocks)
        self.furniture = bool(open_tags) and open_tags[-1].furniture
        self.named = [x.number for x in open_tags if x.named]
        self.pieces: list[str] = []


class _Open(NamedTuple):
    tag: str
    number: int
    in_article: bool
    furniture: bool
    named: bool


def _has_furniture_name(attributes: str, kinds: tuple[str, ...]) -> bool:
    for name, double, single, bare in _ATTRIBUTE.findall(attributes):
        if name.lower() in kinds and not FURNITURE_NAMES.isdisjoint(_NAME_PARTS.split((double or single or bare).lower())):
            return True
    return False


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return "hidden" in attributes.lower().split() if attributes else False
    return _has_furniture_name(attributes, ("role",))


def text_blocks(page: str) -> list[_Block]:
    """The blocks of a page in order; unclosed and misnested tags are closed as browsers do."""
    blocks: list[_Block] = []
    open_tags: list[_Open] = []
    current: _Block | None = None
    wrappers: set[int] = set()
    has_article = False
    position, size = 0, len(page)

    def add(text: str) -> None:
        nonlocal current
        if current is None:
            if not text.strip():
                return
            current = _Block(open_tags)
            blocks.append(current)
        current.pieces.append(text)

    while position < size:
        found = _TOKEN.search(page, position)
        if not found:
            add(page[position:])
            break
        if found.start() > position:
            add(page[position : found.start()])
        position = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            current = None
        if found[1]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth].tag == tag:
                    if open_tags[-1].furniture or any(x.named for x in open_tags[depth:]):
                        current = None
                    del open_tags[depth:]
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, position)
            position = end.end() if end else size
            continue
        if tag in EMPTY:
            continue
        for depth in range(len(open_tags) - 1, -1, -1):
            above = open_tags[depth].tag
            if tag in _CLOSED_BY.get(above, ()):
                del open_tags[depth:]
                break
            if above not in INLINE:
                break
        in_article, furniture = open_tags[-1][2:4] if open_tags else (False, False)
        attributes = found[3]
        own = _is_furniture(tag, attributes, in_article)
        names_furniture = bool(attributes) and _has_furniture_name(attributes, ("class", "id"))
        if tag in _ARTICLES and not names_furniture and not furniture:
            has_article = True
            wrappers.update(x.number for x in open_tags if x.named)
        named = names_furniture and tag not in ("html", "body", "article", "main", "header")
        if own or named:
            current = None
        open_tags.append(_Open(tag, position, in_article or tag in _ARTICLES, furniture or own, named))
    _mark_named(blocks, wrappers, has_article)
    return blocks


def _mark_named(blocks: list[_Block], wrappers: set[int], has_article: bool) -> None:
    """Mark the blocks in elements named as furniture, but for ``wrappers`` and, without an article, elements with most of the text."""
    sizes: dict[int, int] = defaultdict(int)
    total = 0
    for block in blocks:
        if not block.furniture:
            size = sum(len(piece.strip()) for piece in block.pieces)
            total += size
            for element in block.named:
                sizes[element] += size
    for block in blocks:
        block.furniture = block.furniture or any(element not in wrappers and (has_article or 2 * sizes[element] <= total) for element in block.named)


def path_ratios(blocks: list[tuple[_Block, str]]) -> list[float]:
    """The fused, smoothed ratio of each block: text and punctuation of its path for each block there."""
    totals: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for block, text in blocks:
        total = totals[block.path]
        total[0] += 1
        total[1] += len(text)
        total[2] += len(_PUNCTUATION.findall(text))
    fused = [length / n * (1 + marks / n) for n, length, marks in (totals[block.path] for block, _ in blocks)]
    near = [fused[max(0, i - NEIGHBOURS) : i + NEIGHBOURS + 1] for i in range(len(fused))]
    return [max(own, sum(some) / len(some)) for own, some in zip(fused, near, strict=True)]


def content_blocks(blocks: list[tuple[_Block, str]]) -> list[str]:
    """The texts of the blocks that belong to the main content."""
    blocks = [(block, text) for block, text in blocks if not block.furniture]
    if not blocks:
        return []
    ratios = path_ratios(blocks)
    least = THRESHOLD * sum(ratios) / len(ratios)
    content = [block for (block, _), ratio in zip(blocks, ratios, strict=True) if ratio >= least]
    around = set.intersection(*({element for tag, element in zip(block.path, block.elements, strict=True) if tag in _ARTICLES} for block in content))
    return [text for block, text in blocks if not around or min(around) in block.elements]


def main_text(page: str | None) -> str:
    """The main text of one page."""
    texts = ((block, " ".join(html.unescape("".join(block.pieces)).split())) for block in text_blocks(page or ""))
    return " ".join(content_blocks([(block, text) for block, text in texts if text]))


def extract_text(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``text`` in place of the page source; a column already so named is replaced."""
    kept = pages.drop(text) if text != source else pages
    names = [name for name in kept.columns if name != source]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != source]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, source):
            texts = pa.array([main_text(page) for page in piece.column(source).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(piece.column(name) for name in names), texts], names=[*names, text])

    return kept.mapInArrow(run, ", ".join([*fields, f"`{text}` string"]))
