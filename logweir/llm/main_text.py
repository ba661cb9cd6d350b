"""The main text of web pages, by the ratio of text to tags along each tag path."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.staging import slices
from logweir.session import ship_package

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.S,
)
ATTRIBUTES = re.compile(r"""(?:\b(class|id|role|style|aria-hidden)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))|(?<![\w-])(hidden)(?![\w-])""", re.I)
# Elements whose content is not markup, and the source of formulas, which pages do not show.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp", "annotation", "annotation-xml"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run within a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label map mark nobr q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr"
    " math maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow"
    " ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
# Elements that a new block ends when they are open, and those that a new one of the same kind ends.
LINES, ITEMS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "dt", "dd", "tr", "td", "th", "option"}
NOT_CONTENT = set(
    "head nav footer aside button select datalist dialog menu noscript template svg canvas object video audio".split()
)
ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
# Words in a class or id of what is seldom the article itself. Layouts are named after their parts as well.
NAMES = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation"
    " breadcrumb breadcrumbs sidebar widget footer masthead cookie cookies consent gdpr notice popup modal overlay newsletter"
    " subscribe subscription signup login share sharing social related recommended recommendations trending comment comments"
    " commentlist disqus respond reply replies pagination pager toolbar search".split()
)
# Elements that hold an article have classes for their looks as well; only these mark them as something else.
WHOLE, NAMES_OF_ARTICLES = {"html", "body", "main", "article"}, {"ad", "ads", "advert", "sponsored", "comment", "reply"}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SIGNS = re.compile(r"[.,;:!?…。，、！？；：]")
# Of these words, those for what others wrote: it may be longer than the article.
NAMES_OF_OTHERS = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored comment comments commentlist disqus respond reply replies".split()
)
# Why an element may not be content, and how much text beside it, as a share of its own, is enough to do without it.
LAYOUT, OTHERS, NEVER = 1, 2, 4
ENOUGH = {OTHERS: 0.02, LAYOUT: 0.25}
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class _Element:
    """An open or closed element that blocks of text lie in."""

    __slots__ = ("tag", "parent", "paths", "path", "in_article", "in_body", "doubt", "doubts", "name", "depth")

    def __init__(self, tag: str, parent: _Element | None, doubt: int = 0, attributes: str = ""):
        self.tag, self.parent = tag, parent
        # A path is a number that follows from the parent's and the tag, so that deep pages need no long paths.
        self.paths: dict[tuple[int, str], int] = parent.paths if parent else {}
        self.path: int = self.paths.setdefault((parent.path if parent else -1, tag), len(self.paths))
        self.in_article: bool = tag in ("article", "main") or bool(parent and parent.in_article)
        self.in_body: bool = tag == "body" or bool(parent and parent.in_body)
        self.depth: int = parent.depth + 1 if parent else 0
        self.doubt = doubt
        self.doubts: int = doubt | (parent.doubts if parent else 0)
        # Elements of one kind, such as the replies of a thread, share a name.
        self.name = (self.path, *(w for w in attributes.split() if not any(map(str.isdigit, w)))) if doubt else ()


def _doubt(tag: str, attributes: str, parent: _Element) -> int:
    if tag in NOT_CONTENT:
        return NEVER
    if tag == "header" and not parent.in_article:
        return NEVER
    doubt = LAYOUT if tag == "form" else 0
    for name, *values, hidden in ATTRIBUTES.findall(attributes):
        value = "".join(values)
        name = name.lower()
        if hidden or name == "aria-hidden" and value.lower() == "true" or name == "style" and HIDDEN.search(value):
            return NEVER
        if name == "role" and value.lower() in ROLES:
            return NEVER
        if name in ("class", "id"):
            words = {part.lower() for part in NAME_PARTS.findall(value)}
            if words & (NAMES_OF_OTHERS if tag not in WHOLE else NAMES_OF_ARTICLES):
                doubt = OTHERS
            elif tag not in WHOLE and words & NAMES:
                doubt = doubt or LAYOUT
    return doubt


def _blocks(page: str) -> list[tuple[_Element, str, int]]:
    """The page's blocks of text in order, each with its element and the length of its links."""
    root = _Element("html", None)
    here, blocks, text, links, in_link, at = root, [], [], 0, 0, 0

    def end_block() -> None:
        nonlocal links
        joined = " ".join("".join(text).split())
        if joined:
            blocks.append((here, joined, links))
        text.clear()
        links = 0

    def say(piece: str) -> None:
        nonlocal links
        if piece and not here.doubts & NEVER:
            piece = html.unescape(piece)
            text.append(piece)
            links += len(piece) * (in_link > 0)

    while found := MARKUP.search(page, at):
        say(page[at : found.start()])
        at = found.end()
        closes, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW and not closes:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                in_link = 0 if closes else 1
        elif closes:
            up = here
            while up and up.tag != tag:
                up = up.parent
            if up and up.parent and not (tag in LINES | ITEMS and up.depth < here.depth - 1 and here.tag not in LINES | ITEMS):
                end_block()
                here, in_link = up.parent, 0
        elif tag == "html" or tag == "body" and here.in_body:
            continue
        else:
            end_block()
            in_link = 0
            while here.tag in LINES or tag in ITEMS and here.tag == tag:
                here = here.parent or root
            if tag not in VOID:
                here = _Element(tag, here, _doubt(tag, attributes, here), attributes)
    say(page[at:])
    end_block()
    return blocks


def _weights(blocks: list[tuple[_Element, str, int]]) -> list[int]:
    """The length of each block without its links; 0 if its tag path has too little text."""
    paths = defaultdict(lambda: [0, 0, 0])
    for element, text, links in blocks:
        total = paths[element.path]
        total[0] += 1
        total[1] += max(0, len(text) - 2 * links)
        total[2] += len(SIGNS.findall(text)) * (2 * links < len(text))
    ratios = [(paths[e.path][1] / paths[e.path][0], paths[e.path][2] / paths[e.path][0]) for e, _, _ in blocks]
    padded = [*ratios[:1], *ratios, *ratios[-1:]]
    fused = [
        (a[0] + 2 * b[0] + c[0]) / 4 * (1 + (a[1] + 2 * b[1] + c[1]) / 4)
        for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)
    ]
    least = sum(fused) / max(1, len(fused)) / 4
    return [max(0, len(text) - 2 * links) * (score >= least) for (_, text, links), score in zip(blocks, fused, strict=True)]


def _without_doubtful(blocks: list[tuple[_Element, str, int]], doubt: int) -> list[tuple[_Element, str, int]]:
    """The blocks outside elements with this doubt, and those in such elements that hold most of the page's text."""
    if not any(element.doubts & doubt for element, _, _ in blocks):
        return blocks
    weights, cleared = _weights(blocks), set()
    while True:
        names: list[tuple[str, ...]] = []  # of the outermost doubtful element around each block
        held: dict[tuple[str, ...], int] = defaultdict(int)
        titled = set()
        for (element, _, _), weight in zip(blocks, weights, strict=True):
            name: tuple[str, ...] = ()
            title, up = False, element if element.doubts & doubt else None
            while up:
                if up.doubt == doubt and up.name not in cleared:
                    name = up.name
                    if title:
                        titled.add(name)
                title = title or up.tag in ("h1", "main")
                up = up.parent
            names.append(name)
            held[name] += weight
        beside = held.pop((), 0)
        largest = max(held, key=held.__getitem__, default=())
        most = held.get(largest, 0)
        if not most or beside >= ENOUGH[doubt] * most and not (largest in titled and 2 * most > sum(weights)):
            return [block for block, name in zip(blocks, names, strict=True) if not name]
        cleared.add(largest)


def main_text(page: str) -> str:
    """The article of a page: its blocks in page order, joined by line feeds; empty if it has none.

    Menus, hidden parts and the like are left out by element and role. What is left
    is weighed by tag path: text, less links, and punctuation, per block of that
    path. The path's ratio is smoothed over neighbouring blocks and fused with the
    punctuation's; blocks above a share of the page's mean are content. Forms and
    elements named like adverts, comments or sidebars are left out unless most of the
    content is in them. The article is the smallest element that holds all of the
    content, with headings and paragraphs right beside it; all its blocks belong to it,
    short ones as well. <article> and <main> only settle its bounds: they are all of
    it if they hold most of the content, and no part of it if they hold little.
    """
    blocks = _without_doubtful(_without_doubtful(_blocks(page), OTHERS), LAYOUT)
    if not blocks:
        return ""
    weights = _weights(blocks)
    named = [_outermost_article(element) for element, _, _ in blocks]
    share = sum(w for w, n in zip(weights, named, strict=True) if n) / max(1, sum(weights))
    if not 0.25 <= share <= 0.4:  # else the article runs on outside of these elements
        weights = [w * ((n is not None) == (share > 0.4)) for w, n in zip(weights, named, strict=True)]
    content = [i for i, weight in enumerate(weights) if weight] or range(len(blocks))
    holder = blocks[content[0]][0]
    for i in content:
        while not _within(blocks[i][0], holder):
            holder = holder.parent or holder
    while holder.parent and holder.tag in LINES | ITEMS:
        holder = holder.parent
    bounds = _outermost_article(holder)
    up: _Element | None = holder
    while up and up.tag not in ("article", "main"):
        up = up.parent
    holder = up or holder
    inside = [i for i, (element, _, _) in enumerate(blocks) if _within(element, holder)]
    first, last = inside[0], inside[-1]
    # Headings and paragraphs beside the holder, up to the next list of links, are the article's title, lead and end.
    for step, i in ((-1, first - 1), (1, last + 1)):
        while 0 <= i < len(blocks) and 2 * blocks[i][2] < len(blocks[i][1]):
            element = blocks[i][0]
            around = element.parent
            if element.tag != "p" and around and around.parent and around.parent.tag not in ("html", "body"):
                around = around.parent  # titles often have a box of their own
            if element.tag in LINES and around and _within(holder, around) and (not bounds or _within(element, bounds)):
                first, last = min(first, i), max(last, i)
            i += step
    return "\n".join(text for _, text, _ in blocks[first : last + 1])


def _outermost_article(element: _Element | None) -> _Element | None:
    found = None
    while element:
        if element.tag in ("article", "main"):
            found = element
        element = element.parent
    return found


def _within(element: _Element | None, holder: _Element) -> bool:
    while element and element.depth > holder.depth:
        element = element.parent
    return element is holder


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with ``text_column``, the main text of every page.

    A null or empty page has an empty text, and so has one without any article
    text. Other columns stay; one that has the new column's name gives way.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(column):  # type: ignore[no-untyped-def]
        return column.map(lambda page: main_text(page or ""))

    return pages.withColumn(text_column, extracted(F.col(html_column).cast("string")))
