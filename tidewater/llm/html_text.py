"""Main text of web pages by two passes over their blocks.

A page is cut into blocks at its block-level tags.  The first pass decides the
clear cases.  Blocks in menus, footers, adverts and the like are boilerplate, as
are blocks made of links; inside the marked article only runs of short links
are.  Other blocks of the article are content, and so are long blocks with a
natural share of stop words.  Where the known stop words do not fit the page's
language, length alone decides.  Short or unusual blocks stay open, and the
second pass gives them the label of the nearest decided block.

Forms and elements with the names of page furniture may also wrap the whole
page.  They are boilerplate only while better main text stands outside them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heappop, heappush
from html.parser import HTMLParser
from itertools import count, groupby

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tags that begin and end a block; other tags are part of the running text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Tags without content of their own.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
BOILERPLATE_TAGS = frozenset("aside button dialog footer head iframe menu nav noscript object script select style svg template textarea".split())
#: Tags that stand in a page's head; any other one ends a head left open.
HEAD_TAGS = frozenset("head noscript script style template title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words that name page furniture in a class, id or role.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer masthead menu modal nav "
    "navbar navigation newsletter notice notices pagination popup promo promoted related replies share sharing sidebar signup social sponsored subscribe toolbar widget".split()
)
#: Words that only say what kind of box it is; any other word, as in "social-history" or "has-sidebar", makes the name one of the page's own.
BOXES = frozenset(
    "area articles bar bottom box button buttons container form group icons inner item items left links list main panel posts primary right row secondary section "
    "site slot stories thread top unit wrap wrapper".split()
)
#: The most frequent function words of languages that use them in every sentence: English, German, French, Spanish,
#: Italian, Portuguese, Dutch, the Scandinavian languages, Romanian and Greek.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have in is it not of on or that the this to was were which with "
    "auf aus das dem den der des die ein eine im ist mit nicht sich sie und von werden wird zu "
    "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une "
    "como con del el es lo los las más no para pero por su una y "
    "al alla anche che da dal della delle di gli ha i il nel nella per più si sono "
    "ao as com da do dos e em foi mais na não o os ou pela pelo que são se um uma "
    "aan dat de een er het met niet om op te van voor wordt zijn "
    "att av den det ett för från har i inte med og och på som til till är er af ikke "
    "ale care cu din în la mai nu pe pentru sau și un unei "
    "από για η και με να οι που σε στη στην στο τα την της το του των".split()
)
#: Characters that say as much as three letters: Chinese, Japanese and Korean ones.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")
#: A tag that the end of the page cuts off.
UNFINISHED_TAG = re.compile(r"</?[a-zA-Z][^>]*")
LONG_BLOCK = 70
STOP_WORD_SHARE = 0.2
LINK_SHARE = 0.5
#: A menu inside the article is a run of at least so many links, none of them longer than a label.
SHORTEST_MENU = 3
LONGEST_LABEL = 30
#: What speaks for main text, in rising order: running text, a headline or marked article around it, the page's main element.
RUNNING, HEADED, MAIN = 1, 2, 4


@dataclass(eq=False)
class Wrapper:
    """The page, a form, or an element named like page furniture."""

    outer: Wrapper | None = None
    form: bool = False
    inner: list[Wrapper] = field(default_factory=list)
    own: int = 0  # signs of main text outside inner wrappers
    signs: int = 0  # and inside them
    size: int = 0
    lifted: bool = False


@lru_cache(maxsize=10_000)
def names_furniture(names: str) -> bool:
    """Whether one of the names, divided by blanks, consists of the words for page furniture."""
    for name in names.lower().split():
        words = set(re.split(r"[\d_-]+", name)) - {"", "x"}
        if words <= FURNITURE | BOXES and words & FURNITURE:
            return True
    return False


def strength(signs: int) -> int:
    return signs.bit_length() if signs & RUNNING else 0


@dataclass
class Block:
    content: bool | None  # as the markup decides it
    wrapper: Wrapper
    signs: int = 0
    heading: int = 0  # its level
    label: bool = False  # a short link in the article, as menus have them
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def settle(self) -> None:
        """Join the text; blocks made of links are boilerplate, except in the article."""
        self.text = " ".join("".join(self.parts).split())
        if self.content is not False and self.linked > LINK_SHARE * len("".join(self.parts)):
            self.label = bool(self.content) and not self.heading and len(self.text) <= LONGEST_LABEL
            self.content = self.content or False

    def is_long(self) -> bool:
        return len(self.text) >= LONG_BLOCK or not self.text.isascii() and len(self.text) + 2 * len(DENSE.findall(self.text)) >= LONG_BLOCK

    def has_stop_words(self) -> bool:
        words = self.text.lower().split()
        return sum(w in STOP_WORDS for w in words) >= STOP_WORD_SHARE * len(words)


@dataclass(frozen=True)
class Place:
    """What the elements around a text say about it."""

    boilerplate: bool
    wrapper: Wrapper
    signs: int


class BlockReader(HTMLParser):
    """Collects a page's blocks; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Place]] = []
        self.count: Counter[str] = Counter()
        self.wrappers = [Wrapper()]
        self.page = Place(False, self.wrappers[0], 0)
        self.blocks = [Block(None, self.wrappers[0])]

    def place(self) -> Place:
        return self.open[-1][1] if self.open else self.page

    def start_block(self) -> None:
        at, tag = self.place(), self.open[-1][0] if self.open else ""
        content = False if at.boilerplate else True if at.signs else None
        self.blocks.append(Block(content, at.wrapper, at.signs | (HEADED if tag == "h1" else 0), int(tag[1]) if tag in HEADINGS else 0))

    def end_head(self) -> None:
        """A page may leave out the end of its head."""
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and self.count["head"]:
            self.handle_endtag("head")
        if tag not in VOID_TAGS:
            if tag not in HEAD_TAGS:
                self.end_head()
            at = self.place()
            if not at.boilerplate:
                at = self.inside(at, tag, attrs)
            self.open.append((tag, at))
            self.count[tag] += 1
            if tag in BLOCK_TAGS:
                self.start_block()
        elif tag == "br":
            self.blocks[-1].parts.append(" ")
        elif tag == "hr":
            self.start_block()

    def inside(self, at: Place, tag: str, attrs: list[tuple[str, str | None]]) -> Place:
        """The place inside a new element at ``at``."""
        if tag in ("main", "article"):
            return Place(False, at.wrapper, at.signs | (MAIN if tag == "main" else HEADED))
        if tag in ("html", "body"):
            return at
        if tag in BOILERPLATE_TAGS or tag == "header" and not at.signs:
            return Place(True, at.wrapper, at.signs)
        # Headings and paragraphs, sections and whatever stands in the article often have identifiers made from their titles.
        judged = () if tag == "p" or tag in HEADINGS else ("class", "role") if at.signs or tag == "section" else ("class", "role", "id")
        if tag == "form" or any(v and k in judged and names_furniture(v) for k, v in attrs):
            self.wrappers.append(Wrapper(at.wrapper, tag == "form"))
            return Place(False, self.wrappers[-1], at.signs)
        return at

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.count[tag]:
            return
        while True:
            closed = self.open.pop()[0]
            self.count[closed] -= 1
            if closed == tag:
                break
        if tag in BLOCK_TAGS or self.elsewhere():
            self.start_block()

    def elsewhere(self) -> bool:
        """Whether the current block began in other boilerplate or another wrapper than the current place."""
        at, block = self.place(), self.blocks[-1]
        return at.boilerplate != (block.content is False) or at.wrapper is not block.wrapper

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if self.elsewhere():
            return  # a script or the like in the middle of a running text
        self.blocks[-1].parts.append(data)
        if self.count["a"]:
            self.blocks[-1].linked += len(data)


def drop_menus(blocks: list[Block]) -> None:
    """Runs of short links in the article are menus, unless a subheading or a colon introduces them as a list of the article's own."""
    before = None
    for label, run in groupby(blocks, lambda b: b.label):
        run = list(run)
        introduced = before and (before.heading > 1 or before.text.endswith((":", "：")))
        if label and len(run) >= SHORTEST_MENU and not introduced:
            for block in run:
                block.content = False
        before = run[-1]


def find_running_text(blocks: list[Block]) -> None:
    """Long blocks that the markup left open are content if they have stop words, or if most of the text beside them has none."""
    beside = defaultdict(list)
    for block in blocks:
        if block.content is None and block.is_long():
            beside[block.wrapper].append((block, block.has_stop_words()))
    for judged in beside.values():
        known = 2 * sum(len(b.text) for b, natural in judged if natural) >= sum(len(b.text) for b, _ in judged)
        for block, natural in judged:
            if natural or not known:
                block.content = True


def lift_wrappers(blocks: list[Block], wrappers: list[Wrapper]) -> None:
    """Settle which wrappers hold the page's main text; blocks in the others become boilerplate.

    The wrapper with the strongest signs of main text comes first.  Only a form
    is lifted for running text alone: notices and comments have that as well.
    """
    for block in blocks:
        if block.content and not block.heading:
            block.wrapper.own |= block.signs | RUNNING
            block.wrapper.size += len(block.text)
        elif block.heading and block.content is not False:
            block.wrapper.own |= block.signs & HEADED
    for wrapper in reversed(wrappers):  # inner ones first
        wrapper.signs |= wrapper.own
        if wrapper.outer:
            wrapper.outer.signs |= wrapper.signs
            wrapper.outer.size += wrapper.size
            wrapper.outer.inner.append(wrapper)
    page, number = wrappers[0], count()
    outside, waiting = 0, [(0, 0, next(number), page)]
    while waiting:
        wrapper = heappop(waiting)[-1]
        found = strength(wrapper.signs)
        if wrapper is page or found > strength(outside) and (wrapper.form or found > RUNNING):
            wrapper.lifted = True
            outside |= wrapper.own
            for inner in wrapper.inner:
                heappush(waiting, (-strength(inner.signs), -inner.size, next(number), inner))
    for block in blocks:
        if not block.wrapper.lifted:
            block.content = False


def inherit(blocks: list[Block]) -> None:
    """Second pass: open blocks take the label of the nearest decided block; content wins between two equally near.

    Without any content block the page has nothing but short text, which is then its content.
    """
    far = len(blocks)
    decided = [k for k, b in enumerate(blocks) if b.content is not None]
    labels = {k: blocks[k].content for k in decided}
    after = iter([*decided, None])
    before, ahead = None, next(after)
    any_content = any(labels.values())
    for k, block in enumerate(blocks):
        if k == ahead:
            before, ahead = k, next(after)
        elif any_content:
            behind_by, ahead_by = (far if before is None else k - before), (far if ahead is None else ahead - k)
            block.content = (behind_by <= ahead_by and labels.get(before)) or (ahead_by <= behind_by and labels.get(ahead)) or False
        else:
            block.content = True


def main_text(html: str) -> str:
    """Content blocks in page order, with single spaces inside and an empty line between them."""
    reader = BlockReader()
    last = html.rfind("<")
    reader.feed(html[:last] if last >= 0 and UNFINISHED_TAG.fullmatch(html, last) else html)
    reader.close()
    for block in reader.blocks:
        block.settle()
    blocks = [b for b in reader.blocks if b.text]
    drop_menus(blocks)
    find_running_text(blocks)
    lift_wrappers(blocks, reader.wrappers)
    inherit(blocks)
    return "\n\n".join(b.text for b in blocks if b.content)


def main_text_of(html: Column) -> Column:
    """Main text of each page; empty for a null page or one without content."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(F.coalesce(html, F.lit("")))
