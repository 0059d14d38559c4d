"""Main text of a web page.

The standard library's parser gives a stream of tags and text. Text is gathered in blocks, as a browser would
show them on lines of their own. Parts that are marked as something else than content (menus, adverts, forms,
comments and so on) are left out. Every other block's ratio of text to tags is smoothed over its neighbours, the
ratios are split in a low and a high cluster, and each part of the page that has a block in the high cluster is
taken whole. What is marked as article or main is one part, which weighs more the more of the text it holds. On
pages without it, short parts next to or between the chosen ones, such as headings, belong to the text too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that hold no text of the article.
LEFT_OUT = frozenset(
    "head script style noscript template svg math canvas iframe object nav footer aside form button select "
    "textarea dialog menu audio video".split()
)
#: Words in the class, id or role of an element that holds no text of the article. As such words also describe
#: wrappers ("has-sidebar"), an element with the article or most of the text stays all the same.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo banner cookie cookies consent notice notices popup "
    "modal newsletter subscribe menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead comment "
    "comments disqus replies respond share sharing social related recommended search complementary contentinfo".split()
)
#: Those of them that name what readers write, which is never the article, however long.
READER_NAMES = frozenset("comment comments disqus replies respond".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
#: Elements without content, which no end tag follows.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset(("article", "main"))
PARTS = frozenset("section div td body".split())
#: The part that all articles of a page make.
MARKED = -1
_NAMES = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    tags: int
    part: int
    marked: int  # innermost article or main around it, 0 for none
    named: int  # innermost element around it with a name of LEFT_OUT_NAMES, 0 for none
    linked: bool  # all of the text is in links


class _Blocks(HTMLParser):
    """Blocks of text with their number of tags and what they are in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int, int, int, bool]] = []  # tag, and the five states below before it
        self.marks = [("", 0)]  # tag of every article and main, and the named element it is or is in
        self.around = [0]  # for every named element, the next one around it
        self.readers = [False]  # and whether readers wrote what is in it
        self.plain = False  # whether the block has text outside links
        self.text: list[str] = []
        self.tags = 0
        self.parts = 0
        self.left_out, self.part, self.marked, self.named, self.link = False, 0, 0, 0, False

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append(Block(text, self.tags, self.part, self.marked, self.named, not self.plain))
                self.tags = 0
            self.text, self.plain = [], False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        self.open.append((tag, self.left_out, self.part, self.marked, self.named, self.link))
        self.link = self.link or tag == "a"
        if self.left_out:
            return
        if tag in LEFT_OUT or (tag == "header" and not self.marked):
            self.end_block()
            self.left_out = True
            return
        names = self.names(attrs) & LEFT_OUT_NAMES if attrs and tag not in ("html", "body") else ()
        if names:
            self.end_block()
            self.around.append(self.named)
            self.readers.append(not READER_NAMES.isdisjoint(names))
            self.named = len(self.around) - 1
        if tag in ARTICLES:
            self.marks.append((tag, self.named))
            self.marked, self.part = len(self.marks) - 1, MARKED
        elif tag in PARTS and not self.marked:
            self.parts += 1
            self.part = self.parts

    @staticmethod
    def names(attrs: list[tuple[str, str | None]]) -> set[str]:
        values = [value.lower() for name, value in attrs if name in ("class", "id", "role") and value]
        return {word for value in values for word in _NAMES.findall(value)}

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as in browsers, a slash closes nothing

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if self.left_out and not self.open[i][1]:
                    self.text = []
                if self.named != self.open[i][4]:
                    self.end_block()
                _, self.left_out, self.part, self.marked, self.named, self.link = self.open[i]
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.text.append(data)
            self.plain = self.plain or not (self.link or data.isspace())

    def content(self) -> tuple[list[Block], bool]:
        """Blocks outside the elements left out by name, and whether one of those stays only for its size.

        The largest article and the main element stay, with all that is around them, and so does an element
        with over twice the text of the rest of the page; but readers' comments only if there is no article.
        """
        sizes, held = [0] * len(self.marks), [0] * len(self.around)
        for block in self.blocks:
            sizes[block.marked] += len(block.text)
            for name in self.names_around(block.named):
                held[name] += len(block.text)
        articles = [i for i, (tag, _) in enumerate(self.marks) if tag == "article"]
        kept = [i for i, (tag, _) in enumerate(self.marks) if tag == "main"] + sorted(articles, key=sizes.__getitem__)[-1:]
        stay = {name for i in kept for name in self.names_around(self.marks[i][1])}
        large = {name for name, size in enumerate(held) if 3 * size > 2 * sum(sizes)} - stay
        if any(sizes[i] and not any(self.readers[name] for name in self.names_around(self.marks[i][1])) for i in kept):
            large = {name for name in large if not self.readers[name]}
        out, tags = [], 0
        for block in self.blocks:
            tags += block.tags
            if all(name in stay or name in large for name in self.names_around(block.named)):
                out.append(block._replace(tags=tags))
                tags = 0
        return out, bool(large)

    def names_around(self, name: int) -> Iterator[int]:
        while name:
            yield name
            name = self.around[name]


def dense(lengths: np.ndarray, tags: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Blocks whose smoothed and weighted ratio of text to tags belongs to the higher of two clusters."""
    ratio = lengths / np.maximum(tags, 1)
    kernel = np.exp(-0.5 * np.arange(-2, 3) ** 2.0)
    weight = np.convolve(np.ones(len(ratio)), kernel)[2:-2]
    smooth = np.convolve(ratio, kernel)[2:-2] / weight * weights
    bound = (smooth.min() + smooth.max()) / 2
    while True:  # two means in one dimension; the bound moves one way, so this ends
        low, high = smooth[smooth < bound], smooth[smooth >= bound]
        moved = (low.mean() + high.mean()) / 2 if len(low) else bound
        if abs(moved - bound) < 1e-9:
            return smooth >= bound
        bound = moved


def neighbours(blocks: list[Block], parts: set[int]) -> set[int]:
    """Parts that lie between the chosen ones, and the next one on either side; no articles, no parts with links alone."""
    order = list(dict.fromkeys(block.part for block in blocks))
    chosen = [i for i, part in enumerate(order) if part in parts]
    near = set(order[max(chosen[0] - 1, 0) : chosen[-1] + 2])
    return near & {block.part for block in blocks if not block.linked} - {MARKED}


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks, doubtful = parser.content()
    if not blocks:
        return ""
    lengths = np.array([len(block.text) for block in blocks], float)
    marked = np.array([block.part == MARKED for block in blocks])
    weights = np.where(marked, lengths.sum() / max(lengths[~marked].sum(), 1.0), 1.0)
    high = dense(lengths, np.array([block.tags for block in blocks], float), weights)
    parts = {block.part for block, chosen in zip(blocks, high) if chosen}
    if doubtful:  # long comments must not push out a short article
        parts.add(MARKED)
    if MARKED in parts:
        return "\n".join(block.text for block in blocks if block.part in parts)
    parts |= neighbours(blocks, parts)
    first, last = np.flatnonzero(high)[[0, -1]]  # lists of links before and after the text are no part of it
    return "\n".join(block.text for i, block in enumerate(blocks) if block.part in parts and (not block.linked or first <= i <= last))


def extract_text(html: Column) -> Column:
    """Main text of pages; a null page has an empty one."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)
