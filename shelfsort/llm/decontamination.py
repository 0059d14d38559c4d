"""Find and remove passages of test items in training documents with a generalised suffix automaton.

The automaton accepts every run of words that occurs in any item. Reading a document word by word through it
gives, at each word, the longest such run that ends there, in time proportional to the document alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of test items that one automaton holds. More items are read in further passes over the documents.
PASS_WORDS = 1_000_000

#: Lower-cases A-Z, keeps 0-9, a-z and all bytes of other letters, and makes spaces of the rest.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def item_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of digits, ASCII letters (lower-cased) and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


class ItemAutomaton:
    """Suffix automaton of the words of many items, with the items that hold each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._add(last, word)
        #: By state: the items with a window that ends the state's runs, and its length in words.
        self.windows: dict[int, tuple[int, set[str]]] = {}
        whole: dict[int, list[tuple[int, str]]] = {}
        for name, words in items:
            state = size = 0
            for word in words:
                state, size = self.next[state][word], size + 1
                if size >= window:
                    at = self._holding(state, window)
                    self.windows.setdefault(at, (window, set()))[1].add(name)
            if 0 < size < window:
                whole.setdefault(state, []).append((size, name))
        #: By state: items shorter than a window that end there or at a suffix of it.
        self.short: list[list[tuple[int, str]]] = [[]] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above = self.short[self.link[state]]
            self.short[state] = above + whole[state] if state in whole else above

    def _add(self, last: int, word: bytes) -> int:
        """Extend the run that ends in state ``last`` by one word."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None
        if known is None:
            new = self._state(self.length[last] + 1, {})
            at = last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at < 0:
                self.link[new] = 0
                return new
            known = self.next[at][word]
            if self.length[known] == self.length[at] + 1:
                self.link[new] = known
                return new
        else:
            at = last
        copy = self._state(self.length[at] + 1, dict(self.next[known]))
        self.link[copy] = self.link[known]
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        if new is None:
            return copy
        self.link[new] = copy
        return new

    def _state(self, length: int, arrows: dict[bytes, int]) -> int:
        self.next.append(arrows)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans (start, end) of the words inside any occurrence of a window, and the items found."""
        arrows, links, lengths, short, window = self.next, self.link, self.length, self.short, self.window
        spans: list[list[int]] = []
        found: set[str] = set()
        state = size = 0
        for i, word in enumerate(words):
            to = arrows[state].get(word)
            while to is None and state:
                state = links[state]
                size = lengths[state]
                to = arrows[state].get(word)
            if to is None:
                continue
            state = to
            size += 1
            hit = 0
            if size >= window:
                hit = window
                found |= self.windows[self._holding(state, window)][1]
            if short[state]:
                fits = [x for x in short[state] if x[0] <= size]
                found.update(name for _, name in fits)
                hit = max([hit, *(n for n, _ in fits)])
            if hit:
                start = i + 1 - hit
                while spans and spans[-1][0] >= start:
                    spans.pop()
                if spans and spans[-1][1] >= start:
                    spans[-1][1] = i + 1
                else:
                    spans.append([start, i + 1])
        return [(a, b) for a, b in spans], found


def _automata(items: DataFrame, window: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, each of about ``PASS_WORDS`` words or one longer item; one at least."""
    held, words, made = [], 0, False
    for row in items.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        found = item_words(row["text"])
        if found:
            held.append((row["item_id"] or "", found))
            words += len(found)
        if words >= PASS_WORDS:
            yield ItemAutomaton(held, window)
            held, words, made = [], 0, True
    if held or not made:
        yield ItemAutomaton(held, window)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges joined where they overlap or touch, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and what stands between those words."""
    places = [m.span() for m in _WORD.finditer(text)]
    out, at = [], 0
    for a, b in spans:
        out.append(text[at : places[a][0]])
        at = places[b - 1][1]
    return "".join([*out, text[at:]])


def find_items(
    docs: DataFrame, items: DataFrame, window: int = 13, longest: int | None = None, columns: tuple = ("*",)
) -> DataFrame:
    """Which words of every document lie in a passage that a test item has too.

    ``docs`` has ``text``, ``items`` has ``item_id`` and ``text``. A passage is ``window`` consecutive words
    of an item; an item of fewer words is one passage. Returns one row per row of ``docs``: ``row`` (a struct
    of its ``columns``, so no name can clash), ``n_words``, ``n_hit`` (words inside any occurrence of a
    passage), ``spans`` (those words as start, end, start, end, ...), ``items`` (ids found, sorted) and
    ``cut``: the text without spans of over ``longest`` words, null if there are none.

    Null and empty texts have no words and no spans. Items without words are never found, items that share an
    id count as one, and a null item id reads as an empty string.
    """
    context = docs.sparkSession.sparkContext
    passes = [context.broadcast(automaton) for automaton in _automata(items, window)]

    def scan(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = item_words(text)
            spans, names = passes[0].value.matches(words)
            for more in passes[1:]:
                more_spans, more_names = more.value.matches(words)
                spans, names = merged(spans + more_spans), names | more_names
            long = [x for x in spans if longest is not None and x[1] - x[0] > longest]
            hit = sum(b - a for a, b in spans)
            out.append((len(words), hit, [x for span in spans for x in span], sorted(names), cut_spans(text, long) if long else None))
        return pd.DataFrame(out, columns=["n_words", "n_hit", "spans", "items", "cut"])

    # Callers filter by what they also return. Only a function marked so is then run once, in one Python process per task.
    once = F.pandas_udf(scan, "n_words long, n_hit long, spans array<int>, items array<string>, cut string").asNondeterministic()
    return docs.select(F.struct(*columns).alias("row"), once(F.col("text")).alias("found")).select("row", "found.*")


def contaminated(percent: int = 5) -> Column:
    """Whether ``percent`` or more of a document's words, and one at least, lie in passages of test items."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def decontaminate(
    docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5, longest: int | None = None
) -> DataFrame:
    """Training documents without test items, with the columns of ``docs``.

    A document goes if ``percent`` or more of its words lie in passages of items. In the others, a passage of
    over ``longest`` words is cut out of the text; all else stays as it is. Without ``longest``, passages of
    ``window`` words or more are cut.
    """
    found = find_items(docs, items, window, window - 1 if longest is None else longest).where(~contaminated(percent))
    text = F.coalesce("cut", "row.text").alias("text")
    return found.select(*[text if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])
