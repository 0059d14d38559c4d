"""Toxic spans and document scores from a linear-chain conditional random field over words.

Every word is clean or toxic. A word's own evidence comes from weights of the word and of its first letters,
which also know words never seen before; weights between neighbouring words make spans. Forward-backward gives
each word's probability, and a document's score is the probability that at least one of its words is toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.labelled import training_texts

#: Documents of each label that the field is fitted on, at most about.
TRAINING_ROWS = 2_000
#: Words of a training chain on either side of its middle, steps of the fit, and letters of a word's stem.
REACH, STEPS, STEM = 10, 80, 4
#: Different words that make a stem count.
FAMILY = 5
#: A word adds to the document's score from this probability on, so that length alone never makes a text toxic.
LEAST = 0.2

_WORD = re.compile(r"\w+")


def features(word: str, stems: set[str] | None = None) -> tuple[str, str]:
    """A lower-case word and its stem. With ``stems``, all other stems are one."""
    stem = word[:STEM] + "-"
    return word, stem if stems is None or stem in stems else "-"


def toxic_features(toxic: list[set[str]], clean: list[set[str]]) -> set[str]:
    """The fewest features that tell toxic documents from clean ones, found greedily.

    Documents are labelled, words are not. A feature marks a word as toxic if hardly any clean document has
    it and it explains toxic documents that no feature chosen before explains. A stem has to be shared by
    ``FAMILY`` words or more; of fewer, each word stands for itself.
    """
    known = Counter(f for doc in clean for f in doc)
    kin = Counter(f[:STEM] for f in {f for doc in toxic for f in doc} if f[-1:] != "-")
    where: dict[str, list[int]] = {}
    for i, doc in enumerate(toxic):
        for f in doc:
            where.setdefault(f, []).append(i)
    share = len(toxic) / max(len(clean), 1)
    usable = {
        f: docs for f, docs in where.items()
        if len(docs) >= 3 and len(docs) >= 50 * known[f] * share and (f[-1] != "-" or kin[f[:-1]] >= FAMILY)
    }
    open_ = np.ones(len(toxic), bool)
    order = sorted(usable, key=lambda f: (-len(usable[f]), f))
    chosen: set[str] = set()
    least = max(3, len(toxic) // 500)
    while order:
        gains = {f: int(open_[usable[f]].sum()) for f in order[:2000]}
        best = max(gains, key=lambda f: (gains[f], len(usable[f]), f))
        if gains[best] < least:
            break
        chosen.add(best)
        open_[usable[best]] = False
        order = [f for f in order if f != best and open_[usable[f]].any()]
    # Words that are toxic as surely as the chosen ones, though others explained their documents first.
    common = {f for f, docs in usable.items() if len(docs) >= max(5, len(toxic) // 20) and not known[f]}
    return chosen | common


@dataclass
class Field:
    """Weights of the toxic label against the clean one, and the factors between neighbours."""

    bias: float = -8.0
    weights: dict[str, float] = field(default_factory=dict)
    stems: set[str] = field(default_factory=set)
    enter: float = 1.0  # clean to toxic, toxic to clean and toxic to toxic; clean to clean is 1
    leave: float = 1.0
    stay: float = 1.0

    def evidence(self, word: str) -> float:
        return float(np.exp(min(self.bias + sum(self.weights.get(f, 0.0) for f in features(word, self.stems)), 50.0)))

    def marginals(self, evidence: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability of the toxic label for every word of many texts laid end to end.

        The recursions run over all texts at once, longest first, with messages as ratios of the two labels.
        """
        order = np.argsort(-sizes, kind="stable")
        first = (np.cumsum(sizes) - sizes)[order]
        length = sizes[order]
        before, after = np.empty_like(evidence), np.empty_like(evidence)
        longest = int(length[0]) if len(length) else 0
        active = np.searchsorted(-length, -np.arange(longest), "left")
        for t in range(longest):
            at = first[: active[t]] + t
            if t:
                last = before[at - 1]
                before[at] = evidence[at] * (self.enter + last * self.stay) / (1 + last * self.leave)
            else:
                before[at] = evidence[at]
        for t in range(longest - 1, -1, -1):
            at = first[: active[t]] + t
            after[at] = 1.0
            more = at[: active[t + 1]] if t + 1 < longest else at[:0]
            message = evidence[more + 1] * after[more + 1]
            after[more] = (self.leave + message * self.stay) / (1 + message * self.enter)
        odds = before * after
        return odds / (1 + odds)


def fit_field(chains: list[tuple[list[str], list[int]]], stems: set[str]) -> Field:
    """Maximum-likelihood weights for chains of words and labels, by gradient steps of adapted size."""
    out = Field(stems=stems)
    words = [w for chain, _ in chains for w in chain]
    label = np.array([x for _, labels in chains for x in labels], float)
    if not label.any():
        return out
    sizes = np.array([len(chain) for chain, _ in chains])
    names: dict[str, int] = {}
    code = np.array([[names.setdefault(f, len(names)) for f in features(w, stems)] for w in words])
    first = np.zeros(len(words), bool)
    first[np.cumsum(sizes) - sizes] = True
    previous = np.concatenate(([0.0], label[:-1])) * ~first
    x = np.zeros(len(names) + 4)  # features, then bias, enter, leave, stay
    x[-4] = out.bias
    seen = np.full(len(x), 1e-6)
    for _ in range(STEPS):
        out.enter, out.leave, out.stay = np.exp(x[-3:])
        evidence = np.exp(np.minimum(x[code].sum(axis=1) + x[-4], 50.0))
        p = out.marginals(evidence, sizes)
        slope = np.zeros(len(x))
        miss = label - p
        slope[: len(names)] = np.bincount(code.ravel(), np.repeat(miss, 2), len(names)) - 0.05 * x[: len(names)]
        slope[-4] = miss.sum()
        # Neighbours' labels against what independent marginals expect: enough to order the three factors.
        q = np.concatenate(([0.0], p[:-1])) * ~first
        pairs = ~first
        slope[-3] = (((1 - previous) * label - (1 - q) * p) * pairs).sum()
        slope[-2] = ((previous * (1 - label) - q * (1 - p)) * pairs).sum()
        slope[-1] = ((previous * label - q * p) * pairs).sum()
        slope[-3:] -= x[-3:]
        seen += slope**2
        x += 0.5 * slope / np.sqrt(seen)
    out.bias = float(x[-4])
    out.enter, out.leave, out.stay = (float(v) for v in np.exp(x[-3:]))
    out.weights = {str(n): float(v) for n, v in zip(names, x) if abs(v) > 0.05}
    return out


def labelled_chains(
    toxic: list[list[str]], clean: list[list[str]]
) -> tuple[list[tuple[list[str], list[int]]], set[str]]:
    """Training chains and toxic stems. Chains are the surroundings of every toxic word and, from clean texts, pieces of the same length.

    Clean texts give their beginning, their middle, and the words that look like toxic ones.
    """
    bad = toxic_features([{f for w in doc for f in features(w)} for doc in toxic],
                         [{f for w in doc for f in features(w)} for doc in clean])
    chains, alike = [], set()
    for words in toxic:
        marks = [int(not bad.isdisjoint(features(w))) for w in words]
        end = 0
        for i in np.flatnonzero(marks)[:20]:
            alike.add(words[i][:STEM])
            if i >= end:
                start, end = max(end, i - REACH), min(len(words), i + REACH + 1)
                chains.append((words[start:end], marks[start:end]))
    for words in clean:
        close = [max(0, i - REACH) for i, w in enumerate(words) if w[:STEM] in alike][:20]
        for i in {0, len(words) // 2, *close}:
            piece = words[i : i + 2 * REACH]
            if piece:
                chains.append((piece, [0] * len(piece)))
    return chains, {f for f in bad if f[-1] == "-"}


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, rows: int = TRAINING_ROWS) -> Field:
    """The field for ``labels.toxic``, from labelled documents outside the fold held out.

    Toxic documents are few, so each label has a sample of its own. Without toxic documents every score is near 0.
    """
    texts = []
    for value in (1, 0):
        some = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(F.col("toxic") == value)
        found = training_texts(docs, some, "toxic", folds, fold, rows).toPandas()["text"]
        texts.append([_WORD.findall(text.lower()) for text in sorted(found)])
    return fit_field(*labelled_chains(*texts))


class _Evidence(dict):
    """Evidence of every word met so far."""

    def __init__(self, model: Field):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = self.model.evidence(word)
        return value


def toxicity(text: Column, model: Field) -> Column:
    """Struct of ``score`` (0 to 1) and ``spans``: start and end, in characters, of every run of toxic words.

    Spans hold words of probability 0.5 or more. Null texts and texts without words have score 0 and no spans.
    """

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        known = _Evidence(model).__getitem__
        words = [_WORD.findall(t.lower()) if t else [] for t in texts]
        sizes = np.array([len(w) for w in words])
        p = model.marginals(np.array([known(w) for doc in words for w in doc], float), sizes)
        ends = np.cumsum(sizes)
        doc = np.repeat(np.arange(len(words)), sizes)
        felt = p >= LEAST
        safe = np.bincount(doc[felt], np.log1p(-np.minimum(p[felt], 1 - 1e-12)), len(words))
        # Below that, the most suspect word still orders the documents.
        top = np.maximum.reduceat(np.append(p, 0.0), np.minimum(ends - sizes, len(p))) * (sizes > 0) if len(p) else 0 * sizes
        spans: list[list[dict]] = [[] for _ in words]
        for i in np.unique(doc[p >= 0.5]):
            marks = p[ends[i] - sizes[i] : ends[i]] >= 0.5
            places = [m.span() for m in _WORD.finditer(texts.iloc[i].lower())]
            for k in np.flatnonzero(marks):
                if k and marks[k - 1]:
                    spans[i][-1]["end"] = places[k][1]
                else:
                    spans[i].append({"start": places[k][0], "end": places[k][1]})
        return pd.DataFrame({"score": np.maximum(1 - np.exp(safe), top), "spans": spans})

    return score(text)
