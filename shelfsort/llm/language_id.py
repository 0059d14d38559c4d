"""Language of a text from hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound by multiplying their vectors,
shifted by their place; all such products of a text are added up. The sums of texts of one language, each at
length 1, make the language's prototype, and a text has the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.labelled import held_out

DIMENSIONS = 512
#: Letters share this many vectors: one for what stands between words, one for each of a-z, 37 for all others.
LETTERS = 64
UNKNOWN = "und"


@cache
def letter_numbers() -> np.ndarray:
    """Number of the vector of every code point; 0 for whatever is no letter."""
    points = np.arange(0x110000)
    numbers = np.where(np.fromiter((chr(p).isalpha() for p in points), bool), 27 + points * 7919 % 37, 0)
    numbers[97:123] = np.arange(1, 27)
    return numbers.astype(np.int32)


@cache
def letter_vectors() -> np.ndarray:
    """Vectors of all letters, at the first, second and third place of a run."""
    flat = np.random.default_rng(51).integers(0, 2, (LETTERS, DIMENSIONS)).astype(np.int8) * 2 - 1
    return np.stack([np.roll(flat, 2, axis=1), np.roll(flat, 1, axis=1), flat])


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Sum of the bound vectors of every text, at length 1; zero for texts without a letter."""
    numbers, vectors = letter_numbers(), letter_vectors()
    runs, owner = [], []
    for i, text in enumerate(texts):
        letters = numbers[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        if not letters.any():
            continue
        letters = np.concatenate(([0], letters, [0]))
        run = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]
        run = run[letters[1:-1] > 0]
        runs.append(run)
        owner.append(np.full(len(run), i))
    if not runs:
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    run, doc = np.concatenate(runs), np.concatenate(owner)
    present = np.flatnonzero(np.bincount(run, minlength=LETTERS**3))
    place = np.zeros(LETTERS**3, np.int64)
    place[present] = np.arange(len(present))
    counts = np.bincount(doc * len(present) + place[run], minlength=len(texts) * len(present))
    a, b, c = present // LETTERS**2, present // LETTERS % LETTERS, present % LETTERS
    bound = vectors[0, a] * vectors[1, b] * vectors[2, c]
    out = counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _pieces(texts: pd.Series, most: int = 400_000) -> Iterator[list[str | None]]:
    """Texts in lists of at most 128 texts and, but for one longer text, ``most`` characters."""
    held, size = [], 0
    for text in texts:
        n = len(text or "")
        if held and (len(held) == 128 or size + n > most):
            yield held
            held, size = [], 0
        held.append(text)
        size += n
    if held:
        yield held


def fit_languages(docs: DataFrame, folds: int = 5, fold: int = 0) -> tuple[list[str], np.ndarray]:
    """Names and prototypes of the languages of all labelled documents outside the fold held out.

    Both are empty if there is no such document with a text.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                for piece in _pieces(part["text"]):
                    sums[lang] = sums.get(lang, 0) + text_vectors(piece).sum(axis=0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "total": [v.tolist() for v in sums.values()]})

    known = docs.where(~held_out(F.col("doc_id"), folds, fold)).where("lang is not null and text is not null")
    part = known.select("lang", "text").mapInPandas(add_up, "lang string, total array<double>").select("lang", F.posexplode("total"))
    sums = part.groupBy("lang", "pos").agg(F.sum("col").alias("total")).toPandas()
    table = sums.pivot(index="lang", columns="pos", values="total").sort_index()
    prototypes = table.to_numpy(float).reshape(-1, DIMENSIONS) if len(table) else np.zeros((0, DIMENSIONS))
    prototypes = prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return [str(x) for x in table.index], prototypes.astype(np.float32)


def language(text: Column, names: list[str], prototypes: np.ndarray) -> Column:
    """Struct of ``lang_pred`` and ``score``, the cosine to its prototype, not under 0.

    A text that is null or has no letter, and any text when no language is known, is ``und`` with score 0.
    Of languages at the same cosine, the first by name is taken.
    """

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found, scores = [], []
        for piece in _pieces(texts):
            vectors = text_vectors(piece)
            if not names:
                found += [UNKNOWN] * len(piece)
                scores += [0.0] * len(piece)
                continue
            cosines = vectors @ prototypes.T
            best = cosines.argmax(axis=1)
            for i, (vector, k) in enumerate(zip(vectors, best)):
                some = bool(vector.any())
                found.append(names[k] if some else UNKNOWN)
                scores.append(float(min(max(cosines[i, k], 0.0), 1.0)) if some else 0.0)
        return pd.DataFrame({"lang_pred": found, "score": scores})

    return nearest(text)
