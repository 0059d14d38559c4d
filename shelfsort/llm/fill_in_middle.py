"""Training texts for filling in a gap: prefix, middle and suffix of a text, put in another order.

A text is kept as independent zstandard frames that know how many lines lie before them. A cut opens only the frame
it falls in; all other frames are moved as they are. The frames of a result, one after the other, are an ordinary
zstandard stream, which can be stored as it is and read piece by piece.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes of text in a frame, at least, if the text has as many. A frame ends with a line.
FRAME_BYTES = 64 * 1024


class Frames(NamedTuple):
    """A text in frames. ``lines`` and ``chars`` count what lies before each frame and, at last, in all of them."""

    data: list[bytes]
    lines: list[int]
    chars: list[int]


def _packed(piece: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(piece)


def _n_chars(piece: bytes) -> int:
    return len(piece) if piece.isascii() else len(piece.decode("utf-8", "surrogatepass"))


def pack(text: bytes, frame_bytes: int = FRAME_BYTES) -> Frames:
    """``text`` in frames of whole lines. A line ends with its line feed or with the text."""
    data, lines, chars, at = [], [0], [0], 0
    while at < len(text):
        end = text.find(b"\n", at + frame_bytes - 1) + 1 or len(text)
        piece = text[at:end]
        data.append(_packed(piece))
        lines.append(lines[-1] + piece.count(b"\n") + (not piece.endswith(b"\n")))
        chars.append(chars[-1] + _n_chars(piece))
        at = end
    return Frames(data, lines, chars)


def cut(frames: Frames, line: int) -> tuple[Frames, Frames]:
    """The text before ``line`` and the text from it on. One frame is opened, or none if a frame begins there."""
    data, lines, chars = frames
    at = bisect_right(lines, line) - 1
    if lines[at] < line:
        piece = zstandard.decompress(data[at])
        end = 0
        for _ in range(line - lines[at]):
            end = piece.index(b"\n", end) + 1
        data = [*data[:at], _packed(piece[:end]), _packed(piece[end:]), *data[at + 1 :]]
        lines = [*lines[: at + 1], line, *lines[at + 1 :]]
        chars = [*chars[: at + 1], chars[at] + _n_chars(piece[:end]), *chars[at + 1 :]]
        at += 1
    after = Frames(data[at:], [n - lines[at] for n in lines[at:]], [n - chars[at] for n in chars[at:]])
    return Frames(data[:at], lines[: at + 1], chars[: at + 1]), after


def draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers from 0 to 2**32 - 1 that belong to a document."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def rearranged(text: bytes, doc_id: object, seed: int, percent: int, suffix_first: int, frame_bytes: int = FRAME_BYTES) -> tuple:
    """Lines of ``text``, form of the result, characters of prefix and middle, and the frames of the result."""
    frames = pack(text, frame_bytes)
    n = frames.lines[-1]
    first, second, chosen, order = draws(doc_id, seed)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= percent:
        return n, "plain", None, None, frames.data
    start, end = sorted((first % (n + 1), second % (n + 1)))
    prefix, rest = cut(frames, start)
    middle, suffix = cut(rest, end - start)
    parts = [[_packed(PREFIX), *prefix.data], [_packed(SUFFIX), *suffix.data]]
    form = "spm" if order % 100 < suffix_first else "psm"
    if form == "spm":
        parts.reverse()
    return n, form, prefix.chars[-1], middle.chars[-1], [*parts[0], *parts[1], _packed(MIDDLE), *middle.data]


def unpacked(frames: Iterable[bytes]) -> Iterator[bytes]:
    """The text in ``frames``, one frame at a time."""
    for frame in frames:
        yield zstandard.decompress(frame)


def restored(result: bytes, form: str) -> bytes:
    """The text that ``result`` was made from."""
    if form == "plain":
        return result
    rest, middle = result.split(MIDDLE)
    if form == "psm":
        prefix, suffix = rest.removeprefix(PREFIX).split(SUFFIX)
    else:
        suffix, prefix = rest.removeprefix(SUFFIX).split(PREFIX)
    return prefix + middle + suffix


def fill_in_middle(text: Column, doc_id: Column, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> Column:
    """Put ``percent`` of all texts in the order prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).

    Texts are cut at two lines drawn by a hash of ``seed`` and ``doc_id``; ``suffix_first`` percent become ``spm``.
    Each part follows its mark: ``<P>``, ``<S>`` or ``<M>``. Texts that are null, empty or hold a mark stay
    ``plain``, as do those not drawn; null ids all draw alike. Returns a struct: ``n`` (lines), ``form``,
    ``prefix_chars``, ``middle_chars`` (null if plain) and ``frames``, the result; see :func:`joined_text`.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, frames array<binary>")
    def arrange(texts: pd.Series, ids: pd.Series) -> pd.DataFrame:
        rows = [
            rearranged((text or "").encode("utf-8", "surrogatepass"), doc_id, seed, percent, suffix_first) for text, doc_id in zip(texts, ids)
        ]
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "frames"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return arrange(text, F.coalesce(doc_id.cast("string"), F.lit("")))


@F.pandas_udf(T.StringType())
def joined_text(frames: pd.Series) -> pd.Series:
    """The text in frames."""
    return frames.map(lambda data: b"".join(unpacked(data)).decode("utf-8", "surrogatepass"))


@F.pandas_udf(T.StringType())
def text_digest(frames: pd.Series) -> pd.Series:
    """SHA-256 of the text in frames, read one frame at a time."""

    def digest(data: Iterable[bytes]) -> str:
        total = hashlib.sha256()
        for piece in unpacked(data):
            total.update(piece)
        return total.hexdigest()

    return frames.map(digest)


@F.pandas_udf(T.StringType())
def original_text(frames: pd.Series, form: pd.Series) -> pd.Series:
    """The text that a result and its form were made from."""
    return pd.Series([restored(b"".join(unpacked(data)), kind).decode("utf-8", "surrogatepass") for data, kind in zip(frames, form)], dtype=object)
