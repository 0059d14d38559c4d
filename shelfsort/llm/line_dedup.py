"""Repeated and nearly repeated lines across documents, by a segment-partition edit join.

Two lines within ``k`` edits of each other have one of ``k + 1`` segments in common, at nearly the same place. The
shorter line of a pair is found by its segments, the longer one asks with the substrings that could match them,
given both lengths. Only hashes of lines and segments are compared first. The texts of lines that may have a
partner are then read again, and a banded bit-parallel edit distance decides. Where very many lines share a
segment, such as a template's beginning, what is left of them is cut in segments once more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort.llm.shingles import mix
from shelfsort.llm.tables import broadcast_if_small, by_group, gathered, meet_in_blocks, stored, whole_groups

#: Edits between lines that count as the same, and characters from which lines are compared that way.
EDITS, NEAR_CHARS = 2, 20
#: Stands for a missing document id; such documents come last.
NO_ID = 2**63 - 1
#: Characters of text that are hashed at once.
PIECE = 200_000
#: Lines with one segment in common from which the segment alone says too little, and how often what is left of
#: them is cut in segments again.
CROWD, ROUNDS = 2_000, 3
#: Characters that one comparing task holds from each side.
BLOCK_CHARS = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def same_start(a: str, b: str) -> int:
    """How many characters two texts have in common at the beginning."""
    same, most = 0, min(len(a), len(b))
    while same < most:
        middle = (same + most + 1) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            most = middle - 1
    return same


def within(a: str, b: str, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions or replacements turn ``a`` into ``b``.

    One integer holds a column of the edit table's band, a bit for each diagonal; it is updated with a few
    bit operations for every character of ``b``.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    for _ in range(2):  # what both begin or end with needs no edits
        same = same_start(a, b)
        a, b = a[same:][::-1], b[same:][::-1]
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + edits)
    mask = (1 << (2 * edits + 1)) - 1
    # reach[k]: diagonals whose cell in the current column has a distance of k or less. Bit d is row j + d - edits.
    reach = [((1 << (edits + k + 1)) - 1) & ~((1 << edits) - 1) & mask for k in range(edits + 1)]
    for j, c in enumerate(b):
        same = places.get(c, 0) >> j & mask
        before = 0
        new = []
        for k in range(edits + 1):
            cells = reach[k] & same
            if k:
                # From k - 1: replaced (same diagonal), inserted from b (one diagonal up), deleted from a (one down).
                cells |= reach[k - 1] | reach[k - 1] >> 1 | before << 1 & mask
            new.append(cells)
            before = cells
        if not before:
            return False
        reach = new
    return bool(reach[edits] >> (len(a) - len(b) + edits) & 1)


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64, ``n`` of each at least."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            _powers[i] = np.cumprod(np.append(np.uint64(1), np.full(2 * n, base, np.uint64)), dtype=np.uint64)
    return _powers


def _lines(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of ``text`` and a closing line feed, and where each line starts and ends."""
    codes = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(codes == 10)
    return codes, np.concatenate(([0], ends[:-1] + 1)), ends


def parities(text: str) -> np.ndarray:
    """For every line, 64 parities of how often its letter pairs occur. One edit changes four of them at most."""
    codes, starts, ends = _lines(text)
    pairs = codes[:-1] * np.uint64(_BASE) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    bits = np.append(np.left_shift(np.uint64(1), pairs >> np.uint64(58)), np.uint64(0))
    bits[ends] = 0
    bits[ends[ends > 0] - 1] = 0  # the line feed is no letter
    return np.bitwise_xor.reduceat(bits, starts)


def probes(text: str, edits: int, near_chars: int) -> list[np.ndarray]:
    """Segment keys of all lines of ``text``, for lines of ``near_chars`` characters or more: line, key, own.

    Two such lines that are ``edits`` apart or less have a key in common that one of them has as its ``own``. A key
    stands for a substring, the segment it may match, and the length of the line that has this segment.
    """
    codes, starts, ends = _lines(text)
    power, inverse = _power_tables(len(codes))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * power[: len(codes)], dtype=np.uint64)))
    n, length, found = edits + 1, ends - starts, []
    for less in range(n):
        line = np.flatnonzero(length - less >= near_chars)
        other = length[line] - less
        short, extra = np.divmod(other, n)
        for i in range(n):
            size = short + (i >= n - extra)
            place = short * i + np.maximum(0, i - (n - extra))
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                inside = (place + shift >= 0) & (place + shift + size <= length[line])
                at, to = (starts[line] + place + shift)[inside], size[inside]
                key = (sums[at + to] - sums[at]) * inverse[at] + other[inside].astype(np.uint64) * np.uint64(2 * n) + np.uint64(i)
                found.append((line[inside], mix(key), np.full(len(at), not less and not shift)))
    return [np.concatenate(x) for x in zip(*found)]


def pieces(texts: Iterable[str], *lists: Iterable) -> Iterator[tuple]:
    """Join texts, and cut long ones between lines, to about ``PIECE`` characters; lists by line go along."""
    held, size = [], 0
    for text, *rest in zip(texts, *lists):
        at = line = 0
        while at <= len(text):
            end = text.find("\n", at + PIECE)
            part = text[at : end if end >= 0 else len(text)]
            n = part.count("\n") + 1
            held.append((part, *[x[line : line + n] for x in rest]))
            size, at, line = size + len(part), at + len(part) + 1, line + n
            if size >= PIECE:
                yield "\n".join(x[0] for x in held), *map(np.concatenate, list(zip(*held))[1:])
                held, size = [], 0
    if held:
        yield "\n".join(x[0] for x in held), *map(np.concatenate, list(zip(*held))[1:])


def may_repeat(batches: Iterable[pd.DataFrame], edits: int) -> Iterator[pd.DataFrame]:
    """Rows of lines that may be ``edits`` apart from another line with the same key, which one of them owns.

    The rows are sorted by key, owners first. Lines of a crowd are passed on untested, as soon as it is seen to be one.
    """
    held, crowd, owned = None, None, False

    def tested(rows: pd.DataFrame) -> pd.DataFrame:
        key, line, parity = (rows[c].to_numpy() for c in ("key", "id", "parity"))
        parity = parity.view(np.uint64)  # bits of negative numbers are counted otherwise
        begin = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        size = np.diff(np.append(begin, len(key)))
        group = np.repeat(np.arange(len(begin)), size)
        own = np.flatnonzero(rows["own"].to_numpy() & (size[group] > 1))
        hit = np.zeros(len(key), bool)
        ends = np.cumsum(size[group[own]])
        at = 0
        while at < len(own):  # a bounded number of pairs at a time
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 500_000, "right")))
            some = own[at:to]
            n = size[group[some]]
            a = np.repeat(some, n)
            b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[group[some]], n)
            near = (line[a] != line[b]) & (np.bitwise_count(parity[a] ^ parity[b]) <= 4 * edits)
            hit[a[near]] = hit[b[near]] = True
            at = to
        return rows[hit]

    for rows in batches:
        if held is not None:
            rows = pd.concat((held, rows), ignore_index=True)
        last = int(np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1])) if len(rows) else 0
        done, held = rows.iloc[:last], rows.iloc[last:]
        if crowd is not None:
            if owned:
                yield done[done["key"] == crowd]
            done = done[done["key"] != crowd]
        if len(done):
            yield tested(done)
        if len(held) and (len(held) > CROWD or held["key"].iloc[0] == crowd):
            if held["key"].iloc[0] != crowd:
                crowd, owned = held["key"].iloc[0], held["own"].iloc[0]
            if owned:
                yield held
            held = held.iloc[:0]
    if held is not None and len(held):
        yield tested(held)


def repeats_in(group: dict[str, np.ndarray], edits: int) -> np.ndarray:
    """Whether each line of a group is near an earlier one. Each is compared until one is found."""
    order = np.lexsort((group["line_no"], group["version"], group["doc"]))
    lines, block, own = group["line"][order], group["block"][order], group["own"][order]
    parity = parities("\n".join(lines))
    cross = group["block_a"][0] != group["block_b"][0]
    length = np.array([len(x) for x in lines])
    found = np.zeros(len(lines), bool)
    for i in range(1, len(lines)):
        apart = np.bitwise_count(parity[:i] ^ parity[i])
        near = (apart <= 4 * edits) & (np.abs(length[:i] - length[i]) <= edits) & (own[:i] | own[i])
        if cross:
            near &= block[:i] != block[i]
        likely = np.flatnonzero(near)
        likely = likely[np.argsort(apart[likely], kind="stable")]  # one of the likeliest mostly decides
        found[i] = any(lines[k] != lines[i] and within(lines[k], lines[i], edits) for k in likely)
    return found[np.argsort(order)]


@F.pandas_udf(T.IntegerType())
def common_start(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([same_start(*x) for x in zip(a, b)], dtype="int32")


def spread_crowds(lines: DataFrame, edits: int) -> DataFrame:
    """Give the lines of crowds keys that say more: of segments of what is not the same in the whole crowd.

    All lines of a crowd begin as its first and last one by order both do, and end alike in the same way. Leaving
    that out changes no edit distance, so two near lines still share a key. Crowds that differ in a few characters
    only, such as page numbers, stay as they are: in them, nearly every line soon meets one that is near.
    """
    columns = lines.columns
    for _ in range(ROUNDS):
        crowds = stored(lines.groupBy("key").count().where(F.col("count") > CROWD).select("key"))
        if crowds.isEmpty():
            break
        crowded = lines.join(broadcast_if_small(crowds, 16), "key")
        back = F.reverse("line")
        ends = crowded.groupBy("key").agg(
            F.min("line").alias("a"), F.max("line").alias("b"), F.min(back).alias("c"), F.max(back).alias("d"), F.min(F.length("line")).alias("least")
        )
        same = ends.select("key", common_start("a", "b").alias("ahead"), common_start("c", "d").alias("behind"), "least")
        same = same.select("key", "ahead", F.least("behind", F.col("least") - F.col("ahead")).alias("behind"), "least")
        same = stored(same.where(F.col("least") - F.col("ahead") - F.col("behind") >= 3 * (edits + 1)).drop("least"))
        if same.isEmpty():
            break

        def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, rows in batch.groupby(batch["line"].str.len().cumsum() // PIECE):
                    rest = "\n".join(x[a : len(x) - b] for x, a, b in zip(rows["line"], rows["ahead"], rows["behind"]))
                    line, key, own = probes(rest, edits, 0)
                    key = mix(rows["key"].to_numpy().view(np.uint64)[line] + key)
                    out = rows.iloc[line].assign(key=key.view(np.int64), own=own)
                    yield out[columns]

        others = lines.join(broadcast_if_small(same.select("key"), 16), "key", "left_anti")
        lines = stored(others.union(crowded.join(broadcast_if_small(same, 24), "key").mapInPandas(spread, lines.schema)))
    return lines


def document_version(docs: DataFrame) -> DataFrame:
    """Add ``doc`` and ``version``: the id, and a hash that tells texts with the same id, or none, apart."""
    return docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "version": F.xxhash64("text")})


def kept_lines(docs: DataFrame, edits: int = EDITS, near_chars: int = NEAR_CHARS) -> DataFrame:
    """Lines of every document that no earlier line repeats: ``doc``, ``version`` and ``kept``, line numbers from 0.

    A line repeats an earlier one (by document id, then line number) if both are equal, or if both have
    ``near_chars`` characters or more and ``edits`` edits or fewer between them. Empty lines are not listed.
    Documents with no line to keep have no row. ``version`` is a hash of the text: rows that share an id, or have
    none, are told apart by it and come in its order; rows that share both are one document.
    """
    texts = document_version(docs.select("doc_id", "text").where("text is not null"))
    hashes = F.transform(F.split("text", "\n"), lambda line: F.when(line != "", F.struct(F.xxhash64(line).alias("id"), F.xxhash64(F.lit(1), line).alias("check"))))
    first = stored(
        texts.select("doc", "version", F.posexplode(hashes).alias("line_no", "line")).where("line is not null")
        .groupBy("line").agg(F.min(F.struct("doc", "version", "line_no")).alias("at")).select("line.id", "at.*")
    )

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, ids in pieces(batch["text"], batch["ids"]):
                (line, key, own), parity = probes(text, edits, near_chars), parities(text)
                once = np.zeros(len(ids), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                yield pd.DataFrame({"key": key.view(np.int64), "id": ids[line], "parity": parity[line].view(np.int64), "own": own})[once[line]]

    ids = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    asked = texts.select("text", ids.alias("ids")).mapInPandas(ask, "key long, id long, parity long, own boolean")
    some = asked.repartition("key").sortWithinPartitions("key", F.desc("own")).mapInPandas(
        lambda batches: (rows[["key", "id", "own"]] for rows in may_repeat(batches, edits)), "key long, id long, own boolean"
    )
    some = stored(some.distinct())

    # The lines' texts, from the first place each has.
    wanted = stored(
        first.join(broadcast_if_small(some, 24), "id").groupBy("doc", "version")
        .agg(F.collect_list(F.struct("line_no", "key", "own")).alias("wanted")).select("doc", "version", "wanted.line_no", "wanted.key", "wanted.own")
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc, version, text, numbers, keys, own in (row for batch in batches for row in batch.itertuples(index=False)):
            lines = text.split("\n")
            yield pd.DataFrame({"key": keys, "doc": doc, "version": version, "line_no": numbers, "own": own, "line": [lines[i] for i in numbers]})

    texts = texts.join(broadcast_if_small(wanted, 400), ["doc", "version"]).select("doc", "version", "text", "line_no", "key", "own")
    lines = stored(texts.mapInPandas(lambda b: gathered(read(b)), "key long, doc long, version long, line_no int, own boolean, line string"))
    weighed = spread_crowds(lines, edits).withColumns({"chars": F.length("line") + 50, "place": F.xxhash64("doc", "version", "line_no")})
    blocks = meet_in_blocks(weighed, "key", "place", "chars", BLOCK_CHARS).drop("chars", "place")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["key", "block_a", "block_b"]):
            found = repeats_in(group, edits) if group["own"].any() else np.zeros(1, bool)
            if found.any():
                yield pd.DataFrame({c: group[c][found] for c in ("doc", "version", "line_no")})

    place = ["doc", "version", "line_no"]
    later = by_group(blocks, "key", "block_a", "block_b").mapInPandas(lambda b: gathered(compare(b)), "doc long, version long, line_no int")
    left = first.join(stored(later.distinct()), place, "left_anti")
    return left.groupBy("doc", "version").agg(F.array_sort(F.collect_list("line_no")).alias("kept"))


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, near_chars: int = NEAR_CHARS) -> DataFrame:
    """``docs`` without the lines that :func:`kept_lines` finds repeated; all columns stay.

    Empty lines stay where they are. A document goes if it had lines and none of them is left. One whose text
    is null or has only empty lines stays as it is.
    """

    def without_repeats(texts: pd.Series, kept: pd.Series) -> pd.Series:
        def left(text: str | None, numbers: np.ndarray | None) -> str | None:
            if not text or not text.strip("\n"):
                return text
            lines, numbers = text.split("\n"), set(() if numbers is None else numbers.tolist())
            return "\n".join(line for i, line in enumerate(lines) if not line or i in numbers) if numbers else None

        return pd.Series([left(*x) for x in zip(texts, kept)], dtype=object)

    kept = kept_lines(docs, edits, near_chars)
    row = document_version(docs.select(F.struct("*").alias("row"), "doc_id", "text")).select("row", "doc", "version")
    # The result is filtered and returned. Only a function marked so is then run once, in one Python process per task.
    cut = F.pandas_udf(without_repeats, T.StringType()).asNondeterministic()
    joined = row.join(kept, ["doc", "version"], "left").withColumn("left", cut("row.text", "kept"))
    left = joined.where("row.text is null or left is not null")
    return left.select(*[F.col("left" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])
