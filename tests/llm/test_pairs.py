"""Near-duplicate jobs against brute force on small made-up rows, odd ones among them."""

import random

import numpy as np
import pytest

from shelfsort.llm.components import connected_components
from shelfsort.llm.embedding_dedup import compare_group, near_vectors
from shelfsort.llm.line_dedup import drop_repeated_lines, kept_lines, within
from shelfsort.llm.minhash_dedup import drop_near_duplicates, near_duplicates


def components(ids, links):
    """Smallest id reachable from every id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_stars_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (5, 4)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_documents_match_brute_force(spark, width, percent):
    draw = random.Random(width)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "two words"), (6, "x" * 5000), (6, "x" * 5000)]
    for group in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([8, 60, 300]))]
        for _ in range(8):
            copy = [f"v{draw.randrange(99)}" if draw.random() < draw.choice([0, 0.01, 0.04]) else w for w in base]
            rows.append((10 + len(rows), " ".join(copy)))
    docs = spark.createDataFrame([(i, t, 1, "n") for i, t in rows] + [(None, "one", 1, "n")], "doc_id long, text string, kept int, node string")
    sets = {i: shingles(t, width) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = near_duplicates(docs, width, percent).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets
    }
    left = drop_near_duplicates(docs, width, percent)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id is not null").collect()) == sorted({want[i] for i in sets})
    assert near_duplicates(docs.limit(0), width, percent).count() == 0


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(30, 16))
    vectors = [c + 0.12 * draw.normal(size=16) * draw.random() for c in centres for _ in range(6)]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, rows[0][1]), (1001, None), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [1.0, None]), (1005, []),
             (1006, [float("inf")] * 16), (1007, [2.0]), (1008, [3.0])]
    got = {r["vec_id"]: tuple(r)[1:] for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    links = [(a, b) for a in unit for b in unit if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9]
    want = components([i for i, _ in rows], links)
    degree = {i: sum(i in pair for pair in links) for i, _ in rows}
    assert got == {i: (degree[i], want[i], want[i] == i) for i, _ in rows}


def test_chain_of_near_vectors_is_one_component(spark):
    # 1-5-6-2: neighbours are 20 degrees apart, all others too far.
    angle = {1: 0, 5: 20, 6: 40, 2: 60}
    rows = [(i, [float(np.cos(np.radians(x))), float(np.sin(np.radians(x)))] + [0.0] * 62) for i, x in angle.items()]
    unit = np.array([v for _, v in rows])
    group = {
        "unit": np.array([v.tobytes() for v in unit], object), "node": np.array(list(angle)), "copies": np.ones(4, np.int64),
        "filters": np.array([np.array([7], np.int32).tobytes()] * 4, object), "place": np.full(4, 7),
        "block": np.zeros(4, int), "block_a": np.zeros(4, int), "block_b": np.zeros(4, int),
    }
    found = compare_group(group, 0.9)
    assert dict(zip(found["node"], zip(found["links"], found["other"]))) == {1: (1, 1), 5: (2, 1), 6: (2, 1), 2: (1, 1)}
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {1: (1, 1), 5: (2, 1), 6: (2, 1), 2: (1, 1)}


def distance(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(line[j] + (x != y), line[j + 1] + 1, new[j] + 1))
        line = new
    return line[-1]


def test_years_in_long_lines_do_not_keep_them_apart(spark):
    # A made-up licence line.
    text = "Copyright {} by the authors; " + "permission is granted to copy and change this text. " * 4
    docs = spark.createDataFrame([(1, text.format("2019, 2019")), (2, text.format("2021, 2019")), (3, text.format("2345, 2019"))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in drop_repeated_lines(docs).collect()) == [1, 3]


def test_lines_are_taken_out_once(spark, capsys):
    docs = spark.createDataFrame([(1, "one\ntwo"), (2, "two\nthree")], "doc_id long, text string")
    drop_repeated_lines(docs).explain("simple")
    assert capsys.readouterr().out.count("ArrowEvalPython [without_repeats(") == 1


def test_many_lines_with_one_beginning(spark):
    # Made-up notices: 2,600 different ones, 40 of them again with two letters changed, and page numbers.
    draw = random.Random(7)
    lines = ["Copyright and all rights: " + "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=16)) for _ in range(2600)]
    again = [line[:28] + "#" + line[29:35] + "#" + line[36:] for line in lines[::65]]
    pages = [f"Page {i:07d} of the long archive of pages" for i in range(2100)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(again + ["other"])), (3, "\n".join(pages))], "doc_id long, text string")
    kept = {r["doc"]: r["kept"] for r in kept_lines(docs).collect()}
    assert kept == {1: list(range(2600)), 2: [40], 3: [0]}


def test_banded_distance():
    draw = random.Random(2)
    for _ in range(3000):
        a, b = ("".join(draw.choice("abç") for _ in range(draw.randrange(9))) for _ in range(2))
        assert [within(a, b, k) for k in range(4)] == [distance(a, b) <= k for k in range(4)]


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_match_brute_force(spark, edits):
    draw = random.Random(3)
    lines = ["".join(draw.choice("abcdefgh ") for _ in range(draw.randrange(18, 40))) for _ in range(25)]
    texts = {0: None, 1: "", 2: "\n\n", 3: "short\nshort", 4: "shore"}
    for i in range(5, 60):
        text = []
        for line in draw.choices(lines, k=3):
            for _ in range(draw.choice([0, 0, 1, 2, 3])):
                at = draw.randrange(len(line))
                line = draw.choice([line[:at] + line[at + 1 :], line[:at] + "z" + line[at:], line[:at] + "é" + line[at + 1 :]])
            text.append(line)
        texts[i] = "\n".join(text)
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, kept int")
    seen, want = [], {}
    for i, text in texts.items():
        for n, line in enumerate((text or "").split("\n")):
            if line and not any(line == x or min(len(line), len(x)) >= 20 and distance(line, x) <= edits for x in seen):
                want.setdefault(i, []).append(n)
            if line:
                seen.append(line)
    assert {r["doc"]: r["kept"] for r in kept_lines(docs, edits).collect()} == want
    left = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs, edits).collect()}
    assert set(left) == {0, 1, 2, *want} and left[2] == "\n\n" and left[0] is None
    assert all(left[i].split("\n") == [texts[i].split("\n")[n] for n in kept] for i, kept in want.items())
