"""Row-wise corpus jobs: exact results on small made-up texts, round trips, and accuracy on documents held out."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfsort.llm import decontamination, html_text, language_id, mixing, queries, warc

ITEMS = [("a", "one two three four five six"), ("b", "three FOUR five, nine"), ("c", "ten"), ("d", None), ("e", "..."), ("a", "seven eight nine ten")]


def test_benchmark_passages_match_brute_force(spark, monkeypatch):
    draw = random.Random(4)
    names = "one two three four five six seven eight nine ten x y".split()
    texts = [None, "", "...", "ten", "Three four-five nine"] + [" ".join(draw.choices(names, k=draw.randrange(1, 40))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_hit long, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    windows = {}
    for name, text in ITEMS:
        words = [w.decode() for w in decontamination.item_words(text)]
        for i in range(max(len(words) - 2, bool(words))):
            windows.setdefault(tuple(words[i : i + 3]), set()).add(name)
    for pass_words in (1_000_000, 3):  # one automaton, then one for each item or two
        monkeypatch.setattr(decontamination, "PASS_WORDS", pass_words)
        for r in decontamination.find_items(docs, items, window=3).collect():
            words = [w.decode() for w in decontamination.item_words(texts[r["row"]["n_hit"]])]
            hit, found = set(), set()
            for window, owners in windows.items():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i : i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found |= owners
            assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(found))
    assert decontamination.find_items(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_long_passages_are_cut_and_full_ones_go(spark):
    clean = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, "one two three four"), (2, f"{clean}, One two: three four five six. End"), (3, None)], "doc_id long, text string")
    left = decontamination.decontaminate(docs, spark.createDataFrame(ITEMS, "item_id string, text string"), 3, 5, 5)
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {2: f"{clean}, . End", 3: None}


def test_short_items_are_cut_from_long_documents(spark):
    # Made-up items of 40 and 13 words in a document of over 1,200.
    item, small = " ".join(f"q{i}" for i in range(40)), " ".join(f"s{i}" for i in range(13))
    clean = " ".join(f"w{i}" for i in range(1200))
    docs = spark.createDataFrame([(1, f"{clean} {item}. Then {small}. End")], "doc_id long, text string")
    items = spark.createDataFrame([("a", item), ("b", small)], "item_id string, text string")
    assert [r["text"] for r in decontamination.decontaminate(docs, items).collect()] == [f"{clean} . Then . End"]


def test_documents_are_scanned_once(spark, capsys):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    decontamination.decontaminate(docs, spark.createDataFrame(ITEMS, "item_id string, text string")).explain("simple")
    assert capsys.readouterr().out.count("ArrowEvalPython [scan(") == 1


def test_mix_reaches_targets(spark):
    draw = random.Random(5)
    rows = [(i, " ".join("w" * draw.choice([1, 5, 40])), draw.choice(["a", "a", "a", "b", "c", None]), 7) for i in range(600)]
    rows += [(0, None, "a", 7), (None, "x y", "b", 7), (0, None, "empty", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mix = mixing.mix_sources(docs)
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    sums = mix.groupBy("row.source").agg(F.max("source_size").alias("all"), F.max("target").alias("target"),
                                         F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    total = sum(r["all"] for r in sums)
    assert abs(sum(r["target"] for r in sums) - 1.5 * total) < 1e-6 * total
    assert all(abs(r["taken"] - r["target"]) <= 40 and r["most"] <= 2 and r["target"] <= 2 * r["all"] for r in sums)
    # Shares found step by step: cap at twice the source, share the rest again by weight.
    weight = dict(zip(["a", "b", "c", "empty", None], [5, 2, 1, 5, 2]))
    size, want = {r["source"]: r["all"] for r in sums}, {}
    while True:
        rest, open_ = 1.5 * total - sum(want.values()), [s for s in size if s not in want]
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s: 2 * size[s] for s in open_ if share[s] > 2 * size[s]}
        want |= over or share
        if not over:
            break
    assert all(abs(r["target"] - want[r["source"]]) < 1e-6 * total for r in sums)
    assert mixing.mixed_documents(docs).columns == [*docs.columns, "copy"]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_pages_survive_archives(spark):
    long = "".join(random.Random(6).choices("añ<>\r\n", k=150_000))
    pages = [(1, "http://a/\r\nX: y", "same"), (2, "u", "same"), (3, None, None), (4, "u", ""), (5, "u", long), (6, "u", "WARC/1.1\r\n\r\n"), (None, "u", "same"), (1, "u", "same")]
    folder = tempfile.mkdtemp(prefix="archives-") + "/new"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = [(r["page_id"], r["record_type"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"]).decode(), r["complete"])
           for r in warc.read_archives(spark, folder).collect()]
    want = [(1, "response", None, "same", True)] * 2 + [(2, "revisit", 1, None, True), (None, "revisit", 1, None, True), (3, "response", None, "", True),
            (4, "revisit", 3, None, True), (5, "response", None, long, True), (6, "response", None, pages[5][2], True)]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<p>only &amp; text</p>", "only & text"),
    ("<nav>menu</nav><article><h1>A  b</h1><p>c <i>d</i>e<br><p>f &lt;g<aside>x</aside></article><footer>y</footer>", "A b\nc de\nf <g"),
    ("<div id=menu><a>x</a></div><div><p>" + "long text " * 30 + "</p><p>end</p></div><ul><li><a>1</a><li><a>2</a></ul>", ("long text " * 30).strip() + "\nend"),
    ("<article><p>a</p><div class='user-comments'><p>no</p></div><script>var x = '</p>'</script><form>q</form></article>", "a"),
    # The main text is in a plain part beside article cards.
    ("<div><p>" + "long text " * 30 + "</p><p>" + "more text " * 30 + "</p></div>" + "<article><h2>Card</h2><p>tease</p></article>" * 3,
     ("long text " * 30).strip() + "\n" + ("more text " * 30).strip()),
    # Names of wrappers that tell what else is on the page.
    ("<div class='content has-sidebar'><article><p>a b c</p></article><div class='sidebar'>x</div></div>", "a b c"),
    ("<article class='post category-social comments-open'><p>a b c</p><p>d</p></article><div id='comments'><article>x</article></div>", "a b c\nd"),
    ("<div class='content has-sidebar'><p>" + "long text " * 30 + "</p></div><div class='ad'>x</div>", ("long text " * 30).strip()),
    # Short article, long comments.
    ("<article><p>a b c</p></article><div class='comments'><p>" + "long text " * 30 + "</p></div>", "a b c"),
    # Comments that hold articles of their own, and no other article on the page.
    ("<div class='comments'><article><p>a b c</p></article></div>", "a b c"),
    # A headline and a short part beside the long one; links go.
    ("<ul><li><a>menu</a></ul><h1>Head</h1><div><p>" + "long text " * 30 + "</p></div><div><p>Short end.</p></div><div><a>x</a> <a>y</a></div>",
     "Head\n" + ("long text " * 30).strip() + "\nShort end."),
    ("<div><p>" + "long text " * 30 + "</p></div><div>between</div><div><p>" + "more text " * 30 + "</p></div>",
     ("long text " * 30).strip() + "\nbetween\n" + ("more text " * 30).strip()),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("query,column,least", [("document_quality", "quality", 0.93), ("document_toxicity", "toxic", 0.93)])
def test_classifiers_on_documents_held_out(spark, sf01, query, column, least):
    rows = getattr(queries, query)(spark, sf01).where("held_out").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    assert sum(r["predicted"] == r[column] for r in rows) / len(rows) >= least
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_on_documents_held_out(spark, sf01):
    rows = queries.document_languages(spark, sf01).where("held_out").join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id").collect()
    known = [r for r in rows if r["lang"] and r["lang_pred"] != "und"]
    assert sum(r["lang_pred"] == r["lang"] for r in known) / len(known) >= 0.95


def test_texts_without_known_languages(spark):
    docs = spark.createDataFrame([(i, None, t) for i, t in enumerate(["a text", None, ""])], "doc_id long, lang string, text string")
    for some in (docs, docs.limit(0)):
        model = language_id.fit_languages(some)
        assert model[0] == []
        found = some.select(language_id.language(F.col("text"), *model).alias("x")).select("x.*").collect()
        assert [tuple(r) for r in found] == [("und", 0.0)] * some.count()


def test_rare_languages_are_learned(spark):
    docs = spark.range(100_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") == 7, "rare").otherwise("common").alias("lang"), F.lit("the cat").alias("text")
    )
    assert language_id.fit_languages(docs)[0] == ["common", "rare"]


def test_pipeline_on_odd_tables(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/odd")
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert out.columns == [*docs.columns, "copy"] and 0 < out.count() <= 1.5 * docs.count()
