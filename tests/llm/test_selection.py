"""Address rules, filter reports and fill-in-the-middle texts against plain versions of themselves."""

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shelfsort.llm import fill_in_middle, filter_audit, queries, url_filter

RULES = "host string, path string, allow boolean"


def test_rules_decide_on_every_page(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/pages.parquet")
    odd = [(-1, None), (-2, "a.net/x"), (-3, "HTTP://Sub.Example.NET/en/?q=://x.org/fr/"), (-4, "http://net"), (-5, "http://net/"),
           (-6, "http://xnet/"), (-7, "http://a.org/fr/\nb"), (-8, "http://b.example.com/de/x#y"), (-9, "://org/fr/?"), (-10, "http://example.net/en")]
    pages = table.select("page_id", "url", "html").union(spark.createDataFrame(odd, "page_id long, url string").withColumn("html", F.lit("<p>x")))
    rules = spark.createDataFrame(queries.ADDRESS_RULES, RULES)
    got = url_filter.judge_addresses(pages, rules).collect()
    assert len(got) == pages.count()
    for r in got:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r["row"]["url"] or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, "allow" if ok else "block") for h, p, ok in queries.ADDRESS_RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)
    assert url_filter.judge_addresses(pages.limit(0), rules).count() == 0
    assert url_filter.judge_addresses(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == pages.count()


def test_blocks_reach_aliases_unless_a_rule_allows_them(spark):
    pages = [
        (1, "https://a.com/1", "<head><link rel='canonical' href='http://bad.net/x'></head>"),  # names a blocked page
        (2, "http://b.com/2?q=1#top", "<LINK HREF=//a.com/1 REL=canonical>"),  # names page 1
        (3, "http://good.org/fr/3", "<meta http-equiv=refresh content='0; URL=http://a.com/1'>"),  # allowed by a rule
        (4, "http://c.com/4", "<!-- <link rel=canonical href='http://bad.net/'> --><body><link rel=canonical href='http://bad.net/'>"),
        (5, "http://d.com/dir/5", "<link rel='canonical' href='six'>"), (6, "http://d.com/dir/six", None),
        (7, "http://e.com", "<link rel='canonical' href='/x?a=1&amp;b=2'>"), (8, "http://e.com/x?a=1&b=2", ""),
        (9, "http://f.com/9", "<link rel=stylesheet href='http://bad.net/canonical.css'>"), (10, None, "<link rel=canonical href='http://bad.net/'>"),
    ]
    logged = spark.createDataFrame([("http://d.com/dir/six", "https://bad.net/y"), ("http://bad.net/z", "http://e.com/x?a=1&b=2"), (None, "x")], "url string, alias string")
    rules = spark.createDataFrame(queries.ADDRESS_RULES, RULES)
    frame = spark.createDataFrame(pages, "host long, url string, html string")

    def blocked(redirects):
        return {r["row"]["host"] for r in url_filter.judge_addresses(frame, rules, redirects, ("host",)).where("verdict = 'block'").collect()}

    assert blocked(None) == {1, 2}
    assert blocked(logged) == {1, 2, 5, 6, 7, 8}


def test_filter_report_matches_every_order_run_in_turn(spark):
    draw = random.Random(8)
    rows = [(0, None, None), (1, "", "en"), (2, "A" * 3, "de"), (3, None, "de")]
    for i in range(4, 80):
        text = " ".join(draw.choices([f"w{k}" for k in range(draw.choice([20, 400]))] + ["ABCDEFGHIJ"] * draw.choice([0, 20]), k=draw.choice([60, 130])))
        rows.append((i, draw.choice([text + draw.choice(["", "\x0b#"]), rows[-1][1], "same"]), draw.choice(["en", "de", None])))
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 90, 2)] + [(4, 1, 1), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    first, failed = {}, {}
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[i] = {name for name, fails in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text), first.setdefault(text, i) != i)) if fails}
    want = {}
    for part in ("", "en", "de"):
        inside, total = [i for i, _, lang in rows if (lang or "") == part], Counter()
        for order in permutations("ABCDE"):
            left = set(inside)
            for step, name in enumerate(order, 1):
                fails = {i for i in inside if name in failed[i]}
                gone = left & fails
                left -= gone
                total[name] += len(gone)
                want[part, "".join(order), step] = [name, len(left), len(gone), len(fails - gone), sum(failed[i] == {name} for i in inside),
                                                    len(gone & good), len(gone & toxic)]
        for (p, _, _), row in want.items():
            if p == part:
                row.append(total[row[0]])
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, failed int")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    report = filter_audit.audit_filters(docs, known, filter_audit.text_failures(F.col("text")), "E")
    got = [tuple(r) for r in report.collect()]
    assert len(got) == len(want) and {r[:3]: list(r[3:]) for r in got} == want
    assert filter_audit.audit_filters(docs.limit(0), known, filter_audit.text_failures(F.col("text")), "E").count() == 0


def test_fair_shares_of_games_with_known_values():
    assert filter_audit.fair_shares([0, 7]) == [7]
    assert filter_audit.fair_shares([0, 1, 1, 1, 1, 1, 1, 1]) == [Fraction(1, 3)] * 3
    assert filter_audit.fair_shares([0, 3, 5, 8]) == [3, 5]


@pytest.mark.parametrize("frame_bytes", [1, 40, 64 * 1024])
def test_middles_go_last_and_texts_come_back(frame_bytes):
    draw = random.Random(9)
    texts = ["", "\n", "one", "a\n\nb\n", "has <S> in it\nx", "é\n" * 500] + ["".join(draw.choices("añ𝒳 \r\n", k=draw.randrange(300))) for _ in range(300)]
    forms = Counter()
    for doc_id, text in enumerate(texts):
        n, form, prefix_chars, middle_chars, frames = fill_in_middle.rearranged(text.encode(), doc_id, 7, 90, 50, frame_bytes)
        digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        plain = not text or "<S>" in text or h[2] % 100 >= 90
        want = "plain" if plain else "spm" if h[3] % 100 < 50 else "psm"
        made = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[want]
        result = b"".join(fill_in_middle.unpacked(frames))
        assert (n, form, result.decode()) == (len(lines), want, made)
        assert (prefix_chars, middle_chars) == ((None, None) if plain else (len(prefix), len(middle)))
        assert fill_in_middle.restored(result, form).decode() == text
        forms[form] += 1
    assert min(forms.values()) > 10 and len(forms) == 3


def test_every_document_comes_back_from_its_middle_last_form(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    made = queries.middle_last_texts(spark, f"{data_root}/odd").join(docs, "doc_id")
    assert made.where("restored_sha256 = digest and (form = 'plain') = (output_sha256 = digest)").count() == docs.count()
    one = spark.createDataFrame([(None, "a\nb"), (5, None)], "doc_id long, text string")
    made = one.select(fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("x")).select("x.form", fill_in_middle.joined_text("x.frames").alias("t"))
    assert [len(r["t"]) for r in made.collect()] == [12, 0]
