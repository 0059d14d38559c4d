"""Title jobs: sampling, splits, tokens, features and the linear title classifier.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.  The
sampled and tokenised training set is computed once per (data folder, size,
seed), saved below the checkpoint folder and reused by every later job, so both
title models and all reports see the same split.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions import text as T
from shelfsort.models import svm
from shelfsort.operators import features as FE
from shelfsort.operators import sampling as S
from shelfsort.session import fitted_path, is_complete, work_path
from shelfsort.sources.tables import read_table

SEED = 42

LABELLED_TEXT_SCHEMA = "tokens string, category_seq int, product_seq long"


# ---------------------------------------------------------------- column jobs

def _title_job(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    return products.select("product_seq", fn(F.col("product_name")).alias("text"))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with the punctuation the title network ignores deleted or blanked."""
    return _title_job(spark, data_dir, T.strip_punctuation)


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles stripped and lower-cased, except titles containing ':'."""
    return _title_job(spark, data_dir, T.clean_text)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with each run of Unicode white space turned into one space, ends stripped."""
    return _title_job(spark, data_dir, T.collapse_whitespace)


def keep_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles reduced to spaces, Hangul and ASCII letters."""
    return _title_job(spark, data_dir, T.keep_letters)


def tag_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles as 'surface/Tag' tokens from the default script-run tagger."""
    products = read_table(spark, data_dir, "products")
    return products.select("product_seq", T.tag_tokens(F.col("product_name")).alias("tokens"))


# ---------------------------------------------------------------- classes, samples, splits

def class_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories in ascending numeric id order, numbered from 0."""
    return FE.class_list(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "categories"))


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's class index and one-hot vector over the class list."""
    from shelfsort.functions.arrays import one_hot

    products = read_table(spark, data_dir, "products")
    classes = FE.collect_classes(FE.class_list(products, read_table(spark, data_dir, "categories")))
    idx = FE.class_index_of(F.col("category_seq"), classes)
    return products.select("product_seq", idx.alias("class_index")).withColumn(
        "one_hot", one_hot(F.col("class_index"), len(classes))
    )


def products_by_category(spark: SparkSession, data_dir: str, category_seq: int = 7, limit: int | None = None) -> DataFrame:
    """Products of one category (the filter reaches the Parquet scan); ``limit`` None means all."""
    rows = read_table(spark, data_dir, "products").where(F.col("category_seq") == F.lit(category_seq)).select(
        "product_seq", "product_name", "category_seq"
    )
    return rows.limit(limit) if limit is not None else rows


def random_sample(spark: SparkSession, data_dir: str, n: int | None = S.DEFAULT_SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Seeded uniform sample of products without replacement."""
    return S.random_sample(read_table(spark, data_dir, "products"), n, seed)


def holdout_split(spark: SparkSession, data_dir: str, n: int | None = S.DEFAULT_SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """The sample split into test (first tenth of a seeded shuffle) and train."""
    sample = S.random_sample(read_table(spark, data_dir, "products"), n, seed)
    return S.holdout_split(sample, seed).select("product_seq", "category_seq", "split")


def training_set_path(spark: SparkSession, data_dir: str, n: int | None, seed: int) -> str:
    return fitted_path(spark, "title_set", data_dir, ("products", "categories"), n, seed)


def build_training_set(spark: SparkSession, data_dir: str, n: int | None = S.DEFAULT_SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Sample, split and tokenise titles (not saved)."""
    sample = S.random_sample(read_table(spark, data_dir, "products"), n, seed)
    split = S.holdout_split(sample, seed)
    return split.select(
        "product_seq", "category_seq", "split", FE.title_tokens(F.col("product_name")).alias("tokens")
    )


def prepare_title_training_set(
    spark: SparkSession,
    data_dir: str,
    n: int | None = S.DEFAULT_SAMPLE_SIZE,
    seed: int = SEED,
    rebuild: bool = False,
) -> DataFrame:
    """The saved labelled title set shared by both title models.

    Writes a Parquet table, one text folder of 'tokens,category_seq,product_seq'
    lines per split, and the class list; a later call reuses them unless
    ``rebuild`` is set.
    """
    path = training_set_path(spark, data_dir, n, seed)
    if rebuild or not is_complete(spark, f"{path}/class_list"):  # written last
        rows = build_training_set(spark, data_dir, n, seed)
        rows.write.mode("overwrite").parquet(f"{path}/rows")
        saved = spark.read.parquet(f"{path}/rows")
        saved.select(
            "split", F.concat_ws(",", "tokens", F.col("category_seq").cast("string"), F.col("product_seq").cast("string")).alias("value")
        ).write.mode("overwrite").partitionBy("split").text(f"{path}/lines")
        class_list(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(f"{path}/class_list")
    return spark.read.parquet(f"{path}/rows").select("product_seq", "category_seq", "split", "tokens")


def write_labelled_text(spark: SparkSession, data_dir: str, n: int | None = S.DEFAULT_SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """The labelled lines written per split, read back with an explicit schema."""
    prepare_title_training_set(spark, data_dir, n, seed)
    path = training_set_path(spark, data_dir, n, seed)
    return read_lines(spark, f"{path}/lines")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read 'tokens,category_seq,product_seq' lines (no header, no quoting) from split folders."""
    return (
        spark.read.schema(LABELLED_TEXT_SCHEMA)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("nullValue", "\u0001")
        .option("mode", "FAILFAST")
        .csv(folder)
        # The reader gives null for a title without tokens, which was written as an empty field.
        .select("split", F.coalesce("tokens", F.lit("")).alias("tokens"), "category_seq", "product_seq")
    )


def read_labelled_text(spark: SparkSession, data_dir: str, n: int | None = S.DEFAULT_SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Saved labelled lines with cleaned text and the label's class index (unknown labels fail)."""
    prepare_title_training_set(spark, data_dir, n, seed)
    path = training_set_path(spark, data_dir, n, seed)
    classes = FE.collect_classes(spark.read.parquet(f"{path}/class_list"))
    lines = read_lines(spark, f"{path}/lines")
    return lines.select(
        "split",
        "product_seq",
        T.clean_text(F.coalesce(F.col("tokens"), F.lit(""))).alias("text"),
        "category_seq",
        FE.class_index_of(F.col("category_seq"), classes).alias("class_index"),
    )


def union_splits(spark: SparkSession, data_dir: str, n: int | None = S.DEFAULT_SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Train and test rows of the labelled text together, duplicates kept."""
    rows = read_labelled_text(spark, data_dir, n, seed)
    return rows.where(F.col("split") == "train").unionByName(rows.where(F.col("split") == "test"))


def epoch_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 256, num_epochs: int = 1, seed: int = SEED, shuffle: bool = True
) -> DataFrame:
    """Fixed-size batches of the train rows per epoch."""
    train = holdout_split(spark, data_dir, seed=seed).where(F.col("split") == "train")
    return S.epoch_batches(train, batch_size, num_epochs, seed, shuffle)


# ---------------------------------------------------------------- features

def title_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word 1- to 4-gram in each tokenised title."""
    return FE.ngram_counts(prepare_title_training_set(spark, data_dir))


def title_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed TF-IDF fitted on train rows, unit length per title."""
    return FE.tfidf(prepare_title_training_set(spark, data_dir))


def max_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest token string, in single-space-separated fields."""
    return FE.max_sequence_length(prepare_title_training_set(spark, data_dir))


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train tokens numbered from 1 in order of first appearance."""
    return FE.vocabulary(prepare_title_training_set(spark, data_dir))


def encode_title_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length vocabulary id sequences of every sampled title."""
    prepared = prepare_title_training_set(spark, data_dir)
    max_len = FE.max_sequence_length(prepared).first()["max_length"] or 0
    length = max(int(max_len), FE.MIN_SEQUENCE_LENGTH)
    return FE.encode_sequences(prepared, FE.vocabulary(prepared), length)


# ---------------------------------------------------------------- linear title classifier

def svm_model_path(
    spark: SparkSession, data_dir: str, n: int | None = S.DEFAULT_SAMPLE_SIZE, seed: int = SEED, reg_param: float = 1e-4,
    max_iter: int = 200,
) -> str:
    return fitted_path(spark, "title_svm", data_dir, ("products", "categories"), n, seed, reg_param, max_iter)


def fit_or_load_svm(
    spark: SparkSession,
    data_dir: str,
    n: int | None = S.DEFAULT_SAMPLE_SIZE,
    seed: int = SEED,
    reg_param: float = 1e-4,
    max_iter: int = 200,
    refit: bool = False,
):
    """The fitted title SVM and its class list, fitted once and then loaded from the run folder."""
    path = svm_model_path(spark, data_dir, n, seed, reg_param, max_iter)
    if not refit and is_complete(spark, f"{path}/classes"):
        return svm.load_model(path, spark)
    prepared = prepare_title_training_set(spark, data_dir, n, seed)
    ts_path = training_set_path(spark, data_dir, n, seed)
    classes = FE.collect_classes(spark.read.parquet(f"{ts_path}/class_list"))
    train = prepared.where(F.col("split") == "train").select(
        F.lit(0).alias("part"), "product_seq", "tokens", FE.class_index_of(F.col("category_seq"), classes).alias("label")
    )
    fitted = svm.fit(train, len(classes), reg_param, max_iter).persist(StorageLevel.MEMORY_AND_DISK)
    # What the model says before it is saved, to compare a loaded one with.
    svm.margins(fitted, _test_rows(spark, data_dir, n, seed), len(classes)).write.mode("overwrite").parquet(f"{path}/margins_before")
    svm.save_model(fitted, classes, path)
    fitted.unpersist()
    return svm.load_model(path, spark)


def _test_rows(spark: SparkSession, data_dir: str, n: int | None = S.DEFAULT_SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    test = prepare_title_training_set(spark, data_dir, n, seed).where(F.col("split") == "test")
    return test.select(F.lit(0).alias("part"), "product_seq", "category_seq", "tokens")


def train_title_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out products with their label and the class of the largest SVM margin."""
    model, classes = fit_or_load_svm(spark, data_dir)
    test = _test_rows(spark, data_dir)
    scored = svm.margins(model, test, len(classes)).join(test.select("product_seq", "category_seq"), "product_seq")
    return scored.select("product_seq", "category_seq", svm.top_class(classes).alias("predicted_seq"))


def score_titles_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out titles with one raw margin per class, classes in ascending numeric order."""
    model, classes = fit_or_load_svm(spark, data_dir)
    scored = svm.margins(model, _test_rows(spark, data_dir), len(classes))
    return scored.select("product_seq", F.array(*[F.lit(c) for c in classes]).alias("classes"), "margins")


def title_accuracy_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """From titles alone: held-out accuracy of the SVM per category, with the category name."""
    predictions = train_title_svm(spark, data_dir)
    names = read_table(spark, data_dir, "categories").groupBy("category_seq").agg(F.min("category_name").alias("category_name"))
    per_cat = predictions.groupBy("category_seq").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("predicted_seq") == F.col("category_seq")).cast("double")).alias("accuracy"),
    )
    return per_cat.join(names, "category_seq", "left").select("category_name", "n_test", "accuracy")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins of the title SVM as it was fitted, and after a save and load, compared value for value."""
    loaded, classes = fit_or_load_svm(spark, data_dir)
    before = spark.read.parquet(f"{svm_model_path(spark, data_dir)}/margins_before")
    after = svm.margins(loaded, _test_rows(spark, data_dir), len(classes))
    both = before.select("product_seq", F.col("margins").alias("margins_before")).join(
        after.select("product_seq", F.col("margins").alias("margins_after")), "product_seq"
    )
    return both.withColumn("same", F.col("margins_before") == F.col("margins_after"))


def find_misfiled_products(spark: SparkSession, products: DataFrame, categories: DataFrame, folds: int = 5) -> DataFrame:
    """Products whose title fits another category better than their own, with that category and the margin between them.

    The products (product_seq, product_name, category_seq) are dealt into folds by key; each title is judged by a
    model trained on the other folds only.
    """
    classes = FE.collect_classes(FE.class_list(products, categories))
    # The fold's hash differs from the one that deals training rows to shards.
    fold = F.pmod(F.hash("product_seq", F.lit("fold")), F.lit(folds))
    rows = products.where(F.col("category_seq").isNotNull()).select(
        "product_seq", "category_seq", fold.alias("part"),
        FE.title_tokens(F.coalesce("product_name", F.lit(""))).alias("tokens"),
        FE.class_index_of(F.col("category_seq"), classes).alias("label"),
    )
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda p: p != F.col("part")))
    model = svm.fit(rows.select(others.alias("part"), "product_seq", "tokens", "label"), len(classes))
    path = f"{work_path(spark, 'misfiled')}/{uuid.uuid4().hex}"
    svm.save_model(model, classes, path)
    model, _ = svm.load_model(path, spark)
    judged = svm.margins(model, rows, len(classes)).join(rows.select("product_seq", "category_seq", "label"), "product_seq")
    found = judged.select(
        "product_seq", "category_seq", svm.top_class(classes).alias("suggested_seq"),
        (F.array_max("margins") - F.get("margins", F.col("label"))).alias("doubt"),
    ).where(F.col("suggested_seq") != F.col("category_seq"))
    names = categories.groupBy(F.col("category_seq").alias("suggested_seq")).agg(F.min("category_name").alias("suggested_name"))
    return found.join(names, "suggested_seq", "left").select(
        "product_seq", "category_seq", "suggested_seq", "suggested_name", "doubt"
    )


# ---------------------------------------------------------------- DuckDB statements of the same results

# Hangul syllables and jamo, as an RE2 class body.
_HANGUL = r"\x{AC00}-\x{D7A3}\x{1100}-\x{11FF}\x{3131}-\x{318E}"
_WS = r"[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _unit_hash_sql(*parts: str) -> str:
    text = "concat_ws(chr(31), " + ", ".join(parts) + ")"
    return f"(CAST(('0x' || substr(md5({text}), 1, 13)) AS BIGINT) / 4503599627370496.0)"


def _strip_punctuation_sql(expr: str) -> str:
    return f"translate({expr}, '])''\".,!?/-_+~[(', '             ')"


def _tag_tokens_sql(expr: str) -> str:
    runs = f"regexp_extract_all({expr}, '[{_HANGUL}]+|[^\\P{{L}}{_HANGUL}]+|\\p{{Nd}}+')"
    tagged = (
        f"list_transform({runs}, lambda t: t || '/' || CASE WHEN regexp_matches(t, '^[{_HANGUL}]') THEN 'Hangul' "
        f"WHEN regexp_matches(t, '^\\p{{Nd}}') THEN 'Number' ELSE 'Alpha' END)"
    )
    return f"array_to_string({tagged}, ' ')"


STRIP_PUNCTUATION_SQL = f"SELECT product_seq, {_strip_punctuation_sql('product_name')} AS text FROM products"

CLEAN_TITLES_SQL = f"""
SELECT product_seq,
       CASE WHEN contains(product_name, ':') THEN product_name
            ELSE lower(regexp_replace(product_name, '^{_WS}+|{_WS}+$', '', 'g')) END AS text
FROM products
"""

COLLAPSE_WHITESPACE_SQL = f"""
SELECT product_seq, regexp_replace(regexp_replace(product_name, '{_WS}+', ' ', 'g'), '^ | $', '', 'g') AS text FROM products
"""

KEEP_LETTERS_SQL = r"""
SELECT product_seq, regexp_replace(product_name, '[^ \x{3131}-\x{3163}\x{AC00}-\x{D7A3}A-Za-z]', '', 'g') AS text FROM products
"""

TAG_TITLES_SQL = f"SELECT product_seq, {_tag_tokens_sql('product_name')} AS tokens FROM products"

CLASS_LIST_SQL = """
WITH ids AS (SELECT DISTINCT category_seq FROM products WHERE category_seq IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY ids.category_seq) - 1 AS INTEGER) AS class_index, ids.category_seq,
       (SELECT min(c.category_name) FROM categories c WHERE c.category_seq = ids.category_seq) AS category_name
FROM ids
"""

ONE_HOT_LABELS_SQL = f"""
WITH cl AS ({CLASS_LIST_SQL}), k AS (SELECT count(*) AS n FROM cl)
SELECT p.product_seq, cl.class_index,
       list_transform(range(k.n), lambda i: CASE WHEN i = cl.class_index THEN 1 ELSE 0 END)::INTEGER[] AS one_hot
FROM products p JOIN cl USING (category_seq), k
"""

PRODUCTS_BY_CATEGORY_SQL = "SELECT product_seq, product_name, category_seq FROM products WHERE category_seq = 7"

RANDOM_SAMPLE_SQL = f"""
SELECT product_seq, product_name, category_seq FROM products
ORDER BY {_unit_hash_sql("'42'", "'sample'", "CAST(product_seq AS VARCHAR)")}, product_seq
LIMIT 100000
"""

HOLDOUT_SPLIT_SQL = f"""
WITH s AS ({RANDOM_SAMPLE_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY {_unit_hash_sql("'42'", "'holdout'", "CAST(product_seq AS VARCHAR)")}, product_seq) AS rn,
             count(*) OVER () AS n FROM s)
SELECT product_seq, category_seq, CASE WHEN rn <= n // 10 THEN 'test' ELSE 'train' END AS split FROM r
"""

PREPARE_TITLE_TRAINING_SET_SQL = f"""
WITH h AS ({HOLDOUT_SPLIT_SQL})
SELECT h.product_seq, h.category_seq, h.split, {_tag_tokens_sql(_strip_punctuation_sql('p.product_name'))} AS tokens
FROM h JOIN products p USING (product_seq)
"""

WRITE_LABELLED_TEXT_SQL = f"""
SELECT split, tokens, category_seq, product_seq FROM ({PREPARE_TITLE_TRAINING_SET_SQL})
"""

READ_LABELLED_TEXT_SQL = f"""
WITH t AS ({PREPARE_TITLE_TRAINING_SET_SQL}), cl AS ({CLASS_LIST_SQL})
SELECT t.split, t.product_seq,
       CASE WHEN contains(t.tokens, ':') THEN t.tokens
            ELSE lower(regexp_replace(t.tokens, '^{_WS}+|{_WS}+$', '', 'g')) END AS text,
       t.category_seq, cl.class_index
FROM t JOIN cl USING (category_seq)
"""

UNION_SPLITS_SQL = READ_LABELLED_TEXT_SQL

_WORDS_SQL = r"regexp_extract_all(lower(tokens), '[\p{L}\p{N}_]{2,}')"

TITLE_NGRAM_COUNTS_SQL = f"""
WITH t AS ({PREPARE_TITLE_TRAINING_SET_SQL}),
w AS (SELECT product_seq, {_WORDS_SQL} AS words FROM t),
g AS (SELECT product_seq, words, unnest(range(1, 5)) AS n FROM w),
terms AS (SELECT product_seq, array_to_string(words[i + 1:i + n], ' ') AS term
          FROM (SELECT product_seq, words, n, unnest(range(0, greatest(len(words) - n + 1, 0))) AS i FROM g))
SELECT product_seq, term, count(*) AS n FROM terms GROUP BY product_seq, term
"""

TITLE_TFIDF_SQL = f"""
WITH t AS ({PREPARE_TITLE_TRAINING_SET_SQL}),
c AS ({TITLE_NGRAM_COUNTS_SQL.replace(f"WITH t AS ({PREPARE_TITLE_TRAINING_SET_SQL}),", "WITH")}),
nt AS (SELECT count(*) AS n_train FROM t WHERE split = 'train'),
df AS (SELECT term, count(*) AS df FROM c JOIN t USING (product_seq) WHERE t.split = 'train' GROUP BY term),
w AS (SELECT c.product_seq, c.term, c.n * (ln((1 + nt.n_train) / (1 + df.df)) + 1) AS w FROM c JOIN df USING (term), nt)
SELECT product_seq, term, w / sqrt(sum(w * w) OVER (PARTITION BY product_seq)) AS weight FROM w
"""

MAX_TITLE_LENGTH_SQL = f"""
SELECT CAST(max(len(string_split(tokens, ' '))) AS INTEGER) AS max_length FROM ({PREPARE_TITLE_TRAINING_SET_SQL})
"""

TITLE_VOCABULARY_SQL = f"""
WITH t AS ({PREPARE_TITLE_TRAINING_SET_SQL}),
f AS (SELECT product_seq, unnest(string_split(tokens, ' ')) AS token, generate_subscripts(string_split(tokens, ' '), 1) AS pos
      FROM t WHERE split = 'train'),
first AS (SELECT token, min((product_seq, pos)) AS k FROM f WHERE token <> '' GROUP BY token)
SELECT token, CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS token_id FROM first
"""

ENCODE_TITLE_SEQUENCES_SQL = f"""
WITH t AS ({PREPARE_TITLE_TRAINING_SET_SQL}),
v AS ({TITLE_VOCABULARY_SQL.replace(f"WITH t AS ({PREPARE_TITLE_TRAINING_SET_SQL}),", "WITH")}),
l AS (SELECT greatest(max(len(string_split(tokens, ' '))), 5) AS len FROM t),
f AS (SELECT product_seq, unnest(string_split(tokens, ' ')) AS token, generate_subscripts(string_split(tokens, ' '), 1) AS pos FROM t),
ids AS (SELECT f.product_seq, list(coalesce(v.token_id, 0) ORDER BY f.pos) AS ids
        FROM f LEFT JOIN v USING (token) WHERE f.token <> '' GROUP BY f.product_seq)
SELECT t.product_seq, t.split, list_resize(coalesce(ids.ids, []::INTEGER[]), l.len, 0)::INTEGER[] AS ids
FROM t LEFT JOIN ids USING (product_seq), l
"""

EPOCH_BATCHES_SQL = f"""
WITH h AS ({HOLDOUT_SPLIT_SQL}),
r AS (SELECT product_seq, row_number() OVER (ORDER BY {_unit_hash_sql("'42'", "'0'", "CAST(product_seq AS VARCHAR)")}, product_seq) - 1 AS pos
      FROM h WHERE split = 'train')
SELECT 0 AS epoch, product_seq, CAST(floor(pos / 256) AS INTEGER) AS batch FROM r
"""
