import os

import pytest
from pyspark.sql import functions as F

from shelfsort.plans import images, titles
from tests.compare import assert_same, duck

CASES = [
    (titles.strip_punctuation, titles.STRIP_PUNCTUATION_SQL),
    (titles.clean_titles, titles.CLEAN_TITLES_SQL),
    (titles.collapse_whitespace, titles.COLLAPSE_WHITESPACE_SQL),
    (titles.keep_letters, titles.KEEP_LETTERS_SQL),
    (titles.tag_titles, titles.TAG_TITLES_SQL),
    (titles.class_list, titles.CLASS_LIST_SQL),
    (titles.one_hot_labels, titles.ONE_HOT_LABELS_SQL),
    (titles.products_by_category, titles.PRODUCTS_BY_CATEGORY_SQL),
    (titles.random_sample, titles.RANDOM_SAMPLE_SQL),
    (titles.holdout_split, titles.HOLDOUT_SPLIT_SQL),
    (titles.prepare_title_training_set, titles.PREPARE_TITLE_TRAINING_SET_SQL),
    (titles.write_labelled_text, titles.WRITE_LABELLED_TEXT_SQL),
    (titles.read_labelled_text, titles.READ_LABELLED_TEXT_SQL),
    (titles.union_splits, titles.UNION_SPLITS_SQL),
    (titles.title_ngram_counts, titles.TITLE_NGRAM_COUNTS_SQL),
    (titles.title_tfidf, titles.TITLE_TFIDF_SQL),
    (titles.max_title_length, titles.MAX_TITLE_LENGTH_SQL),
    (titles.title_vocabulary, titles.TITLE_VOCABULARY_SQL),
    (titles.encode_title_sequences, titles.ENCODE_TITLE_SEQUENCES_SQL),
    (titles.epoch_batches, titles.EPOCH_BATCHES_SQL),
    (images.image_download_plan, images.IMAGE_DOWNLOAD_PLAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_text_examples(spark):
    from shelfsort.functions import text as T

    df = spark.createDataFrame([("[A]b(c)d-e/f_1.5", " Red/Alpha ", " A:B ", "블랙핀 12ml", "Men's_Shoes")], "a string, b string, c string, d string, e string")
    r = df.select(T.strip_punctuation(F.col("a")), T.clean_text(F.col("b")), T.clean_text(F.col("c")),
                  T.tag_tokens(F.col("d")), T.label_from_folder(F.col("e")), T.image_url(F.lit(1203), "B/")).first()
    assert tuple(r) == ("A bc d e f 1 5", "red/alpha", " A:B ", "블랙핀/Hangul 12/Number ml/Alpha", "men s shoes", "B/1/2/0/3/img.jpg")


def test_split_sizes_and_partition_independence(spark):
    from shelfsort.operators import sampling as S

    def split_of(n, parts):
        rows = spark.range(n).select(F.col("id").alias("product_seq"), F.lit("t").alias("product_name"), F.lit(1).alias("category_seq"))
        return sorted(tuple(r) for r in S.holdout_split(S.random_sample(rows.repartition(parts), None), 42).select("product_seq", "split").collect())

    assert sum(1 for _, s in split_of(25, 3) if s == "test") == 2
    assert sum(1 for _, s in split_of(9, 2) if s == "test") == 0
    assert split_of(500, 1) == split_of(500, 7)


def test_epoch_batches_sizes(spark):
    from shelfsort.operators import sampling as S

    for n, want in [(5, [2, 2, 1]), (4, [2, 2])]:
        rows = spark.range(n).select(F.col("id").alias("product_seq"))
        got = S.epoch_batches(rows, batch_size=2, num_epochs=2).groupBy("epoch", "batch").count().collect()
        for epoch in (0, 1):
            assert sorted((r["batch"], r["count"]) for r in got if r["epoch"] == epoch) == list(enumerate(want))


def test_tfidf_worked_example(spark):
    from shelfsort.operators import features as FE

    rows = spark.createDataFrame([(1, "aa bb", "train"), (2, "aa cc", "train"), (3, "aa bb bb", "train")], "product_seq long, tokens string, split string")
    got = {(r["product_seq"], r["term"]): round(r["weight"], 6) for r in FE.tfidf(rows, max_n=1).collect()}
    assert (got[(1, "aa")], got[(1, "bb")]) == (0.613356, 0.789807)
    assert (got[(2, "aa")], got[(2, "cc")]) == (0.508542, 0.861037)
    assert (got[(3, "aa")], got[(3, "bb")]) == (0.361965, 0.932192)
