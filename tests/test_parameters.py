import os

from pyspark.sql import functions as F

from shelfsort.plans import images, runs, titles


def test_manifest_depth_and_system_files(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    all_rows = images.file_manifest(spark, data_dir).collect()
    shallow = images.file_manifest(spark, data_dir, max_depth=1).collect()
    assert {r["path"] for r in shallow} == {r["path"] for r in all_rows if r["depth"] <= 1}
    assert not any(r["path"].endswith("/.DS_Store") for r in all_rows)
    assert all(r["depth"] == r["path"].count("/") - 1 for r in all_rows)


def test_products_by_category_limit_and_zero(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    every = titles.products_by_category(spark, data_dir, category_seq=7)
    assert titles.products_by_category(spark, data_dir, category_seq=7, limit=5).count() == min(5, every.count())
    assert titles.products_by_category(spark, data_dir, category_seq=0).count() == 0


def test_prune_keeps_last_k(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    rows = runs.prune_checkpoints(spark, data_dir, k=2).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], []).append(r)
    for run_rows in by_run.values():
        steps = sorted((r["step"] for r in run_rows), reverse=True)
        kept = sorted((r["step"] for r in run_rows if r["keep"]), reverse=True)
        assert kept == steps[:2]
        assert len(steps) == len(set(steps))


def test_unbalanced_splits_keep_shares(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    split = images.stable_hash_split(spark, data_dir, validation_pct=30.0, testing_pct=0.0)
    shares = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert "testing" not in shares
    assert split.where((F.col("split") == "validation") != (F.col("p") < 30.0)).count() == 0
