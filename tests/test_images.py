import os
import re
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfsort.plans import images
from tests.compare import assert_same, duck

CASES = [
    (images.file_manifest, images.FILE_MANIFEST_SQL),
    (images.scan_labelled_images, images.SCAN_LABELLED_IMAGES_SQL),
    (images.stable_hash_split, images.STABLE_HASH_SPLIT_SQL),
    (images.image_class_census, images.IMAGE_CLASS_CENSUS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def brute_decode(content):
    """A second, regex-based reading of the image header, for comparison."""
    if not content:
        return ("failed", None, None, None, None)
    m = re.match(rb"P([56])[ \t\n\r\x0b\x0c]+(\d+)[ \t\n\r\x0b\x0c]+(\d+)[ \t\n\r\x0b\x0c]+255[ \t\n\r\x0b\x0c]", content)
    if m:
        c = 3 if m.group(1) == b"6" else 1
        w, h, off = int(m.group(2)), int(m.group(3)), m.end()
    else:
        m = re.match(rb"P7\nWIDTH (\d+)\nHEIGHT (\d+)\nDEPTH (\d+)\nMAXVAL 255\n(TUPLTYPE [A-Z_]+\n)?ENDHDR\n", content)
        if not m:
            return ("failed", None, None, None, None)
        w, h, c, off = int(m.group(1)), int(m.group(2)), int(m.group(3)), m.end()
    if len(content) - off < w * h * c or c not in (1, 3, 4) or w == 0 or h == 0:
        return ("failed", None, None, None, None)
    px = np.frombuffer(content, np.uint8, w * h * c, off).reshape(h, w, c)
    return ("ok" if c == 3 else "non_rgb", h, w, c, px)


@pytest.fixture(scope="module")
def stored(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(f"{data_dir}/images.parquet").select("path", "content").collect()
    return data_dir, {r["path"]: brute_decode(bytes(r["content"])) for r in rows}


def test_decode_images_matches_brute_force(spark, stored):
    data_dir, want = stored
    got = {r["path"]: tuple(r)[1:] for r in images.decode_images(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for path, (status, h, w, c, _) in want.items():
        assert got[path] == (status, h, w, c), path
    statuses = {v[0] for v in want.values()}
    assert {"ok", "non_rgb", "failed"} <= statuses


def test_repair_images_matches_brute_force(spark, stored):
    data_dir, want = stored
    got = {r["path"]: r for r in images.repair_images(spark, data_dir).collect()}
    for path, (status, h, w, c, px) in want.items():
        row = got[path]
        if status == "failed":
            assert row["status"] == "failed" and row["pixels"] is None
            continue
        assert row["status"] == ("ok" if c == 3 else "repaired")
        rgb = np.repeat(px, 3, axis=2) if c == 1 else px[:, :, :3]
        assert bytes(row["pixels"]) == rgb.tobytes()


def test_crop_regions_matches_brute_force(spark, stored):
    data_dir, want = stored
    boxes = spark.read.parquet(f"{data_dir}/image_boxes.parquet").dropDuplicates(["path", "idx"]).collect()
    expected = {}
    for b in boxes:
        status, h, w, c, px = want.get(b["path"], ("failed",) + (None,) * 4)
        if status == "failed" or b["path"].split("/")[-2].endswith("_cut"):
            continue
        x0, y0 = max(0, b["x"] - 30), max(0, b["y"] - 30)
        x1, y1 = min(w, b["x"] + b["w"] + 30), min(h, b["y"] + b["h"] + 30)
        if x1 <= x0 or y1 <= y0:
            continue
        rgb = np.repeat(px, 3, axis=2) if c == 1 else px[:, :, :3]
        expected[(b["path"], b["idx"])] = (f"{b['idx']}_{b['path'].split('/')[-1]}", x0, y0, x1, y1, rgb[y0:y1, x0:x1].tobytes())
    got = {(r["path"], r["idx"]): (r["crop_name"], r["x0"], r["y0"], r["x1"], r["y1"], bytes(r["pixels"]))
           for r in images.crop_regions(spark, data_dir).collect()}
    assert got == expected and got


def test_stable_hash_split_worked_examples(spark):
    from shelfsort.operators.sampling import stable_hash_split

    df = spark.createDataFrame([("img/train/9/8.jpg",), ("img/train/3/2.jpg",), ("img/train/1/0.jpg",),
                                ("img/train/1/0_nohash_3.jpg",)], "path string")
    got = {r["path"]: (round(r["p"], 4), r["split"]) for r in stable_hash_split(df).collect()}
    assert got["img/train/9/8.jpg"] == (6.4931, "validation")
    assert got["img/train/3/2.jpg"] == (12.5516, "testing")
    assert got["img/train/1/0.jpg"] == (35.1697, "training")
    assert got["img/train/1/0_nohash_3.jpg"][0] != got["img/train/1/0.jpg"][0]


def test_balanced_sample_draws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    a = images.balanced_sample(spark, data_dir, how_many=300, seed=3).collect()
    b = images.balanced_sample(spark, data_dir, how_many=300, seed=3).collect()
    assert sorted(a) == sorted(b) and len(a) == 300
    assert sorted(r["draw_no"] for r in a) == list(range(300))
    split = images.stable_hash_split(spark, data_dir).where("split = 'training'")
    truth = {r["path"]: r["label"] for r in split.collect()}
    assert all(truth[r["path"]] == r["label"] for r in a)
    everything = images.balanced_sample(spark, data_dir, how_many=-1).collect()
    assert sorted(r["path"] for r in everything) == sorted(truth)


def test_every_run_gives_one_vector_per_readable_image(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    store = os.path.join(tempfile.mkdtemp(prefix="emb-"), "vectors")
    readable = images.repair_images(spark, data_dir).where(F.col("status") != "failed")
    paths = sorted(r["path"] for r in readable.select("path").collect())
    for _ in range(2):
        got = images.embed_images(spark, data_dir, store=store)
        assert sorted(r["name"] for r in got.select("name").collect()) == paths
    assert got.where(F.size("vector") != 64).count() == 0
    assert images.pending_embeddings(spark, data_dir, store=store).count() == 0


def test_augmented_copies_are_repeatable(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    a = images.augment_images(spark, data_dir, copies=2, size=8).collect()
    b = images.augment_images(spark, data_dir, copies=2, size=8).collect()
    assert a and sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(len(r["values"]) == 8 * 8 * 3 for r in a)


def test_tasks_hand_on_a_few_images_at_a_time():
    batch = pd.DataFrame({"path": [str(i) for i in range(600)]})
    parts = list(images._few_at_once([batch, batch.iloc[:0], batch.iloc[:3]]))
    assert [len(p) for p in parts] == [256, 256, 88, 3]
    assert [x for p in parts for x in p["path"]] == [*batch["path"], "0", "1", "2"]
    assert all(p.index[0] == 0 for p in parts)
