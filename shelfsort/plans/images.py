"""Stored image files: listing, labels and splits, decoding, repair, crops, augmentation and embeddings.

File listing, labels, hashes, splits and counts are column expressions over the
``images`` table; only the byte work (decoding, pixel conversion, cropping,
resizing, encoding) runs in Python, as ``mapInPandas`` over Arrow batches with
NumPy.  Joins that pick images by path move their bytes only when the paths are
too many to broadcast.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions import pnm
from shelfsort.functions.text import DEFAULT_IMAGE_BASE, image_url, label_from_folder
from shelfsort.operators import sampling as S
from shelfsort.operators.ranking import unit_hash
from shelfsort.session import work_path
from shelfsort.sources.batches import BatchStore
from shelfsort.sources.tables import read_table

log = logging.getLogger(__name__)

LABELLED_EXTENSIONS = ("jpg", "jpeg", "JPG", "JPEG")
SMALL_LABEL = 20
MAX_PER_LABEL = 2**27 - 1

IMAGES_AT_ONCE = 256  # images whose pixels or values a task holds besides the batch it was given

DECODED_SCHEMA = "path string, status string, height int, width int, channels int"
REPAIRED_SCHEMA = "path string, status string, height int, width int, pixels binary"


# ---------------------------------------------------------------- listing, labels, splits

def _below(root: str):
    prefix = root.rstrip("/") + "/"
    return F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30)


def file_manifest(spark: SparkSession, data_dir: str, root: str = "img", max_depth: int | None = None) -> DataFrame:
    """Files below ``root`` (to ``max_depth`` folders deep), skipping .DS_Store, with length and time."""
    inside, rel = _below(root)
    files = read_table(spark, data_dir, "images").select("path", "length", "modified_at")
    listed = files.where(inside).withColumn("depth", (F.size(F.split(rel, "/", -1)) - 1).cast("int"))
    listed = listed.where(F.element_at(F.split("path", "/", -1), -1) != ".DS_Store")
    if max_depth is not None:
        listed = listed.where(F.col("depth") <= F.lit(max_depth))
    return listed.select("path", "depth", "length", "modified_at")


def scan_labelled_images(spark: SparkSession, data_dir: str, root: str = "img/train") -> DataFrame:
    """Image files exactly one folder below ``root``, labelled from the folder name.

    ``collision`` marks labels that two different folders give; labels with
    fewer than 20 images are logged as warnings.
    """
    inside, rel = _below(root)
    parts = F.split(rel, "/", -1)
    ext_ok = F.regexp_extract(F.element_at(parts, -1), r"\.([^.]*)$", 1).isin(*LABELLED_EXTENSIONS)
    files = (
        read_table(spark, data_dir, "images")
        .select("path", "length")
        .where(inside)
        .withColumn("_parts", parts)
        .where((F.size("_parts") == 2) & ext_ok & (F.get("_parts", 0) != ""))
        .select("path", F.get("_parts", 0).alias("folder"), "length")
        .withColumn("label", label_from_folder(F.col("folder")))
    )
    # One row per folder: small, however many images there are.
    folders = files.groupBy("label", "folder").agg(F.count(F.lit(1)).alias("_n"))
    per_label = folders.groupBy("label").agg(
        (F.count(F.lit(1)) > 1).alias("collision"), F.sum("_n").alias("_images")
    )
    small = [r["label"] for r in per_label.where(F.col("_images") < SMALL_LABEL).select("label").limit(1000).collect()]
    if small:
        log.warning("labels with fewer than %d images: %s", SMALL_LABEL, ", ".join(map(str, small)))
    return files.join(F.broadcast(per_label.select("label", "collision")), "label").select(
        "path", "folder", "label", "collision", "length"
    )


def stable_hash_split(
    spark: SparkSession, data_dir: str, validation_pct: float = 10.0, testing_pct: float = 10.0, root: str = "img/train"
) -> DataFrame:
    """Labelled images assigned to training, testing or validation by SHA-1 of the path (without _nohash_ tails)."""
    rows = scan_labelled_images(spark, data_dir, root)
    return S.stable_hash_split(rows, validation_pct, testing_pct).select("path", "label", "p", "split")


def image_class_census(spark: SparkSession, data_dir: str, validation_pct: float = 10.0, testing_pct: float = 10.0) -> DataFrame:
    """Per label: images in each split and in total, with a warning flag for labels too small or too large."""
    split = stable_hash_split(spark, data_dir, validation_pct, testing_pct)
    census = split.groupBy("label").agg(
        F.count_if(F.col("split") == "training").cast("bigint").alias("n_training"),
        F.count_if(F.col("split") == "testing").cast("bigint").alias("n_testing"),
        F.count_if(F.col("split") == "validation").cast("bigint").alias("n_validation"),
    ).withColumn("n_total", F.col("n_training") + F.col("n_testing") + F.col("n_validation"))
    census = census.withColumn("warn", (F.col("n_total") < SMALL_LABEL) | (F.col("n_total") > MAX_PER_LABEL))
    check = census.agg(
        F.count(F.lit(1)).alias("labels"),
        F.sum("n_training").alias("training"),
        F.sum("n_testing").alias("testing"),
        F.sum("n_validation").alias("validation"),
    ).first()
    if (check["labels"] or 0) < 2:
        raise ValueError("fewer than 2 labels have images")
    for name in ("training", "testing", "validation"):
        if not check[name]:
            raise ValueError(f"the {name} split is empty")
    return census.select("label", "n_training", "n_testing", "n_validation", "n_total", "warn")


def balanced_sample(
    spark: SparkSession, data_dir: str, how_many: int = 128, seed: int = 42, split: str = "training"
) -> DataFrame:
    """Draws with replacement: a uniform label, then a uniform image of it (a negative count gives every image)."""
    rows = stable_hash_split(spark, data_dir).where(F.col("split") == F.lit(split)).select("path", "label")
    return S.balanced_sample(rows, how_many, seed)


def image_download_plan(
    spark: SparkSession, data_dir: str, base: str = DEFAULT_IMAGE_BASE, root: str = "img", seed: int = 42,
    n: int | None = S.DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Each split product's image URL and the path its image is stored at, for a sample of ``n`` products or all (``None``)."""
    from shelfsort.plans.titles import holdout_split

    split = holdout_split(spark, data_dir, n, seed)
    return split.select(
        "product_seq",
        "split",
        image_url(F.col("product_seq"), base).alias("url"),
        F.concat_ws("/", F.lit(root), "split", F.col("category_seq").cast("string"),
                    F.concat(F.col("product_seq").cast("string"), F.lit(".jpg"))).alias("path"),
    )


# ---------------------------------------------------------------- decoding and repair

def _few_at_once(batches):
    """The rows of Arrow batches, which hold up to 10,000, a few at a time: results go on before the next are made."""
    for pdf in batches:
        for start in range(0, len(pdf), IMAGES_AT_ONCE):
            yield pdf.iloc[start:start + IMAGES_AT_ONCE].reset_index(drop=True)


def decode_frame(images: DataFrame, allow_non_rgb: bool = False) -> DataFrame:
    """(path, status, height, width, channels) from (path, content); headers only, no pixel copies."""

    def run(batches):
        for pdf in batches:
            out = [pnm.decode(c, allow_non_rgb, want_pixels=False) for c in pdf["content"]]
            yield pd.DataFrame({
                "path": pdf["path"],
                "status": [d.status for d in out],
                "height": pd.array([d.height for d in out], dtype="Int32"),
                "width": pd.array([d.width for d in out], dtype="Int32"),
                "channels": pd.array([d.channels for d in out], dtype="Int32"),
            })

    return images.select("path", "content").mapInPandas(run, DECODED_SCHEMA)


def repair_frame(images: DataFrame) -> DataFrame:
    """(path, status, height, width, pixels): RGB bytes for every readable image; failed rows keep null pixels."""

    def run(batches):
        for pdf in _few_at_once(batches):
            status, heights, widths, pixels = [], [], [], []
            for content in pdf["content"]:
                d = pnm.decode(content, allow_non_rgb=False)
                if d.status == "failed":
                    status.append("failed")
                    heights.append(None)
                    widths.append(None)
                    pixels.append(None)
                    continue
                status.append("ok" if d.status == "ok" else "repaired")
                heights.append(d.height)
                widths.append(d.width)
                pixels.append(pnm.to_rgb(d.pixels).tobytes())
            yield pd.DataFrame({
                "path": pdf["path"],
                "status": status,
                "height": pd.array(heights, dtype="Int32"),
                "width": pd.array(widths, dtype="Int32"),
                "pixels": pixels,
            })

    return images.select("path", "content").mapInPandas(run, REPAIRED_SCHEMA)


def decode_images(spark: SparkSession, data_dir: str, allow_non_rgb: bool = False) -> DataFrame:
    """Status (ok, non_rgb or failed), size and channel count of every stored image file."""
    return decode_frame(read_table(spark, data_dir, "images"), allow_non_rgb)


def repair_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image as RGB pixels: grey and four-channel images converted once (status repaired)."""
    return repair_frame(read_table(spark, data_dir, "images"))


# ---------------------------------------------------------------- crops

def clamp_boxes(boxes: DataFrame, margin: int = 30) -> DataFrame:
    """Box corners grown by ``margin`` and clamped to the image (needs width and height columns)."""
    return boxes.select(
        "*",
        F.greatest(F.lit(0), F.col("x") - margin).alias("x0"),
        F.greatest(F.lit(0), F.col("y") - margin).alias("y0"),
        F.least(F.col("width"), F.col("x") + F.col("w") + margin).alias("x1"),
        F.least(F.col("height"), F.col("y") + F.col("h") + margin).alias("y1"),
    )


def crop_regions(spark: SparkSession, data_dir: str, margin: int = 30) -> DataFrame:
    """One RGB crop per detected box, grown by a margin clamped to the image edges."""
    boxes = read_table(spark, data_dir, "image_boxes").dropDuplicates(["path", "idx"])
    folder = F.element_at(F.split(F.col("path"), "/", -1), -2)
    boxes = boxes.where(~F.coalesce(folder.endswith("_cut"), F.lit(False)))
    images = read_table(spark, data_dir, "images").join(boxes.select("path").distinct(), "path", "left_semi")
    repaired = repair_frame(images).where(F.col("status") != "failed")
    clamped = clamp_boxes(boxes.join(repaired, "path"), margin).where(
        (F.col("x1") > F.col("x0")) & (F.col("y1") > F.col("y0"))
    )
    with_name = clamped.withColumn(
        "crop_name", F.concat(F.col("idx").cast("string"), F.lit("_"), F.element_at(F.split("path", "/", -1), -1))
    )

    def cut(batches):
        for pdf in _few_at_once(batches):
            out = []
            for px, h, w, x0, y0, x1, y1 in zip(
                pdf["pixels"], pdf["height"], pdf["width"], pdf["x0"], pdf["y0"], pdf["x1"], pdf["y1"]
            ):
                img = np.frombuffer(px, dtype=np.uint8).reshape(int(h), int(w), 3)
                out.append(np.ascontiguousarray(img[int(y0):int(y1), int(x0):int(x1)]).tobytes())
            yield pdf[["path", "idx", "crop_name", "x0", "y0", "x1", "y1"]].assign(pixels=out)

    return with_name.select("path", "idx", "crop_name", "x0", "y0", "x1", "y1", "pixels", "height", "width").mapInPandas(
        cut, "path string, idx int, crop_name string, x0 int, y0 int, x1 int, y1 int, pixels binary"
    )


# ---------------------------------------------------------------- augmentation

def augment_images(
    spark: SparkSession,
    data_dir: str,
    copies: int = 2,
    size: int = 16,
    random_crop: float = 10.0,
    random_scale: float = 10.0,
    random_brightness: float = 10.0,
    flip_left_right: bool = True,
    seed: int = 42,
) -> DataFrame:
    """Randomly resized, cropped, mirrored and brightened copies of the training images.

    Each copy first resizes to ``int(size * (1 + crop/100) * U(1, 1 + scale/100))``
    on each side, cuts a random ``size`` x ``size`` window, mirrors with
    probability 1/2 and multiplies by ``U(1 - b/100, 1 + b/100)`` (unclipped).
    The random values are md5 hashes of (seed, path, copy), so the copies are
    the same at any partition count.
    """
    train = stable_hash_split(spark, data_dir).where(F.col("split") == "training").select("path")
    images = read_table(spark, data_dir, "images").join(train, "path", "left_semi")
    repaired = repair_frame(images).where(F.col("status") != "failed")

    def u(tag: str):
        return unit_hash(F.lit(seed), F.lit(tag), F.col("path"), F.col("copy"))

    drawn = repaired.select("path", "height", "width", "pixels", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy")).select(
        "*",
        u("scale").alias("u_scale"), u("x").alias("u_x"), u("y").alias("u_y"),
        u("flip").alias("u_flip"), u("bright").alias("u_bright"),
    )

    def run(batches):
        for pdf in _few_at_once(batches):
            out = []
            for px, h, w, us, ux, uy, uf, ub in zip(
                pdf["pixels"], pdf["height"], pdf["width"], pdf["u_scale"], pdf["u_x"], pdf["u_y"], pdf["u_flip"], pdf["u_bright"]
            ):
                img = np.frombuffer(px, dtype=np.uint8).reshape(int(h), int(w), 3)
                side = int(size * (1 + random_crop / 100.0) * (1 + us * random_scale / 100.0))
                side = max(side, size)
                big = pnm.resize_bilinear(img, side, side)
                oy = int(uy * (side - size + 1))
                ox = int(ux * (side - size + 1))
                crop = big[oy:oy + size, ox:ox + size]
                if flip_left_right and uf < 0.5:
                    crop = crop[:, ::-1]
                factor = 1 - random_brightness / 100.0 + ub * 2 * random_brightness / 100.0
                out.append((crop * factor).astype(np.float32).ravel())
            yield pd.DataFrame({"path": pdf["path"], "copy": pdf["copy"], "values": out})

    return drawn.mapInPandas(run, "path string, copy int, values array<float>").select(
        "path", "copy", F.lit(size).alias("height"), F.lit(size).alias("width"), "values"
    )


# ---------------------------------------------------------------- embeddings

def colour_encoder(side: int = 16, bins: int = 4):
    """Default frozen network: how much of each of ``bins ** 3`` colours an image of ``side`` x ``side`` pixels has.

    A pixel is shared among its eight nearest colours, so that images of similar colours get similar vectors.  Any
    callable from an H x W x 3 array to a 1-D float vector, such as a pretrained network, plugs in the same way.
    """

    corners = np.array(list(np.ndindex(2, 2, 2)))[:, None, :]

    def encode(img: np.ndarray) -> np.ndarray:
        small = img if img.shape[:2] == (side, side) else pnm.resize_bilinear(img, side, side)
        at = np.clip(small.reshape(-1, 3) / 255.0, 0.0, 1.0) * (bins - 1)
        low = np.minimum(at.astype(int), bins - 2)
        part = at - low
        cells = (low + corners) @ (bins * bins, bins, 1)
        weights = np.where(corners, part, 1.0 - part).prod(axis=2)
        return np.bincount(cells.ravel(), weights.ravel(), bins ** 3) / len(at)

    return encode


def embed_frame(images: DataFrame, model: str = "iv4", encoder_factory=colour_encoder) -> DataFrame:
    """(name, model, vector, written_at) for each readable image; the encoder is built once per task."""

    def run(batches):
        encode = encoder_factory()
        for pdf in _few_at_once(batches):
            names, vecs = [], []
            for path, content in zip(pdf["path"], pdf["content"]):
                d = pnm.decode(content)
                if d.status == "failed":
                    continue
                try:
                    vec = encode(pnm.to_rgb(d.pixels))
                except Exception:  # a failing image is skipped, not fatal
                    continue
                names.append(path)
                vecs.append(np.asarray(vec, dtype=np.float32))
            if names:
                yield pd.DataFrame({"name": names, "vector": vecs})

    return images.select("path", "content").mapInPandas(run, "name string, vector array<float>").select(
        "name", F.lit(model).alias("model"), "vector", F.current_timestamp().alias("written_at")
    )


def embedding_store(spark: SparkSession, data_dir: str, model: str, root: str | None = None) -> BatchStore:
    """Vectors of one encoder by image name, a batch for every run that found new images."""
    root = root or work_path(spark, "embeddings", data_dir, model)
    return BatchStore(spark, root, "name", "name string, model string, vector array<float>, written_at timestamp")


def pending_embeddings(spark: SparkSession, data_dir: str, model: str = "iv4", dim: int = 64, store: str | None = None) -> DataFrame:
    """Readable images with no stored vector of ``model`` and length ``dim`` (in the table or an appended store)."""
    vectors = read_table(spark, data_dir, "image_vectors").select("name", "model", "vector")
    vectors = vectors.unionByName(embedding_store(spark, data_dir, model, store).table().select("name", "model", "vector"))
    done = vectors.where((F.col("model") == F.lit(model)) & (F.size("vector") == F.lit(dim))).select(
        F.col("name").alias("path")
    ).distinct()
    images = read_table(spark, data_dir, "images").join(done, "path", "left_anti")
    decoded = decode_frame(images, allow_non_rgb=False)
    return decoded.where(F.col("status") != "failed").select(
        "path", F.when(F.col("status") == "ok", "ok").otherwise("repaired").alias("status")
    )


def embed_images(
    spark: SparkSession, data_dir: str, model: str = "iv4", store: str | None = None, encoder_factory=colour_encoder
) -> DataFrame:
    """One vector per readable image; only images without a vector in the store are embedded and added to it.

    The store holds the vectors of one encoder.  Those of the ``image_vectors`` table may come from another network,
    so they are neither returned nor counted as done here.
    """
    vectors = embedding_store(spark, data_dir, model, store)
    images = read_table(spark, data_dir, "images").select("path", "content")
    new = images.join(vectors.keys().withColumnRenamed("name", "path"), "path", "left_anti")
    vectors.append(embed_frame(new, model, encoder_factory))
    return vectors.table()


def embed_copies(copies: DataFrame, encoder_factory=colour_encoder) -> DataFrame:
    """(path, vector) of each augmented copy (path, height, width, values), which has the encoder's input size."""

    def run(batches):
        encode = encoder_factory()
        for pdf in _few_at_once(batches):
            vectors = [
                np.asarray(encode(np.asarray(v).reshape(h, w, 3)), dtype=np.float32)
                for v, h, w in zip(pdf["values"], pdf["height"], pdf["width"])
            ]
            yield pd.DataFrame({"path": pdf["path"], "vector": vectors})

    return copies.select("path", "height", "width", "values").mapInPandas(run, "path string, vector array<float>")


# ---------------------------------------------------------------- DuckDB statements of the same results

FILE_MANIFEST_SQL = """
SELECT path, CAST(len(string_split(substr(path, 5), '/')) - 1 AS INTEGER) AS depth, length, modified_at
FROM images
WHERE starts_with(path, 'img/') AND string_split(path, '/')[-1] <> '.DS_Store'
"""

SCAN_LABELLED_IMAGES_SQL = """
WITH f AS (
  SELECT path, length, string_split(substr(path, length('img/train/') + 1), '/') AS parts FROM images
  WHERE starts_with(path, 'img/train/')),
l AS (
  SELECT path, length, parts[1] AS folder, regexp_replace(lower(parts[1]), '[^a-z0-9]+', ' ', 'g') AS label FROM f
  WHERE len(parts) = 2 AND parts[1] <> ''
    AND regexp_extract(parts[2], '\\.([^.]*)$', 1) IN ('jpg', 'jpeg', 'JPG', 'JPEG')),
c AS (SELECT label, count(DISTINCT folder) > 1 AS collision FROM l GROUP BY label)
SELECT path, folder, label, collision, length FROM l JOIN c USING (label)
"""

STABLE_HASH_SPLIT_SQL = SCAN_LABELLED_IMAGES_SQL.replace(
    "SELECT path, folder, label, collision, length FROM l JOIN c USING (label)",
    """, h AS (
  SELECT path, label,
         (CAST(('0x' || right(sha1(regexp_replace(path, '_nohash_.*$', '')), 7)) AS BIGINT) % 134217728) * 100.0 / 134217727 AS p
  FROM l)
SELECT path, label, p, CASE WHEN p < 10 THEN 'validation' WHEN p < 20 THEN 'testing' ELSE 'training' END AS split FROM h""",
)

IMAGE_CLASS_CENSUS_SQL = "WITH s AS (" + STABLE_HASH_SPLIT_SQL.strip() + """)
SELECT label, count(*) FILTER (WHERE split = 'training') AS n_training, count(*) FILTER (WHERE split = 'testing') AS n_testing,
       count(*) FILTER (WHERE split = 'validation') AS n_validation, count(*) AS n_total,
       count(*) < 20 OR count(*) > 134217727 AS warn
FROM s GROUP BY label
"""

IMAGE_DOWNLOAD_PLAN_SQL = """
WITH s AS (
  SELECT product_seq, category_seq FROM products
  ORDER BY CAST(('0x' || substr(md5(concat_ws(chr(31), '42', 'sample', CAST(product_seq AS VARCHAR))), 1, 13)) AS BIGINT), product_seq
  LIMIT 100000),
r AS (SELECT *, row_number() OVER (ORDER BY CAST(('0x' || substr(md5(concat_ws(chr(31), '42', 'holdout', CAST(product_seq AS VARCHAR))), 1, 13)) AS BIGINT), product_seq) AS rn,
             count(*) OVER () AS n FROM s),
h AS (SELECT product_seq, category_seq, CASE WHEN rn <= n // 10 THEN 'test' ELSE 'train' END AS split FROM r)
SELECT product_seq, split,
       'http://img.shopfeed.invalid/files/data/images/' || regexp_replace(CAST(product_seq AS VARCHAR), '(.)', '\\1/', 'g') || 'img.jpg' AS url,
       'img/' || split || '/' || CAST(category_seq AS VARCHAR) || '/' || CAST(product_seq AS VARCHAR) || '.jpg' AS path
FROM h
"""
