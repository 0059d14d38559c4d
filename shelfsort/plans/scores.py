"""Reports over saved model scores: ordering, top class, softmax, blending and accuracy.

Saved scores hold one row per (product, model, run).  The *current* scores of a
product and model are those of the latest ``scored_at`` (ties to the larger
``run_id``); they are picked with one hash aggregate (``max_by``), which Spark
runs as a partial aggregate before the shuffle, so a product scored by many runs
never gathers in one task.  Products are matched to scores by key, never by
row position.  Everything is built-in column expressions, inside code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.arrays import argmax, blend, log_sum_exp, order_by_class, softmax, zeros
from shelfsort.sources.tables import read_table

TEXT_MODELS = ("text_cnn", "text_svm")


def current_scores(saved: DataFrame) -> DataFrame:
    """Latest scores per (product_seq, model), classes in ascending numeric order."""
    latest = saved.groupBy("product_seq", "model").agg(
        F.max_by(F.struct("run_id", "classes", "scores"), F.struct("scored_at", "run_id")).alias("_cur")
    )
    ordered = order_by_class(F.col("_cur.classes"), F.col("_cur.scores"))
    return latest.select(
        "product_seq",
        "model",
        F.col("_cur.run_id").alias("run_id"),
        ordered["classes"].alias("classes"),
        ordered["scores"].alias("scores"),
    )


def with_top_class(scored: DataFrame, scores_col: str = "scores", classes_col: str = "classes") -> DataFrame:
    """Add class_index (first position of the largest score) and its category_seq."""
    idx = argmax(F.col(scores_col))
    return scored.withColumn("class_index", idx).withColumn(
        "category_seq", F.get(F.col(classes_col), F.col("class_index")).cast("int")
    )


def class_ids(products: DataFrame, limit: int = 100_000) -> list[int]:
    """The class list ids in ascending order.

    The list has one value per category, so it is bounded by the category
    table; a longer list than ``limit`` is refused rather than pulled to the driver.
    """
    rows = (
        products.select("category_seq").where(F.col("category_seq").isNotNull()).distinct()
        .orderBy("category_seq").limit(limit + 1).collect()
    )
    if len(rows) > limit:
        raise ValueError(f"class list longer than {limit}")
    return [int(r[0]) for r in rows]


def int_array(values: list[int]):
    return F.array(*[F.lit(int(v)) for v in values]) if values else F.array().cast("array<int>")


# ---------------------------------------------------------------- queries

def order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved score row with classes sorted as numbers and each score kept with its class."""
    saved = read_table(spark, data_dir, "saved_scores")
    ordered = order_by_class(F.col("classes"), F.col("scores"))
    return saved.select(
        "product_seq", "model", "run_id", ordered["classes"].alias("classes"), ordered["scores"].alias("scores")
    )


def top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category per product and model from the current scores."""
    cur = current_scores(read_table(spark, data_dir, "saved_scores"))
    return with_top_class(cur).select("product_seq", "model", "class_index", "category_seq")


def text_probabilities(saved: DataFrame, digits: int | None = 3) -> DataFrame:
    cur = current_scores(saved.where(F.col("model").isin(*TEXT_MODELS)))
    return cur.select("product_seq", "model", "classes", softmax(F.col("scores"), digits).alias("probs"))


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current text-model logits as probabilities rounded to 3 places (half away from zero)."""
    return text_probabilities(read_table(spark, data_dir, "saved_scores")).select("product_seq", "model", "probs")


def aligned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluated products (current text_cnn scores) with text logits, text probabilities and image scores.

    A product with no image row gets one 0.0 per class of the class list; the
    class list (one id per category) is the only thing brought to the driver.
    """
    saved = read_table(spark, data_dir, "saved_scores").where(F.col("model").isin("text_cnn", "image"))
    cur = current_scores(saved)
    text = cur.where(F.col("model") == "text_cnn").select(
        "product_seq", F.col("classes").alias("text_classes"), F.col("scores").alias("logits")
    )
    image = cur.where(F.col("model") == "image").select(
        "product_seq", F.col("classes").alias("image_classes"), F.col("scores").alias("_image")
    )
    ids = class_ids(read_table(spark, data_dir, "products"))
    joined = text.join(image, "product_seq", "left")
    return joined.select(
        "product_seq",
        "text_classes",
        "logits",
        softmax(F.col("logits"), 3).alias("text_probs"),
        F.col("_image").isNotNull().alias("has_image"),
        F.coalesce(F.col("_image"), zeros(len(ids))).alias("image_scores"),
        F.coalesce(F.col("image_classes"), int_array(ids)).alias("image_classes"),
    )


def align_image_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each evaluated product's current image scores, or zeros when it has none."""
    return aligned_scores(spark, data_dir).select("product_seq", "image_scores", "has_image")


def _fuse(aligned: DataFrame, text_col: str, text_weight: float, image_weight: float) -> DataFrame:
    blended = blend(F.col(text_col), F.col("image_scores"), text_weight, image_weight)
    out = aligned.select("product_seq", "text_classes", blended.alias("blended"))
    return with_top_class(out, "blended", "text_classes").select("product_seq", "blended", "class_index", "category_seq")


def fuse_scores(spark: SparkSession, data_dir: str, text_weight: float = 0.25, image_weight: float = 0.75) -> DataFrame:
    """0.25 * text probabilities + 0.75 * image scores per class, and the top class of the blend."""
    return _fuse(aligned_scores(spark, data_dir), "text_probs", text_weight, image_weight)


def fuse_logits(spark: SparkSession, data_dir: str, text_weight: float = 0.25, image_weight: float = 0.75) -> DataFrame:
    """As fuse_scores but blending the raw text logits, as single-product prediction does."""
    return _fuse(aligned_scores(spark, data_dir), "logits", text_weight, image_weight)


def evaluate_blend(spark: SparkSession, data_dir: str, text_weight: float = 0.25, image_weight: float = 0.75) -> DataFrame:
    """Text-only, image-only and blended accuracy over the same evaluated products, in one aggregate."""
    aligned = aligned_scores(spark, data_dir)
    labels = read_table(spark, data_dir, "products").select("product_seq", F.col("category_seq").alias("label"))
    blended = blend(F.col("text_probs"), F.col("image_scores"), text_weight, image_weight)
    preds = aligned.select(
        "product_seq",
        "has_image",
        F.get("text_classes", argmax(F.col("text_probs"))).alias("text_pred"),
        F.get("image_classes", argmax(F.col("image_scores"))).alias("image_pred"),
        F.get("text_classes", argmax(blended)).alias("blend_pred"),
    ).join(labels, "product_seq", "left")

    def hit(c: str):
        return F.coalesce((F.col(c) == F.col("label")).cast("double"), F.lit(0.0))

    return preds.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("has_image")).cast("bigint").alias("n_missing_image"),
        F.avg(hit("text_pred")).alias("text_accuracy"),
        F.avg(hit("image_pred")).alias("image_accuracy"),
        F.avg(hit("blend_pred")).alias("blended_accuracy"),
    )


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: products scored, those whose top current class is their category, and the share."""
    top = top_class(spark, data_dir)
    labels = read_table(spark, data_dir, "products").select("product_seq", F.col("category_seq").alias("label"))
    return (
        top.join(labels, "product_seq")
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("category_seq") == F.col("label")).cast("bigint").alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n"))
    )


def cross_entropy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of ln(sum exp(x)) - x[label] per text model; a label missing from a row's classes fails the job."""
    cur = current_scores(read_table(spark, data_dir, "saved_scores").where(F.col("model").isin(*TEXT_MODELS)))
    labels = read_table(spark, data_dir, "products").select("product_seq", F.col("category_seq").alias("label"))
    pos = F.array_position(F.col("classes"), F.col("label"))
    label_score = F.when(pos > 0, F.get(F.col("scores"), (pos - 1).cast("int"))).otherwise(
        F.raise_error(F.concat(F.lit("label not among the scored classes for product "), F.col("product_seq").cast("string")))
        .cast("double")
    )
    losses = cur.join(labels, "product_seq").select("model", (log_sum_exp(F.col("scores")) - label_score).alias("loss"))
    return losses.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("mean_loss"))


def misclassified(spark: SparkSession, data_dir: str, model: str = "image") -> DataFrame:
    """Products one model gets wrong, with the predicted category's name (null if unknown)."""
    cur = current_scores(read_table(spark, data_dir, "saved_scores").where(F.col("model") == F.lit(model)))
    top = with_top_class(cur).select("product_seq", F.col("category_seq").alias("predicted_seq"))
    products = read_table(spark, data_dir, "products").select("product_seq", "product_name", "category_seq")
    names = read_table(spark, data_dir, "categories").select(
        F.col("category_seq").alias("predicted_seq"), F.col("category_name").alias("predicted_name")
    )
    wrong = top.join(products, "product_seq").where(~F.col("predicted_seq").eqNullSafe(F.col("category_seq")))
    # The category list is a small dimension table (one row per category).
    return wrong.join(F.broadcast(names), "predicted_seq", "left").select(
        "product_seq", "product_name", "category_seq", "predicted_seq", "predicted_name"
    )


# ---------------------------------------------------------------- DuckDB statements of the same results

CURRENT_SCORES_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_seq, model ORDER BY scored_at DESC, run_id DESC) AS rn
    FROM saved_scores) WHERE rn = 1
), pairs AS (
  SELECT product_seq, model, run_id, unnest(classes) AS c, unnest(scores) AS s FROM cur
)
"""

ORDER_SCORES_SQL = """
WITH pairs AS (
  SELECT product_seq, model, run_id, unnest(classes) AS c, unnest(scores) AS s FROM saved_scores
)
SELECT product_seq, model, run_id, list(c ORDER BY c) AS classes, list(s ORDER BY c) AS scores
FROM pairs GROUP BY product_seq, model, run_id
"""

TOP_CLASS_SQL = CURRENT_SCORES_SQL + """
, ranked AS (
  SELECT product_seq, model, c, s,
         row_number() OVER (PARTITION BY product_seq, model ORDER BY c) - 1 AS pos,
         row_number() OVER (PARTITION BY product_seq, model ORDER BY s DESC, c) AS best
  FROM pairs)
SELECT product_seq, model, CAST(pos AS INTEGER) AS class_index, CAST(c AS INTEGER) AS category_seq
FROM ranked WHERE best = 1
"""

SOFTMAX_SCORES_SQL = CURRENT_SCORES_SQL + """
, stats AS (
  SELECT product_seq, model, max(s) AS m FROM pairs GROUP BY product_seq, model),
e AS (
  SELECT p.product_seq, p.model, p.c, exp(p.s - st.m) AS ex
  FROM pairs p JOIN stats st USING (product_seq, model)),
tot AS (SELECT product_seq, model, sum(ex) AS z FROM e GROUP BY product_seq, model)
SELECT product_seq, model, list(round(ex / z, 3) ORDER BY c) AS probs
FROM e JOIN tot USING (product_seq, model) WHERE model IN ('text_cnn', 'text_svm')
GROUP BY product_seq, model
"""

ACCURACY_BY_MODEL_SQL = TOP_CLASS_SQL.replace(
    "SELECT product_seq, model, CAST(pos AS INTEGER) AS class_index, CAST(c AS INTEGER) AS category_seq\nFROM ranked WHERE best = 1",
    """, top AS (SELECT product_seq, model, c AS category_seq FROM ranked WHERE best = 1)
SELECT model, count(*) AS n, count(*) FILTER (WHERE t.category_seq = p.category_seq) AS n_correct,
       count(*) FILTER (WHERE t.category_seq = p.category_seq) / count(*) AS accuracy
FROM top t JOIN products p USING (product_seq) GROUP BY model""",
)

CROSS_ENTROPY_BY_MODEL_SQL = CURRENT_SCORES_SQL + """
, stats AS (
  SELECT product_seq, model, max(s) AS m FROM pairs GROUP BY product_seq, model),
per AS (
  SELECT p.product_seq, p.model, st.m + ln(sum(exp(p.s - st.m))) AS lse
  FROM pairs p JOIN stats st USING (product_seq, model) GROUP BY p.product_seq, p.model, st.m)
SELECT per.model, count(*) AS n, avg(per.lse - pr.s) AS mean_loss
FROM per JOIN products pd USING (product_seq)
JOIN pairs pr ON pr.product_seq = per.product_seq AND pr.model = per.model AND pr.c = pd.category_seq
WHERE per.model IN ('text_cnn', 'text_svm')
GROUP BY per.model
"""

MISCLASSIFIED_SQL = TOP_CLASS_SQL.replace(
    "SELECT product_seq, model, CAST(pos AS INTEGER) AS class_index, CAST(c AS INTEGER) AS category_seq\nFROM ranked WHERE best = 1",
    """, top AS (SELECT product_seq, c AS predicted_seq FROM ranked WHERE best = 1 AND model = 'image')
SELECT t.product_seq, p.product_name, p.category_seq, CAST(t.predicted_seq AS INTEGER) AS predicted_seq,
       c.category_name AS predicted_name
FROM top t JOIN products p USING (product_seq)
LEFT JOIN categories c ON c.category_seq = t.predicted_seq
WHERE t.predicted_seq <> p.category_seq""",
)

ALIGNED_SQL = CURRENT_SCORES_SQL + """
, ids AS (SELECT list(DISTINCT category_seq ORDER BY category_seq) AS class_ids FROM products),
text AS (
  SELECT product_seq, list(c ORDER BY c) AS classes, list(s ORDER BY c) AS logits
  FROM pairs WHERE model = 'text_cnn' GROUP BY product_seq),
tstats AS (SELECT product_seq, max(s) AS m FROM pairs WHERE model = 'text_cnn' GROUP BY product_seq),
tex AS (
  SELECT p.product_seq, p.c, exp(p.s - t.m) AS ex FROM pairs p JOIN tstats t USING (product_seq) WHERE p.model = 'text_cnn'),
ttot AS (SELECT product_seq, sum(ex) AS z FROM tex GROUP BY product_seq),
tprob AS (
  SELECT product_seq, list(round(ex / z, 3) ORDER BY c) AS probs FROM tex JOIN ttot USING (product_seq) GROUP BY product_seq),
image AS (
  SELECT product_seq, list(c ORDER BY c) AS classes, list(s ORDER BY c) AS scores
  FROM pairs WHERE model = 'image' GROUP BY product_seq),
aligned AS (
  SELECT t.product_seq, t.classes AS text_classes, t.logits, tp.probs AS text_probs,
         i.scores IS NOT NULL AS has_image,
         coalesce(i.scores, list_transform(ids.class_ids, lambda x: 0.0::DOUBLE)) AS image_scores,
         coalesce(i.classes, ids.class_ids) AS image_classes
  FROM text t JOIN tprob tp USING (product_seq) LEFT JOIN image i USING (product_seq), ids)
"""

ALIGN_IMAGE_SCORES_SQL = ALIGNED_SQL + "SELECT product_seq, image_scores, has_image FROM aligned"


def _fuse_sql(text_col: str) -> str:
    return ALIGNED_SQL + f"""
, b AS (
  SELECT product_seq, text_classes,
         list_transform(list_zip({text_col}, image_scores), lambda z: 0.25 * z[1] + 0.75 * z[2]) AS blended
  FROM aligned)
SELECT product_seq, blended,
       CAST(list_position(blended, list_max(blended)) - 1 AS INTEGER) AS class_index,
       CAST(text_classes[list_position(blended, list_max(blended))] AS INTEGER) AS category_seq
FROM b
"""


FUSE_SCORES_SQL = _fuse_sql("text_probs")
FUSE_LOGITS_SQL = _fuse_sql("logits")

EVALUATE_BLEND_SQL = ALIGNED_SQL + """
, b AS (
  SELECT a.*, p.category_seq AS label,
         list_transform(list_zip(text_probs, image_scores), lambda z: 0.25 * z[1] + 0.75 * z[2]) AS blended
  FROM aligned a LEFT JOIN products p USING (product_seq)),
preds AS (
  SELECT has_image, label,
         text_classes[list_position(text_probs, list_max(text_probs))] AS text_pred,
         image_classes[list_position(image_scores, list_max(image_scores))] AS image_pred,
         text_classes[list_position(blended, list_max(blended))] AS blend_pred
  FROM b)
SELECT count(*) AS n, count(*) FILTER (WHERE NOT has_image) AS n_missing_image,
       avg(CASE WHEN text_pred = label THEN 1.0 ELSE 0.0 END) AS text_accuracy,
       avg(CASE WHEN image_pred = label THEN 1.0 ELSE 0.0 END) AS image_accuracy,
       avg(CASE WHEN blend_pred = label THEN 1.0 ELSE 0.0 END) AS blended_accuracy
FROM preds
"""
