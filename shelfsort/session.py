"""Spark session defaults and the shared work folder.

Jobs that persist intermediate results (saved splits, fitted models, catalog
snapshots, stream checkpoints) write below the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; a local session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "shelfsort",
    checkpoint_dir: str | None = None,
    driver_memory: str = "16g",
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``checkpoint_dir`` is used only when the cluster names no ``spark.checkpoint.dir``.
    ``driver_memory`` sizes the single JVM of a local session (it holds the executors too).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir and not SparkSession.getActiveSession():
        from pyspark import SparkConf

        if not SparkConf().get("spark.checkpoint.dir", None):
            builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


WORK_SUBDIR_KEY = "spark.shelfsort.work.subdir"


def checkpoint_root(spark: SparkSession) -> str:
    """The folder saved results go to: ``spark.checkpoint.dir`` (shared storage on a cluster).

    A session may name a subfolder of it with ``spark.shelfsort.work.subdir``
    (for example a fresh one per benchmark run).  Only a local session without
    any checkpoint folder gets a new temporary one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfsort-"))
        root = spark.sparkContext.getCheckpointDir()
    sub = spark.conf.get(WORK_SUBDIR_KEY, None)
    root = root.rstrip("/")
    return f"{root}/{sub.strip('/')}" if sub else root


def _code_fingerprint() -> str:
    """Hash of the library's source, so results saved by other code are never reused."""
    digest = hashlib.sha1()
    root = os.path.dirname(os.path.abspath(__file__))
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode("utf-8"))
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


CODE_FINGERPRINT = _code_fingerprint()


def work_path(spark: SparkSession, kind: str, *key_parts: object) -> str:
    """A stable folder below the checkpoint root for one kind of saved result.

    The key parts (input folder, parameters) and the library's code fingerprint
    are hashed, so that a rerun with the same inputs and code finds the same
    folder and can reuse what it holds.
    """
    parts = (CODE_FINGERPRINT, *key_parts)
    digest = hashlib.sha1("\x1f".join(str(p) for p in parts).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/shelfsort/{kind}/{digest}"


def table_version(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A short text that changes when a file of one of the tables is added, removed or written again."""
    jvm, digest = spark.sparkContext._jvm, hashlib.sha1()
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            continue
        found, files = [], fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
        digest.update("\n".join([table, *sorted(found)]).encode("utf-8"))
    return digest.hexdigest()[:16]


def fitted_path(spark: SparkSession, kind: str, data_dir: str, tables: tuple[str, ...], *key_parts: object) -> str:
    """:func:`work_path` of something made from ``tables``: another folder as soon as their files change."""
    return work_path(spark, kind, data_dir, table_version(spark, data_dir, *tables), *key_parts)


def saved_table(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that later steps neither repeat its work nor lose it."""
    path = f"{work_path(df.sparkSession, kind)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on a local session can open the path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
