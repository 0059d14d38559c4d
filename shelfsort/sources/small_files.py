"""Folders of very many small text files, listed and read in tasks.

Spark's own readers first send a record of every file to the driver.  Here tasks list the folders, one depth after the
other, and their lists are saved, so the driver only learns how many files there are.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shelfsort.session import saved_table

FILES_PER_TASK = 10_000
FILES_AT_ONCE = 1_000  # files whose names or lines a task holds at a time


def _hidden(name: str) -> bool:
    """Files and folders that Spark's readers pass over too."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """(file, value): every line of the files below ``root``, at any depth, with the file's path relative to it.

    ``root`` is a folder on shared storage that ``pyarrow.fs`` opens: a mounted disk, HDFS, S3 or Google Cloud Storage.
    """
    def opened():
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(root)
        return store, base.rstrip("/")

    def entries(batches):
        from pyarrow import fs

        store, base = opened()
        for pdf in batches:
            for folder in pdf["file"]:
                found = [x for x in store.get_file_info(fs.FileSelector(f"{base}/{folder}")) if not _hidden(x.base_name)]
                for start in range(0, len(found), FILES_AT_ONCE):
                    part = found[start:start + FILES_AT_ONCE]
                    yield pd.DataFrame({
                        "file": [f"{folder}/{x.base_name}".lstrip("/") for x in part],
                        "is_folder": [x.type == fs.FileType.Directory for x in part],
                    })

    def lines(batches):
        store, base = opened()
        for pdf in batches:
            for start in range(0, len(pdf), FILES_AT_ONCE):
                found = []
                for file in pdf["file"].iloc[start:start + FILES_AT_ONCE]:
                    with store.open_input_stream(f"{base}/{file}") as stream:
                        text = stream.read().decode("utf-8", "replace")
                    found.extend((file, line) for line in re.split(r"\r\n|\r|\n", text))
                yield pd.DataFrame(found, columns=["file", "value"])

    tasks = spark.sparkContext.defaultParallelism
    folders, files = spark.createDataFrame([("",)], "file string"), None
    while not folders.isEmpty():
        listed = folders.repartition(tasks).mapInPandas(entries, "file string, is_folder boolean")
        level = saved_table(listed, "file_lists")
        found = level.where("not is_folder").select("file")
        files = found if files is None else files.unionByName(found)
        folders = level.where("is_folder").select("file")
    return files.repartition(max(tasks, files.count() // FILES_PER_TASK)).mapInPandas(lines, "file string, value string")
