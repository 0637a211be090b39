"""Numbered records: small files that name what is current.

Whatever this library changes in shared storage, it writes under new names
first and then adds a record that names it. A record is created only if its
number is free and is never replaced or deleted. So a reader sees the state
before a change or after it, what it has read stays as it was, and of several
writers that add the same number one succeeds and the others notice.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession

SUFFIX = ".json"


def file_system(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop objects."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its whole text at once; False, and no change, if the path is taken.

    The text is written under another name first. On this machine's disks a hard
    link then claims the path, elsewhere a rename that never replaces, which is
    atomic on HDFS.
    """
    target, files = file_system(spark, path)
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    if files.getUri().getScheme() == "file":
        draft, place = (spark._jvm.org.apache.hadoop.fs.Path(p).toUri().getPath() for p in (draft, path))
        os.makedirs(os.path.dirname(place), exist_ok=True)
        with open(draft, "x", encoding="utf-8") as out:
            out.write(text)
        try:
            os.link(draft, place)
        except FileExistsError:
            return False
        finally:
            os.unlink(draft)
        return True
    source, _ = file_system(spark, draft)
    out = files.create(source, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(files.makeQualified(source), files.makeQualified(target), options)
    except Exception:
        files.delete(source, False)
        if files.exists(target):
            return False
        raise
    return True


def read_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if there is none."""
    hadoop_path, files = file_system(spark, path)
    if not files.exists(hadoop_path):
        return None
    stream = files.open(hadoop_path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    path, files = file_system(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []


def latest_record(spark: SparkSession, folder: str) -> tuple[int, dict | None]:
    """The highest number in ``folder`` and its record; (0, None) if there is none."""
    numbers = [int(n.removesuffix(SUFFIX)) for n in entries(spark, folder) if n.removesuffix(SUFFIX).isdecimal()]
    if not numbers:
        return 0, None
    return max(numbers), json.loads(read_file(spark, f"{folder}/{max(numbers):012d}{SUFFIX}"))


def add_record(spark: SparkSession, folder: str, number: int, record: dict) -> bool:
    """Add ``record`` under ``number``; False if another writer has taken the number."""
    return create_file(spark, f"{folder}/{number:012d}{SUFFIX}", json.dumps(record))


def append_record(spark: SparkSession, folder: str, record: dict) -> int:
    """Add ``record`` after all others, whatever they say; returns its number."""
    number = latest_record(spark, folder)[0] + 1
    while not add_record(spark, folder, number, record):
        number += 1
    return number
