"""Intermediate tables in storage that every executor can reach."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most rows (of a few numbers each) that are sent to every executor; larger tables are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="jobmart-shared-")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Where the session names none and runs on this machine only, that is a new
    temporary folder, the same one as long as the process lasts. A cluster has
    to name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = _local_folder()
    return folder.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """Path of a folder that no other run uses; it is removed when the application ends."""
    path = f"{shared_folder(spark)}/jobmart-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    atexit.register(files.delete, hadoop_path, True)
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` as written to the shared folder.

    Later steps read the same rows however often they run, also after an
    executor is lost, and the work behind ``df`` is done once.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table as the side of a join: broadcast if it has at most ``most`` rows, else left to a shuffle join."""
    return F.broadcast(table) if table.count() <= most else table


def join_common(rows: DataFrame, table: DataFrame, on: list[str], count: str, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` joined with a stored table of one row for each key, whose column ``count`` says how common the key is.

    Up to ``most`` rows of the table are broadcast. If it has more, these are its
    commonest keys, so that the shuffle of the others meets no hot one.
    """
    if table.count() <= most:
        return rows.join(F.broadcast(table), on)
    common = F.broadcast(stored(table.orderBy(F.desc(count), *on).limit(most)))
    keys = common.select(on)
    rare = rows.join(keys, on, "left_anti").join(table.join(keys, on, "left_anti"), on)
    return rows.join(common, on).unionByName(rare)
