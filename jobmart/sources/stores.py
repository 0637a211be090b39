"""Tables that grow batch by batch and change together.

A store is a folder with any number of tables. A table is kept in buckets of
its key; a batch rewrites only the buckets that its keys fall in, always as new
files. Tables that only grow keep the rows of each batch as a part of their
own. One numbered record per batch then names the files of every table
together with the batch, so a stop at any point leaves the store as it was
before the batch, and a batch that arrives again is recognised.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmart.sources.records import add_record, entries, latest_record

BUCKET = "_bucket"
BUCKETS_CONF = "jobmart.upsert.buckets"
DEFAULT_BUCKETS = 32
#: Tables are rewritten bucket by bucket and are mostly text, so they are packed more tightly than by default.
PACKED = {"compression": "zstd"}


def bucket_count(spark: SparkSession, root: str, wanted: int | None = None) -> int:
    """Buckets of the store under ``root``: what it was first written with, else ``wanted`` or the session's setting."""
    _, record = latest_record(spark, f"{root}/_commits")
    if record is not None:
        return record["buckets"]
    return wanted or int(spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a row, from the SQL expression of its key."""
    return F.expr(f"pmod(xxhash64({key}), {buckets})").cast("int").alias(BUCKET)


class Snapshot:
    """A store at one moment, and the changes made to it since; nobody else sees them before ``commit``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.number, record = latest_record(spark, f"{self.root}/_commits")
        self.record = record or {"buckets": buckets or bucket_count(spark, self.root), "tables": {}, "done": {}}

    @property
    def buckets(self) -> int:
        return self.record["buckets"]

    def includes(self, feed: str, batch: int) -> bool:
        """Whether a batch is in the store. Batches of a feed are numbered upwards and arrive in that order."""
        return self.record["done"].get(feed, -1) >= batch

    def has(self, table: str) -> bool:
        return table in self.record["tables"]

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """A table, or the given buckets of it; the files of other buckets aren't touched."""
        kept = self.record["tables"][table]
        schema = StructType.fromJson(json.loads(kept["schema"]))
        places = kept["places"]
        if buckets is not None:
            places = {str(b): places[str(b)] for b in buckets if str(b) in places}
        paths = [f"{self.root}/{place}" for place in places.values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _table(self, table: str, schema: StructType) -> dict:
        return self.record["tables"].setdefault(table, {"schema": schema.json(), "places": {}})

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table that only grows; returns them as written."""
        folder = f"{table}/{uuid.uuid4().hex}"
        rows.write.options(**PACKED).parquet(f"{self.root}/{folder}")
        self._table(table, rows.schema)["places"][folder] = folder
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}")

    def replace(self, table: str, rows: DataFrame, key: str, buckets: list[int], shuffle: bool = True) -> None:
        """Replace the given buckets of a table by ``rows``, which have to hold all that these buckets keep.

        ``key`` is the SQL expression of the rows' key, or names the column ``_bucket`` if they have their bucket already.
        Without ``shuffle`` each task writes the rows that it holds, as a file for each of their buckets. That suits wide
        rows that lie in tasks of even size, as after a shuffle or straight from buckets of the same key.
        """
        places = self._table(table, rows.drop(BUCKET).schema)["places"]
        if not buckets:
            return
        folder = f"{table}/{uuid.uuid4().hex}"
        dealt = rows if key == BUCKET else rows.select("*", bucket_of(key, self.buckets))
        if shuffle:  # small buckets share a task, and large ones are split over several
            dealt = dealt.hint("rebalance", F.col(BUCKET))
        dealt.write.options(**PACKED).partitionBy(BUCKET).parquet(f"{self.root}/{folder}")
        for bucket in buckets:
            places.pop(str(bucket), None)
        for name in entries(self.spark, f"{self.root}/{folder}"):
            if name.startswith(f"{BUCKET}="):
                places[name.removeprefix(f"{BUCKET}=")] = f"{folder}/{name}"

    def commit(self, feed: str, batch: int, notes: dict | None = None) -> bool:
        """Make the changes the store's new state; False if another batch was committed since the snapshot."""
        self.record["done"][feed] = max(batch, self.record["done"].get(feed, -1))
        self.record["notes"] = {"feed": feed, "batch": batch, **(notes or {})}
        return add_record(self.spark, f"{self.root}/_commits", self.number + 1, self.record)


def buckets_of(rows: DataFrame, key: str, buckets: int) -> list[int]:
    """The buckets that rows fall in: as many numbers as there are buckets at most."""
    return sorted(r[0] for r in rows.select(bucket_of(key, buckets)).distinct().collect())
