"""Layer tables: where bronze, silver and gold tables live and how they are written.

Each table has a folder ``{root}/{layer}/{name}``. A write puts the whole table
into a new version folder inside it and then adds a numbered record that names
the version (see ``sources.records``). Readers see the old table or the new one,
a write that stops halfway changes nothing, and writers and readers at
the same time don't disturb each other.
``root`` must be storage every executor can reach; ``warehouse_root`` reads
it from the session.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from jobmart.sources.records import add_record, append_record, create_file, file_system, latest_record, read_file

ROOT_CONF = "jobmart.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    """Root of the layer tables: ``jobmart.warehouse.dir`` or ``{spark.sql.warehouse.dir}/jobmart``."""
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/jobmart"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and stream progress, from ``spark.checkpoint.dir``.

    Falls back to a folder under the layer-table root when the session names
    no checkpoint folder, which is shared storage as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    return warehouse_root(spark) + "/_checkpoints"


def stream_progress_path(spark: SparkSession, output_root: str) -> str:
    """Progress folder, under the checkpoint folder, of the stream that writes ``output_root``.

    Derived from the output folder, so a restarted stream that writes the
    same output resumes from its own progress, and two streams writing
    different outputs never share one.
    """
    tag = hashlib.sha1(output_root.rstrip("/").encode()).hexdigest()[:20]
    return f"{checkpoint_root(spark)}/streams/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the session's checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return sc.getCheckpointDir()


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


VERSIONS = "_versions"
#: How long a replaced version stays readable in the process that wrote it.
KEPT_SECONDS = 86_400
# When this process wrote which versions, by table folder.
_written: dict[str, list[tuple[float, str]]] = {}


def _new_version(df: DataFrame, path: str) -> str:
    version = f"v-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{version}")
    return version


def _drop_old_versions(spark: SparkSession, path: str, version: str) -> None:
    """Delete what this process wrote and replaced long ago. Versions of other processes are never touched."""
    now, written = time.time(), _written.setdefault(path, [])
    written.append((now, version))
    while len(written) > 1 and now - written[1][0] > KEPT_SECONDS:
        old, files = file_system(spark, f"{path}/{written.pop(0)[1]}")
        files.delete(old, True)


def write_table(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Replace table ``layer.name`` under ``root`` with ``df``; returns the path of the new version.

    Read that path to get the rows as written, even if another job has replaced the table since.
    """
    path = table_path(root, layer, name)
    version = _new_version(df, path)
    append_record(df.sparkSession, f"{path}/{VERSIONS}", {"version": version})
    _drop_old_versions(df.sparkSession, path, version)
    return f"{path}/{version}"


def rewrite_table(spark: SparkSession, root: str, layer: str, name: str, change: Callable[[DataFrame | None], DataFrame]) -> str:
    """Replace a table by what ``change`` makes of it (of None, if there is none yet); returns the path of the new version.

    If another writer comes in between, the change is made again to the table that it left.
    """
    path = table_path(root, layer, name)
    while True:
        number, record = latest_record(spark, f"{path}/{VERSIONS}")
        before = spark.read.parquet(f"{path}/{record['version']}") if record else None
        version = _new_version(change(before), path)
        if add_record(spark, f"{path}/{VERSIONS}", number + 1, {"version": version}):
            return f"{path}/{version}"


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """The table as last written."""
    path = table_path(root, layer, name)
    _, record = latest_record(spark, f"{path}/{VERSIONS}")
    return spark.read.parquet(f"{path}/{record['version']}" if record else path)


def feed_name(spark: SparkSession, progress: str) -> str:
    """A name for the stream whose progress is kept in the folder ``progress``; a new folder gets a new name.

    Batches are numbered from zero in every new progress folder. With this name
    beside the number, tables tell them from batches that they have seen.
    """
    create_file(spark, f"{progress}/feed", uuid.uuid4().hex)
    return read_file(spark, f"{progress}/feed")


# Manifest of a refresh: which sources (and which version of this library's
# definitions) the layer tables under a root were built from. Readers serve
# from the written tables only while the manifest still matches.

SERVE_CONF = "jobmart.serve.from.warehouse"


def source_fingerprint(spark: SparkSession, source_dir: str, names: list[str], suffix: str = ".parquet") -> list:
    """(name, path, files, bytes, modification time) of each named source.

    The file system sums up a source that is a folder, so the cost doesn't grow
    with its files. Adding, removing or replacing a file changes the folder's
    time; data files are never edited in place.
    """
    out = []
    for name in names:
        p, fs = file_system(spark, f"{source_dir.rstrip('/')}/{name}{suffix}")
        if not fs.exists(p):
            out.append([name, None, None, None, None])
            continue
        total, status = fs.getContentSummary(p), fs.getFileStatus(p)
        out.append([name, status.getPath().toString(), int(total.getFileCount()), int(total.getLength()), int(status.getModificationTime())])
    return out


#: What the layer tables are made by, relative to the package.
DEFINITIONS = ["schemas.py", "functions", "operators", "sources", "plans/silver.py", "plans/gold.py", "plans/layers.py", "plans/refresh.py"]


@cache
def definitions_fingerprint() -> str:
    """Hash of the code that defines the layer tables, so tables built by other definitions are never served."""
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for part in DEFINITIONS:
        for f in [root / part] if part.endswith(".py") else sorted((root / part).rglob("*.py")):
            digest.update(str(f.relative_to(root)).encode())
            digest.update(f.read_bytes())
    return digest.hexdigest()


def write_manifest(spark: SparkSession, root: str, name: str, payload: dict | None) -> None:
    """Make ``payload`` the current manifest ``name``."""
    append_record(spark, f"{root.rstrip('/')}/{name}", payload)


def read_manifest(spark: SparkSession, root: str, name: str) -> dict | None:
    """The current manifest; None if there is none or it can't be read, so that nothing is served by it."""
    try:
        return latest_record(spark, f"{root.rstrip('/')}/{name}")[1]
    except ValueError:
        return None


def built_from(spark: SparkSession, root: str, name: str, source_dir: str, sources: list[str]) -> bool:
    """Whether the tables under ``root`` were built from these sources by these definitions."""
    if spark.conf.get(SERVE_CONF, "true").lower() != "true":
        return False
    manifest = read_manifest(spark, root, name)
    return (
        manifest is not None
        and manifest.get("state") == "ready"
        and manifest.get("definitions") == definitions_fingerprint()
        and manifest.get("sources") == source_fingerprint(spark, source_dir, sources)
    )


def mark_building(spark: SparkSession, root: str, name: str) -> None:
    write_manifest(spark, root, name, {"state": "building"})


def mark_ready(spark: SparkSession, root: str, name: str, source_dir: str, sources: list[str]) -> None:
    write_manifest(
        spark,
        root,
        name,
        {
            "state": "ready",
            "source_dir": source_dir,
            "definitions": definitions_fingerprint(),
            "sources": source_fingerprint(spark, source_dir, sources),
        },
    )
