"""WARC archives without repeated payloads.

Of pages with the same payload one is kept as a response, the others become
revisit records that refer to it. Only headers (page, digest, length) are
shuffled by digest to settle which. Archives are written and read by Spark, so
they can lie in any storage it reaches.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.storage import small_or_shuffled, stored

#: Shorter payloads are always stored in full.
LEAST_REVISIT_BYTES = 1000
#: Size of an archive, about; a reader holds one in memory.
ARCHIVE_BYTES = 32_000_000
LINE, END = "\r\n", "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(headers: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``digest, original`` for every digest that several headers (``id, digest, bytes``) of at least ``least_bytes`` share.

    The original is the largest id.
    """
    groups = headers.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n"))
    return groups.where("n > 1 AND original IS NOT NULL").select("digest", "original")


def _record(payload: Column, digest: Column, url: Column, original: Column, page: Column, date: str) -> Column:
    """A record without the two line ends that close it."""
    revisit = original.isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.octet_length(payload).cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    fields = [
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", F.coalesce(name(page), F.lit("<urn:page:>"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace(url, r"\s", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        ("WARC-Refers-To", name(original)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{key}: "), value) for key, value in fields]  # null, so left out, without a value
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write a record for every page to archives in the new folder ``path``.

    A null payload counts as empty. Rows that repeat the id of the original
    are responses like it; rows without an id never are originals, but can be revisits.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "bytes": F.octet_length("payload").cast("long")})
    headers = stored(rows.select("id", "digest", "bytes"))
    count, total = headers.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    rows = rows.join(small_or_shuffled(stored(resolve_revisits(headers))), "digest", "left")
    original = F.when((F.col("bytes") >= LEAST_REVISIT_BYTES) & ~F.col("id").eqNullSafe(F.col("original")), F.col("original"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = _record(F.col("payload"), F.col("digest"), F.col("url"), original, F.col("id"), date)
    most = max(1, ARCHIVE_BYTES * count // max(1, total + 500 * count))
    # Spark's text writer puts out the bytes as they are, and the line separator ends each record.
    rows.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", most).text(path)


def parse_archive(archive: bytes):
    """Header fields (names in lower case), HTTP fields and payload of each record."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        fields = _fields(archive[at:end])
        start, at = end + 4, end + 8 + int(fields["content-length"])
        head = archive.index(b"\r\n\r\n", start)
        yield fields, _fields(archive[start:head]), view[head + 4 : at - 4]


def _fields(lines: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines.decode().split("\r\n")[1:])}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload`` of every record.

    Length and digest are those of the full payload, which a revisit record
    doesn't hold; its ``payload`` is null.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    page = lambda urn: int(number) if (number := (urn or "").removeprefix("<urn:page:").removesuffix(">")) else None

    def parse(batches):
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for warc, http, payload in parse_archive(archive.as_py()):
                    kind = warc["warc-type"]
                    rows.append([page(warc["warc-record-id"]), warc.get("warc-target-uri"), kind, int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:"), page(warc.get("warc-refers-to")), None if kind == "revisit" else payload.tobytes()])
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")
