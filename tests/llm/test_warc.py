"""WARC archives: what is written comes back, with one copy of each large payload."""

import hashlib

from jobmart.llm.warc import parse_archive, read_archives, write_archives


def test_records_come_back(spark, tmp_path):
    large, other = "é" * 600, "<html>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "y" * 1000
    rows = [(1, "http://a/1", large), (2, "http://a/2", large), (3, None, "small"), (4, "http://a/ 4\r\nX: y", "small"), (5, "http://a/5", None), (6, "u", "")]
    rows += [(7, "u", other), (9, "u", other), (9, "u", other), (None, "u", large), (10, "u", "z" * 3_000_000)] + [(20 + i, "u", "hot" * 400) for i in range(50)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{tmp_path}/a")
    found = read_archives(spark, f"{tmp_path}/a").collect()
    assert len(found) == len(rows)
    original = {large: 2, other: 9, "hot" * 400: 69}
    key = lambda r: tuple(str(x) for x in r)
    expected = []
    for page, _, html in rows:
        data, refers = (html or "").encode(), original.get(html)
        refers = None if refers == page else refers
        expected.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers, None if refers else data))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found), key=key) == sorted(expected, key=key)
    archives = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{tmp_path}/a").collect()]
    fields = [f for a in archives for f, _, _ in parse_archive(a)]
    assert {f["warc-target-uri"] for f in fields if f["warc-record-id"] == "<urn:page:4>"} == {"http://a/%204%20%20X:%20y"}


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/a")
    assert read_archives(spark, f"{tmp_path}/a").count() == 0
