"""The queries over a folder of small made-up tables, with nulls, empty texts and repeated rows."""

import hashlib
import zlib

import numpy as np
import pytest
import tiktoken

from jobmart.llm import exact_dedup, language_id, queries
from jobmart.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from jobmart.llm.nearest import nearest
from jobmart.llm.token_ids import TextEncoder

TEXTS = [None, "", "Same text here", "same TEXT here", "the words of a longer text about nothing at all " * 40, "les mots d'un texte", "\u00b2 \u00bd \u2462", "x"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, TEXTS[i % len(TEXTS)], ["en", "fr", None][i % 3]) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{path}/documents.parquet")
    pages = [(i, f"https://a.example/{i}", [None, "", f"<h1>Page {i}</h1><p>Text", "<p>Copy</p>" * 200][i % 4]) for i in range(12)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def texts():
    return {i: TEXTS[i % len(TEXTS)] or "" for i in range(40)}


def test_byte_bpe_round_trip(spark, folder):
    ranks = read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in queries.byte_bpe_round_trip(spark, folder).collect():
        text = texts()[r.doc_id]
        ids = library.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_token_file_contents(spark, folder):
    encoder, start = TextEncoder(queries.tokenizer_file("word_bpe_49k.json")), 0
    for r in queries.token_file_contents(spark, folder).orderBy("doc_id").collect():
        ids = encoder.whole(texts()[r.doc_id]) + b"\1\0\0\0"
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens


def test_packed_documents(spark, folder):
    found = queries.packed_documents(spark, folder).collect()
    assert {r.doc_id for r in found} == set(texts())
    assert all(0 < r.length <= queries.SEQUENCE_TOKENS for r in found)


def test_archive_contents(spark, folder):
    found = {r.page_id: r for r in queries.archive_contents(spark, folder).collect()}
    assert [found[i].record_type for i in (3, 7, 11)] == ["revisit", "revisit", "response"]
    assert found[3].refers_to == 11 and found[0].payload_bytes == 0 and len(found) == 12


def test_page_texts(spark, folder):
    found = {r.page_id: (r.text, r.n_chars) for r in queries.page_texts(spark, folder).collect()}
    assert found[0] == ("", 0) and found[2] == ("Page 2\n\nText", 12) and len(found) == 12


def test_duplicates(spark, folder):
    exact = {r.doc_id: r for r in queries.exact_duplicates(spark, folder).collect()}
    assert exact[2].keep_id == exact[3].keep_id == 35 and exact[2].group_size == 10 and exact[35].kept
    near = {r.doc_id: r.component_id for r in queries.near_duplicates(spark, folder).collect()}
    assert near[35] == 2 and near[33] == 0 and len(near) == 40


def test_languages(spark, folder):
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert found[6].lang_pred == found[0].lang_pred == language_id.UNDETERMINED and len(found) == 40


def test_repeated_vectors_count_once(spark):
    rows = [(1, [1.0, 0.0])] * 9 + [(2, [0.9, 0.1]), (3, [0.5, 0.5]), (4, [0.0, 1.0]), (50, [1.0, 0.0]), (50, [1.0, 0.0])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0", k=5)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [1, 2, 3, 4]
    assert np.isclose(found.orderBy("rank").first().score, 1)


def test_given_columns_keep_their_names(spark):
    docs = spark.createDataFrame([(1, "a", 5, "mine"), (2, "A", 6, "mine")], "doc_id long, text string, tied int, _language string")
    assert [r.tied for r in exact_dedup.mark_duplicates(docs).orderBy("doc_id").collect()] == [5, 6]
    found = language_id.identify_language(docs, language_id.train([("some words", "en")]))
    assert [r._language for r in found.collect()] == ["mine", "mine"]
