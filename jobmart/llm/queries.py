"""The operations of this package, applied to the tables of a source folder.

Each function takes ``(spark, source_dir)`` and reads whole tables:
``documents`` (``doc_id, text, lang, source, n_chars``), ``pages`` (``page_id,
url, html``) or ``embeddings`` (``vec_id, embedding``), as
``{source_dir}/{name}.parquet``. Tokenizer files are read from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import (
    alignment,
    byte_bpe,
    exact_dedup,
    html_text,
    language_id,
    line_dedup,
    nearest,
    packing,
    periodic_runs,
    simhash,
    token_files,
    warc,
)
from jobmart.llm.storage import new_folder, stored

SEQUENCE_TOKENS = 1024
#: Texts whose ids a worker holds at a time.
BATCH_TEXTS = 500


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(column: str, folds: int) -> Column:
    """A stable fold from 0 to ``folds - 1`` for an id; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=2)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, by a model of the labelled documents outside one fold of four."""
    docs = _table(spark, source_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = language_id.learn_languages(docs.where("NOT held_out"))
    found = language_id.identify_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document, which of the documents with an equal text stays."""
    marked = exact_dedup.mark_duplicates(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document, the smallest id among the documents that chains of similar fingerprints reach."""
    prints = simhash.with_fingerprint(_table(spark, source_dir, "documents")).select("doc_id", "simhash")
    grouped = simhash.group_fingerprints(stored(prints))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the token files of all documents hold, read back from them."""
    path = new_folder(spark)
    token_files.write_token_files(_table(spark, source_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def archive_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The records of the archives of all pages, read back from them."""
    path = new_folder(spark)
    warc.write_archives(_table(spark, source_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums of each document's byte-level BPE ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")

    def digests(batches):
        coder = byte_bpe.byte_pair_encoder(ranks)
        written = [str(i) for i in range(max(coder.tokens) + 1)]
        for batch in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS)):
            texts = [coder.encode(text.as_py() or "") for text in batch.column(1)]
            ids = [",".join(map(written.__getitem__, np.frombuffer(t, "<u4").tolist())) for t in texts]
            hashes = [[sha256(x).hexdigest() for x in part] for part in (map(str.encode, ids), map(coder.decode, texts))]
            counts = pa.array([len(t) // 4 for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, *map(pa.array, hashes)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = _table(spark, source_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each page."""
    found = html_text.extract_text(_table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector."""
    return nearest.nearest(_table(spark, source_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def _alignment_digests(aligned: pa.RecordBatch) -> pa.RecordBatch:
    """Counts and a checksum of each document's groups, and its links."""
    texts = list(alignment.unpacked(aligned))
    digests = [sha256(alignment.groups_text(*t).encode()).hexdigest() if len(t[0]) else "" for t in texts]
    columns = [*(pa.array([len(t[i]) for t in texts], pa.int64()) for i in range(3)), pa.array(digests, pa.string())]
    every = pa.array([alignment.links(*t) for t in texts], pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([aligned.column("doc_id"), *columns, every], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how usual its links between them are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
    docs = _table(spark, source_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    linked = stored(alignment.align_tokens(docs, *files, make=_alignment_digests, schema=schema).withColumn("row", F.monotonically_increasing_id()))
    found = alignment.link_totals(linked.withColumn("n_links", F.size("links").cast("long")))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def uncommon_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each document without the lines that ten documents or more have."""
    found = line_dedup.drop_common_lines(_table(spark, source_dir, "documents").select("doc_id", "text"), least_documents=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document's words: their number, the one with the most periods, and checksums."""
    found = periodic_runs.with_runs(docs.select("doc_id", "text"))
    best = periodic_runs.strongest_run(F.col("runs"))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
