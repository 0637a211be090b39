"""From raw documents to packed training sequences, in four stages.

``run`` writes what each stage keeps to shared storage before the next one
reads it, so a stage that fails can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import exact_dedup, language_id, packing, simhash
from jobmart.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from jobmart.llm.storage import stored

#: Documents whose words agree less on one language are rejected. Low, so that short texts with a foreign line stay.
LEAST_LANGUAGE_SCORE = 0.35


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is known; those without letters and those of no dominant language go."""
    found = language_id.identify_language(docs, language_id.learn_languages(docs))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.mark_duplicates(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return simhash.near_duplicates(docs, shingle_words=3, max_bits=2).where("first_of_component").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, each piece with its place in a training sequence."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=2), SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
