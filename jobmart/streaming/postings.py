"""Streaming maintenance of the clean postings and of the per-industry shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.operators import share_of_total
from jobmart.plans import gold as G
from jobmart.plans import silver as S
from jobmart.plans.merge import POSTINGS, StoreSpec, VersionStore
from jobmart.schemas import JOB_INDUSTRIES, JOB_POSTINGS, SOURCES
from jobmart.sources.stores import BUCKET, Snapshot, bucket_of, buckets_of
from jobmart.sources.tables import feed_name, read_table, stream_progress_path, write_table

INDUSTRY_PAIRS = StoreSpec(
    source="job_industries",
    key="named_struct('job_id', trim(job_id), 'industry_id', trim(industry_id))",
    order=[S.asc("job_id"), S.asc("industry_id")],
    prepare=S.silver_job_industries,
    publish=lambda chosen: chosen.select("job_id", "industry_id"),
    bucket_key="trim(job_id)",
)


def _stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_into_store(
    spark: SparkSession, path: str, root: str, spec: StoreSpec, files_per_trigger: int | None = None
) -> VersionStore:
    """Ingest the source files arriving under ``path`` into the upsert store of ``spec``.

    Each micro-batch is loaded like the tolerant load (rejects quarantined
    under the batch id) and merged into the store, so a row arriving after
    a newer row of its key never replaces it. Runs until every file present
    has been processed, then returns the store.
    """
    store = VersionStore(spark, f"{root}/{spec.source}", spec)
    stream = _stream(spark, path, SOURCES[spec.source].text_schema(), files_per_trigger)
    progress = stream_progress_path(spark, root)
    feed = feed_name(spark, progress)
    _run(stream.writeStream.foreachBatch(lambda df, bid: store.merge_raw(df, bid, feed)), progress)
    return store


def stream_clean_postings(
    spark: SparkSession, postings_path: str, root: str, files_per_trigger: int | None = None
) -> VersionStore:
    """Ingest posting files as they arrive into the clean postings store.

    A posting version arriving weeks after a newer version of its job never
    replaces it.
    """
    return stream_into_store(spark, postings_path, root, POSTINGS, files_per_trigger)


def stream_postings_by_industry(
    spark: SparkSession,
    postings_path: str,
    industries_path: str,
    root: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Share of job-industry pairs per industry, kept current as both sources arrive.

    Both sources are read as one stream (each row tagged with its kind), so
    every micro-batch updates the clean postings and the clean pairs
    together: a pair counts only while its job is among the clean postings.
    Both stores bucket their rows by job, and pair counts are kept per
    (bucket, industry). A micro-batch recounts only the buckets of the jobs
    it carries, from the merged stores, and replaces those buckets' counts;
    the shares are then summed from the counts, which hold at most one row
    per bucket and industry. The work per batch thus follows the jobs the
    batch touches, not everything seen so far, and recounting from the
    stores makes a replayed batch give the same counts.
    """
    postings_store = VersionStore(spark, f"{root}/postings", POSTINGS)
    # Both stores must bucket jobs alike, so the pairs take the postings' count.
    pairs_store = VersionStore(spark, f"{root}/pairs", INDUSTRY_PAIRS, buckets=postings_store.buckets)
    posting_type = JOB_POSTINGS.text_schema()
    pair_type = JOB_INDUSTRIES.text_schema()
    postings = _stream(spark, postings_path, posting_type, files_per_trigger).select(
        F.lit("posting").alias("kind"),
        F.struct(*JOB_POSTINGS.raw_column_names).alias("posting"),
        F.lit(None).cast(pair_type).alias("pair"),
    )
    pairs = _stream(spark, industries_path, pair_type, files_per_trigger).select(
        F.lit("pair").alias("kind"),
        F.lit(None).cast(posting_type).alias("posting"),
        F.struct(*JOB_INDUSTRIES.names).alias("pair"),
    )
    progress, buckets = stream_progress_path(spark, root), postings_store.buckets
    feed = feed_name(spark, progress)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        posting_rows = batch.filter("kind = 'posting'").select("posting.*")
        pair_rows = batch.filter("kind = 'pair'").select("pair.*")
        postings_store.merge_raw(posting_rows, batch_id, feed)
        pairs_store.merge_raw(pair_rows, batch_id, feed)
        jobs = posting_rows.select("job_id").unionByName(pair_rows.select("job_id"))
        touched = buckets_of(jobs, "trim(job_id)", buckets)
        batch.unpersist()
        while not (counts := Snapshot(spark, f"{root}/industry_counts", buckets)).includes(feed, batch_id):
            counts.replace("counts", pair_counts(postings_store, pairs_store, touched), BUCKET, touched)
            if counts.commit(feed, batch_id):
                write_table(shares_from_counts(counts.read("counts")), root, "results", "shares")

    _run(postings.unionByName(pairs).writeStream.foreachBatch(apply), progress)
    return read_table(spark, root, "results", "shares").orderBy(F.desc("nb_offres"), F.asc("industry_id"))


def pair_counts(postings_store: VersionStore, pairs_store: VersionStore, touched: list[int]) -> DataFrame:
    """Pairs of clean postings for each industry in each of the ``touched`` job buckets."""
    clean_pairs = G.gold_job_industries(pairs_store.table(touched), postings_store.table(touched))
    by_bucket = clean_pairs.groupBy(bucket_of("job_id", postings_store.buckets), "industry_id")
    return by_bucket.agg(F.count(F.lit(1)).cast("bigint").alias("nb_offres"))


def shares_from_counts(counts: DataFrame) -> DataFrame:
    """Industry shares from per-bucket pair counts."""
    per_industry = (
        counts.groupBy("industry_id")
        .agg(F.sum("nb_offres").cast("bigint").alias("nb_offres"))
    )
    return share_of_total(per_industry, "nb_offres").orderBy(F.desc("nb_offres"), F.asc("industry_id"))
