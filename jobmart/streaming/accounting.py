"""Running load accounting while the eight sources arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.plans.quality import union_all
from jobmart.schemas import SOURCE_NAMES, SOURCES
from jobmart.sources import loads
from jobmart.sources.tables import read_table, stream_progress_path, write_table


def stream_load_accounting(
    spark: SparkSession, source_paths: dict[str, str], root: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Rows parsed, loaded and rejected per source, updated as files arrive.

    The eight streams are parsed like the tolerant loads, reduced to one
    reject flag per row and unioned; a streaming aggregation per source
    keeps the running counts in its state store, so they never decrease
    and a restart from the checkpoint counts no row twice. Every update
    rewrites the accounting table in full (complete output mode).
    """
    flags = []
    for name in SOURCE_NAMES:
        reader = spark.readStream.schema(SOURCES[name].text_schema())
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        parsed = loads.parse(reader.parquet(source_paths[name]), SOURCES[name])
        flags.append(
            parsed.select(
                F.lit(name).alias("table_name"),
                F.col(loads.BAD_COLUMN).isNotNull().alias("rejected"),
            )
        )
    counts = (
        union_all(flags)
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows_parsed"),
            F.count_if("rejected").cast("bigint").alias("rows_rejected"),
        )
        .select(
            "table_name",
            "rows_parsed",
            (F.col("rows_parsed") - F.col("rows_rejected")).alias("rows_loaded"),
            "rows_rejected",
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, root, "results", "load_report")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", stream_progress_path(spark, root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, root, "results", "load_report")
