"""Readers that turn a landing area into text DataFrames, one per source.

A source may be a Parquet table of text columns (how the raw extracts are
delivered here), a directory of CSV files or a directory of JSON files that
each hold one root array. All three give the same thing: the source's fields
as text under its raw names, bound by position for CSV and by name for
Parquet and JSON. Conversion to types happens afterwards, in ``sources.loads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.schemas import SOURCE_NAMES, SOURCES, Source

CORRUPT = "_corrupt_record"
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified", T.TimestampType()),
    ]
)


def source_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def stream_source_path(base: str, name: str) -> str:
    """Path pattern for streaming one source table under ``base``.

    The streaming file source watches a directory or a glob, not a single
    file; the glob below matches exactly ``{name}.parquet``, whether that is
    one file or a directory of part files.
    """
    return f"{base.rstrip('/')}/{name}[.]parquet"


def read_text_table(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """A Parquet table of text fields under the source's raw column names.

    The declared text schema is given to the reader, so no footer has to be
    read on the driver to plan the scan and only the selected columns are
    read from the files.
    """
    return spark.read.schema(source.text_schema()).parquet(path)


def read_csv_files(spark: SparkSession, path: str, source: Source, strict: bool = False) -> DataFrame:
    """CSV files with one header line; fields bind by position.

    Quoted fields may hold commas, doubled quotes and newlines, so records
    are parsed in multi-line mode (each file is then one split: land large
    extracts as many files). A record with too few or too many fields is
    malformed: in tolerant mode the reader keeps its text in
    ``_corrupt_record``; in strict mode it fails the job.
    """
    schema = source.text_schema()
    if not strict:
        schema = schema.add(T.StructField(CORRUPT, T.StringType(), True))
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
    )
    if not strict:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
        return _with_corrupt(reader.csv(path), source)
    return reader.csv(path)


def read_json_files(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """JSON files that each hold one root array of flat objects; keys bind by name.

    Every field is read as text (a number keeps its literal text), so one
    bad value never spoils the other elements. A file that does not parse
    yields one row with its text in ``_corrupt_record``.
    """
    schema = source.text_schema().add(T.StructField(CORRUPT, T.StringType(), True))
    df = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
    )
    return _with_corrupt(df, source)


def _with_corrupt(df: DataFrame, source: Source) -> DataFrame:
    """Expose the reader's corrupt-record text through an expression that also
    reads the first field: Spark refuses a file scan whose only column is the
    corrupt-record column, which a count of rejects would otherwise be."""
    first = source.raw_column_names[0]
    anchor = F.substring(F.coalesce(F.col(first), F.lit("")), 1, 0)
    corrupt = F.when(F.col(CORRUPT).isNotNull(), F.concat(F.col(CORRUPT), anchor))
    return df.select(*source.raw_column_names, corrupt.alias(CORRUPT))


def read_source(
    spark: SparkSession, base: str, name: str, fmt: str = "parquet", strict: bool = False
) -> DataFrame:
    """Text DataFrame of one source found under ``base``.

    ``fmt='parquet'`` reads ``{base}/{name}.parquet``; ``fmt='files'`` reads
    ``{base}/{name}.csv`` or ``{base}/{name}.json`` (a file or a directory of
    files) with the source's own file format.
    """
    source = SOURCES[name]
    if fmt == "parquet":
        return read_text_table(spark, source_path(base, name, "parquet"), source)
    if fmt == "files":
        if source.fmt == "csv":
            return read_csv_files(spark, source_path(base, name, "csv"), source, strict=strict)
        return read_json_files(spark, source_path(base, name, "json"), source)
    raise ValueError(f"unknown source format {fmt!r}")


def list_source_files(spark: SparkSession, base: str) -> DataFrame:
    """Manifest of the landing area: one row per source file with its size.

    A source is ``{base}/{name}.{ext}``, either one file or a folder of part
    files (hidden files such as ``_SUCCESS`` are left out); both are listed,
    and ``table_name`` is the source the top-level entry belongs to. Only
    file metadata is read: the ``content`` column of the binary-file source
    is never selected, so no file body is loaded.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base.rstrip("/"))
    qualified = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString()
    entries = f"{qualified}/{{{','.join(SOURCE_NAMES)}}}.*"
    matches = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(
        jvm.org.apache.hadoop.fs.Path(entries)
    )
    if matches is None or len(matches) == 0:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(entries)
        .select("path", "length", "modificationTime")
    )
    relative = F.substring(F.col("path"), len(qualified) + 2, 1 << 30)
    top_entry = F.element_at(F.split(relative, "/"), 1)
    return files.select(
        F.regexp_extract(top_entry, r"^([a-z_]+)\.", 1).alias("table_name"),
        F.col("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
    )
