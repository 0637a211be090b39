"""Bronze loads: text fields to typed rows, with rejected rows set aside.

A tolerant load converts every field to its declared type and splits the
rows in two: those where every non-null field converted (the bronze table)
and those where one did not (the quarantine, with the first failing field).
A strict load converts nothing and fails on a structurally broken record.
Both are one narrow projection over the source; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions import q, sql_clean_field, sql_convert, sql_str
from jobmart.schemas import SOURCES, Source
from jobmart.sources.raw import CORRUPT

BAD_COLUMN = "_bad_column"
BAD_VALUE = "_bad_value"
RECORD_ID = "_record_id"


def parse(raw: DataFrame, source: Source) -> DataFrame:
    """Typed columns of ``source`` plus the reject marker columns.

    ``_bad_column`` names the first column, in table order, whose non-null
    text does not convert (or ``_corrupt_record`` for a record the reader
    could not split); ``_bad_value`` is that field's text exactly as given;
    ``_record_id`` is the first field exactly as given.
    """
    names = source.raw_column_names
    has_corrupt = CORRUPT in raw.columns
    # Step 1: each field as loaded (CSV text is trimmed and null tokens
    # become NULL; JSON text is kept as given), next to the raw text.
    loaded = [
        f"{sql_clean_field(q(n)) if source.fmt == 'csv' else q(n)} AS {q(f'_v{i}')}"
        for i, n in enumerate(names)
    ]
    step1 = raw.selectExpr(*loaded, *[q(n) for n in names], *([q(CORRUPT)] if has_corrupt else []))
    # Step 2: convert, and mark the first field that did not convert.
    typed, bad_names, bad_values = [], [], []
    if has_corrupt:
        bad_names.append(f"CASE WHEN {q(CORRUPT)} IS NOT NULL THEN {sql_str(CORRUPT)} END")
        bad_values.append(q(CORRUPT))
    for i, ((name, type_name), raw_name) in enumerate(zip(source.columns, names)):
        v = q(f"_v{i}")
        value = sql_convert(v, type_name)
        typed.append(f"{value} AS {q(name)}")
        if type_name != "string":
            bad = f"({v} IS NOT NULL AND ({value}) IS NULL)"
            bad_names.append(f"CASE WHEN {bad} THEN {sql_str(name)} END")
            bad_values.append(f"CASE WHEN {bad} THEN {q(raw_name)} END")
    bad_column = f"coalesce({', '.join(bad_names)})" if bad_names else "CAST(NULL AS STRING)"
    bad_value = f"coalesce({', '.join(bad_values)})" if bad_values else "CAST(NULL AS STRING)"
    return step1.selectExpr(
        *typed,
        f"{bad_column} AS {BAD_COLUMN}",
        f"{bad_value} AS {BAD_VALUE}",
        f"{q(names[0])} AS {RECORD_ID}",
    )


def loaded_rows(parsed: DataFrame, source: Source) -> DataFrame:
    """Rows whose every field converted: the bronze table."""
    return parsed.filter(F.col(BAD_COLUMN).isNull()).select(*source.names)


def rejected_rows(parsed: DataFrame, source: Source) -> DataFrame:
    """Rows set aside by a tolerant load, with the first field that failed."""
    return parsed.filter(F.col(BAD_COLUMN).isNotNull()).select(
        F.lit(source.name).alias("table_name"),
        F.col(RECORD_ID).alias("record_id"),
        F.col(BAD_COLUMN).alias("bad_column"),
        F.col(BAD_VALUE).alias("bad_value"),
    )


def load_tolerant(raw: DataFrame, name: str) -> DataFrame:
    """Bronze rows of source ``name``: skip rows that do not convert, keep going."""
    source = SOURCES[name]
    return loaded_rows(parse(raw, source), source)


def can_reject(raw: DataFrame, name: str) -> bool:
    """Whether a tolerant load of this input can reject anything at all."""
    return bool(SOURCES[name].typed_columns) or CORRUPT in raw.columns


def load_accounting(raw: DataFrame, name: str) -> DataFrame:
    """One row: rows parsed, loaded and rejected by the tolerant load of ``name``.

    A single aggregation pass over the source; the law
    ``rows_loaded + rows_rejected = rows_parsed`` holds by construction.
    """
    source = SOURCES[name]
    parsed = parse(raw, source)
    rejected = F.count_if(F.col(BAD_COLUMN).isNotNull()).cast("bigint")
    return parsed.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_parsed"), rejected.alias("rows_rejected")
    ).select(
        F.lit(name).alias("table_name"),
        "rows_parsed",
        (F.col("rows_parsed") - F.col("rows_rejected")).alias("rows_loaded"),
        "rows_rejected",
    )


def load_strict_text(raw: DataFrame, source: Source) -> DataFrame:
    """All fields as loaded text (trimmed, null tokens to NULL), none converted.

    Malformed records are caught by the reader (``read_csv_files`` with
    ``strict=True`` fails the job on the first one); a record still carrying
    reader-side corruption here fails the job as well.
    """
    cols = [f"{sql_clean_field(q(n))} AS {q(n)}" for n in source.raw_column_names]
    if CORRUPT in raw.columns:
        guard = F.when(
            F.col(CORRUPT).isNotNull(),
            F.raise_error(F.concat(F.lit("malformed record: "), F.col(CORRUPT))),
        )
        return raw.filter(guard.isNull()).selectExpr(*cols)
    return raw.selectExpr(*cols)
