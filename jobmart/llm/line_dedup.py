"""Lines that many documents share, such as licence notes and navigation, are dropped from all of them.

Lines are exploded with their positions and compared by hash. The shuffles
carry hashes and positions; texts only move to meet the positions of the
lines that they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.exact_dedup import normalised
from jobmart.llm.storage import join_common, stored

WHITE_SPACE = " \t\n\v\f\r"
LINE = ["_line_a", "_line_b"]
ROW = ["_row_a", "_row_b"]


def _hashes(names: list[str], *columns: Column) -> list[Column]:
    """Two independent 64-bit hashes of the columns; together no two values ever share them in practice."""
    return [F.xxhash64(*columns).alias(names[0]), F.xxhash64(F.lit(1), *columns).alias(names[1])]


def line_key(line: Column) -> Column:
    """What lines are compared by: no white space at either end, and A-Z in lower case."""
    return normalised(F.btrim(line, F.lit(WHITE_SPACE)))


def drop_common_lines(
    docs: DataFrame, least_documents: int = 10, least_length: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``: the text without the lines that many documents have.

    A line goes, wherever it stands, if its key has ``least_length`` characters
    or more and occurs in ``least_documents`` different documents or more.
    The other lines stay as they are, in their order. Lines end at ``\\n``.

    A null text counts as one empty line. Rows with the same id are one
    document, and so are all rows without an id; a line repeated within a
    document counts once. Each row keeps its own text. Columns of ``docs`` that
    have one of the three names are replaced.
    """
    new = ["n_lines", "n_dropped", "kept_text"]
    given = [F.col(f"_given.`{c}`") for c in docs.columns if c not in new]
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.struct("*").alias("_given"), F.struct(id_column).alias("_document"), *_hashes(ROW, F.col(id_column), text), text.alias("_text"))
    lines = rows.select("_document", *ROW, F.posexplode(F.split("_text", "\n")).alias("_at", "_line"))
    lines = lines.withColumn("_key", line_key(F.col("_line"))).where(F.char_length("_key") >= least_length)
    lines = lines.select("_document", *ROW, "_at", *_hashes(LINE, F.col("_key")))
    common = lines.groupBy(*LINE).agg(F.count_distinct("_document").alias("_documents")).where(F.col("_documents") >= least_documents)
    dropped = join_common(lines, stored(common), LINE, "_documents").groupBy(*ROW).agg(F.collect_set("_at").alias("_dropped"))
    # The lines are split before the join, so that picking one by its position doesn't split the text again.
    found = rows.withColumn("_lines", F.split("_text", "\n")).join(dropped, ROW, "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    return found.select(
        *given,
        F.size("_lines").cast("long").alias("n_lines"),
        F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long").alias("n_dropped"),
        F.when(F.col("_dropped").isNull(), F.col("_text"))
        .otherwise(F.array_join(F.transform(kept, lambda at: F.get("_lines", at)), "\n"))
        .alias("kept_text"),
    )
