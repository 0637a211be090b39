"""Column expressions shared by the loads, the clean tables and the analyses.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.schemas import (
    FALSE_WORDS,
    NULL_TOKENS,
    SIZE_LABELS,
    TRUE_WORDS,
    UNKNOWN_SIZE_LABEL,
)

# Plain decimal text: optional sign, digits, optional fraction; no exponent,
# no separators, no surrounding spaces or line breaks ("$" would allow one at
# the end).
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Plain decimal text whose value is zero.
ZERO_TEXT = r"\A[+-]?0+(\.0+)?\z"
INTEGER_TEXT = r"\A[0-9]+\z"
FLOAT_INTEGER_TEXT = r"\A[0-9]+\.0+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# SQL text builders. Wide per-column projections (27 fields per posting) are
# written as SQL expressions and handed to ``selectExpr`` in one call, which
# keeps plan construction cheap; the resulting plan is the same as with the
# Column API.


def q(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_str(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values: list[str]) -> str:
    return ", ".join(sql_str(v) for v in values)


def sql_clean_field(x: str) -> str:
    """SQL: a CSV field as loaded (spaces trimmed, null tokens to NULL)."""
    return f"CASE WHEN trim({x}) IN ({sql_list(NULL_TOKENS)}) THEN NULL ELSE trim({x}) END"


def sql_convert(x: str, type_name: str) -> str:
    """SQL: loaded text ``x`` to a declared type; NULL when it does not convert."""
    if type_name == "string":
        return x
    dec = f"{x} RLIKE {sql_str(DECIMAL_TEXT)}"
    if type_name == "bigint":
        return f"CASE WHEN {dec} THEN try_cast(try_cast({x} AS DECIMAL(38,0)) AS BIGINT) END"
    if type_name == "double":
        return f"CASE WHEN {dec} THEN try_cast({x} AS DOUBLE) END"
    if type_name == "boolean":
        return (
            f"CASE WHEN lower({x}) IN ({sql_list(TRUE_WORDS)}) THEN true "
            f"WHEN lower({x}) IN ({sql_list(FALSE_WORDS)}) THEN false "
            f"WHEN {x} RLIKE {sql_str(ZERO_TEXT)} THEN false "
            f"WHEN {dec} THEN true END"
        )
    raise ValueError(type_name)


def sql_repair_id(x: str) -> str:
    """SQL: trimmed text read as a plain decimal number, written as integer text."""
    t = f"trim({x})"
    return f"CASE WHEN {t} RLIKE {sql_str(DECIMAL_TEXT)} THEN CAST(try_cast({t} AS DECIMAL(38,0)) AS STRING) END"


def is_decimal_text(c: str | Column) -> Column:
    return col(c).rlike(DECIMAL_TEXT)


def repair_id(c: str | Column) -> Column:
    """Float-formatted key to integer text: ``'1003.0'`` becomes ``'1003'``.

    The trimmed text is read as a plain decimal number, rounded half away
    from zero and written back as plain integer text; anything that is not
    a number becomes NULL. Going through ``decimal(38,0)`` keeps ids above
    2^53 exact, which a detour through ``double`` would not.
    """
    t = F.trim(col(c))
    return F.when(is_decimal_text(t), t.try_cast("decimal(38,0)").cast("string"))


def id_format(c: str | Column) -> Column:
    """Classify a raw company id as missing, integer, float_integer or other."""
    c = col(c)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(c.rlike(INTEGER_TEXT), F.lit("integer"))
        .when(c.rlike(FLOAT_INTEGER_TEXT), F.lit("float_integer"))
        .otherwise(F.lit("other"))
    )


def non_blank(c: str | Column) -> Column:
    """True when the text holds a character other than a space; false for NULL."""
    return F.coalesce(F.trim(col(c).cast("string")) != F.lit(""), F.lit(False))


def all_non_blank(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [non_blank(c) for c in cols])


def any_blank(cols: list[str]) -> Column:
    return ~all_non_blank(cols)


def size_label(c: str | Column) -> Column:
    """Readable label of a company size class 0..7; anything else is unknown."""
    c = col(c)
    expr = None
    for size, label in SIZE_LABELS:
        expr = (F.when if expr is None else expr.when)(c == F.lit(size), F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_SIZE_LABEL))


def gt(a: str | Column, b: str | Column) -> Column:
    """``a > b`` where a NULL side is not a violation."""
    return F.coalesce(col(a) > col(b), F.lit(False))


def half_up_ratio(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``num / den`` rounded half up to ``scale`` places, as a double.

    ``num`` and ``den`` are non-negative whole numbers. The rounding is done
    in exact integer arithmetic, so it never depends on summation order or
    on binary floating point: ``floor((2*10^s*num + den) / (2*den)) / 10^s``.
    """
    f = 10**scale
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    a = n * F.lit(2 * f) + d
    b = d * F.lit(2)
    # (a - a % b) is a multiple of b, so the division below is exact even
    # though Spark keeps only six fractional digits in decimal quotients.
    whole = F.try_divide(a - a % b, b)
    return whole.cast("double") / F.lit(float(f))


def percent_half_up(part: str | Column, total: str | Column, scale: int = 2) -> Column:
    """``100 * part / total`` rounded half up to ``scale`` places, as a double."""
    return half_up_ratio(col(part) * F.lit(100), total, scale)


# Fixed-point scale for exact sums of money: values are summed as whole
# millionths, so means round the same way whatever the summation order.
MICROS = 1_000_000
#: Values from here on, which no real salary reaches, are summed as doubles; decimals would run over.
LARGEST_EXACT = 1e18


def sum_money(c: str | Column) -> Column:
    """Aggregate: the sum of a double column, as an exact part in millionths and the rest as a double (NULL if none)."""
    c = col(c)
    small = F.abs(c) < F.lit(LARGEST_EXACT)
    exact = F.sum(F.when(small, F.round(c * F.lit(float(MICROS))).cast("decimal(38,0)")))
    return F.struct(F.coalesce(exact, F.lit(0).cast("decimal(38,0)")).alias("exact"), F.sum(F.when(~small, c)).alias("rest"))


def mean_half_up(total: str, count: str | Column, scale: int = 2) -> Column:
    """Mean from a column of ``sum_money`` and a count, rounded half up; NULL if count is 0."""
    c = col(count)
    exact = half_up_ratio(f"{total}.exact", c * F.lit(MICROS), scale)
    return F.when(c > 0, F.when(F.col(f"{total}.rest").isNull(), exact).otherwise(F.round(mean_double(total, c), scale)))


def mean_double(total: str, count: str | Column) -> Column:
    """Unrounded mean as a double from a column of ``sum_money``, for ranking."""
    whole = F.col(f"{total}.exact").cast("double") / F.lit(float(MICROS))
    return (whole + F.coalesce(F.col(f"{total}.rest"), F.lit(0.0))) / col(count).cast("double")
