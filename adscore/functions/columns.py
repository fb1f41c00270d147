"""Column expressions used by the cleaning, feature and analysis operators.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adscore import schema as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_os(c: Column | str) -> Column:
    """Map an operating-system spelling onto one of ten names (exact, case-sensitive)."""
    c = _col(c)
    expr = None
    for name, spellings in S.OS_NAMES.items():
        cond = c.isin(*spellings)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(S.OS_FALLBACK))


def primary_interest(c: Column | str) -> Column:
    """First comma-separated interest code, untrimmed.

    NULL and values made only of commas give the string 'null'; an empty value or a
    leading comma gives ''.
    """
    c = _col(c)
    only_commas = (c != F.lit("")) & (F.regexp_replace(c, ",", "") == F.lit(""))
    return F.when(c.isNull() | only_commas, F.lit(S.TEXT_FILL)).otherwise(
        F.substring_index(c, ",", 1))


def label_to_int(c: Column | str) -> Column:
    """true -> 1, false -> 0, NULL stays NULL."""
    return _col(c).cast("int")


def prediction_to_bool(c: Column | str) -> Column:
    """True only for exactly 1.0; NaN and every other number give false, NULL gives NULL."""
    return _col(c) == F.lit(1.0)


def size_to_string(c: Column | str) -> Column:
    """Render an array of integers as '[320, 50]' (comma and space; NULL element as 'null')."""
    return _col(c).cast("string")


def array_to_compact_string(c: Column | str) -> Column:
    """Render an array of integers as '[320,50]' (no spaces; NULL element as 'null')."""
    c = _col(c)
    return F.concat(F.lit("["),
                    F.array_join(F.transform(c, lambda x: x.cast("string")), ",", "null"),
                    F.lit("]"))


def fill_text(c: Column | str, value: str = S.TEXT_FILL) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def fill_number(c: Column | str, value: float = S.BIDFLOOR_FILL) -> Column:
    """Replace NULL and NaN by value."""
    return F.coalesce(F.nanvl(_col(c), F.lit(float(value))), F.lit(float(value)))


def fill_flag(c: Column | str, value: bool = S.LABEL_FILL) -> Column:
    return F.coalesce(_col(c), F.lit(bool(value)))


def event_seconds(c: Column | str) -> Column:
    """Epoch seconds, reading values of 1e11 or more as milliseconds (rounded down)."""
    c = _col(c)
    return F.when(c >= F.lit(S.MILLISECOND_THRESHOLD),
                  F.floor(c / F.lit(1000)).cast("bigint")).otherwise(c)


def utc_day(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def split_bucket(key: Column | str, seed: int = S.SPLIT_SEED) -> Column:
    """Unsigned integer from the first 8 hex digits of md5('<seed>:' || key); NULL key as ''.

    Depends only on the key, so the bucket of a row is the same under any partitioning
    or row order, and repeats of one impression always land together.
    """
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(_col(key), F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def is_blank(c: Column | str) -> Column:
    """Empty or only white space (carriage returns and line feeds included)."""
    return F.regexp_like(_col(c), F.lit(r"^(?U)\s*$"))


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
