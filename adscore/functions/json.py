"""JSON-line expressions built on Spark's VARIANT type.

A line is parsed once with ``try_parse_json``; fields are then looked up in the
parsed value, and each field's JSON kind (string, integer, fraction, boolean, null,
array, object or absent) is read from ``schema_of_variant``. This gives exact control
over type drift (a number where text is expected, a quoted number, a fraction in an
integer field) while staying inside the JVM.

The per-field rules are written as SQL text over column names and turned into one
expression each with ``F.expr``: a feed record has 15 fields with several rules
each, and building them call by call from Python would cost hundreds of round
trips to the JVM for every query (and every micro-batch) that reads a feed.
Arguments named ``value``, ``k`` and ``t`` are SQL references to the field's variant
value, its kind and its type name (for example ``_val_3``, ``_kind_3``, ``_type_3``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON number grammar, used to accept a quoted decimal number as a floor price.
NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"

KINDS = ["string", "integer", "fraction", "boolean", "null", "array", "object", "absent"]

# Type names of arrays whose elements are all integers or nulls.
INTEGER_ARRAY_TYPES = ["ARRAY<BIGINT>", "ARRAY<VOID>", "ARRAY<INT>", "ARRAY<SMALLINT>",
                       "ARRAY<TINYINT>"]


def _in(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def parse(line: Column) -> Column:
    """Parsed JSON value of a line, NULL when the line is not valid JSON.

    Of a name that the line's object repeats, the last value counts. An object further
    inside that repeats a name makes the line invalid.
    """
    return F.coalesce(F.try_parse_json(line), _with_repeated_names(line))


def _with_repeated_names(line: Column) -> Column:
    """The object on a line that ``try_parse_json`` refuses for its repeated names alone."""
    fields = F.map_entries(F.from_json(line, "map<string,variant>"))
    last = F.filter(fields, lambda f, i: ~F.exists(
        F.slice(fields, i + 2, F.size(fields)), lambda later: later["key"] == f["key"]))
    return F.when(_is_one_value(line) & (F.size(last) < F.size(fields)), F.to_variant_object(F.map_from_entries(last)))


def is_object(line: Column, parsed: Column) -> Column:
    """True when the line is one JSON object (surrounding white space allowed).

    The parser stops at the end of the first value. If a line has its only closing brace
    at its end, that is the end of the object; other lines are checked for anything after it.
    """
    return parsed.isNotNull() & (F.regexp_like(line, F.lit(r"^\s*\{[^}]*\}\s*$"))
                                 | (F.regexp_like(line, F.lit(r"^\s*\{")) & _is_one_value(line)))


def _is_one_value(line: Column) -> Column:
    """True when all of the line is one JSON value: an array around it has one element."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1, F.lit(False))


def field(parsed: Column, name: str) -> Column:
    """The value of a top-level field as a variant; SQL NULL when the field is absent."""
    return F.try_variant_get(parsed, F.lit(_path(name)), "variant")


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def value_type(value: Column) -> Column:
    """Spark's name for the type of a variant value, e.g. 'BIGINT' or 'ARRAY<BIGINT>'."""
    return F.schema_of_variant(value)


def kind_sql(value: str, t: str) -> str:
    """SQL for the JSON kind of a field value given its type name ``t``: string, integer,
    fraction, boolean, null, array, object, or absent when the field is missing."""
    return (f"CASE WHEN {value} IS NULL THEN 'absent' "
            f"WHEN is_variant_null({value}) THEN 'null' "
            f"WHEN {t} = 'STRING' THEN 'string' "
            f"WHEN {t} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN {t} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 'integer' "
            # Whole numbers are BIGINT if they fit, so a smaller DECIMAL(n,0) was written as 2.0.
            f"WHEN {t} LIKE 'DECIMAL(%,0)' AND try_variant_get({value}, '$', 'bigint') IS NULL THEN 'integer' "
            f"WHEN {t} LIKE 'DECIMAL%' OR {t} IN ('DOUBLE', 'FLOAT') THEN 'fraction' "
            f"WHEN {t} LIKE 'ARRAY%' THEN 'array' "
            f"WHEN {t} LIKE 'OBJECT%' THEN 'object' "
            "ELSE 'string' END")


def kind_of(value: str, t: str) -> Column:
    """JSON kind of a field value given its type name (see :func:`kind_sql`)."""
    return F.expr(kind_sql(value, t))


def kind(value: str) -> Column:
    """JSON kind of a field value, its type name computed here."""
    return F.expr(kind_sql(value, f"schema_of_variant({value})"))


def _as_text(value: str, k: str, t: str) -> str:
    """A string field: JSON text as is, a number as its text, anything else NULL."""
    return (f"CASE WHEN {k} = 'fraction' AND {t} LIKE 'DECIMAL(%,0)' "
            f"THEN concat(try_variant_get({value}, '$', 'string'), '.0') "
            f"WHEN {k} IN ('string', 'integer', 'fraction') "
            f"THEN try_variant_get({value}, '$', 'string') END")


def _as_double(value: str, k: str) -> str:
    """A floor price: a number, or a string holding a decimal number; else NULL."""
    text = f"try_variant_get({value}, '$', 'string')"
    return (f"CASE WHEN {k} IN ('integer', 'fraction') "
            f"THEN try_variant_get({value}, '$', 'double') "
            f"WHEN {k} = 'string' AND regexp_like({text}, '{NUMBER_TEXT}') "
            f"THEN try_cast({text} AS DOUBLE) END")


def _as_long(value: str, k: str) -> str:
    """An integer that fits in 64 bits; anything else NULL."""
    return f"CASE WHEN {k} = 'integer' THEN try_variant_get({value}, '$', 'bigint') END"


def _as_boolean(value: str, k: str) -> str:
    return f"CASE WHEN {k} = 'boolean' THEN try_variant_get({value}, '$', 'boolean') END"


def _as_long_array(value: str, k: str, t: str) -> str:
    return (f"CASE WHEN {k} = 'array' AND {t} IN ({_in(INTEGER_ARRAY_TYPES)}) "
            f"THEN try_variant_get({value}, '$', 'array<bigint>') END")


def typed_sql(value: str, k: str, data_type: T.DataType, t: str) -> str:
    """SQL reading a field value of kind ``k`` (type name ``t``) as ``data_type`` under
    the feed's rules; NULL when it does not fit."""
    if isinstance(data_type, T.StringType):
        return _as_text(value, k, t)
    if isinstance(data_type, T.DoubleType):
        return _as_double(value, k)
    if isinstance(data_type, T.LongType):
        return _as_long(value, k)
    if isinstance(data_type, T.BooleanType):
        return _as_boolean(value, k)
    if isinstance(data_type, T.ArrayType) and isinstance(data_type.elementType, T.LongType):
        return _as_long_array(value, k, t)
    return f"try_variant_get({value}, '$', '{data_type.simpleString()}')"


def usable_sql(value: str, k: str, data_type: T.DataType, t: str) -> str:
    """SQL that is true when a present value is acceptable for a field of ``data_type``
    (NULL and absent fields always are)."""
    ok = f"{k} IN ('null', 'absent')"
    if isinstance(data_type, T.StringType):
        return f"({ok} OR {k} IN ('string', 'integer', 'fraction'))"
    if isinstance(data_type, T.DoubleType):
        return f"({ok} OR ({_as_double(value, k)}) IS NOT NULL)"
    if isinstance(data_type, T.LongType):
        return f"({ok} OR ({_as_long(value, k)}) IS NOT NULL)"
    if isinstance(data_type, T.BooleanType):
        return f"({ok} OR {k} = 'boolean')"
    if isinstance(data_type, T.ArrayType):
        return f"({ok} OR ({k} = 'array' AND {t} IN ({_in(INTEGER_ARRAY_TYPES)})))"
    return f"({ok} OR try_variant_get({value}, '$', '{data_type.simpleString()}') IS NOT NULL)"


def usable(value: str, k: str, data_type: T.DataType, t: str) -> Column:
    return F.expr(usable_sql(value, k, data_type, t))
