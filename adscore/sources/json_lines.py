"""Reading, validating and profiling raw JSON impression feeds.

A feed is a table of text lines (``line``), each meant to hold one JSON record, with
``line_id`` (ascending in arrival order) and ``source_file``. Everything here is a
per-line projection or a grouped aggregation, so feeds are read in one parallel
pass, however their files are split.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adscore import schema as S
from adscore.functions import columns as C
from adscore.functions import json as J
from adscore.operators.once import once_per_row
from adscore.sources.storage import stored

LINE = "line"
LINE_ID = "line_id"
SOURCE_FILE = "source_file"
STATUS = "status"
#: The fields of a record that its place in time needs.
TIMED_SCHEMA = T.StructType([f for f in S.IMPRESSION_SCHEMA if f.name in (S.IMPID, S.TIMESTAMP)])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The ``line`` column of a feed that lies as UTF-8 text under ``path``: one file, or a
    folder with files at any depth.

    Only a line feed ends a line. Folder names such as ``dt=2026-03-05`` add no column. A
    path that does not exist raises an AnalysisException at once.
    """
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
            .text(path).withColumnRenamed("value", LINE))


def _parsed(lines: DataFrame, line: str = LINE) -> DataFrame:
    return once_per_row(lines, J.parse(F.col(line)).alias("_v"))


def _with_fields(df: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Add, per field, its variant value, type name and kind, each computed once per row."""
    n = len(schema.fields)
    v = F.col("_v")
    values = once_per_row(df.select(*keep, "_v"),
                          *[J.field(v, f.name).alias(f"_val_{i}")
                            for i, f in enumerate(schema.fields)])
    types = once_per_row(values, *[J.value_type(F.col(f"_val_{i}")).alias(f"_type_{i}")
                                   for i in range(n)])
    return once_per_row(types, *[J.kind_of(f"_val_{i}", f"_type_{i}").alias(f"_kind_{i}")
                                 for i in range(n)])


def _typed_columns(schema: T.StructType, guard: str):
    """The typed fields, NULL where the SQL condition ``guard`` does not hold."""
    return [F.expr(f"CAST(CASE WHEN {guard} THEN "
                   f"{J.typed_sql(f'_val_{i}', f'_kind_{i}', f.dataType, f'_type_{i}')} END "
                   f"AS {f.dataType.simpleString()})").alias(f.name)
            for i, f in enumerate(schema.fields)]


def records(lines: DataFrame, schema: T.StructType = S.IMPRESSION_SCHEMA,
            keep: list[str] | None = None, line: str = LINE) -> DataFrame:
    """Typed records from JSON lines, one per line that is not blank.

    Field names match exactly; unknown fields are ignored and missing ones are NULL.
    A number in a text field becomes its text, a quoted decimal in a double field
    its number; any other value that does not fit its field is NULL. A line that is
    not a JSON object gives a record of NULLs.
    """
    keep = keep or []
    df = _parsed(lines.where(~C.is_blank(F.col(line))), line)
    df = df.select(*keep, "_v", J.is_object(F.col(line), F.col("_v")).alias("_obj"))
    fields = _with_fields(df, schema, [*keep, "_obj"])
    return fields.select(*keep, *_typed_columns(schema, "_obj"))


def json_scan(lines: DataFrame, schema: T.StructType = S.IMPRESSION_SCHEMA) -> DataFrame:
    """Read the ``line`` column as line-delimited JSON with a fixed schema."""
    return records(lines, schema)


def _checked(lines: DataFrame, schema: T.StructType, keep: list[str], line: str = LINE
             ) -> DataFrame:
    df = _parsed(lines, line)
    df = df.select(*keep, "_v", (J.is_object(F.col(line), F.col("_v"))
                                 & ~C.is_blank(F.col(line))).alias("_obj"))
    fields = _with_fields(df, schema, [*keep, "_obj"])
    ok = " AND ".join(["_obj", *[J.usable_sql(f"_val_{i}", f"_kind_{i}", f.dataType, f"_type_{i}")
                                 for i, f in enumerate(schema.fields)]])
    return fields.withColumn("_valid", F.expr(f"coalesce({ok}, false)"))


def validity(lines: DataFrame, schema: T.StructType, line: str = LINE) -> DataFrame:
    """The lines with ``_valid``: the line is one JSON object whose known fields have
    usable values. Surrounding white space and a trailing carriage return are
    ignored; blank lines are invalid."""
    return _checked(lines, schema, list(lines.columns), line)


def split_valid(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per line: ``status`` 'valid' with the typed fields, or 'quarantine' with
    the raw line; ids and file names on both."""
    df = _checked(lines, schema, [LINE_ID, SOURCE_FILE, LINE])
    valid = F.col("_valid")
    return df.select(
        LINE_ID, SOURCE_FILE, *_typed_columns(schema, "_valid"),
        F.when(~valid, F.col(LINE)).alias(LINE),
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias(STATUS))


REASONS = ["blank", "not_json", "not_object", "bad_field"]


def quarantine_reasons(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The lines validation rejects, each with why: line_id, source_file, the raw line,
    ``reason`` (blank, not_json, not_object or bad_field) and, for bad_field, ``field``:
    the first field in schema order whose value is not usable.

    The same validity test as :func:`split_valid`, so these are exactly the lines that
    ingestion quarantines.
    """
    df = _checked(lines, schema, [LINE_ID, SOURCE_FILE, LINE])
    first_bad = F.coalesce(*[
        F.when(~J.usable(f"_val_{i}", f"_kind_{i}", f.dataType, f"_type_{i}"), F.lit(f.name))
        for i, f in enumerate(schema.fields)])
    reason = (F.when(C.is_blank(F.col(LINE)), F.lit("blank"))
              .when(F.col("_v").isNull(), F.lit("not_json"))
              .when(~F.col("_obj"), F.lit("not_object"))
              .otherwise(F.lit("bad_field")))
    return df.where(~F.col("_valid")).select(
        LINE_ID, SOURCE_FILE, LINE, reason.alias("reason"),
        F.when(reason == "bad_field", first_bad).alias("field"))


def ingest(lines: DataFrame, schema: T.StructType, output_dir: str) -> None:
    """Validate a feed and write it in one pass: ``<output_dir>/status=valid`` holds the
    typed rows and ``<output_dir>/status=quarantine`` the raw invalid lines.

    Both come from one Spark job, so every line lands in exactly one of them, once.
    """
    (split_valid(lines, schema).write.mode("overwrite")
     .partitionBy(STATUS).parquet(output_dir))


def read_ingested(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """The typed table of an ingested feed: line_id, source_file and the fields."""
    return (spark.read.parquet(output_dir).where(F.col(STATUS) == "valid")
            .select(LINE_ID, SOURCE_FILE, *[f.name for f in schema.fields]))


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The quarantined lines of an ingested feed: line_id, source_file and raw line."""
    return (spark.read.parquet(output_dir).where(F.col(STATUS) == "quarantine")
            .select(LINE_ID, SOURCE_FILE, LINE))


# ---------------------------------------------------------------------------
# Profiling the raw feed.


def field_values(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(field, value) per top-level field of each JSON-object line; value is a variant."""
    keep = keep or []
    df = _parsed(lines)
    df = df.where(J.is_object(F.col(LINE), F.col("_v")))
    as_map = F.try_variant_get(F.col("_v"), F.lit("$"), "map<string,variant>")
    return df.select(*keep, F.explode(as_map).alias("field", "value"))


def field_type_drift(lines: DataFrame,
                     known_fields: list[str] = S.IMPRESSION_COLUMNS) -> DataFrame:
    """(field, kind, lines): how many object lines carry each field with each JSON kind.

    Kinds are string, integer, fraction, boolean, null, array, object, and absent
    (lines lacking one of the known fields). One pass over the feed: each object line
    also yields one marker row (field NULL), so the same aggregation counts the object
    lines that the absent counts are taken from. The aggregate has one row per
    (field, kind) and is kept for the two reads that follow.
    """
    df = _parsed(lines).where(J.is_object(F.col(LINE), F.col("_v")))
    as_map = F.try_variant_get(F.col("_v"), F.lit("$"), "map<string,variant>")
    entries = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("key"),
                                        F.lit(None).cast("variant").alias("value"))),
                       F.map_entries(as_map))
    counted = stored(df.select(F.explode(entries).alias("_e"))
               .groupBy(F.col("_e.key").alias("field"),
                        F.when(F.col("_e.key").isNotNull(), J.kind("_e.value"))
                        .alias("kind"))
               .agg(F.count(F.lit(1)).alias("lines")), "field-kinds")
    present = counted.where(F.col("field").isNotNull())
    object_lines = counted.where(F.col("field").isNull()).agg(F.sum("lines")).first()[0] or 0
    having = present.where(F.col("field").isin(*known_fields)).groupBy("field").agg(
        F.sum("lines").alias("_with"))
    known = lines.sparkSession.createDataFrame([(f,) for f in known_fields], "field string")
    absent = (known.join(having, "field", "left")
              .select("field", F.lit("absent").alias("kind"),
                      (F.lit(object_lines) - F.coalesce("_with", F.lit(0))).alias("lines"))
              .where(F.col("lines") > 0))
    return present.unionByName(absent)


def _merged_type(kind: T.DataType) -> str:
    """The feed's name for a type merged over many values."""
    if isinstance(kind, T.BooleanType):
        return "boolean"
    if isinstance(kind, T.ArrayType):
        return f"array<{_merged_type(kind.elementType)}>"
    if isinstance(kind, T.StructType):
        return f"struct<{','.join(f'{f.name}:{_merged_type(f.dataType)}' for f in sorted(kind, key=lambda f: f.name))}>"
    if isinstance(kind, T.DecimalType):
        # Whole numbers are BIGINT if they fit, so one of few digits was written with a fraction, like 2.0.
        return "bigint" if kind.scale == 0 and kind.precision > 20 else "double"
    return {T.LongType: "bigint", T.DoubleType: "double", T.FloatType: "double"}.get(type(kind), "string")


def infer_schema(lines: DataFrame) -> DataFrame:
    """(field, spark_type, lines): one merged type per top-level field of the object lines.

    One pass over the feed: the types of all values of a field, nested ones included, are
    merged in a distributed aggregation. Only the result, a row per field, reaches the
    driver, where it gets the feed's type names. Values of mixed kinds are text.
    """
    spark = lines.sparkSession
    found = field_values(lines).groupBy("field").agg(
        F.expr("schema_of_variant_agg(value)").alias("merged"), F.count(F.lit(1)).alias("lines"),
        F.collect_set(J.kind("value")).alias("kinds")).collect()

    def name(merged: str, kinds: set[str]) -> str:
        if kinds <= {"integer", "null"} and "integer" in kinds:
            return "bigint"  # also beyond 64 bits
        # Spark's parser of type names calls an object a struct; quoted names stay as they are.
        return _merged_type(T.DataType.fromDDL(re.sub(
            r"`(?:[^`]|``)*`|OBJECT(?=<)", lambda m: "STRUCT" if m[0] == "OBJECT" else m[0], merged)))

    rows = [(r["field"], name(r["merged"], set(r["kinds"])), r["lines"]) for r in found]
    return spark.createDataFrame(rows, "field string, spark_type string, lines bigint")


def json_scan_inferred(lines: DataFrame, inferred: DataFrame,
                       schema: T.StructType = S.IMPRESSION_SCHEMA) -> DataFrame:
    """Records with the fixed fields in their declared types, then every other field
    found by schema inference with its inferred type, in ascending name order."""
    known = {f.name for f in schema.fields}
    extras = sorted((r["field"], r["spark_type"]) for r in inferred.collect()
                    if r["field"] not in known)
    fields = list(schema.fields) + [
        T.StructField(name, T.DataType.fromDDL(t)) for name, t in extras]
    return records(lines, T.StructType(fields))


def feed_quality_by_file(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Per source file: lines, blank, invalid and repeated lines.

    A line is repeated when a line with a smaller id anywhere in the feed has the same
    text. Repeats are counted without joining rows back: per file, repeated lines are
    the non-blank lines minus the distinct texts whose first occurrence is in that
    file. Only aggregations are used, each with map-side partial aggregation, so a
    text repeated millions of times does not overload one task.
    """
    checked = _checked(lines, schema, [SOURCE_FILE, LINE]).select(
        SOURCE_FILE, C.is_blank(F.col(LINE)).alias("_blank"), "_valid")
    per_file = checked.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_blank").alias("blank"),
        F.count_if(~F.col("_blank") & ~F.col("_valid")).alias("invalid"),
        F.count_if(~F.col("_blank")).alias("_non_blank"))
    firsts = (lines.where(~C.is_blank(F.col(LINE))).groupBy(LINE)
              .agg(F.min_by(SOURCE_FILE, LINE_ID).alias(SOURCE_FILE))
              .groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("_firsts")))
    return per_file.join(firsts, SOURCE_FILE, "left").select(
        SOURCE_FILE, "lines", "blank", "invalid",
        (F.col("_non_blank") - F.coalesce("_firsts", F.lit(0))).alias("repeated"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Distinct non-blank line texts occurring two or more times, with copies, first and
    last line id and the number of files they appear in."""
    return (lines.where(~C.is_blank(F.col(LINE))).groupBy(LINE).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(LINE_ID).alias("first_line_id"),
        F.max(LINE_ID).alias("last_line_id"),
        F.count_distinct(SOURCE_FILE).alias("files"))
        .where(F.col("copies") >= 2))


def late_records(lines: DataFrame, tolerance_seconds: int = 3600,
                 partitions: int | None = None) -> DataFrame:
    """Records more than ``tolerance_seconds`` behind the latest time seen before them.

    Arrival order is ``line_id``. The running maximum is computed in two levels: line
    ids are cut into contiguous ranges at approximate quantiles (computed once, from
    the id column alone), each range's maximum time is taken, a prefix maximum over
    the ranges gives each range the latest time before it, and a running maximum
    within each range finishes the job. The range of a row is a fixed function of its
    id, so every use of it agrees, and no step holds the whole feed.

    The feed is parsed once: the narrow parsed rows (id, impid, time, range) are kept
    while the per-range maxima are taken and then reused by the running maximum.
    Only the per-range maxima (one row per range) reach the driver.
    """
    from adscore.operators.ranges import quantile_splits, with_range

    spark = lines.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = quantile_splits(lines.select(F.col(LINE_ID).cast("double").alias("_id")), "_id", n)
    recs = (records(lines, TIMED_SCHEMA, keep=[LINE_ID])
            .where(F.col(S.TIMESTAMP).isNotNull())
            .select(LINE_ID, S.IMPID, C.event_seconds(S.TIMESTAMP).alias("event_time"),
                    F.col(LINE_ID).cast("double").alias("_id")))
    recs = stored(with_range(recs, "_id", splits, "_range"), "record-times")
    range_max = sorted((r["_range"], r["_range_max"]) for r in recs.groupBy("_range").agg(
        F.max("event_time").alias("_range_max")).collect())
    prefix, latest = [], None
    for rng, top in range_max:
        prefix.append((rng, latest))
        latest = top if latest is None else max(latest, top)
    before = spark.createDataFrame(prefix, "_range double, _before bigint")
    w = (Window.partitionBy("_range").orderBy(LINE_ID)
         .rowsBetween(Window.unboundedPreceding, -1))
    # one row per range, so the broadcast side is bounded by the range count
    running = (recs.join(F.broadcast(before), "_range")
               .withColumn("_latest", F.greatest(F.col("_before"),
                                                 F.max("event_time").over(w))))
    return (running.where(F.col("event_time") < F.col("_latest") - F.lit(tolerance_seconds))
            .select(LINE_ID, S.IMPID, "event_time",
                    (F.col("_latest") - F.col("event_time")).alias("behind")))
