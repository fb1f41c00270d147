"""Queries over the raw JSON feeds (``impression_lines`` and ``request_lines``).

Each ``name(spark, tables_dir)`` function reads the feed tables from ``tables_dir``;
outputs that must be written go under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adscore import schema as S
from adscore.operators.merging import merge_impressions
from adscore.plans import jobs
from adscore.sources import json_lines as JL
from adscore.sources import model_store
from adscore.sources.storage import application_path, read_table, scratch_path, stored


def _impression_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "impression_lines")


def _impression_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training feed as a typed table: training reads it several times, and each
    line is parsed once."""
    return stored(JL.json_scan(_impression_lines(spark, tables_dir)), "impression-records")


def _request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_lines")


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training feed read as JSON lines with the fixed 15-field schema."""
    return JL.json_scan(_impression_lines(spark, tables_dir))


def infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged type per top-level field of the training feed."""
    return JL.infer_schema(_impression_lines(spark, tables_dir))


def json_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training feed with inferred extra fields kept after the fixed ones."""
    lines = _impression_lines(spark, tables_dir)
    return JL.json_scan_inferred(lines, JL.infer_schema(lines))


def field_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (field, JSON kind) of the training feed."""
    return JL.field_type_drift(_impression_lines(spark, tables_dir))


def feed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, blank, invalid and repeated lines per training-feed file."""
    return JL.feed_quality_by_file(_impression_lines(spark, tables_dir), S.IMPRESSION_SCHEMA)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-feed line texts written more than once."""
    return JL.repeated_lines(_impression_lines(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-feed records more than an hour behind the latest time seen before them."""
    return JL.late_records(_impression_lines(spark, tables_dir))


def ingest_impression_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the training feed into a typed table and a quarantine; return the table."""
    out = scratch_path(spark, "ingested-impressions")
    JL.ingest(_impression_lines(spark, tables_dir), S.IMPRESSION_SCHEMA, out)
    return JL.read_ingested(spark, out, S.IMPRESSION_SCHEMA)


def ingest_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the scoring feed into a typed table and a quarantine; return the table."""
    out = scratch_path(spark, "ingested-requests")
    JL.ingest(_request_lines(spark, tables_dir), S.REQUEST_SCHEMA, out)
    return JL.read_ingested(spark, out, S.REQUEST_SCHEMA)


def ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training-feed lines that ingestion quarantines, with the reason each was
    rejected and, for a bad field, which field."""
    return JL.quarantine_reasons(_impression_lines(spark, tables_dir), S.IMPRESSION_SCHEMA)


def current_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The impression log merged with the valid lines of the training feed: each impression
    once, in its latest version. Rows without id are written to a table of their own."""
    current, _ = merge_impressions(read_table(spark, tables_dir, "impressions"), ingest_impression_lines(spark, tables_dir),
                                   scratch_path(spark, "current-impressions"))
    return current


def json_model_location(spark: SparkSession, tables_dir: str) -> str:
    return application_path(spark, "json-model", tables_dir)


def train_job_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train from the raw JSON training feed (fixed schema) and save the model; the first
    one trained for these tables in an application is the one score_job_json uses."""
    records = _impression_records(spark, tables_dir)
    location = model_store.free_location(spark, json_model_location(spark, tables_dir),
                                         scratch_path(spark, "json-train-model"))
    _, scored = jobs.train_job(spark, records, location)
    return scored


def json_model_ready(spark: SparkSession, tables_dir: str) -> str:
    """Location of the model trained from the JSON feed, training it once if needed."""
    location = json_model_location(spark, tables_dir)
    if not model_store.has_model(spark, location):
        try:
            jobs.train_job(spark, _impression_records(spark, tables_dir), location)
        except model_store.ModelExists:
            pass
    return location


def score_job_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the raw JSON request feed with the JSON-trained model; write the CSV export."""
    requests = JL.json_scan(_request_lines(spark, tables_dir), S.REQUEST_SCHEMA)
    location = json_model_ready(spark, tables_dir)
    return jobs.score_job(spark, location, requests, scratch_path(spark, "json-score-csv"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB JSON functions) for the typed reading of a feed.

_OBJ = "(json_valid(line) AND json_type(j) = 'OBJECT')"
_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_NUMBER_TEXT = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _text_field(name: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{name}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN j->>'$.{name}' END")


def _field_sql(name: str) -> str:
    if name == S.BIDFLOOR:
        return (f"CASE WHEN json_type(j, '$.bidfloor') IN {_NUM} THEN CAST(j->>'$.bidfloor' AS DOUBLE) "
                f"WHEN json_type(j, '$.bidfloor') = 'VARCHAR' AND regexp_full_match(j->>'$.bidfloor', '{_NUMBER_TEXT}') "
                f"THEN CAST(j->>'$.bidfloor' AS DOUBLE) END")
    if name == S.LABEL:
        return "CASE WHEN json_type(j, '$.label') = 'BOOLEAN' THEN CAST(j->>'$.label' AS BOOLEAN) END"
    if name == S.TIMESTAMP:
        return "CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.timestamp' AS BIGINT) END"
    if name == S.SIZE:
        return ("CASE WHEN json_type(j, '$.size') = 'ARRAY' AND coalesce(list_bool_and(list_transform("
                "json_extract(j, '$.size[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'NULL'))), true) "
                "THEN CAST(json_extract(j, '$.size') AS BIGINT[]) END")
    return _text_field(name)


def _usable_sql(name: str) -> str:
    t = f"json_type(j, '$.{name}')"
    if name == S.BIDFLOOR:
        return f"({t} IS NULL OR {t} = 'NULL' OR ({_field_sql(name)}) IS NOT NULL)"
    if name == S.LABEL:
        return f"({t} IS NULL OR {t} IN ('NULL', 'BOOLEAN'))"
    if name == S.TIMESTAMP:
        return f"({t} IS NULL OR {t} = 'NULL' OR ({_field_sql(name)}) IS NOT NULL)"
    if name == S.SIZE:
        return f"({t} IS NULL OR {t} = 'NULL' OR ({_field_sql(name)}) IS NOT NULL)"
    return f"({t} IS NULL OR {t} IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'))"


def _records_sql(table: str, columns: list[str], lead: str = "") -> str:
    fields = ", ".join(f"CASE WHEN {_OBJ} THEN {_field_sql(c)} END AS \"{c}\"" for c in columns)
    return (f"SELECT {lead}{fields} FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS j "
            f"FROM {table}) WHERE NOT regexp_matches(line, '^\\s*$')")


def _valid_sql(columns: list[str]) -> str:
    return " AND ".join([_OBJ] + [_usable_sql(c) for c in columns])


JSON_SCAN_SQL = _records_sql("impression_lines", S.IMPRESSION_COLUMNS)

INGEST_IMPRESSION_LINES_SQL = (
    _records_sql("impression_lines", S.IMPRESSION_COLUMNS, "line_id, source_file, ")
    + " AND " + _valid_sql(S.IMPRESSION_COLUMNS))

INGEST_REQUEST_LINES_SQL = (
    _records_sql("request_lines", S.REQUEST_COLUMNS, "line_id, source_file, ")
    + " AND " + _valid_sql(S.REQUEST_COLUMNS))

REPEATED_LINES_SQL = (
    "SELECT line, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id, "
    "count(DISTINCT source_file) AS files FROM impression_lines "
    "WHERE NOT regexp_matches(line, '^\\s*$') GROUP BY line HAVING count(*) >= 2")

_VERSION_ORDER = ", ".join(f'"{c}" DESC NULLS LAST' for c in S.IMPRESSION_COLUMNS)

CURRENT_IMPRESSIONS_SQL = (
    "WITH versions AS (SELECT " + ", ".join(f'"{c}"' for c in S.IMPRESSION_COLUMNS) + " FROM impressions UNION ALL SELECT "
    + ", ".join(f'"{c}"' for c in S.IMPRESSION_COLUMNS) + f" FROM ({INGEST_IMPRESSION_LINES_SQL})) SELECT * FROM versions "
    "WHERE impid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY impid ORDER BY CASE WHEN \"timestamp\" >= 100000000000 "
    f"THEN \"timestamp\"::HUGEINT ELSE \"timestamp\"::HUGEINT * 1000 END DESC NULLS LAST, {_VERSION_ORDER}) = 1")
