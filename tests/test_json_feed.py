"""Reading and profiling raw JSON feeds, checked against plain-Python versions."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from adscore import schema as S
from adscore.functions import json as J
from adscore.sources import json_lines as JL
from adscore.sources.storage import read_table

from tables import data_dir

# Made-up feed lines covering the dirt the feeds carry.
LINES = [
    '{"impid":"a","bidfloor":1,"type":3,"label":true,"size":[320,50],"timestamp":1772410741}',
    '{"impid":"b","bidfloor":"1.25","type":"2","label":"true","size":[300,null]}',
    '{"impid":"c","bidfloor":"abc","city":"Caf\\u00e9","os":true,"size":["300"],"timestamp":1.5}',
    '{"impid":"d","bidfloor":null,"ext":{"gdpr":1,"sid":"s"},"bidfloorcur":"USD"}\r',
    "",
    "   ",
    "\r",
    "null",
    "{}",
    "[]",
    '[{"impid":"e"}]',
    '{"impid":',
    '"just text"',
    '{"Impid":"f","IMPID":"g","impid":" h "}',
    '{"impid":"i","size":[],"interests":"IAB1,\\nIAB2","timestamp":1772410741123}',
    '{"impid":"a","bidfloor":1,"type":3,"label":true,"size":[320,50],"timestamp":1772410741}',
]


def _lines_df(spark, lines=LINES):
    rows = [(i + 1, f"train/f{i % 3}.json", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line string")


def _kind(v, present=True):
    if not present:
        return "absent"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _parse(line):
    try:
        return json.loads(line, parse_float=lambda t: float(t))
    except ValueError:
        return None


NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _typed(name, v):
    if v is None:
        return None
    k = _kind(v)
    if name == S.BIDFLOOR:
        if k in ("integer", "fraction"):
            return float(v)
        if k == "string" and NUMBER.fullmatch(v):
            return float(v)
        return None
    if name == S.LABEL:
        return v if k == "boolean" else None
    if name == S.TIMESTAMP:
        return v if k == "integer" else None
    if name == S.SIZE:
        return v if k == "array" and all(x is None or _kind(x) == "integer" for x in v) else None
    if k in ("string",):
        return v
    if k in ("integer", "fraction"):
        return str(v)
    return None


def _brute_scan(lines):
    out = []
    for line in lines:
        if line.strip() == "":
            continue
        obj = _parse(line)
        if not isinstance(obj, dict):
            out.append(tuple([None] * len(S.IMPRESSION_COLUMNS)))
            continue
        out.append(tuple(_typed(c, obj.get(c)) for c in S.IMPRESSION_COLUMNS))
    return out


def test_json_scan_matches_plain_python(spark):
    got = [tuple(r) for r in JL.json_scan(_lines_df(spark)).collect()]
    assert sorted(got, key=repr) == sorted(_brute_scan(LINES), key=repr)


def test_repeated_names_and_text_after_the_object(spark):
    # made-up lines; of a repeated name the last value counts
    lines = [
        '{"impid":"twice","type":"1","type":2,"size":[1]}',
        '{"impid":"j"} {"impid":"k"}',
        '{"impid":"l"},{"impid":"m"}',
        '{"impid":"n"}}',
        '{"impid":"o","city":"}"}',
        '{"impid":"p"} x}',
    ]
    got = [tuple(r) for r in JL.json_scan(_lines_df(spark, lines)).collect()]
    assert sorted(got, key=repr) == sorted(_brute_scan(lines), key=repr)


def test_json_scan_on_feed_matches_plain_python(spark):
    lines = [r["line"] for r in read_table(spark, data_dir("sf0.01"), "impression_lines").collect()]
    got = [tuple(r) for r in JL.json_scan(_lines_df(spark, lines)).collect()]
    expected = _brute_scan(lines)
    assert len(got) == len(expected)
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _brute_valid(line, schema):
    if line.strip() == "":
        return False
    obj = _parse(line)
    if not isinstance(obj, dict):
        return False
    for f in schema.fields:
        if f.name not in obj or obj[f.name] is None:
            continue
        if _typed(f.name, obj[f.name]) is None:
            return False
        if f.name in (S.TIMESTAMP,) and not (-2 ** 63 <= obj[f.name] < 2 ** 63):
            return False
    return True


def test_ingest_splits_every_line_once(spark, scratch):
    df = _lines_df(spark)
    JL.ingest(df, S.IMPRESSION_SCHEMA, f"{scratch}/feed")
    valid = JL.read_ingested(spark, f"{scratch}/feed", S.IMPRESSION_SCHEMA)
    bad = JL.read_quarantine(spark, f"{scratch}/feed")
    valid_ids = {r["line_id"] for r in valid.collect()}
    bad_rows = {r["line_id"]: r["line"] for r in bad.collect()}
    assert valid_ids.isdisjoint(bad_rows)
    assert valid_ids | set(bad_rows) == set(range(1, len(LINES) + 1))
    expected_valid = {i + 1 for i, line in enumerate(LINES) if _brute_valid(line, S.IMPRESSION_SCHEMA)}
    assert valid_ids == expected_valid
    assert all(bad_rows[i] == LINES[i - 1] for i in bad_rows)


def test_field_type_drift_matches_plain_python(spark):
    got = {(r["field"], r["kind"]): r["lines"] for r in JL.field_type_drift(_lines_df(spark)).collect()}
    expected: dict = {}
    objects = [o for o in map(_parse, LINES) if isinstance(o, dict)]
    for o in objects:
        for k, v in o.items():
            expected[(k, _kind(v))] = expected.get((k, _kind(v)), 0) + 1
        for c in S.IMPRESSION_COLUMNS:
            if c not in o:
                expected[(c, "absent")] = expected.get((c, "absent"), 0) + 1
    assert got == expected


def test_infer_schema_on_made_up_lines(spark):
    got = {r["field"]: (r["spark_type"], r["lines"]) for r in JL.infer_schema(_lines_df(spark)).collect()}
    assert got["bidfloor"][0] == "string"
    assert got["type"][0] == "string"
    assert got["label"][0] == "string"
    assert got["timestamp"][0] == "double"
    assert got["size"][0] == "array<string>"
    assert got["ext"] == ("struct<gdpr:bigint,sid:string>", 1)
    assert got["bidfloorcur"] == ("string", 1)
    assert got["impid"][1] == 7
    assert "Impid" in got and "IMPID" in got


def test_infer_schema_merges_nested_kinds(spark):
    lines = ['{"a":[1,2],"b":{"y":1,"x":[true]},"c":null,"d":1}',
             '{"a":[1.5],"b":{"y":2.5},"c":null,"d":"x"}', '{"a":[null]}']
    got = {r["field"]: r["spark_type"] for r in JL.infer_schema(_lines_df(spark, lines)).collect()}
    assert got == {"a": "array<double>", "b": "struct<x:array<boolean>,y:double>",
                   "c": "string", "d": "string"}


def test_infer_schema_of_odd_values(spark):
    lines = ['{"big":12345678901234567890,"whole":2.0,"power":1e2,"empty":{},"none":[],"deep":{"x y":[[1]],"OBJECT<":{"`":null}}}',
             '{"big":1,"whole":1,"deep":{"A":[1,2.0],"a":[1,"x"]},"mixed":{"b":1}}', '{"mixed":[1],"none":[null]}']
    got = {r["field"]: r["spark_type"] for r in JL.infer_schema(_lines_df(spark, lines)).collect()}
    assert got == {"big": "bigint", "whole": "double", "power": "double", "empty": "struct<>", "none": "array<string>",
                   "deep": "struct<A:array<double>,OBJECT<:struct<`:string>,a:array<string>,x y:array<array<bigint>>>",
                   "mixed": "string"}


def test_feed_quality_matches_plain_python(spark):
    df = _lines_df(spark)
    got = {r["source_file"]: tuple(r)[1:] for r in JL.feed_quality_by_file(df, S.IMPRESSION_SCHEMA).collect()}
    pdf = df.toPandas()
    expected = {}
    seen = {}
    for _, r in pdf.sort_values("line_id").iterrows():
        f = r["source_file"]
        lines, blank, invalid, repeated = expected.get(f, (0, 0, 0, 0))
        is_blank = r["line"].strip() == ""
        lines += 1
        blank += is_blank
        invalid += (not is_blank) and not _brute_valid(r["line"], S.IMPRESSION_SCHEMA)
        if not is_blank:
            repeated += r["line"] in seen
            seen.setdefault(r["line"], r["line_id"])
        expected[f] = (lines, blank, invalid, repeated)
    assert got == expected


def test_late_records_match_plain_python(spark):
    lines_df = read_table(spark, data_dir("sf0.01"), "impression_lines")
    got = {r["line_id"]: (r["impid"], r["event_time"], r["behind"])
           for r in JL.late_records(lines_df, partitions=5).collect()}
    recs = JL.records(lines_df, S.IMPRESSION_SCHEMA, keep=["line_id"]).select(
        "line_id", "impid", "timestamp").toPandas().sort_values("line_id")
    latest = None
    expected = {}
    for _, r in recs.iterrows():
        if pd.isna(r["timestamp"]):
            continue
        t = int(r["timestamp"])
        t = t // 1000 if t >= 100_000_000_000 else t
        if latest is not None and t < latest - 3600:
            expected[int(r["line_id"])] = (r["impid"], t, latest - t)
        latest = t if latest is None else max(latest, t)
    assert got == expected
    assert expected


@pytest.mark.parametrize("schema", [S.IMPRESSION_SCHEMA, S.REQUEST_SCHEMA])
def test_unknown_fields_are_ignored(spark, schema):
    df = _lines_df(spark, ['{"impid":"z","label":true,"extra":1}'])
    row = JL.records(df, schema).collect()[0]
    assert row[S.IMPID] == "z"
    if schema is S.IMPRESSION_SCHEMA:
        assert row[S.LABEL] is True
    else:
        assert S.LABEL not in row.asDict()


def test_quarantine_reasons_on_made_up_lines(spark):
    got = {r["line_id"]: (r["reason"], r["field"])
           for r in JL.quarantine_reasons(_lines_df(spark), S.IMPRESSION_SCHEMA).collect()}
    assert got == {
        2: ("bad_field", "label"),       # a quoted boolean; bidfloor "1.25" is usable
        3: ("bad_field", "bidfloor"),    # first unusable field in schema order
        5: ("blank", None), 6: ("blank", None), 7: ("blank", None),
        8: ("not_object", None), 10: ("not_object", None), 11: ("not_object", None),
        12: ("not_json", None), 13: ("not_object", None),
    }


def test_quarantine_is_exactly_what_ingestion_rejects(spark, scratch):
    lines = read_table(spark, data_dir("sf0.01"), "impression_lines")
    JL.ingest(lines, S.IMPRESSION_SCHEMA, scratch + "/out")
    rejected = JL.read_quarantine(spark, scratch + "/out")
    reasons = JL.quarantine_reasons(lines, S.IMPRESSION_SCHEMA)
    assert sorted(r["line_id"] for r in reasons.select("line_id").collect()) == \
        sorted(r["line_id"] for r in rejected.select("line_id").collect())
    assert reasons.where("reason = 'bad_field' AND field IS NULL").count() == 0
    assert reasons.where("reason <> 'bad_field' AND field IS NOT NULL").count() == 0


def test_whole_numbers_with_a_fraction_part_are_fractions(spark):
    # Lines made up for the test.
    lines = spark.createDataFrame([("a", '{"v": 2}'), ("b", '{"v": 2.0}'), ("c", '{"v": 2.5}'), ("d", '{"v": 99999999999999999999}')], "id string, line string")
    parsed = lines.selectExpr("id", "try_variant_get(try_parse_json(line), '$.v', 'variant') AS v")
    name = "schema_of_variant(v)"
    text = J.typed_sql("v", f"({J.kind_sql('v', name)})", T.StringType(), name)
    rows = {r.id: (r.kind, r.text) for r in parsed.select("id", J.kind("v").alias("kind"), F.expr(text).alias("text")).collect()}
    assert rows["a"] == ("integer", "2") and rows["b"] == ("fraction", "2.0") and rows["c"] == ("fraction", "2.5")
    assert rows["d"][0] == "integer"
