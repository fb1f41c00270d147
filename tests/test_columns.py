"""Edge cases of the cleaning operators on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adscore import schema as S
from adscore.functions import columns as C
from adscore.operators import cleaning


def _one(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, c {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("c"))).collect()]


def test_normalize_os_mapping(spark):
    cases = {
        "android": "android", "Android": "android", "iOS": "iOS", "ios": "iOS",
        "Windows Phone OS": "windows phone", "WindowsPhone": "windows phone",
        "Windows Mobile OS": "windows phone", "WindowsMobile": "windows phone",
        "null": "null", "other": "unknown", "Unknown": "unknown", "blackberry": "blackberry",
        "Rim": "blackberry", "WebOS": "webOS", "Symbian": "symbian", "Bada": "bada",
        "windows": "windows", "ANDROID": "unknown", " android": "unknown", "Android ": "unknown",
        "webOS": "unknown", "": "unknown", None: "unknown",
    }
    got = _one(spark, list(cases), "string", C.normalize_os)
    assert got == list(cases.values())


def test_normalize_os_is_not_idempotent(spark):
    once = _one(spark, ["WebOS", "Symbian", "Bada", "WindowsPhone"], "string", C.normalize_os)
    twice = _one(spark, once, "string", C.normalize_os)
    assert twice == ["unknown"] * 4


def test_primary_interest(spark):
    cases = {"A,B": "A", "A,": "A", " A ,B": " A ", "": "", ",A": "", ", ": "",
             ",": "null", ",,": "null", None: "null", "IAB9\n,IAB1": "IAB9\n",
             "IAB1;IAB2": "IAB1;IAB2", "iab3": "iab3"}
    assert _one(spark, list(cases), "string", C.primary_interest) == list(cases.values())


def test_label_and_prediction_conversions(spark):
    assert _one(spark, [True, False, None], "boolean", C.label_to_int) == [1, 0, None]
    got = _one(spark, [1.0, 0.0, 0.5, 2.0, float("nan"), -1.0, None], "double",
                C.prediction_to_bool)
    assert got == [True, False, False, False, False, False, None]


def test_size_formats(spark):
    values = [[320, 50], [], [1, None], None, [0, 0]]
    assert _one(spark, values, "array<bigint>", C.size_to_string) == [
        "[320, 50]", "[]", "[1, null]", None, "[0, 0]"]
    assert _one(spark, values, "array<bigint>", C.array_to_compact_string) == [
        "[320,50]", "[]", "[1,null]", None, "[0,0]"]


def test_single_fills(spark):
    df = spark.createDataFrame(
        [("a", None, None, None), ("b", "", float("nan"), True), ("c", "x", -1.0, False)],
        "impid string, city string, bidfloor double, label boolean")
    rows = {r["impid"]: r for r in cleaning.fill_boolean(
        cleaning.fill_double(cleaning.fill_string(df, "city", "null"), "bidfloor", 0.0),
        "label", False).collect()}
    assert rows["a"]["city"] == "null" and rows["a"]["bidfloor"] == 0.0 and rows["a"]["label"] is False
    assert rows["b"]["city"] == "" and rows["b"]["bidfloor"] == 0.0 and rows["b"]["label"] is True
    assert rows["c"]["city"] == "x" and rows["c"]["bidfloor"] == -1.0
    twice = cleaning.fill_string(cleaning.fill_string(df, "city", "null"), "city", "null")
    assert sorted(repr(tuple(r)) for r in twice.collect()) == sorted(
        repr(tuple(r)) for r in cleaning.fill_string(df, "city", "null").collect())


def test_fill_missing_column_raises(spark):
    df = spark.createDataFrame([("a",)], "impid string")
    with pytest.raises(ValueError):
        cleaning.fill_string(df, "city", "null")


def _impression(**kw):
    row = {c: None for c in S.IMPRESSION_COLUMNS}
    row.update(kw)
    return tuple(row[c] for c in S.IMPRESSION_COLUMNS)


def test_fill_training_and_scoring(spark):
    df = spark.createDataFrame([_impression(impid="i1"),
                                _impression(impid="i2", os="WebOS", bidfloor=float("nan"),
                                            label=True, city="")],
                               S.IMPRESSION_SCHEMA)
    rows = {r["impid"]: r for r in cleaning.fill_training(df).collect()}
    empty = rows["i1"]
    assert empty["os"] == "null" and empty["label"] is False and empty["bidfloor"] == 0.0
    assert all(empty[c] == "null" for c in S.FILLED_TEXT_COLUMNS if c != S.OS)
    assert empty["size"] is None and empty["timestamp"] is None
    assert rows["i2"]["os"] == "webOS" and rows["i2"]["city"] == "" and rows["i2"]["label"] is True
    scoring = {r["impid"]: r for r in cleaning.fill_scoring(df).collect()}
    assert scoring["i1"]["label"] is None
    assert cleaning.fill_training(df).columns == S.IMPRESSION_COLUMNS


def test_event_seconds_and_split_bucket(spark):
    got = _one(spark, [1772410741, 1772410741123, None], "bigint", C.event_seconds)
    assert got == [1772410741, 1772410741, None]
    a = _one(spark, ["x", None, ""], "string", C.split_bucket)
    assert a[1] == a[2]
    assert all(0 <= v < 2 ** 32 for v in a)
    assert not math.isnan(a[0])


def test_floor_bands_at_their_edges(spark):
    from adscore.operators import analytics as A
    values = [None, float("nan"), -1.0, 0.0, 0.0001, 0.5, 0.5000001, 1.0, 2.0, 5.0, 10.0,
              100.0, 100.5, 9999.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, f double")
    number, name = A.floor_band(F.col("f"))
    got = [(r[0], r[1]) for r in df.orderBy("i").select(number, name).collect()]
    assert got == [(0, "missing"), (0, "missing"), (1, "negative"), (2, "zero"),
                   (3, "(0, 0.5]"), (3, "(0, 0.5]"), (4, "(0.5, 1]"), (4, "(0.5, 1]"),
                   (5, "(1, 2]"), (6, "(2, 5]"), (7, "(5, 10]"), (8, "(10, 100]"),
                   (9, "> 100"), (9, "> 100")]


def test_utc_day_ignores_session_time_zone(spark):
    import datetime as dt
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 2026-03-02 23:30 UTC and 2026-03-03 00:30 UTC, both on 2026-03-02 in Los Angeles
        secs = [1772494200, 1772497800]
        got = _one(spark, secs, "bigint", C.utc_day)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]


def test_user_frequency_distribution_counts_users(spark):
    from adscore.operators import analytics as A
    rows = [("u1", True), ("u1", False), ("u1", None), ("u2", True), ("u3", False),
            (None, True), (None, False)]
    df = spark.createDataFrame(rows, "user string, label boolean")
    got = sorted(tuple(r) for r in A.user_frequency_distribution(df).collect())
    assert got == [(1, 2, 2, 1), (3, 1, 3, 1)]
