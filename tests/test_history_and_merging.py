"""User history and merged logs against plain versions. All records are made up."""

from __future__ import annotations

import random

import pytest

from adscore import schema as S
from adscore.operators.history import user_history


def record(**values):
    return tuple(values.get(c) for c in S.IMPRESSION_COLUMNS)


@pytest.mark.parametrize("range_rows", [1_000_000, 40])
def test_history_equals_a_plain_count(spark, range_rows):
    make = random.Random(5)
    user = lambda: make.choice(["hot", "hot", "hot", "a", "b", "A", None])
    time = lambda: make.choice([make.randrange(60), 1_772_000_000_999 + make.randrange(5000), 1_772_000_002, None])
    shown = [record(impid=f"i{i % 50}", user=user(), timestamp=time(), label=make.choice([True, False, None])) for i in range(300)]
    asked = [record(impid=f"r{i}", user=user(), timestamp=time()) for i in range(150)]
    frame = lambda rows: spark.createDataFrame(rows, S.IMPRESSION_SCHEMA)
    found = user_history(frame(shown), frame(asked).drop("label"), range_rows)

    at = lambda r: None if r["timestamp"] is None else r["timestamp"] // (1000 if r["timestamp"] >= 10 ** 11 else 1)
    named = lambda rows: [dict(zip(S.IMPRESSION_COLUMNS, r)) for r in rows]
    expected = []
    for source, rows in (("impressions", named(shown)), ("bid_requests", named(asked))):
        for r in rows:
            earlier = [] if r["user"] is None or at(r) is None else [
                h for h in named(shown) if h["user"] == r["user"] and at(h) is not None and at(h) < at(r)]
            expected.append((source, r["impid"], r["user"], r["timestamp"], len(earlier), sum(h["label"] is True for h in earlier),
                             max(map(at, earlier), default=None)))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_history_without_records(spark):
    empty = spark.createDataFrame([], S.IMPRESSION_SCHEMA)
    assert user_history(empty, empty.drop("label")).count() == 0


VERSIONS = [
    record(impid="a", timestamp=100, city="old", os="only old"),
    record(impid="a", timestamp=200_000_000_000, city="millis"),  # 200,000,000 s
    record(impid="a", timestamp=200_000_000, city="tie"),
    record(impid="b", timestamp=None, city="z"),
    record(impid="b", timestamp=-5, city="later than no time"),
    record(impid="c", timestamp=7, bidfloor=float("nan"), size=[1]),
    record(impid="c", timestamp=7, bidfloor=9e9, size=[1, 2]),
    record(impid="d", timestamp=7, size=[1, None]),
    record(impid="d", timestamp=7, size=[1]),
    record(impid="D", timestamp=7, label=True),
    record(impid="D", timestamp=7, label=False),
    record(impid=None, timestamp=7, city="no id"),
    record(impid=None, timestamp=7, city="no id"),
]
LATEST = [VERSIONS[i] for i in (2, 4, 5, 7, 9)]
