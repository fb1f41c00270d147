"""Approximate summaries against exact answers, and evaluation against brute force."""

from __future__ import annotations

import math
import random

import duckdb
import pytest
from adscore.operators import sketches as K
from adscore.plans import analysis_queries as Q

from tables import data_dir


@pytest.fixture(scope="module")
def con():
    c = duckdb.connect()
    c.execute(f"CREATE VIEW impressions AS SELECT * FROM read_parquet('{data_dir('sf0.01')}/impressions.parquet')")
    return c


def test_distinct_users_within_bound(spark, con):
    est = {r[0]: (r[1], r[2]) for r in Q.approx_distinct_users_by_publisher(spark, data_dir("sf0.01")).collect()}
    exact = {r[0]: (r[1], r[2]) for r in con.execute(
        'SELECT publisher, count(*), count(DISTINCT "user") FROM impressions '
        'WHERE publisher IS NOT NULL GROUP BY 1').fetchall()}
    assert est.keys() == exact.keys()
    for k, (rows, users) in exact.items():
        assert est[k][0] == rows
        assert abs(est[k][1] - users) <= max(1, 0.05 * users)


def test_floor_quantiles_within_rank_bound(spark, con):
    for ex, priced, *qs in Q.approx_bidfloor_quantiles(spark, data_dir("sf0.01")).collect():
        cond = "exchange IS NULL" if ex is None else f"exchange = '{ex}'"
        vals = sorted(v[0] for v in con.execute(
            f"SELECT bidfloor FROM impressions WHERE {cond} AND bidfloor IS NOT NULL "
            "AND NOT isnan(bidfloor)").fetchall())
        assert len(vals) == priced
        assert qs == sorted(qs)
        for p, v in zip((0.5, 0.9, 0.99), qs):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            tol = max(1, 0.01 * priced)
            assert lo - tol <= p * priced <= hi + tol


def test_heavy_hitters_within_bound(spark, con):
    got = {r[0]: r[1] for r in Q.heavy_hitter_users(spark, data_dir("sf0.01")).collect()}
    n = con.execute("SELECT count(*) FROM impressions").fetchall()[0][0]
    exact = dict(con.execute('SELECT "user", count(*) FROM impressions WHERE "user" IS NOT NULL '
                             'GROUP BY 1').fetchall())
    assert {u for u, c in exact.items() if c >= 0.005 * n} <= set(got)
    assert not {u for u, c in exact.items() if c < 0.004 * n} & set(got)
    assert all(abs(got[u] - exact[u]) <= 0.001 * n for u in got)


def test_heavy_hitters_are_exact(spark):
    # made-up skewed column: one item holds a third of the rows, spread over partitions
    rows = [("hot" if i % 3 == 0 else f"u{i % 500}",) for i in range(30000)] + [(None,)] * 300
    rows += [("just below the share",)] * 148
    df = spark.createDataFrame(rows, "user string").repartition(6)
    got = {r[0]: r[1] for r in K.heavy_hitters(df, "user", share=0.005).collect()}
    assert got == {"hot": 10000}


def test_sample_within_bound(spark, con):
    r = Q.sampled_label_rate(spark, data_dir("sf0.01")).collect()[0]
    n, labelled, clicks = con.execute(
        "SELECT count(*), count(label), count(*) FILTER (WHERE label) FROM impressions").fetchall()[0]
    assert abs(r["sampled"] - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    p = clicks / labelled
    assert abs(r["click_rate"] - p) <= 4 * math.sqrt(p * (1 - p) / r["labelled"])
    again = Q.sampled_label_rate(spark, data_dir("sf0.01")).collect()[0]
    assert tuple(again) == tuple(r)


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum((1.0 if p > q else 0.5 if p == q else 0.0) for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def plain_auc(scored):
    """Every click against every other row: the share of pairs in order, equal ones as half."""
    clicks, others = ([p for p, click in scored if click == side] for side in (1, 0))
    pairs = [(c > o) + 0.5 * (c == o) for c in clicks for o in others]
    return sum(pairs) / len(pairs) if pairs else None
