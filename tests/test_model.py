"""Training, saving, loading and scoring the click model."""

from __future__ import annotations

import os
import shutil
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from adscore import schema as S
from adscore.operators.features import train_part, with_split
from adscore.plans import jobs, prep_queries
from adscore.plans.model import (ClickModel, ForestSettings, clean_scoring_rows,
                                 clean_training_rows, fit_click_model)
from adscore.sources import model_store
from adscore.sources.storage import create_once, read_small_file, read_table

from tables import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def trained(spark, tables):
    location = os.path.join(tempfile.mkdtemp(prefix="adscore-test-"), "model")
    model, test_scored = jobs.train_job(spark, read_table(spark, tables, "impressions"), location)
    return model, test_scored, location


def test_vocabularies_come_from_training_part_only(spark, tables, trained):
    model, _, _ = trained
    vocab = prep_queries.training_vocabulary(spark, tables)
    sizes = {r["column"]: r["n"] for r in vocab.groupBy("column").agg(F.count("*").alias("n")).collect()}
    assert model.sizes == sizes


def test_model_refuses_overwrite_and_survives(spark, trained):
    model, _, location = trained
    before = model_store.committed_model_path(spark, location)
    with pytest.raises(model_store.ModelExists):
        model_store.save_model(spark, model.vocabulary, model.forest, location)
    assert model_store.committed_model_path(spark, location) == before


def test_late_saver_never_replaces_a_model(spark, trained, scratch):
    """A saver that looked before the first commit and comes after it."""
    model, _, _ = trained
    location = os.path.join(scratch, "model")
    late = model_store.new_model_path(location)
    model_store.write_vocabulary(model.vocabulary, late)
    first = model_store.save_model(spark, model.vocabulary, model.forest, location)
    with pytest.raises(model_store.ModelExists):
        model_store.commit_model(spark, model.forest, late)
    assert model_store.committed_model_path(spark, location) == first


def test_one_of_many_creates_a_file(spark, scratch):
    path = os.path.join(scratch, "once")
    assert read_small_file(spark, path) is None
    with ThreadPoolExecutor(8) as pool:
        made = list(pool.map(lambda i: create_once(spark, path, f"saver {i} ü"), range(24)))
    assert made.count(True) == 1
    assert read_small_file(spark, path) == f"saver {made.index(True)} ü"
    assert os.listdir(scratch).count("once") == 1 and not [f for f in os.listdir(scratch) if f.endswith(".draft")]


def test_loaded_model_scores_identically(spark, tables, trained):
    model, _, location = trained
    reloaded = ClickModel(*model_store.load_model(spark, location, cached=False))
    assert reloaded.forest is not model.forest
    requests = clean_scoring_rows(read_table(spark, tables, "bid_requests"))
    a = model.score(requests).select(S.IMPID, "probability", "prediction").collect()
    b = reloaded.score(requests).select(S.IMPID, "probability", "prediction").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_scoring_does_not_depend_on_batch(spark, tables, trained):
    model, _, _ = trained
    requests = read_table(spark, tables, "bid_requests")
    full = jobs.score_rows(model, requests, keep_impid=True)
    site = jobs.score_rows(model, requests.where(F.col(S.APP_OR_SITE) == "site"), keep_impid=True)
    key = [S.IMPID, S.TIMESTAMP, S.USER]
    joined = site.alias("s").join(full.alias("f"), [F.col(f"s.{k}").eqNullSafe(F.col(f"f.{k}")) for k in key])
    assert joined.where(F.col("s.Label") != F.col("f.Label")).count() == 0
    one = jobs.score_rows(model, requests.coalesce(1), keep_impid=True)
    four = jobs.score_rows(model, requests.repartition(4), keep_impid=True)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, four.collect()), key=repr)


def test_unseen_values_get_vocabulary_size(spark, tables, trained):
    model, _, _ = trained
    # made-up request values that no training row has
    row = {c: None for c in S.REQUEST_COLUMNS}
    row.update(impid="x", exchange="no-such-exchange", media="no-such-media")
    df = spark.createDataFrame([tuple(row[c] for c in S.REQUEST_COLUMNS)], S.REQUEST_SCHEMA)
    out = model.score(clean_scoring_rows(df)).collect()[0]
    sizes = model.sizes
    assert out[S.EXCHANGE] == float(sizes[S.EXCHANGE])
    assert out[S.MEDIA] == float(sizes[S.MEDIA])


def test_small_vocabularies_need_no_shuffle_and_no_python(spark, tables, trained):
    model, _, _ = trained
    plan = jobs.score_rows(model, read_table(spark, tables, "bid_requests"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "EvalPython" not in plan


def test_export_layout(spark, tables, trained, scratch):
    _, _, location = trained
    requests = read_table(spark, tables, "bid_requests")
    labelled = requests.withColumn(S.LABEL, F.lit(True))
    out = jobs.score_job(spark, location, labelled, os.path.join(scratch, "csv"))
    assert out.columns == [jobs.LABEL_OUT, *jobs.EXPORT_COLUMNS]
    assert out.count() == requests.count()
    kept = jobs.score_job(spark, location, requests, os.path.join(scratch, "csv2"), keep_impid=True)
    assert kept.columns[:2] == [jobs.LABEL_OUT, S.IMPID]


def test_score_or_train_trains_once(spark, tables, scratch):
    location = os.path.join(scratch, "model")
    impressions = read_table(spark, tables, "impressions")
    requests = read_table(spark, tables, "bid_requests")
    first = jobs.score_or_train(spark, location, impressions, requests, os.path.join(scratch, "a"))
    path = model_store.committed_model_path(spark, location)
    second = jobs.score_or_train(spark, location, impressions, requests, os.path.join(scratch, "b"))
    assert model_store.committed_model_path(spark, location) == path
    assert len([f for f in os.listdir(location) if f.startswith("model-")]) == 1
    assert first.count() == second.count() == requests.count()
    with pytest.raises(Exception):
        jobs.score_or_train(spark, os.path.join(scratch, "other-model"), impressions,
                            read_table(spark, os.path.join(scratch, "missing"), "bid_requests"),
                            os.path.join(scratch, "c"))
    assert not model_store.has_model(spark, os.path.join(scratch, "other-model"))


def test_score_job_without_model_fails(spark, tables, scratch):
    with pytest.raises(model_store.ModelNotFound):
        jobs.score_job(spark, os.path.join(scratch, "nothing"), read_table(spark, tables, "bid_requests"),
                       os.path.join(scratch, "out"))


def test_model_without_its_files_does_not_score(spark, scratch):
    tables = data_dir("sf0.001")
    location = os.path.join(scratch, "model")
    requests = read_table(spark, tables, "bid_requests")
    jobs.train_job(spark, read_table(spark, tables, "impressions"), location, ForestSettings(num_trees=2))
    shutil.rmtree(model_store.committed_model_path(spark, location).removeprefix("file:"))
    with pytest.raises(Exception, match="(?i)not exist|not_exist|not_found"):
        jobs.score_job(spark, location, requests, os.path.join(scratch, "out"))


def test_many_categories_train(spark):
    # made-up rows: 40 distinct media values, more than the default 32 bins
    rows = []
    for i in range(400):
        row = {c: None for c in S.IMPRESSION_COLUMNS}
        row.update(impid=f"i{i}", media=f"m{i % 40}", appOrSite="app" if i % 2 else "site",
                   bidfloor=float(i % 7), label=(i % 3 == 0))
        rows.append(tuple(row[c] for c in S.IMPRESSION_COLUMNS))
    df = spark.createDataFrame(rows, S.IMPRESSION_SCHEMA)
    model = fit_click_model(clean_training_rows(df), ForestSettings(num_trees=3))
    assert model.sizes[S.MEDIA] == 40
    assert model.forest.getOrDefault("maxBins") == 41


def test_split_is_stable_and_complete(spark, tables):
    df = read_table(spark, tables, "impressions")
    a = with_split(df.coalesce(1)).groupBy("split").count().collect()
    b = with_split(df.repartition(7)).groupBy("split").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sum(r[1] for r in a) == df.count()
    sides = with_split(df).where(F.col(S.IMPID).isNotNull()).groupBy(S.IMPID).agg(
        F.count_distinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0
    share = train_part(df).count() / df.count()
    assert 0.65 < share < 0.75


def test_golden_preparation(spark):
    # the five made-up records of the preparation example
    lines = [
        '{"appOrSite":"app","bidfloor":1.5,"city":"Lyon","exchange":"x1","impid":"i1","interests":"IAB1,IAB2","label":true,"media":"m1","network":"n1","os":"Android","publisher":"p1","size":[320,50],"timestamp":1704067201,"type":"t0","user":"u1"}',
        '{"appOrSite":"app","bidfloor":0.5,"city":"Lyon","exchange":"x1","impid":"i2","interests":"IAB1","label":false,"media":"m1","network":"n1","os":"android","publisher":"p1","size":[300,250],"timestamp":1704067202,"type":"t0","user":"u2"}',
        '{"appOrSite":"site","bidfloor":2,"city":"Nice","exchange":"x2","impid":"i3","interests":",,","label":false,"media":"m2","network":"n2","os":"ios","publisher":"p2","size":[],"timestamp":1704067203,"type":"t1","user":"u1"}',
        '{"appOrSite":"app","bidfloor":3.0,"city":"Lyon","exchange":"x2","impid":"i4","interests":",IAB3","label":true,"media":"m1","network":"n1","os":"ANDROID","publisher":"p1","size":[320,50],"timestamp":1704067204,"type":"t0","user":"u3"}',
        '{"impid":"i5"}',
    ]
    from adscore.sources.json_lines import json_scan
    from adscore.operators import vocabulary as V
    from adscore.plans.prep_queries import assemble_features_array
    raw = json_scan(spark.createDataFrame([(x,) for x in lines], "line string"))
    prepared = assemble_features_array(V.index_categoricals(
        clean_training_rows(raw).withColumn("rid", F.col(S.IMPID)).drop(S.IMPID)))
    got = {r["rid"]: r for r in prepared.collect()}
    expected = {
        "i1": (1, 1.5, [0, 0, 0, 0, 0, 0, 0, 0, 0], [0, 1.5, 0, 0, 0, 0]),
        "i2": (0, 0.5, [0, 0, 0, 0, 0, 0, 0, 0, 0], [0, 0.5, 0, 0, 0, 0]),
        "i3": (0, 2.0, [2, 1, 1, 1, 1, 1, 2, 2, 1], [2, 2.0, 1, 1, 1, 2]),
        "i4": (1, 3.0, [0, 0, 1, 0, 0, 3, 0, 0, 2], [0, 3.0, 1, 0, 3, 0]),
        "i5": (0, 0.0, [1, 2, 2, 2, 2, 2, 1, 1, 1], [1, 0.0, 2, 2, 2, 1]),
    }
    for rid, (label, floor, idx, feats) in expected.items():
        r = got[rid]
        assert r[S.LABEL] == label and r[S.BIDFLOOR] == floor
        assert [r[c] for c in S.CATEGORY_COLUMNS] == [float(v) for v in idx]
        assert r["features"] == [float(v) for v in feats]
    assert got["i5"][S.USER] == "null"


def test_cross_validation_folds_cover_every_impression(spark):
    from adscore.plans import model_queries as M
    tables = data_dir("sf0.001")
    rows = M.cross_validated_auc(spark, tables).collect()
    assert sorted(r["fold"] for r in rows) == [0, 1, 2]
    assert sum(r["rows"] for r in rows) == read_table(spark, tables, "impressions").count()
    for r in rows:
        assert r["auc"] is None or 0.0 <= r["auc"] <= 1.0


def test_concurrent_fits_equal_sequential_fits(spark):
    from adscore.plans import model_queries as M
    tables = data_dir("sf0.001")
    together = sorted(map(tuple, M.cross_validated_auc(spark, tables, workers=3).collect()))
    one_by_one = sorted(map(tuple, M.cross_validated_auc(spark, tables, workers=1).collect()))
    assert together == one_by_one


def test_folds_share_one_count_of_category_values(spark, monkeypatch):
    from adscore.operators import vocabulary as V
    from adscore.plans import model_queries as M
    tables, count, calls = data_dir("sf0.001"), V.value_counts, []
    monkeypatch.setattr(V, "value_counts", lambda *a, **k: calls.append(a) or count(*a, **k))
    M.cross_validated_auc(spark, tables)
    assert len(calls) == 1
    rows = clean_training_rows(read_table(spark, tables, "impressions")).withColumn("part", F.crc32(S.IMPID) % 3)
    apart = V.total_counts(count(rows, parts=["part"]))
    assert sorted(map(tuple, apart.collect())) == sorted(map(tuple, count(rows).collect()))


def test_rows_are_placed_by_hash_of_their_ids(spark):
    from adscore.plans.model import in_fixed_order
    ids = [(f"i{i % 90}" if i % 7 else None, f"u{i % 5}", i if i % 3 else None, i % 2, float(i)) for i in range(200)]
    rows = spark.createDataFrame(ids, "impid string, user string, timestamp long, label int, x double")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = rows.repartition(n, S.IMPID, S.USER, S.TIMESTAMP).select("label", "x").sortWithinPartitions("label", "x")
    assert in_fixed_order(rows, ["x"]).rdd.glom().collect() == plain.rdd.glom().collect()


def test_backtest_days_cover_their_rows(spark):
    import datetime as dt
    from adscore.plans import model_queries as M
    tables = data_dir("sf0.001")
    first, last = dt.date(2026, 3, 2), dt.date(2026, 3, 8)
    rows = M.daily_retrain_backtest(spark, tables, first, last).collect()
    impressions = read_table(spark, tables, "impressions").where(F.col(S.TIMESTAMP).isNotNull())
    secs = F.when(F.col(S.TIMESTAMP) >= S.MILLISECOND_THRESHOLD,
                  F.floor(F.col(S.TIMESTAMP) / 1000)).otherwise(F.col(S.TIMESTAMP))
    day = F.to_date(F.timestamp_seconds(secs))
    expected = {r["d"]: r["n"] for r in impressions.where(day.between(first, last))
                .groupBy(day.alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r["day"]: r["rows"] for r in rows} == expected
    # the first day has no history and scores every row 0, so its auc is one half
    earliest = min(expected)
    assert [r["auc"] for r in rows if r["day"] == earliest][0] in (None, 0.5)
