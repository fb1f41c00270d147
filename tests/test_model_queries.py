"""The values of the packaged model queries, against pandas or against each other."""

from __future__ import annotations

import pandas as pd
import pytest

from adscore import schema as S
from adscore.operators.features import test_part as holdout
from adscore.plans import feed_queries as feed
from adscore.plans import model_queries as M
from adscore.plans.model import clean_scoring_rows, clean_training_rows
from adscore.sources.storage import read_table

from tables import data_dir

holdout.__test__ = False


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def scored(spark, tables):
    """The requests with the shared model's probability, as pandas."""
    requests = read_table(spark, tables, "bid_requests")
    kept = requests.select(*requests.columns, *[requests[c].alias(f"raw_{c}") for c in S.CATEGORY_COLUMNS])
    return M.shared_model(spark, tables).score(clean_scoring_rows(kept)).drop("features").toPandas()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_predictions(spark, tables, scored):
    predicted = M.forest_predict(spark, tables).toPandas()
    assert sorted(predicted.probability) == sorted(scored.probability)
    assert ((predicted.probability > 0.5) == (predicted.prediction == 1.0)).all()
    for at, column in enumerate(S.FEATURE_COLUMNS):
        assert (predicted.features.str[at] == predicted[column]).all()
    positive = M.predicted_positives(spark, tables).toPandas()
    expected = scored[scored.probability > 0.5]
    assert sorted(zip(positive.impid.astype(str), positive.media.astype(str))) == sorted(
        zip(expected.impid.astype(str), expected.raw_media.astype(str)))


def test_top_requests(spark, tables, scored):
    top = M.top_scored_requests(spark, tables, k=50).toPandas().sort_values("rank")
    best = scored[scored.impid.notna()].groupby("impid").probability.max().reset_index()
    best = best.sort_values(["probability", "impid"], ascending=[False, True]).head(50)
    assert list(top.impid) == list(best.impid) and list(top.probability) == list(best.probability)
    assert list(top["rank"]) == list(range(1, 51))


def test_holdout_by_os(spark, tables):
    found = M.predicted_vs_actual_by_os(spark, tables).toPandas().set_index("os").sort_index()
    rows = clean_training_rows(read_table(spark, tables, "impressions"))
    test = M.shared_model(spark, tables).score(holdout(rows.withColumn("name", rows.os))).drop("features").toPandas()
    expected = test.groupby("name").agg(rows=("label", "size"), clicks=("label", "sum"), predicted_clicks=("prediction", "sum"),
                                        mean_probability=("probability", "mean"))
    pd.testing.assert_frame_equal(found, expected, check_names=False, check_dtype=False)
    half = M.click_threshold(spark, tables).where("percent = 50").first()
    assert half["predicted"] == expected.predicted_clicks.sum()


def test_saved_model_and_its_description(spark, tables):
    model = M.shared_model(spark, tables)
    assert rows(M.model_save(spark, tables).select("column", "value", "index")) == rows(model.vocabulary.select("column", "value", "index"))
    parts = [tuple(r) for r in M.model_load(spark, tables).orderBy("stage").collect()]
    assert parts[-1] == (10, "forest", "20 trees, 6 features") and len(parts) == 11
    importance = M.feature_importance(spark, tables).toPandas()
    assert list(importance.feature) == S.FEATURE_COLUMNS and importance.importance.sum() == pytest.approx(1)
    trip = M.model_round_trip(spark, tables).toPandas()
    assert trip.same.all() and (trip.probability_before == trip.probability_after).all()


def test_inferred_scan_keeps_the_fixed_fields(spark, tables):
    inferred = feed.json_scan_inferred(spark, tables)
    assert inferred.columns == [*S.IMPRESSION_COLUMNS, "bidfloorcur", "ext"]
    assert rows(inferred.select(*S.IMPRESSION_COLUMNS)) == rows(feed.json_scan(spark, tables))
