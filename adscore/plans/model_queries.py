"""Training, scoring and model-evaluation queries.

Each ``name(spark, tables_dir)`` function reads the tables it needs from
``tables_dir``. Queries that need "the trained model" share one model per Spark
application and table folder: the first one trains and saves it, the others load it
(the project's score-or-train rule), so a model is never trained twice for the same
tables within one application.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adscore import schema as S
from adscore.functions import columns as C
from adscore.operators import evaluation as E
from adscore.operators import vocabulary as V
from adscore.operators.features import FEATURES, fold_of, test_part, train_part
from adscore.operators.identity import ROW_ID, attach_by_row_id, with_row_id
from adscore.plans import jobs
from adscore.plans import selection
from adscore.plans.model import (CONCURRENT_FITS, PREDICTION, PROBABILITY, ClickModel, ForestSettings,
                                 clean_scoring_rows, clean_training_rows, fit_click_model, run_concurrently)
from adscore.sources import csv as csv_io
from adscore.sources import model_store
from adscore.sources.storage import application_path, read_table, scratch_path, stored


def _impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "impressions")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bid_requests")


def shared_model_location(spark: SparkSession, tables_dir: str) -> str:
    return application_path(spark, "model", tables_dir)


def shared_model(spark: SparkSession, tables_dir: str) -> ClickModel:
    """The click model for the impressions in ``tables_dir``, trained at most once."""
    location = shared_model_location(spark, tables_dir)
    jobs.train_if_missing(spark, _impressions(spark, tables_dir), location)
    return jobs.load_click_model(spark, location)


def _holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test part of the impressions, scored by the shared model."""
    model = shared_model(spark, tables_dir)
    return model.score_only(test_part(clean_training_rows(_impressions(spark, tables_dir))))


# ---------------------------------------------------------------------------
# Jobs.


def train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a new model; return the scored test part (impid, label, probability,
    prediction). The first model trained for these tables in an application becomes
    the one the scoring queries use."""
    location = model_store.free_location(spark, shared_model_location(spark, tables_dir),
                                         scratch_path(spark, "train-job-model"))
    _, scored = jobs.train_job(spark, _impressions(spark, tables_dir), location)
    return scored


def score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the bid requests with the saved model and write the CSV export."""
    requests = _requests(spark, tables_dir)
    shared_model(spark, tables_dir)
    return jobs.score_job(spark, shared_model_location(spark, tables_dir), requests,
                          scratch_path(spark, "score-job-csv"))


def score_job_keep_impid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As score_job, with the impression id right after Label."""
    requests = _requests(spark, tables_dir)
    shared_model(spark, tables_dir)
    return jobs.score_job(spark, shared_model_location(spark, tables_dir), requests,
                          scratch_path(spark, "score-job-csv"), keep_impid=True)


def score_or_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the bid requests, training a model first only if none is saved."""
    requests = _requests(spark, tables_dir)
    return jobs.score_or_train(spark, shared_model_location(spark, tables_dir),
                               _impressions(spark, tables_dir), requests,
                               scratch_path(spark, "score-or-train-csv"))


def result_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored requests shaped for export, size still an array."""
    model = shared_model(spark, tables_dir)
    return jobs.score_rows(model, _requests(spark, tables_dir))


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores from a freshly trained model in memory and after a save and load."""
    model, _ = jobs.train_job(spark, _impressions(spark, tables_dir), None)
    location = scratch_path(spark, "round-trip-model")
    model_store.save_model(spark, model.vocabulary, model.forest, location)
    loaded = jobs.load_click_model(spark, location, cached=False)

    cleaned = clean_scoring_rows(_requests(spark, tables_dir))
    kept = [F.col(c).alias("__keep_" + c) for c in S.CATEGORY_COLUMNS]
    first = model.score(cleaned.select(*cleaned.columns, *kept))
    first = first.select(
        S.IMPID, F.col(PROBABILITY).alias("probability_before"),
        F.col(PREDICTION).alias("prediction_before"), S.BIDFLOOR,
        *[F.col("__keep_" + c).alias(c) for c in S.CATEGORY_COLUMNS])
    second = loaded.score(first)
    return second.select(
        S.IMPID, "probability_before", F.col(PROBABILITY).alias("probability_after"),
        ((F.col("probability_before") == F.col(PROBABILITY))
         & (F.col("prediction_before") == F.col(PREDICTION))).alias("same"))


# ---------------------------------------------------------------------------
# The forest and its predictions.


def forest_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fitted tree: its number, depth and node count."""
    forest = shared_model(spark, tables_dir).forest
    rows = [(i, t.depth, t.numNodes) for i, t in enumerate(forest.trees)]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's share of the forest's impurity decrease."""
    forest = shared_model(spark, tables_dir).forest
    values = forest.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(S.FEATURE_COLUMNS, values)),
                                 "feature string, importance double")


def forest_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared bid requests with click probability and predicted class."""
    model = shared_model(spark, tables_dir)
    scored = model.score(clean_scoring_rows(_requests(spark, tables_dir)).drop(S.IMPID))
    return scored.select(S.BIDFLOOR, S.SIZE, S.TIMESTAMP, S.USER, *S.CATEGORY_COLUMNS,
                         vector_to_array(F.col(FEATURES)).alias(FEATURES),
                         PROBABILITY, PREDICTION)


def predicted_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid requests predicted as clicks, with id, probability and raw feature values."""
    model = shared_model(spark, tables_dir)
    raw = [S.APP_OR_SITE, S.EXCHANGE, S.MEDIA, S.OS, S.TYPE]
    requests = _requests(spark, tables_dir)
    requests = requests.select(*requests.columns, *[F.col(c).alias("raw_" + c) for c in raw])
    scored = model.score(clean_scoring_rows(requests))
    return scored.where(F.col(PROBABILITY) > 0.5).select(
        S.IMPID, PROBABILITY, *[F.col("raw_" + c).alias(c) for c in raw])


def top_scored_requests(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The k impression ids with the highest click probability (best row per id)."""
    model = shared_model(spark, tables_dir)
    requests = _requests(spark, tables_dir).where(F.col(S.IMPID).isNotNull())
    best = (model.score(clean_scoring_rows(requests))
            .groupBy(S.IMPID).agg(F.max(PROBABILITY).alias(PROBABILITY)))
    top = best.orderBy(F.desc(PROBABILITY), F.asc(S.IMPID)).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc(PROBABILITY), F.asc(S.IMPID))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), S.IMPID, PROBABILITY)


# ---------------------------------------------------------------------------
# Holdout evaluation.


def holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, clicks and area under the ROC curve on the 30% holdout."""
    return E.grouped_auc(_holdout(spark, tables_dir), [])


def holdout_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows by actual and predicted click."""
    return E.confusion_counts(_holdout(spark, tables_dir))


def click_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall on the holdout for each click threshold, the best one marked."""
    return E.threshold_table(_holdout(spark, tables_dir))


def column_predictive_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each column alone, by its values' training click rates, predicts clicks on
    the holdout."""
    cleaned = clean_training_rows(_impressions(spark, tables_dir))
    columns = [*S.CATEGORY_COLUMNS, S.BIDFLOOR, S.SIZE, S.USER]
    # Adding 0.0 makes one value of 0.0 and -0.0.
    text = {c: (F.col(c) + 0.0 if c == S.BIDFLOOR else F.col(c)).cast("string") for c in columns}
    return E.column_predictive_power(train_part(cleaned), test_part(cleaned), text)


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows in ten probability bands: predicted against actual click rate."""
    return E.calibration(_holdout(spark, tables_dir))


def predicted_vs_actual_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows, clicks, predicted clicks and mean probability per normalised OS.

    The holdout is scored with the OS kept as text beside its index.
    """
    model = shared_model(spark, tables_dir)
    test = test_part(clean_training_rows(_impressions(spark, tables_dir)))
    scored = model.score(test.withColumn("os_name", F.col(S.OS)))
    return scored.groupBy(F.col("os_name").alias(S.OS)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(S.LABEL) == 1).alias("clicks"),
        F.count_if(F.col(PREDICTION) == 1.0).alias("predicted_clicks"),
        F.avg(PROBABILITY).alias("mean_probability"))


def score_stability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability of the click probability: bid requests against the
    holdout, per probability band, with each band's term of the index."""
    model = shared_model(spark, tables_dir)
    requests = model.score(clean_scoring_rows(_requests(spark, tables_dir)))
    out = E.stability_index(_holdout(spark, tables_dir), requests)
    return out.select("band", F.col("expected_rows").alias("holdout_rows"),
                      F.col("actual_rows").alias("request_rows"),
                      F.col("expected_share").alias("holdout_share"),
                      F.col("actual_share").alias("request_share"), "psi")


def cross_validated_auc(spark: SparkSession, tables_dir: str, folds: int = 3,
                        workers: int = CONCURRENT_FITS) -> DataFrame:
    """Three-fold cross-validation by impression id: rows, clicks and auc per fold."""
    cleaned = stored(clean_training_rows(_impressions(spark, tables_dir))
                     .withColumn("fold", fold_of(folds=folds)), "folds")

    counts = stored(V.value_counts(cleaned, parts=["fold"]), "fold-counts")

    def fit_fold(f: int):
        return lambda: fit_click_model(cleaned.where(F.col("fold") != f).drop("fold"),
                                       counts=V.total_counts(counts.where(F.col("fold") != f)))

    models = run_concurrently([fit_fold(f) for f in range(folds)], workers)
    parts = [m.score_only(cleaned.where(F.col("fold") == f)).select("fold", S.LABEL, PROBABILITY)
             for f, m in enumerate(models)]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return E.grouped_auc(scored, ["fold"])


def select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose among four click models by cross-validation on the training part, save the
    best one and measure it on the test part."""
    return selection.select_model(spark, _impressions(spark, tables_dir), scratch_path(spark, "selected-model"))


BACKTEST_FIRST_DAY = dt.date(2026, 3, 9)
BACKTEST_LAST_DAY = dt.date(2026, 3, 29)


def daily_retrain_backtest(spark: SparkSession, tables_dir: str,
                           first_day: dt.date = BACKTEST_FIRST_DAY,
                           last_day: dt.date = BACKTEST_LAST_DAY,
                           workers: int = CONCURRENT_FITS) -> DataFrame:
    """For each day, a model trained on all earlier days, measured on that day.

    The per-day fits are independent and run from ``workers`` driver threads at once.
    A day with no earlier rows scores every row 0.
    """
    rows = stored(clean_training_rows(_impressions(spark, tables_dir))
                  .where(F.col(S.TIMESTAMP).isNotNull())
                  .withColumn("day", C.utc_day(C.event_seconds(S.TIMESTAMP))), "backtest-rows")
    days = [r["day"] for r in rows.where(F.col("day").between(first_day, last_day))
            .select("day").distinct().orderBy("day").collect()]
    if not days:
        return spark.createDataFrame([], "day date, rows bigint, clicks bigint, auc double")
    first_seen = rows.agg(F.min("day")).first()[0]

    counts = stored(V.value_counts(rows, parts=["day"]), "day-counts")

    def fit_before(day):
        return lambda: fit_click_model(rows.where(F.col("day") < F.lit(day)).drop("day"),
                                       counts=V.total_counts(counts.where(F.col("day") < F.lit(day))))

    trained = [d for d in days if d > first_seen]
    models = dict(zip(trained, run_concurrently([fit_before(d) for d in trained], workers)))
    parts = []
    for day in days:
        current = rows.where(F.col("day") == F.lit(day))
        if day in models:
            parts.append(models[day].score_only(current).select("day", S.LABEL, PROBABILITY))
        else:
            parts.append(current.select("day", S.LABEL, F.lit(0.0).alias(PROBABILITY)))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return E.grouped_auc(scored, ["day"])


# ---------------------------------------------------------------------------
# Row ids, stored predictions and the CSV sink.


def row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid requests with a unique 64-bit row id, assigned once."""
    return with_row_id(_requests(spark, tables_dir))


def attach_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions stored apart by row id, joined back onto their requests."""
    model = shared_model(spark, tables_dir)
    identified = with_row_id(_requests(spark, tables_dir))
    predictions = stored(model.score(clean_scoring_rows(identified))
                         .select(ROW_ID, C.prediction_to_bool(PREDICTION).alias(jobs.LABEL_OUT)),
                         "stored-predictions")
    return attach_by_row_id(predictions, identified).select(
        jobs.LABEL_OUT, ROW_ID, *S.REQUEST_COLUMNS)


CSV_SINK_COLUMNS = [S.IMPID, S.APP_OR_SITE, S.BIDFLOOR, S.CITY, S.INTERESTS, S.OS, S.SIZE,
                    S.TIMESTAMP, S.USER]


def csv_sink_schema() -> T.StructType:
    types = dict(S.IMPRESSION_FIELDS)
    types[S.SIZE] = T.StringType()
    return T.StructType([T.StructField(c, types[c]) for c in CSV_SINK_COLUMNS])


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid requests written to a CSV folder and read back, every value intact."""
    rows = _requests(spark, tables_dir).select(*CSV_SINK_COLUMNS).withColumn(
        S.SIZE, C.size_to_string(S.SIZE))
    path = scratch_path(spark, "csv-sink")
    csv_io.write_csv(rows, path)
    return csv_io.read_csv(spark, path, csv_sink_schema())


CSV_SINK_SQL = ("SELECT impid, \"appOrSite\", bidfloor, city, interests, os, "
                "CASE WHEN size IS NULL THEN NULL ELSE '[' || array_to_string(list_transform(size, "
                "lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ', ') || ']' END AS size, "
                "\"timestamp\", \"user\" FROM bid_requests")



# ---------------------------------------------------------------------------
# Wiring check: a forest trained on a learnable rule must reproduce it.

RULE_SETTINGS = ForestSettings(feature_subset="all", bootstrap=False)


def forest_on_filled_rows(filled: DataFrame,
                          settings: ForestSettings = RULE_SETTINGS) -> DataFrame:
    """Train on the training part of rows that already carry the training fills and a
    0/1 ``label``, then score every row.

    The fills (and the not-idempotent OS mapping) are not applied again; only the
    interest cut, the split, the vocabularies and the forest are. Returns impid, the
    filled appOrSite and os, the row's label as ``rule_label`` and the prediction.
    """
    from adscore.operators import cleaning
    rows = cleaning.primary_interest(filled).withColumn(S.LABEL, F.col(S.LABEL).cast("int"))
    model = fit_click_model(train_part(rows), settings)
    scored = model.score(rows.withColumn("_app", F.col(S.APP_OR_SITE))
                         .withColumn("_os", F.col(S.OS)))
    return scored.select(S.IMPID, F.col("_app").alias(S.APP_OR_SITE), F.col("_os").alias(S.OS),
                         F.col(S.LABEL).alias("rule_label"),
                         F.col(PREDICTION).cast("int").alias("prediction"))


# ---------------------------------------------------------------------------
# Saving and loading.


def model_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the trained model to a new location; return its stored vocabulary table
    (read back from storage) with one row per indexed value."""
    location = scratch_path(spark, "saved-model")
    model = shared_model(spark, tables_dir)
    model_store.save_model(spark, model.vocabulary, model.forest, location)
    return spark.read.parquet(f"{model_store.committed_model_path(spark, location)}/vocabulary")


def model_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved model from storage and describe its parts in order."""
    shared_model(spark, tables_dir)
    model = jobs.load_click_model(spark, shared_model_location(spark, tables_dir), cached=False)
    parts = [("vocabulary", f"{c}: {n} values") for c, n in model.sizes.items()]
    parts.append(("features", ", ".join(S.FEATURE_COLUMNS)))
    parts.append(("forest", f"{model.forest.getNumTrees} trees, {model.forest.numFeatures} features"))
    return spark.createDataFrame([(i, *part) for i, part in enumerate(parts)],
                                 "stage int, kind string, detail string")
