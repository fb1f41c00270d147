"""The project's jobs: train a click model, score a batch, or score-or-train.

Every location is a parameter; the caller owns the Spark session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adscore import schema as S
from adscore.functions import columns as C
from adscore.operators.features import test_part, train_part
from adscore.plans.model import (PREDICTION, PROBABILITY, ClickModel, ForestSettings,
                                 clean_scoring_rows, clean_training_rows, fit_click_model)
from adscore.sources import csv as csv_io
from adscore.sources import json_lines, model_store
from adscore.sources.storage import stored

LABEL_OUT = "Label"

# Columns of the scored CSV, after the predicted Label (and the optional impid).
EXPORT_COLUMNS = [S.BIDFLOOR, S.SIZE, S.TIMESTAMP, S.USER, *S.CATEGORY_COLUMNS]


def export_schema(keep_impid: bool = False) -> T.StructType:
    fields = [T.StructField(LABEL_OUT, T.BooleanType())]
    if keep_impid:
        fields.append(T.StructField(S.IMPID, T.StringType()))
    fields += [T.StructField(S.BIDFLOOR, T.DoubleType()),
               T.StructField(S.SIZE, T.StringType()),
               T.StructField(S.TIMESTAMP, T.LongType()),
               T.StructField(S.USER, T.StringType())]
    fields += [T.StructField(c, T.DoubleType()) for c in S.CATEGORY_COLUMNS]
    return T.StructType(fields)


def result_projection(scored: DataFrame, keep_impid: bool = False) -> DataFrame:
    """Shape scored rows for export: the boolean prediction first as ``Label``, then the
    prepared columns; features, probabilities, row ids and any input label left out."""
    lead = [C.prediction_to_bool(PREDICTION).alias(LABEL_OUT)]
    if keep_impid:
        lead.append(F.col(S.IMPID))
    return scored.select(*lead, *EXPORT_COLUMNS)


def train_job(spark: SparkSession, impressions: DataFrame, model_location: str | None,
              settings: ForestSettings = ForestSettings()) -> tuple[ClickModel, DataFrame]:
    """Clean, split 70/30 by impression id, learn vocabularies and forest on the
    training part, and save them together at ``model_location`` (never overwriting).

    Returns the model and the scored test part: impid, label (0/1), probability and
    prediction.
    """
    cleaned = clean_training_rows(impressions)
    if model_location is None:
        model = fit_click_model(train_part(cleaned), settings)
    else:
        if model_store.has_model(spark, model_location):
            raise model_store.ModelExists(f"a model is already saved at {model_location}")
        path = model_store.new_model_path(model_location)
        model = fit_click_model(train_part(cleaned), settings, path)
        model_store.commit_model(spark, model.forest, path, model.features)
    scored = model.score_only(test_part(cleaned))
    return model, scored.select(S.IMPID, S.LABEL, PROBABILITY, PREDICTION)


def load_click_model(spark: SparkSession, model_location: str, cached: bool = True) -> ClickModel:
    """Load the committed model; raises ``ModelNotFound`` when there is none."""
    return ClickModel(*model_store.load_model(spark, model_location, cached))


def score_rows(model: ClickModel, requests: DataFrame, keep_impid: bool = False) -> DataFrame:
    """Scored export rows for ``requests`` (size still an array)."""
    return result_projection(model.score(clean_scoring_rows(requests)), keep_impid)


def score_job(spark: SparkSession, model_location: str, requests: DataFrame,
              output_dir: str, keep_impid: bool = False) -> DataFrame:
    """Score ``requests`` with the saved model and write the CSV export.

    Columns: Label, [impid,] bidfloor, size as text, timestamp, user and the nine
    category indices from the training vocabularies. Each row's result depends on that
    row only, and no shuffle is needed while the vocabularies are small enough to
    broadcast.
    Returns the written folder read back.
    """
    model = load_click_model(spark, model_location)
    rows = score_rows(model, requests, keep_impid).withColumn(S.SIZE, C.size_to_string(S.SIZE))
    csv_io.write_csv(rows, output_dir)
    return csv_io.read_csv(spark, output_dir, export_schema(keep_impid))


def train_if_missing(spark: SparkSession, training: DataFrame, model_location: str,
                     settings: ForestSettings = ForestSettings()) -> None:
    """Train and save a model unless ``model_location`` has one, also one that another
    job saves meanwhile."""
    if not model_store.has_model(spark, model_location):
        try:
            train_job(spark, training, model_location, settings)
        except model_store.ModelExists:
            pass


def score_or_train(spark: SparkSession, model_location: str, training: DataFrame,
                   requests: DataFrame, output_dir: str,
                   settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Score with the saved model, training and saving one first only if none exists.

    Only a missing model at ``model_location`` triggers training; a missing scoring
    input fails before, when ``requests`` is defined. An existing model is never
    replaced.
    """
    train_if_missing(spark, training, model_location, settings)
    return score_job(spark, model_location, requests, output_dir)


def score_json_files(spark: SparkSession, model_location: str, training_path: str,
                     scoring_path: str, output_dir: str,
                     settings: ForestSettings = ForestSettings()) -> DataFrame:
    """The project's run from paths alone: score the JSON lines under ``scoring_path``,
    training on those under ``training_path`` first if no model is saved.

    Both paths may name a file or a folder with files at any depth. A scoring path that
    does not exist fails before anything is trained; the training path is only looked at
    when it is needed. One output row per scoring line that is not blank.
    """
    requests = json_lines.json_scan(json_lines.read_lines(spark, scoring_path), S.REQUEST_SCHEMA)
    if not model_store.has_model(spark, model_location):
        # Training reads its rows several times; as a table, each line is parsed once.
        lines = json_lines.read_lines(spark, training_path)
        train_if_missing(spark, stored(json_lines.json_scan(lines), "impression-records"), model_location, settings)
    return score_job(spark, model_location, requests, output_dir)
