"""Saving and loading the click model without ever overwriting one.

A model location is a folder. Each save writes the complete model into a new
sub-folder and only then commits it: the file ``<location>/committed`` names that
sub-folder. The file is made in one step that fails if it is there already, so the first
committed model stays, however late another saver comes. A save interrupted half way
leaves no commit, and the next run simply trains again. Inside, ``vocabulary`` is the
Parquet table of the indices (column, value, rows, index), a folder per column,
``forest`` the random forest, and ``features`` names the columns of its vectors.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from adscore import schema as S
from adscore.sources.storage import create_once, read_small_file

COMMIT = "committed"

VOCABULARY_SCHEMA = "column string, value string, rows long, index double"

#: What a model consists of: the vocabulary table, the forest and its features.
Parts = tuple[DataFrame, RandomForestClassificationModel, list[str]]

# Committed models never change, so a forest read once in this process is kept by
# (application, path) and not read again. Vocabularies are tables, read at each use.
_CACHE: dict[tuple[str, str], Parts] = {}


def _key(spark: SparkSession, path: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, path


class ModelNotFound(FileNotFoundError):
    """No committed model exists at the location."""


class ModelExists(FileExistsError):
    """A committed model already exists at the location; it is never replaced."""


def committed_model_path(spark: SparkSession, location: str) -> str | None:
    """Path of the committed model at ``location``, or None when there is none."""
    name = read_small_file(spark, f"{location.rstrip('/')}/{COMMIT}")
    return None if name is None else f"{location.rstrip('/')}/{name}"


def has_model(spark: SparkSession, location: str) -> bool:
    return committed_model_path(spark, location) is not None


def free_location(spark: SparkSession, preferred: str, fallback: str) -> str:
    """``preferred`` while it holds no committed model, else ``fallback``."""
    return fallback if has_model(spark, preferred) else preferred


def new_model_path(location: str) -> str:
    """An unused folder at ``location`` for the parts of a model that is not committed yet."""
    return f"{location.rstrip('/')}/model-{uuid.uuid4().hex}"


def write_vocabulary(vocabulary: DataFrame, model_path: str) -> DataFrame:
    """Write the vocabulary part of a model; returns it read back."""
    vocabulary.write.partitionBy("column").parquet(f"{model_path}/vocabulary")
    return read_vocabulary(vocabulary.sparkSession, model_path)


def read_vocabulary(spark: SparkSession, model_path: str) -> DataFrame:
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{model_path}/vocabulary")


def commit_model(spark: SparkSession, forest: RandomForestClassificationModel, model_path: str,
                 features: Sequence[str] = S.FEATURE_COLUMNS) -> str:
    """Add the forest and its features to the vocabulary written at ``model_path`` and make it the model of
    its location; raise :class:`ModelExists` if that has one already."""
    location, name = model_path.rsplit("/", 1)
    forest.save(f"{model_path}/forest")
    create_once(spark, f"{model_path}/features", json.dumps(list(features)))
    if not create_once(spark, f"{location}/{COMMIT}", name):
        raise ModelExists(f"a model is already saved at {location}")
    return model_path


def save_model(spark: SparkSession, vocabulary: DataFrame, forest: RandomForestClassificationModel,
               location: str, features: Sequence[str] = S.FEATURE_COLUMNS) -> str:
    """Save a model at ``location``; raise :class:`ModelExists` if one is committed there."""
    if has_model(spark, location):
        raise ModelExists(f"a model is already saved at {location}")
    path = new_model_path(location)
    write_vocabulary(vocabulary, path)
    return commit_model(spark, forest, path, features)


def load_model(spark: SparkSession, location: str, cached: bool = True) -> Parts:
    """Load the committed model at ``location``; raise :class:`ModelNotFound` if none.

    With ``cached=False`` the model is read from storage even if this process has it.
    """
    path = committed_model_path(spark, location)
    if path is None:
        raise ModelNotFound(f"no model saved at {location}")
    key = _key(spark, path)
    if not cached:
        return _read(spark, path)
    if key not in _CACHE:
        _CACHE[key] = _read(spark, path)
    return _CACHE[key]


def _read(spark: SparkSession, path: str) -> Parts:
    return (read_vocabulary(spark, path), RandomForestClassificationModel.load(f"{path}/forest"),
            json.loads(read_small_file(spark, f"{path}/features")))
