"""Feature assembly and the reproducible train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscore import schema as S
from adscore.functions import columns as C

FEATURES = "features"


def assemble_features(df: DataFrame, columns: Sequence[str] = S.FEATURE_COLUMNS) -> DataFrame:
    """Append ``features`` as an ML vector (with categorical metadata from the indices); by
    default the model's six numbers: [appOrSite, bidfloor, exchange, media, os, type]."""
    return VectorAssembler(inputCols=list(columns), outputCol=FEATURES, handleInvalid="error").transform(df)


def features_as_array(df: DataFrame, column: str = FEATURES) -> DataFrame:
    """Replace an ML vector column by a plain array of doubles, for export and checks."""
    return df.withColumn(column, vector_to_array(F.col(column)))


def with_split(df: DataFrame, seed: int = S.SPLIT_SEED,
               train_percent: int = S.TRAIN_PERCENT, column: str = "split") -> DataFrame:
    """Tag each row 'train' or 'test' by a seeded hash of its impression id.

    The tag depends only on the impression id, so it is the same under any partitioning
    or order and all repeats of one impression fall on the same side. No shuffle.
    """
    bucket = C.split_bucket(S.IMPID, seed) % F.lit(100)
    return df.withColumn(column, F.when(bucket < F.lit(train_percent), F.lit("train"))
                         .otherwise(F.lit("test")))


def train_part(df: DataFrame, seed: int = S.SPLIT_SEED,
               train_percent: int = S.TRAIN_PERCENT) -> DataFrame:
    return df.where(C.split_bucket(S.IMPID, seed) % F.lit(100) < F.lit(train_percent))


def test_part(df: DataFrame, seed: int = S.SPLIT_SEED,
              train_percent: int = S.TRAIN_PERCENT) -> DataFrame:
    return df.where(C.split_bucket(S.IMPID, seed) % F.lit(100) >= F.lit(train_percent))


def fold_of(seed: int = S.SPLIT_SEED, folds: int = 3):
    """Fold number of a row for k-fold cross-validation by impression id."""
    return (C.split_bucket(S.IMPID, seed) % F.lit(folds)).cast("int")
