"""The click model: preparation, training and scoring.

A model is a vocabulary table and a random forest. Cleaning (fills, OS mapping,
interest cut) stays outside it as plain projections.

Vocabularies are learned on the training part only and reused, never relearned, at
scoring time: a request is prepared and scored from its own values alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from adscore import schema as S
from adscore.functions import columns as C
from adscore.operators import cleaning
from adscore.operators import vocabulary as V
from adscore.operators.features import FEATURES, assemble_features
from adscore.operators.once import once_per_row
from adscore.sources import model_store

PROBABILITY = "probability"
PREDICTION = "prediction"
MODEL_OUTPUTS = ["rawPrediction", PROBABILITY, PREDICTION]


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest settings; the defaults are the project's model."""

    num_trees: int = 20
    max_depth: int = 5
    impurity: str = "gini"
    feature_subset: str = "auto"
    bootstrap: bool = True
    seed: int = S.SPLIT_SEED
    min_bins: int = 32
    features: tuple[str, ...] = tuple(S.FEATURE_COLUMNS)


def clean_training_rows(df: DataFrame) -> DataFrame:
    """Fills, OS mapping, first interest and 0/1 label; the impression id is kept."""
    return cleaning.label_to_int(cleaning.primary_interest(cleaning.fill_training(df)))


def clean_scoring_rows(df: DataFrame) -> DataFrame:
    """Scoring fills, OS mapping and first interest; the impression id is kept."""
    return cleaning.primary_interest(cleaning.fill_scoring(df))


def bin_count(sizes: dict[str, int], min_bins: int = 32, features: Sequence[str] = S.FEATURE_COLUMNS) -> int:
    """Bins the forest needs: at least ``min_bins`` and one more than the largest
    feature vocabulary (the extra one is the bucket of unseen values)."""
    return max(min_bins, max((sizes[c] for c in features if c != S.BIDFLOOR), default=0) + 1)


def categories(features: Sequence[str]) -> list[str]:
    """The category columns that a model with these features indexes."""
    return [*S.CATEGORY_COLUMNS, *(c for c in (S.SIZE_NAME,) if c in features)]


def indexed_features(features: Sequence[str]) -> list[str]:
    """The features that are category indices."""
    return [c for c in features if c != S.BIDFLOOR]


def with_size_name(cleaned: DataFrame) -> DataFrame:
    """Add the ad slot size as text, the string 'null' where it is missing."""
    return cleaned.withColumn(S.SIZE_NAME, C.fill_text(C.size_to_string(S.SIZE)))


class ClickModel:
    """A fitted or loaded click model: the vocabulary table and the forest."""

    def __init__(self, vocabulary: DataFrame, forest: RandomForestClassificationModel,
                 features: Sequence[str] = S.FEATURE_COLUMNS, sizes: dict[str, int] | None = None):
        self.vocabulary = vocabulary
        self.forest = forest
        self.features = features
        self.sizes = sizes or V.vocabulary_sizes(vocabulary, categories(features))

    def prepare(self, cleaned: DataFrame) -> DataFrame:
        """Index with the saved vocabularies and add ``features``; indices move to the end."""
        if S.SIZE_NAME in self.features:
            cleaned = with_size_name(cleaned)
        indexed = V.apply_vocabulary(cleaned, self.vocabulary, self.sizes, categories(self.features))
        return assemble_features(indexed, self.features)

    def score(self, cleaned: DataFrame) -> DataFrame:
        """Prepare and apply the forest.

        Adds the indices in place of the category columns, ``features``, the click
        ``probability`` as a double and ``prediction`` (1.0 when the probability exceeds
        one half). A model trained on one class only scores every row 0.
        """
        return self.predict(self.prepare(cleaned))

    def score_only(self, cleaned: DataFrame) -> DataFrame:
        """As :meth:`score`, but only the columns that the forest uses are indexed: enough
        where just the probability or the prediction is wanted."""
        if S.SIZE_NAME in self.features:
            cleaned = with_size_name(cleaned)
        indexed = V.apply_vocabulary(cleaned, self.vocabulary, self.sizes, indexed_features(self.features))
        return self.predict(assemble_features(indexed, self.features))

    def predict(self, prepared: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to rows with ``features``."""
        out = self.forest.transform(prepared)
        arr = vector_to_array(F.col(PROBABILITY))
        # Evaluated once per row, so a filter on the probability does not run the
        # forest again for each reference to it.
        out = once_per_row(out, F.when(F.size(arr) > 1, arr[1]).otherwise(F.lit(0.0))
                           .alias("_scored_probability"),
                           F.col(PREDICTION).alias("_scored_prediction"))
        return out.drop(*MODEL_OUTPUTS).withColumnsRenamed(
            {"_scored_probability": PROBABILITY, "_scored_prediction": PREDICTION})


def in_fixed_order(indexed: DataFrame, features: Sequence[str] = S.FEATURE_COLUMNS) -> DataFrame:
    """The label and features of ``indexed``, placed by hash and sorted.

    The forest draws its samples by partition and position. This way the same rows give
    the same forest on any number of cores and file splits, and again when a lost
    executor's part is computed anew. The ids that place a row are not moved with it.
    """
    used = [S.LABEL, *features]
    partitions = int(indexed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.pmod(F.hash(S.IMPID, S.USER, S.TIMESTAMP), F.lit(partitions))
    return (indexed.select(place.alias("_place"), *used).repartitionById(partitions, F.col("_place"))
            .select(*used).sortWithinPartitions(*used))


def fit_forest(rows: DataFrame, sizes: dict[str, int], settings: ForestSettings) -> RandomForestClassificationModel:
    """Fit the forest on indexed rows (see :func:`in_fixed_order`)."""
    forest = RandomForestClassifier(
        featuresCol=FEATURES, labelCol=S.LABEL,
        numTrees=settings.num_trees, maxDepth=settings.max_depth,
        impurity=settings.impurity, featureSubsetStrategy=settings.feature_subset,
        bootstrap=settings.bootstrap, seed=settings.seed,
        maxBins=bin_count(sizes, settings.min_bins, settings.features))
    return forest.fit(assemble_features(rows, settings.features))


def fit_click_model(cleaned_train: DataFrame, settings: ForestSettings = ForestSettings(),
                    model_path: str | None = None, counts: DataFrame | None = None) -> ClickModel:
    """Learn vocabularies and a random forest from cleaned training rows.

    The rows are read twice: to count the vocabularies, and to index the category
    features that the forest uses. Fitting passes over the indexed rows several times, so
    they are kept meanwhile. With ``model_path``, the vocabulary is written there, as
    part of a model to be committed. ``counts`` has the rows of each (column, value) where
    the caller knows them, so that they need not be counted again.
    """
    if S.SIZE_NAME in settings.features:
        cleaned_train = with_size_name(cleaned_train)
    columns = categories(settings.features)
    learned = V.learn_vocabulary(cleaned_train, columns) if counts is None else V.rank_counts(counts)
    vocabulary = V.as_stored(learned) if model_path is None else model_store.write_vocabulary(learned, model_path)
    sizes = V.vocabulary_sizes(vocabulary, columns)
    indexed = V.apply_vocabulary(cleaned_train, vocabulary, sizes, indexed_features(settings.features))
    rows = in_fixed_order(indexed, settings.features).persist()
    try:
        return ClickModel(vocabulary, fit_forest(rows, sizes, settings), settings.features, sizes)
    finally:
        rows.unpersist()


# Independent model fits run from this many driver threads at once. Each fit is a
# distributed job; running several overlaps the driver-side work between the
# forest's stages (split selection per tree level) with other fits' tasks.
CONCURRENT_FITS = 4


def run_concurrently(tasks, workers: int = CONCURRENT_FITS) -> list:
    """Run independent Spark computations from several driver threads; results in order."""
    if workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(inheritable_thread_target(t)) for t in tasks]
        return [f.result() for f in futures]
