"""Cleaning operators: fills, OS normalisation, interest cut, label and size formats.

Each operator is a ``DataFrame -> DataFrame`` projection that keeps row count, row
order and every other column. They compose into one Spark projection, so a whole
cleaning chain costs a single pass inside one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscore import schema as S
from adscore.functions import columns as C


def _replace(df: DataFrame, replacements: dict) -> DataFrame:
    """Replace columns in place, keeping column order; a missing column raises."""
    missing = [c for c in replacements if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[replacements[c].alias(c) if c in replacements else F.col(c)
                       for c in df.columns])


def fill_string(df: DataFrame, column: str, value: str) -> DataFrame:
    """Replace NULL in one string column by ``value``; other values stay as they are."""
    return _replace(df, {column: C.fill_text(column, value)})


def fill_double(df: DataFrame, column: str, value: float) -> DataFrame:
    """Replace NULL and NaN in one numeric column by ``value``."""
    return _replace(df, {column: C.fill_number(column, value)})


def fill_boolean(df: DataFrame, column: str, value: bool) -> DataFrame:
    """Replace NULL in one boolean column by ``value``."""
    return _replace(df, {column: C.fill_flag(column, value)})


def _fills(df: DataFrame, with_label: bool) -> dict:
    out = {}
    for c in S.FILLED_TEXT_COLUMNS:
        if c in df.columns:
            out[c] = C.fill_text(c)
    out[S.OS] = C.normalize_os(C.fill_text(S.OS))
    if S.BIDFLOOR in df.columns:
        out[S.BIDFLOOR] = C.fill_number(S.BIDFLOOR)
    if with_label and S.LABEL in df.columns:
        out[S.LABEL] = C.fill_flag(S.LABEL)
    return out


def fill_training(df: DataFrame) -> DataFrame:
    """Training fills: 'null' for missing text, 0.0 for missing or NaN floors, false for
    a missing label (unlabelled rows count as negatives), then OS normalisation.

    The OS mapping runs after its fill, so a missing OS ends as 'null', not 'unknown'.
    """
    return _replace(df, _fills(df, with_label=True))


def fill_scoring(df: DataFrame) -> DataFrame:
    """Scoring fills: as :func:`fill_training`, but any label is left untouched."""
    return _replace(df, _fills(df, with_label=False))


def normalize_os(df: DataFrame, column: str = S.OS) -> DataFrame:
    """Map OS spellings onto ten names; apply exactly once (the mapping is not idempotent)."""
    return _replace(df, {column: C.normalize_os(column)})


def primary_interest(df: DataFrame, column: str = S.INTERESTS) -> DataFrame:
    """Keep the first comma-separated interest code."""
    return _replace(df, {column: C.primary_interest(column)})


def label_to_int(df: DataFrame, column: str = S.LABEL) -> DataFrame:
    """Turn the boolean label into the 0/1 integer the classifier trains on."""
    return _replace(df, {column: C.label_to_int(column)})


def size_to_string(df: DataFrame, column: str = S.SIZE) -> DataFrame:
    """Render the slot size array as text, '[320, 50]', so it can be written to CSV."""
    return _replace(df, {column: C.size_to_string(column)})


def array_to_compact_string(df: DataFrame, column: str = S.SIZE) -> DataFrame:
    """Render the slot size array as compact text, '[320,50]'."""
    return _replace(df, {column: C.array_to_compact_string(column)})


def prediction_to_bool(df: DataFrame, column: str = "prediction",
                       output: str | None = None) -> DataFrame:
    """True exactly when the numeric prediction equals 1.0."""
    if output is None or output == column:
        return _replace(df, {column: C.prediction_to_bool(column)})
    return df.withColumn(output, C.prediction_to_bool(column))


def drop_impression_id(df: DataFrame) -> DataFrame:
    """Remove the impression id before features are built."""
    return df.drop(S.IMPID)


def drop_timestamp(df: DataFrame) -> DataFrame:
    """Remove the impression time."""
    return df.drop(S.TIMESTAMP)
