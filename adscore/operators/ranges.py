"""Contiguous value ranges for splitting an ordered computation across tasks.

Running sums and running maxima need an order. Instead of one global sort (or one
window holding everything), the ordering column is cut at approximate quantiles into
ranges of about equal row counts. Each range is then processed by its own task and a
small prefix pass over the per-range totals connects them. The range of a row is a
fixed function of its value, so every use of it agrees.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantile_splits(df: DataFrame, column: str, ranges: int) -> list[float]:
    """Split points that cut ``column`` into about ``ranges`` equally filled ranges.

    The cut points come from ``approxQuantile`` with a rank error of a tenth of a
    range, so range sizes stay within about 20% of each other.
    """
    if ranges <= 1:
        return [float("-inf"), float("inf")]
    probabilities = [i / ranges for i in range(1, ranges)]
    cuts = df.approxQuantile(column, probabilities, 1.0 / (10 * ranges))
    inner = sorted({c for c in cuts if c is not None and c == c})
    return [float("-inf"), *inner, float("inf")]


def with_range(df: DataFrame, column: str, splits: list[float], output: str) -> DataFrame:
    """Add ``output``: the number (a double, from 0) of the range holding ``column``.

    NaN, which Spark orders after every number, goes to an extra last range.
    """
    if len(splits) < 3:
        return df.withColumn(output, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=column, outputCol=output,
                      handleInvalid="keep").transform(df)
