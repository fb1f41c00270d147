"""Category vocabularies: frequency-rank indices for the category columns.

A vocabulary maps each distinct value of a column to its 0-based rank by row count,
most frequent first, ties broken by ascending code point order of the value (Spark
orders strings by their UTF-8 bytes, which is code point order).

A vocabulary is a table with one row per (column, value), of any size. It is counted
with map-side partial aggregation, so a hot value costs no more than a cold one, ranked
by a distributed sort, and applied to rows by joining it. Only the number of values per
column reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adscore import schema as S
from adscore.sources.storage import stored

INDEX_PREFIX = "__index_"


def long_values(df: DataFrame, columns: list[str], extra: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` into (column, value) rows, keeping ``extra`` columns."""
    extra = extra or []
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return (df.select(*extra, F.explode(pairs).alias("_kv"))
              .select(*extra, "_kv.column", "_kv.value"))


def value_counts(df: DataFrame, columns: list[str] = S.CATEGORY_COLUMNS,
                 parts: list[str] | None = None) -> DataFrame:
    """(column, value, rows) for every non-NULL value of the given columns; with ``parts``,
    counted apart for each value of those columns, which come first."""
    parts = parts or []
    return (long_values(df, columns, parts)
            .where(F.col("value").isNotNull())
            .groupBy(*parts, "column", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def total_counts(counts: DataFrame) -> DataFrame:
    """(column, value, rows) over all parts of ``counts``, as :func:`value_counts` of them together."""
    return counts.groupBy("column", "value").agg(F.sum("rows").alias("rows"))


def rank_counts(counts: DataFrame) -> DataFrame:
    """Add ``index``: rank by rows descending, then value ascending, from 0, as a double.

    The entries are sorted by column and rank over all tasks and written with their
    running ids, which count up within each task's part. An entry's index is then its
    distance from its column's first entry in that part, plus the column's entries in
    earlier parts. No task holds a whole column.
    """
    ordered = stored(counts.orderBy("column", F.desc("rows"), F.asc("value"))
                     .withColumn("_id", F.monotonically_increasing_id()), "ranked-values")
    # monotonically_increasing_id keeps the partition number above the lower 33 bits
    ordered = ordered.withColumn("_part", F.shiftright("_id", 33))
    earlier = Window.partitionBy("column").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    zeros = (ordered.groupBy("column", "_part")
             .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .select("column", "_part", (F.col("_first") - F.coalesce(
                 F.sum("_n").over(earlier), F.lit(0))).alias("_zero")))
    return ordered.join(zeros, ["column", "_part"]).select(
        "column", "value", "rows", (F.col("_id") - F.col("_zero")).cast("double").alias("index"))


def learn_vocabulary(df: DataFrame, columns: list[str] = S.CATEGORY_COLUMNS) -> DataFrame:
    """(column, value, rows, index) for the given columns of ``df``."""
    return rank_counts(value_counts(df, columns))


def as_stored(vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` as a written table, a folder per column."""
    return stored(vocabulary, "vocabulary", ["column"])


def stored_vocabulary(df: DataFrame, columns: list[str] = S.CATEGORY_COLUMNS) -> DataFrame:
    """The vocabulary of ``df`` as a written table."""
    return as_stored(learn_vocabulary(df, columns))


def vocabulary_sizes(vocabulary: DataFrame, columns: list[str] = S.CATEGORY_COLUMNS) -> dict[str, int]:
    """The number of values of each column."""
    found = vocabulary.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()
    return dict.fromkeys(columns, 0) | {r["column"]: r["n"] for r in found if r["column"] in columns}


def apply_vocabulary(df: DataFrame, vocabulary: DataFrame, sizes: dict[str, int],
                     columns: list[str] = S.CATEGORY_COLUMNS) -> DataFrame:
    """Replace each of ``columns`` by its index; indexed columns move to the end.

    Unseen and NULL values get the vocabulary's size. Each column's part of the
    vocabulary is joined on its own, so Spark broadcasts the small ones and shuffles
    for the others. The indices carry nominal-attribute metadata, so a tree learner
    treats them as categories rather than ordered numbers.
    """
    out = df
    for c in columns:
        known = vocabulary.where(F.col("column") == c).select(
            F.col("value").alias("__value"), F.col("index").alias(INDEX_PREFIX + c))
        out = out.join(known, F.col(c) == F.col("__value"), "left").drop("__value")
    indices = [F.coalesce(INDEX_PREFIX + c, F.lit(float(sizes[c]))).alias(c, metadata={
        "ml_attr": {"type": "nominal", "name": c, "num_vals": sizes[c] + 1}}) for c in columns]
    return out.select(*[c for c in df.columns if c not in columns], *indices)


def index_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Index ``columns`` with vocabularies learned from the rows of ``df`` itself."""
    vocabulary = stored_vocabulary(df, columns)
    return apply_vocabulary(df, vocabulary, vocabulary_sizes(vocabulary, columns), columns)


def index_column(df: DataFrame, column: str) -> DataFrame:
    """Replace one column by frequency-rank indices learned from the same rows."""
    return index_columns(df, [column])


def index_categoricals(df: DataFrame) -> DataFrame:
    """Index the nine category columns, each vocabulary learned from the same rows."""
    return index_columns(df, S.CATEGORY_COLUMNS)
