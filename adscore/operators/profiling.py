"""Data-quality and drift profiles of the impression and request logs.

All profiles are grouped aggregations (map-side partial aggregation first, so a hot
key such as a publisher holding a third of the rows costs one partial row per task)
or joins between aggregated, vocabulary-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adscore import schema as S
from adscore.functions import columns as C
from adscore.operators import vocabulary as V


def null_profile(df: DataFrame) -> DataFrame:
    """(column, nulls, empties, nans, null_text) for every column, from one pass."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_text = isinstance(f.dataType, T.StringType)
        empty = (c == "") if is_text else (F.size(c) == 0) if isinstance(f.dataType, T.ArrayType) else None
        nan = F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else None
        aggs += [F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
                 (F.count_if(empty) if empty is not None else F.lit(0).cast("long")).alias(f"{f.name}__empties"),
                 (F.count_if(nan) if nan is not None else F.lit(0).cast("long")).alias(f"{f.name}__nans"),
                 (F.count_if(c == "null") if is_text else F.lit(0).cast("long")).alias(f"{f.name}__null_text")]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f.name).alias("column"),
                                 *[F.col(f"{f.name}__{m}").alias(m)
                                   for m in ("nulls", "empties", "nans", "null_text")])
                        for f in df.schema.fields])
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def os_spelling_audit(df: DataFrame) -> DataFrame:
    """Each raw OS spelling (NULL included) with its normalised name, rows and clicks."""
    return df.groupBy(F.col(S.OS).alias("raw_os")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(S.LABEL)).alias("clicks")
    ).select("raw_os", C.normalize_os(C.fill_text("raw_os")).alias("os"), "rows", "clicks")


def dedup_exact_rows(df: DataFrame) -> DataFrame:
    """One row per distinct full row with the number of copies.

    NULL equals NULL and NaN equals NaN in Spark grouping, arrays compare element by
    element, strings exactly.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_impressions(df: DataFrame) -> DataFrame:
    """Impression ids in two or more rows: rows, distinct versions, label conflict and
    first and last time.

    Exact copies are collapsed first, so an id repeated millions of times with one
    version shrinks to a single row before the per-id aggregation.
    """
    versions = dedup_exact_rows(df).where(F.col(S.IMPID).isNotNull())
    label = F.col(S.LABEL)
    out = versions.groupBy(S.IMPID).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        (F.coalesce(F.bool_or(label), F.lit(False))
         & F.coalesce(F.bool_or(~label), F.lit(False))).alias("label_conflict"),
        F.min(S.TIMESTAMP).alias("first_timestamp"),
        F.max(S.TIMESTAMP).alias("last_timestamp"))
    return out.where(F.col("rows") >= 2)


def city_spelling_variants(df: DataFrame) -> DataFrame:
    """Cities spelled several ways that differ only in case or surrounding white space."""
    spellings = (df.where(F.col(S.CITY).isNotNull())
                 .groupBy(F.lower(C.trim_space(S.CITY)).alias("folded"), F.col(S.CITY))
                 .agg(F.count(F.lit(1)).alias("rows")))
    return (spellings.groupBy("folded").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("rows").alias("rows"),
        F.min_by(S.CITY, F.struct(-F.col("rows"), F.col(S.CITY))).alias("top_spelling"))
        .where(F.col("spellings") >= 2))


def new_users(requests: DataFrame, impressions: DataFrame) -> DataFrame:
    """Request users never seen in the impression log, with request count and first time.

    Both sides are reduced to one row per user before the anti-join.
    """
    per_user = (requests.where(F.col(S.USER).isNotNull()).groupBy(S.USER)
                .agg(F.count(F.lit(1)).alias("requests"),
                     F.min(S.TIMESTAMP).alias("first_timestamp")))
    known = impressions.where(F.col(S.USER).isNotNull()).select(S.USER).distinct()
    return per_user.join(known, S.USER, "left_anti")


def request_value_counts(requests: DataFrame,
                         columns: list[str] = S.CATEGORY_COLUMNS) -> DataFrame:
    """(column, value, requests, first_timestamp) over cleaned request rows."""
    return (V.long_values(requests, columns, extra=[S.TIMESTAMP])
            .groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.min(S.TIMESTAMP).alias("first_timestamp")))


def unseen_categories(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Request (column, value) pairs absent from the training vocabularies."""
    return request_value_counts(requests).join(
        vocabulary.select("column", "value"), ["column", "value"], "left_anti")


def index_drift(requests: DataFrame, vocabulary: DataFrame,
                columns: list[str] = S.CATEGORY_COLUMNS) -> DataFrame:
    """Per column: request values, and their rows, whose index would change if the
    vocabulary were relearned on the requests instead of reused from training."""
    relearned = V.learn_vocabulary(requests, columns)
    sizes = vocabulary.groupBy("column").agg(F.count(F.lit(1)).cast("double").alias("_size"))
    saved = vocabulary.select("column", "value", F.col("index").alias("_saved"))
    joined = (relearned.join(saved, ["column", "value"], "left")
              .join(sizes, "column", "left")
              .withColumn("_changed", F.coalesce("_saved", F.coalesce("_size", F.lit(0.0)))
                          != F.col("index")))
    return joined.groupBy("column").agg(
        F.count_if("_changed").alias("values_changed"),
        F.coalesce(F.sum(F.when(F.col("_changed"), F.col("rows"))), F.lit(0)).cast("long")
        .alias("rows_changed"),
        F.sum("rows").cast("long").alias("rows"))


def value_shares(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """(column, value, <name>): each non-NULL value's share of all rows of ``df``.

    Counted in one pass: every column's counts, NULL included, sum to the row count,
    so the totals come from the same aggregation (one row per column) instead of a
    separate count of the table.
    """
    counts = (V.long_values(df, columns).groupBy("column", "value")
              .agg(F.count(F.lit(1)).alias("rows")))
    totals = counts.groupBy("column").agg(F.sum("rows").alias("_total"))
    # one row per category column, so the broadcast side is bounded by the column list
    return (counts.where(F.col("value").isNotNull()).join(F.broadcast(totals), "column")
            .select("column", "value", (F.col("rows") / F.col("_total")).alias(name)))


def category_share_shift(train: DataFrame, requests: DataFrame,
                         columns: list[str] = S.CATEGORY_COLUMNS) -> DataFrame:
    """Each value's share of training rows against its share of request rows."""
    t = value_shares(train, columns, "train_share")
    r = value_shares(requests, columns, "request_share")
    both = t.join(r, ["column", "value"], "full_outer").fillna(
        0.0, subset=["train_share", "request_share"])
    return both.select("column", "value", "train_share", "request_share",
                       (F.col("request_share") - F.col("train_share")).alias("shift"))
