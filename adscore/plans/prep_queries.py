"""Preparation queries over the impression and request logs.

Each ``name(spark, tables_dir)`` function reads the tables it needs from
``tables_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL (DuckDB dialect, tables as views under their names); the tests
compare each query with its SQL.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscore import schema as S
from adscore.functions import columns as C
from adscore.operators import cleaning
from adscore.operators import vocabulary as V
from adscore.operators import features as FE
from adscore.operators.features import FEATURES, train_part, with_split
from adscore.operators.history import user_history
from adscore.plans.model import clean_scoring_rows, clean_training_rows
from adscore.sources.storage import read_table

# ---------------------------------------------------------------------------
# SQL fragments shared by the reference SQL below.

_IMP_COLS = ", ".join(f'"{c}"' for c in S.IMPRESSION_COLUMNS)

_OS_SQL = """CASE
  WHEN {c} IN ('android', 'Android') THEN 'android'
  WHEN {c} IN ('iOS', 'ios') THEN 'iOS'
  WHEN {c} IN ('Windows Phone OS', 'WindowsPhone', 'Windows Mobile OS', 'WindowsMobile') THEN 'windows phone'
  WHEN {c} = 'null' THEN 'null'
  WHEN {c} IN ('other', 'Unknown') THEN 'unknown'
  WHEN {c} IN ('blackberry', 'Rim') THEN 'blackberry'
  WHEN {c} = 'WebOS' THEN 'webOS'
  WHEN {c} = 'Symbian' THEN 'symbian'
  WHEN {c} = 'Bada' THEN 'bada'
  WHEN {c} = 'windows' THEN 'windows'
  ELSE 'unknown' END"""

_INTEREST_SQL = """CASE WHEN {c} IS NULL OR ({c} <> '' AND replace({c}, ',', '') = '') THEN 'null'
  ELSE split_part({c}, ',', 1) END"""

_SIZE_TEXT_SQL = """CASE WHEN size IS NULL THEN NULL ELSE
  '[' || array_to_string(list_transform(size, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), '{sep}') || ']' END"""

_SPLIT_BUCKET_SQL = "CAST('0x' || substr(md5('42:' || coalesce(impid, '')), 1, 8) AS BIGINT)"


def _select_impressions(**replace: str) -> str:
    cols = [replace.get(c, f'"{c}"') + (f' AS "{c}"' if c in replace else "")
            for c in S.IMPRESSION_COLUMNS]
    return "SELECT " + ", ".join(cols) + " FROM impressions"


def _filled(c: str) -> str:
    return f"coalesce(\"{c}\", 'null')"


_FILLED_BIDFLOOR = "CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN 0.0 ELSE bidfloor END"

# Cleaned impressions (training fills, OS mapping, first interest); used by later SQL.
_CLEAN_TRAIN_CTE = "clean AS (SELECT impid, " + ", ".join(
    [f"{_filled(c)} AS \"{c}\"" for c in S.CATEGORY_COLUMNS if c not in (S.OS, S.INTERESTS)]
    + [f"{_OS_SQL.format(c=_filled(S.OS))} AS os",
       f"{_INTEREST_SQL.format(c='interests')} AS interests",
       f"{_FILLED_BIDFLOOR} AS bidfloor",
       "coalesce(label, false) AS label", "size", "\"timestamp\"",
       f"{_filled(S.USER)} AS \"user\""]) + " FROM impressions)"

_CLEAN_REQUESTS_CTE = "rclean AS (SELECT impid, " + ", ".join(
    [f"{_filled(c)} AS \"{c}\"" for c in S.CATEGORY_COLUMNS if c not in (S.OS, S.INTERESTS)]
    + [f"{_OS_SQL.format(c=_filled(S.OS))} AS os",
       f"{_INTEREST_SQL.format(c='interests')} AS interests",
       f"{_FILLED_BIDFLOOR} AS bidfloor", "size", "\"timestamp\"",
       f"{_filled(S.USER)} AS \"user\""]) + " FROM bid_requests)"

_TRAIN_FILTER = f"{_SPLIT_BUCKET_SQL} % 100 < 70"

_LONG_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", \"{c}\" AS value, \"timestamp\" FROM {{src}}"
    for c in S.CATEGORY_COLUMNS)

_VOCAB_CTES = (
    _CLEAN_TRAIN_CTE + ", train AS (SELECT * FROM clean WHERE " + _TRAIN_FILTER + "), "
    "tlong AS (" + _LONG_UNION.format(src="train") + "), "
    "vocab AS (SELECT \"column\", value, count(*) AS \"rows\", "
    "CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS \"index\" "
    "FROM tlong GROUP BY \"column\", value)")

# ---------------------------------------------------------------------------
# Column operators on the impression log.


def _impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "impressions")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bid_requests")


def drop_impression_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression rows without their id, as the features are built."""
    return cleaning.drop_impression_id(_impressions(spark, tables_dir))


DROP_IMPRESSION_ID_SQL = "SELECT " + ", ".join(
    f'"{c}"' for c in S.IMPRESSION_COLUMNS if c != S.IMPID) + " FROM impressions"


def drop_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression rows without their time."""
    return cleaning.drop_timestamp(_impressions(spark, tables_dir))


DROP_TIMESTAMP_SQL = "SELECT " + ", ".join(
    f'"{c}"' for c in S.IMPRESSION_COLUMNS if c != S.TIMESTAMP) + " FROM impressions"


def fill_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """city with NULL replaced by the string 'null'."""
    return cleaning.fill_string(_impressions(spark, tables_dir), S.CITY, S.TEXT_FILL)


FILL_STRING_SQL = _select_impressions(city="coalesce(city, 'null')")


def fill_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bidfloor with NULL and NaN replaced by 0.0."""
    return cleaning.fill_double(_impressions(spark, tables_dir), S.BIDFLOOR, 0.0)


FILL_DOUBLE_SQL = _select_impressions(bidfloor=_FILLED_BIDFLOOR)


def fill_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """label with NULL replaced by false."""
    return cleaning.fill_boolean(_impressions(spark, tables_dir), S.LABEL, False)


FILL_BOOLEAN_SQL = _select_impressions(label="coalesce(label, false)")


def fill_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All training fills, then the OS mapping."""
    return cleaning.fill_training(_impressions(spark, tables_dir))


FILL_TRAINING_SQL = _select_impressions(
    **{c: _filled(c) for c in S.FILLED_TEXT_COLUMNS if c != S.OS},
    os=_OS_SQL.format(c=_filled(S.OS)), bidfloor=_FILLED_BIDFLOOR,
    label="coalesce(label, false)")


def fill_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scoring fills on bid requests, then the OS mapping."""
    return cleaning.fill_scoring(_requests(spark, tables_dir))


FILL_SCORING_SQL = "SELECT " + ", ".join(
    (f"{_OS_SQL.format(c=_filled(S.OS))} AS os" if c == S.OS else
     f"{_filled(c)} AS \"{c}\"" if c in S.FILLED_TEXT_COLUMNS else
     f"{_FILLED_BIDFLOOR} AS bidfloor" if c == S.BIDFLOOR else f'"{c}"')
    for c in S.REQUEST_COLUMNS) + " FROM bid_requests"


def normalize_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OS spellings mapped onto ten names."""
    return cleaning.normalize_os(_impressions(spark, tables_dir))


NORMALIZE_OS_SQL = _select_impressions(os=_OS_SQL.format(c="os"))


def primary_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """interests cut to the first code."""
    return cleaning.primary_interest(_impressions(spark, tables_dir))


PRIMARY_INTEREST_SQL = _select_impressions(interests=_INTEREST_SQL.format(c="interests"))


def label_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """label as 0/1 integer."""
    return cleaning.label_to_int(_impressions(spark, tables_dir))


LABEL_TO_INT_SQL = _select_impressions(label="CAST(label AS INTEGER)")


def size_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """size rendered as '[320, 50]'."""
    return cleaning.size_to_string(_impressions(spark, tables_dir))


SIZE_TO_STRING_SQL = _select_impressions(size=_SIZE_TEXT_SQL.format(sep=", "))


def array_to_compact_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """size rendered as '[320,50]'."""
    return cleaning.array_to_compact_string(_impressions(spark, tables_dir))


ARRAY_TO_COMPACT_STRING_SQL = _select_impressions(size=_SIZE_TEXT_SQL.format(sep=","))


def prediction_to_bool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction-to-boolean rule shown on bidfloor: flag is true exactly for 1.0."""
    df = _impressions(spark, tables_dir)
    return df.select(S.IMPID, S.BIDFLOOR, C.prediction_to_bool(S.BIDFLOOR).alias("flag"))


PREDICTION_TO_BOOL_SQL = ("SELECT impid, bidfloor, "
                          "CASE WHEN bidfloor IS NULL THEN NULL ELSE bidfloor = 1.0 "
                          "AND NOT isnan(bidfloor) END AS flag FROM impressions")

# ---------------------------------------------------------------------------
# Indexing, features and the split.


def index_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """publisher of filled impressions replaced by its frequency rank (moved last)."""
    return V.index_column(cleaning.fill_training(_impressions(spark, tables_dir)), S.PUBLISHER)


INDEX_COLUMN_SQL = (
    "WITH f AS (" + FILL_TRAINING_SQL + "), "
    "v AS (SELECT publisher, CAST(row_number() OVER (ORDER BY count(*) DESC, publisher) - 1 AS DOUBLE) AS idx "
    "FROM f GROUP BY publisher) "
    "SELECT " + ", ".join(f'f."{c}"' for c in S.IMPRESSION_COLUMNS if c != S.PUBLISHER)
    + ", v.idx AS publisher FROM f JOIN v USING (publisher)")


def _prepared_for_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.primary_interest(cleaning.fill_training(_impressions(spark, tables_dir)))


def index_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine category columns of prepared impressions as frequency ranks."""
    df = _prepared_for_index(spark, tables_dir)
    return V.index_categoricals(df).select(
        S.IMPID, S.BIDFLOOR, S.LABEL, S.SIZE, S.TIMESTAMP, S.USER, *S.CATEGORY_COLUMNS)


def _all_rows_vocab_sql(src: str) -> str:
    return ("long AS (" + _LONG_UNION.format(src=src) + "), "
            "vocab AS (SELECT \"column\", value, "
            "CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS \"index\" "
            "FROM long GROUP BY \"column\", value)")


def _indexed_select(src: str, lead: list[str], extra: str = "") -> str:
    joins = " ".join(
        f"JOIN vocab v{i} ON v{i}.\"column\" = '{c}' AND v{i}.value = {src}.\"{c}\""
        for i, c in enumerate(S.CATEGORY_COLUMNS))
    idx = ", ".join(f"v{i}.\"index\" AS \"{c}\"" for i, c in enumerate(S.CATEGORY_COLUMNS))
    return ("SELECT " + ", ".join(f'{src}."{c}"' if not c.startswith("CAST") else c for c in lead)
            + ", " + idx + extra + f" FROM {src} " + joins)


INDEX_CATEGORICALS_SQL = (
    "WITH " + _CLEAN_TRAIN_CTE + ", " + _all_rows_vocab_sql("clean") + " "
    + _indexed_select("clean", ["impid", "bidfloor", "label", "size", "timestamp", "user"]))

_FEATURE_SQL = (", [v0.\"index\", clean.bidfloor, v2.\"index\", v3.\"index\", v5.\"index\", "
                "v7.\"index\"] AS features")

ASSEMBLE_FEATURES_SQL = (
    "WITH " + _CLEAN_TRAIN_CTE + ", " + _all_rows_vocab_sql("clean") + " "
    + _indexed_select("clean", ["impid", "bidfloor", "label", "size", "timestamp", "user"],
                      _FEATURE_SQL))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed impressions with the six-number feature vector as an array of doubles."""
    indexed = index_categoricals(spark, tables_dir)
    return assemble_features_array(indexed)


def assemble_features_array(indexed: DataFrame) -> DataFrame:
    return FE.assemble_features(indexed).withColumn(FEATURES, vector_to_array(F.col(FEATURES)))


def prepare_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw impressions to model-ready rows, vocabularies learned from all input rows."""
    df = cleaning.drop_impression_id(clean_training_rows(_impressions(spark, tables_dir)))
    indexed = V.index_categoricals(df)
    return assemble_features_array(indexed).select(
        S.BIDFLOOR, S.LABEL, S.SIZE, S.TIMESTAMP, S.USER, *S.CATEGORY_COLUMNS, FEATURES)


PREPARE_TRAINING_SQL = (
    "WITH " + _CLEAN_TRAIN_CTE + ", " + _all_rows_vocab_sql("clean") + " "
    + _indexed_select("clean", ["bidfloor", "CAST(clean.label AS INTEGER) AS label", "size",
                                "timestamp", "user"], _FEATURE_SQL))


def training_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(column, value, rows, index) learned on the training part of impressions."""
    cleaned = clean_training_rows(_impressions(spark, tables_dir))
    return V.learn_vocabulary(train_part(cleaned), S.CATEGORY_COLUMNS)


def prepare_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid requests to model-ready rows with the training vocabularies (never relearned)."""
    vocab = V.stored_vocabulary(train_part(clean_training_rows(_impressions(spark, tables_dir))))
    df = cleaning.drop_impression_id(clean_scoring_rows(_requests(spark, tables_dir)))
    indexed = V.apply_vocabulary(df, vocab, V.vocabulary_sizes(vocab))
    return assemble_features_array(indexed).select(S.BIDFLOOR, S.SIZE, S.TIMESTAMP, S.USER, *S.CATEGORY_COLUMNS, FEATURES)


_SAVED_INDEX_JOINS = " ".join(
    f"LEFT JOIN vocab v{i} ON v{i}.\"column\" = '{c}' AND v{i}.value = rclean.\"{c}\""
    for i, c in enumerate(S.CATEGORY_COLUMNS))
_SAVED_INDEX_COLS = ", ".join(
    f"coalesce(v{i}.\"index\", (SELECT CAST(count(*) AS DOUBLE) FROM vocab WHERE \"column\" = '{c}')) AS \"{c}\""
    for i, c in enumerate(S.CATEGORY_COLUMNS))

PREPARE_SCORING_SQL = (
    "WITH " + _VOCAB_CTES + ", " + _CLEAN_REQUESTS_CTE + ", "
    "idx AS (SELECT rclean.bidfloor, rclean.size, rclean.\"timestamp\", rclean.\"user\", "
    + _SAVED_INDEX_COLS + " FROM rclean " + _SAVED_INDEX_JOINS + ") "
    "SELECT *, [appOrSite, bidfloor, exchange, media, os, \"type\"] AS features FROM idx")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions tagged 'train' (about 70%) or 'test' by a seeded hash of impid."""
    return with_split(_impressions(spark, tables_dir))


TRAIN_TEST_SPLIT_SQL = ("SELECT " + _IMP_COLS + ", CASE WHEN " + _TRAIN_FILTER
                        + " THEN 'train' ELSE 'test' END AS split FROM impressions")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, clicks, non-clicks, unlabelled rows and distinct impressions per side."""
    df = with_split(_impressions(spark, tables_dir))
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(S.LABEL)).alias("clicks"),
        F.count_if(~F.col(S.LABEL)).alias("non_clicks"),
        F.count_if(F.col(S.LABEL).isNull()).alias("unlabelled"),
        F.count_distinct(S.IMPID).alias("impressions"))


SPLIT_SUMMARY_SQL = (
    "WITH s AS (" + TRAIN_TEST_SPLIT_SQL + ") SELECT split, count(*) AS \"rows\", "
    "count(*) FILTER (WHERE label) AS clicks, count(*) FILTER (WHERE NOT label) AS non_clicks, "
    "count(*) FILTER (WHERE label IS NULL) AS unlabelled, count(DISTINCT impid) AS impressions "
    "FROM s GROUP BY split")


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned vocabularies of the training part: values, row counts and indices."""
    return training_vocabulary(spark, tables_dir).select("column", "value", "rows", "index")


CATEGORY_VOCABULARY_SQL = "WITH " + _VOCAB_CTES + " SELECT \"column\", value, \"rows\", \"index\" FROM vocab"


def vocabulary_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values per category column of the training part, plus the bin count."""
    vocab = training_vocabulary(spark, tables_dir)
    sizes = vocab.groupBy("column").agg(F.count(F.lit(1)).alias("size")).withColumn(
        "is_feature", F.col("column").isin(*S.CATEGORICAL_FEATURES))
    bins = sizes.where("is_feature").agg(
        F.greatest(F.lit(32), F.max("size") + 1).cast("bigint").alias("size")).select(
        F.lit("bins").alias("column"), "size", F.lit(False).alias("is_feature"))
    return sizes.unionByName(bins)


VOCABULARY_SIZES_SQL = (
    "WITH " + _VOCAB_CTES + ", sizes AS (SELECT \"column\", count(*) AS size, "
    "\"column\" IN ('appOrSite', 'exchange', 'media', 'os', 'type') AS is_feature "
    "FROM vocab GROUP BY \"column\") "
    "SELECT * FROM sizes UNION ALL SELECT 'bins', greatest(32, max(size) + 1), false "
    "FROM sizes WHERE is_feature")


def user_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier impressions and clicks of its user, for every impression and bid request."""
    return user_history(read_table(spark, tables_dir, "impressions"), read_table(spark, tables_dir, "bid_requests"))


USER_HISTORY_FEATURES_SQL = """
WITH events AS (
  SELECT 'impressions' AS source, impid, "user", "timestamp", 1 AS shown, coalesce(label, false)::INT AS clicked FROM impressions
  UNION ALL SELECT 'bid_requests', impid, "user", "timestamp", 0, 0 FROM bid_requests),
timed AS (SELECT *, CASE WHEN "timestamp" >= 100000000000 THEN "timestamp" // 1000 ELSE "timestamp" END AS second FROM events)
SELECT source, impid, "user", "timestamp",
  CASE WHEN "user" IS NULL OR second IS NULL THEN 0 ELSE coalesce(sum(shown) OVER earlier, 0) END::BIGINT AS seen,
  CASE WHEN "user" IS NULL OR second IS NULL THEN 0 ELSE coalesce(sum(clicked) OVER earlier, 0) END::BIGINT AS clicks,
  CASE WHEN "user" IS NOT NULL AND second IS NOT NULL THEN max(CASE WHEN shown = 1 THEN second END) OVER earlier END AS last_seen
FROM timed WINDOW earlier AS (PARTITION BY "user" ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
