"""Analysis, profiling, drift and sketch queries over the impression and request logs.

Each ``name(spark, tables_dir)`` function reads its tables from ``tables_dir``. The
``*_SQL`` constants state exact results in DuckDB SQL; the tests compare the
queries with them. Approximate queries are tested against their error bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscore import schema as S
from adscore.operators import analytics as A
from adscore.operators import profiling as P
from adscore.operators import sketches as K
from adscore.operators.features import train_part
from adscore.plans import prep_queries as prep
from adscore.plans.model import clean_scoring_rows, clean_training_rows
from adscore.sources.storage import read_table


def _impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "impressions")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bid_requests")


def _category_view(df: DataFrame) -> DataFrame:
    """Category columns filled with 'null', OS normalised, interests cut; label untouched."""
    from adscore.functions import columns as C
    repl = {c: C.fill_text(c) for c in S.CATEGORY_COLUMNS}
    repl[S.OS] = C.normalize_os(C.fill_text(S.OS))
    repl[S.INTERESTS] = C.primary_interest(S.INTERESTS)
    return df.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in df.columns])


_RATE = ("count(*) AS \"rows\", count(label) AS labelled, count(*) FILTER (WHERE label) AS clicks, "
         "CASE WHEN count(label) > 0 THEN (count(*) FILTER (WHERE label)) / count(label) END AS click_rate")
_RATE_NO_RATIO = ("count(*) AS \"rows\", count(label) AS labelled, "
                  "count(*) FILTER (WHERE label) AS clicks")
_SECS = ("CASE WHEN \"timestamp\" >= 100000000000 THEN CAST(floor(\"timestamp\" / 1000) AS BIGINT) "
         "ELSE \"timestamp\" END")

# ---------------------------------------------------------------------------
# Profiles.


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, empty, NaN and 'null'-text counts per column of the impression log."""
    return P.null_profile(_impressions(spark, tables_dir))


def _null_profile_part(name: str, dtype: str) -> str:
    empties = (f"count(*) FILTER (WHERE \"{name}\" = '')" if dtype == "string" else
               f"count(*) FILTER (WHERE len(\"{name}\") = 0)" if dtype == "array" else "0")
    nans = f"count(*) FILTER (WHERE isnan(\"{name}\"))" if dtype == "double" else "0"
    text = f"count(*) FILTER (WHERE \"{name}\" = 'null')" if dtype == "string" else "0"
    return (f"SELECT '{name}' AS \"column\", count(*) FILTER (WHERE \"{name}\" IS NULL) AS nulls, "
            f"{empties} AS empties, {nans} AS nans, {text} AS null_text FROM impressions")


NULL_PROFILE_SQL = " UNION ALL ".join(
    _null_profile_part(n, "string" if t.typeName() == "string" else
                       "array" if t.typeName() == "array" else
                       "double" if t.typeName() == "double" else "other")
    for n, t in S.IMPRESSION_FIELDS)


def os_spelling_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw OS spelling with its normalised name, rows and clicks."""
    return P.os_spelling_audit(_impressions(spark, tables_dir))


OS_SPELLING_AUDIT_SQL = (
    "SELECT os AS raw_os, " + prep._OS_SQL.format(c="coalesce(os, 'null')") + " AS os, "
    "count(*) AS \"rows\", count(*) FILTER (WHERE label) AS clicks FROM impressions GROUP BY 1")


def dedup_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct impression rows with their number of copies."""
    return P.dedup_exact_rows(_impressions(spark, tables_dir))


_ALL = ", ".join(f'"{c}"' for c in S.IMPRESSION_COLUMNS)
DEDUP_EXACT_ROWS_SQL = f"SELECT {_ALL}, count(*) AS copies FROM impressions GROUP BY ALL"


def duplicate_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression ids logged more than once and whether their copies agree."""
    return P.duplicate_impressions(_impressions(spark, tables_dir))


DUPLICATE_IMPRESSIONS_SQL = (
    f"WITH d AS ({DEDUP_EXACT_ROWS_SQL}) SELECT impid, sum(copies) AS \"rows\", count(*) AS versions, "
    "coalesce(bool_or(label), false) AND coalesce(bool_or(NOT label), false) AS label_conflict, "
    "min(\"timestamp\") AS first_timestamp, max(\"timestamp\") AS last_timestamp "
    "FROM d WHERE impid IS NOT NULL GROUP BY impid HAVING sum(copies) >= 2")


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities logged under spellings differing only in case or surrounding white space."""
    return P.city_spelling_variants(_impressions(spark, tables_dir))


CITY_SPELLING_VARIANTS_SQL = (
    "WITH s AS (SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS folded, city, count(*) AS n "
    "FROM impressions WHERE city IS NOT NULL GROUP BY 1, 2) "
    "SELECT folded, count(*) AS spellings, sum(n) AS \"rows\", first(city ORDER BY n DESC, city) AS top_spelling "
    "FROM s GROUP BY folded HAVING count(*) >= 2")


def new_users_in_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request users never seen in the impression log."""
    return P.new_users(_requests(spark, tables_dir), _impressions(spark, tables_dir))


NEW_USERS_IN_REQUESTS_SQL = (
    "SELECT \"user\", count(*) AS requests, min(\"timestamp\") AS first_timestamp FROM bid_requests "
    "WHERE \"user\" IS NOT NULL AND \"user\" NOT IN (SELECT \"user\" FROM impressions WHERE \"user\" IS NOT NULL) "
    "GROUP BY \"user\"")

# ---------------------------------------------------------------------------
# Vocabulary drift between training and scoring.


def _train_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.training_vocabulary(spark, tables_dir)


def unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request category values absent from the training vocabularies."""
    requests = clean_scoring_rows(_requests(spark, tables_dir))
    return P.unseen_categories(requests, _train_vocab(spark, tables_dir))


UNSEEN_CATEGORIES_SQL = (
    "WITH " + prep._VOCAB_CTES + ", " + prep._CLEAN_REQUESTS_CTE + ", "
    "rlong AS (" + prep._LONG_UNION.format(src="rclean") + ") "
    "SELECT \"column\", value, count(*) AS requests, min(\"timestamp\") AS first_timestamp "
    "FROM rlong WHERE NOT EXISTS (SELECT 1 FROM vocab v WHERE v.\"column\" = rlong.\"column\" "
    "AND v.value = rlong.value) GROUP BY \"column\", value")


def index_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: request values and rows whose index would change if relearned."""
    requests = clean_scoring_rows(_requests(spark, tables_dir))
    return P.index_drift(requests, _train_vocab(spark, tables_dir))


INDEX_DRIFT_SQL = (
    "WITH " + prep._VOCAB_CTES + ", " + prep._CLEAN_REQUESTS_CTE + ", "
    "rlong AS (" + prep._LONG_UNION.format(src="rclean") + "), "
    "rvocab AS (SELECT \"column\", value, count(*) AS n, "
    "row_number() OVER (PARTITION BY \"column\" ORDER BY count(*) DESC, value) - 1 AS relearned "
    "FROM rlong GROUP BY \"column\", value), "
    "sizes AS (SELECT \"column\", count(*) AS size FROM vocab GROUP BY \"column\"), "
    "j AS (SELECT r.\"column\", r.n, coalesce(v.\"index\", s.size) <> r.relearned AS changed "
    "FROM rvocab r LEFT JOIN vocab v ON v.\"column\" = r.\"column\" AND v.value = r.value "
    "LEFT JOIN sizes s ON s.\"column\" = r.\"column\") "
    "SELECT \"column\", count(*) FILTER (WHERE changed) AS values_changed, "
    "coalesce(sum(n) FILTER (WHERE changed), 0) AS rows_changed, sum(n) AS \"rows\" FROM j GROUP BY \"column\"")


def category_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category value's share of training rows against its share of requests."""
    train = train_part(clean_training_rows(_impressions(spark, tables_dir)))
    requests = clean_scoring_rows(_requests(spark, tables_dir))
    return P.category_share_shift(train, requests)


CATEGORY_SHARE_SHIFT_SQL = (
    "WITH " + prep._VOCAB_CTES + ", " + prep._CLEAN_REQUESTS_CTE + ", "
    "rlong AS (" + prep._LONG_UNION.format(src="rclean") + "), "
    "t AS (SELECT \"column\", value, count(*) / (SELECT count(*) FROM train) AS train_share "
    "FROM tlong GROUP BY 1, 2), "
    "r AS (SELECT \"column\", value, count(*) / (SELECT count(*) FROM rclean) AS request_share "
    "FROM rlong GROUP BY 1, 2) "
    "SELECT coalesce(t.\"column\", r.\"column\") AS \"column\", coalesce(t.value, r.value) AS value, "
    "coalesce(train_share, 0.0) AS train_share, coalesce(request_share, 0.0) AS request_share, "
    "coalesce(request_share, 0.0) - coalesce(train_share, 0.0) AS shift "
    "FROM t FULL OUTER JOIN r ON t.\"column\" = r.\"column\" AND t.value = r.value")

# ---------------------------------------------------------------------------
# Click-rate and traffic analyses.


def label_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate per value of each category column."""
    return A.label_rate_by_category(_category_view(_impressions(spark, tables_dir)))


LABEL_RATE_BY_CATEGORY_SQL = (
    "WITH c AS (SELECT " + ", ".join(
        [f"coalesce(\"{c}\", 'null') AS \"{c}\"" for c in S.CATEGORY_COLUMNS
         if c not in (S.OS, S.INTERESTS)]
        + [prep._OS_SQL.format(c="coalesce(os, 'null')") + " AS os",
           prep._INTEREST_SQL.format(c="interests") + " AS interests", "label", "\"timestamp\""])
    + " FROM impressions), long AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", \"{c}\" AS value, label FROM c" for c in S.CATEGORY_COLUMNS)
    + f") SELECT \"column\", value, {_RATE} FROM long GROUP BY \"column\", value")


def label_rate_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate per ad slot size."""
    return A.label_rate_by_size(_impressions(spark, tables_dir))


LABEL_RATE_BY_SIZE_SQL = (
    "SELECT " + prep._SIZE_TEXT_SQL.format(sep=", ") + f" AS size, {_RATE} FROM impressions GROUP BY 1")


def bidfloor_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor-price summary per ad exchange."""
    return A.bidfloor_by_exchange(_impressions(spark, tables_dir))


BIDFLOOR_BY_EXCHANGE_SQL = (
    "SELECT exchange, count(*) AS \"rows\", count(*) FILTER (WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor)) AS priced, "
    "min(bidfloor) FILTER (WHERE NOT isnan(bidfloor)) AS min_floor, "
    "max(bidfloor) FILTER (WHERE NOT isnan(bidfloor)) AS max_floor, "
    "avg(bidfloor) FILTER (WHERE NOT isnan(bidfloor)) AS mean_floor FROM impressions GROUP BY exchange")


def top_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 publishers with the most impressions."""
    return A.top_publishers(_impressions(spark, tables_dir))


TOP_PUBLISHERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, publisher) AS INTEGER) AS rank, publisher, "
    "count(*) AS \"rows\", count(*) FILTER (WHERE label) AS clicks, "
    "count(*) / (SELECT count(*) FROM impressions) AS share FROM impressions "
    "WHERE publisher IS NOT NULL GROUP BY publisher ORDER BY rank LIMIT 20")


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity summary."""
    return A.user_activity(_impressions(spark, tables_dir))


USER_ACTIVITY_SQL = (
    f"SELECT \"user\", count(*) AS \"rows\", count(*) FILTER (WHERE label) AS clicks, "
    f"count(DISTINCT publisher) AS publishers, min({_SECS}) AS first_seen, max({_SECS}) AS last_seen "
    f"FROM impressions WHERE \"user\" IS NOT NULL GROUP BY \"user\"")


def hourly_label_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions and clicks per UTC hour."""
    return A.hourly_label_rate(_impressions(spark, tables_dir))


HOURLY_LABEL_RATE_SQL = (
    f"SELECT CAST(floor(({_SECS}) / 3600) * 3600 AS BIGINT) AS hour_start, {_RATE_NO_RATIO} "
    "FROM impressions WHERE \"timestamp\" IS NOT NULL GROUP BY 1")


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, clicks and click rate by UTC hour of day."""
    return A.hour_of_day_profile(_impressions(spark, tables_dir))


HOUR_OF_DAY_PROFILE_SQL = (
    f"SELECT CAST(floor(({_SECS}) / 3600) % 24 AS INTEGER) AS hour, {_RATE} "
    "FROM impressions WHERE \"timestamp\" IS NOT NULL GROUP BY 1")


def publisher_daily_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily impressions per publisher with a trailing seven-day total."""
    return A.publisher_daily_rolling(_impressions(spark, tables_dir))


PUBLISHER_DAILY_ROLLING_SQL = (
    f"WITH d AS (SELECT publisher, CAST(to_timestamp({_SECS}) AT TIME ZONE 'UTC' AS DATE) AS day, "
    "count(*) AS \"rows\" FROM impressions WHERE publisher IS NOT NULL AND \"timestamp\" IS NOT NULL "
    "GROUP BY 1, 2) SELECT publisher, day, \"rows\", sum(\"rows\") OVER (PARTITION BY publisher "
    "ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rows_7d FROM d")


def interest_code_click_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate per interest code over full interest lists."""
    return A.interest_code_click_rate(_impressions(spark, tables_dir))


INTEREST_CODE_CLICK_RATE_SQL = (
    "WITH p AS (SELECT row_number() OVER () AS rid, label, interests FROM impressions "
    "WHERE interests IS NOT NULL), "
    "pieces AS (SELECT rid, label, unnest(string_split(interests, ',')) AS piece FROM p), "
    "codes AS (SELECT DISTINCT rid, label, regexp_replace(piece, '^\\s+|\\s+$', '', 'g') AS code "
    "FROM pieces) "
    f"SELECT code, {_RATE} FROM codes WHERE code <> '' GROUP BY code")

# ---------------------------------------------------------------------------
# Approximate answers.


def approx_distinct_users_by_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and estimated distinct users per publisher."""
    return K.approx_distinct_users(_impressions(spark, tables_dir))


def approx_bidfloor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile floor per exchange."""
    return K.approx_floor_quantiles(_impressions(spark, tables_dir))


def heavy_hitter_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least half a percent of all impressions."""
    return K.heavy_hitters(_impressions(spark, tables_dir), S.USER, 0.005)


def sampled_label_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate estimated from a reproducible 1% Bernoulli sample."""
    return K.sampled_click_rate(spark.read.schema(S.IMPRESSION_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/impressions.parquet"), 0.01, 42)


# ---------------------------------------------------------------------------
# Pricing, exchange and frequency analyses.


def daily_ctr_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, clicks and click rate per UTC day and exchange."""
    return A.daily_click_rate(_impressions(spark, tables_dir), S.EXCHANGE)


DAILY_CTR_BY_EXCHANGE_SQL = (
    f"SELECT CAST(to_timestamp({_SECS}) AT TIME ZONE 'UTC' AS DATE) AS day, exchange, {_RATE} "
    "FROM impressions WHERE \"timestamp\" IS NOT NULL GROUP BY 1, 2")


def bidfloor_band_click_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate per raw floor-price band, missing and junk floors in bands of their own."""
    return A.floor_band_click_rate(_impressions(spark, tables_dir))


BIDFLOOR_BAND_CLICK_RATE_SQL = (
    "SELECT CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN 0 WHEN bidfloor < 0 THEN 1 "
    "WHEN bidfloor = 0 THEN 2 WHEN bidfloor <= 0.5 THEN 3 WHEN bidfloor <= 1 THEN 4 "
    "WHEN bidfloor <= 2 THEN 5 WHEN bidfloor <= 5 THEN 6 WHEN bidfloor <= 10 THEN 7 "
    "WHEN bidfloor <= 100 THEN 8 ELSE 9 END AS band, "
    "CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN 'missing' WHEN bidfloor < 0 THEN 'negative' "
    "WHEN bidfloor = 0 THEN 'zero' WHEN bidfloor <= 0.5 THEN '(0, 0.5]' WHEN bidfloor <= 1 THEN '(0.5, 1]' "
    "WHEN bidfloor <= 2 THEN '(1, 2]' WHEN bidfloor <= 5 THEN '(2, 5]' WHEN bidfloor <= 10 THEN '(5, 10]' "
    f"WHEN bidfloor <= 100 THEN '(10, 100]' ELSE '> 100' END AS floor_band, {_RATE} "
    "FROM impressions GROUP BY 1, 2")


def user_frequency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per number of impressions seen, with their rows and clicks."""
    return A.user_frequency_distribution(_impressions(spark, tables_dir))


USER_FREQUENCY_DISTRIBUTION_SQL = (
    "WITH u AS (SELECT \"user\", count(*) AS impressions, count(*) FILTER (WHERE label) AS clicks "
    "FROM impressions WHERE \"user\" IS NOT NULL GROUP BY 1) "
    "SELECT impressions, count(*) AS users, sum(impressions) AS \"rows\", sum(clicks) AS clicks "
    "FROM u GROUP BY 1")
