"""Click-rate and traffic analyses of the impression log.

Every analysis is a grouped aggregation with map-side partial aggregation; windows
only run over already aggregated rows (one row per publisher and day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adscore import schema as S
from adscore.functions import columns as C
from adscore.operators import vocabulary as V
from adscore.sources.storage import stored


def _rate_aggs(label: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("rows"),
            F.count(label).alias("labelled"),
            F.count_if(label).alias("clicks")]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("click_rate", F.when(F.col("labelled") > 0,
                                              F.col("clicks") / F.col("labelled")))


def label_rate_by_category(df: DataFrame, columns: list[str] = S.CATEGORY_COLUMNS) -> DataFrame:
    """Rows, labelled rows, clicks and click rate per (column, value)."""
    long = V.long_values(df, columns, extra=[S.LABEL])
    return _with_rate(long.groupBy("column", "value").agg(*_rate_aggs(F.col(S.LABEL))))


def label_rate_by_size(df: DataFrame) -> DataFrame:
    """Click rate per ad slot size rendered as text; NULL size is one group."""
    return _with_rate(df.groupBy(C.size_to_string(S.SIZE).alias(S.SIZE))
                      .agg(*_rate_aggs(F.col(S.LABEL))))


def bidfloor_by_exchange(df: DataFrame) -> DataFrame:
    """Per raw exchange: rows, priced rows and the floor's range and mean over them."""
    floor = F.col(S.BIDFLOOR)
    priced = floor.isNotNull() & ~F.isnan(floor)
    p = F.when(priced, floor)
    return df.groupBy(S.EXCHANGE).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(priced).alias("priced"),
        F.min(p).alias("min_floor"), F.max(p).alias("max_floor"), F.avg(p).alias("mean_floor"))


def top_publishers(df: DataFrame, k: int = 20) -> DataFrame:
    """The k publishers with most rows, with clicks and share of all rows.

    One pass: rows are counted per publisher (NULL included); the total is the sum of
    those counts, taken from the small per-publisher table rather than the log.
    """
    per = stored(df.groupBy(S.PUBLISHER).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(S.LABEL)).alias("clicks")), "publishers")
    total = per.agg(F.sum("rows")).first()[0] or 0
    top = (per.where(F.col(S.PUBLISHER).isNotNull())
           .orderBy(F.desc("rows"), F.asc(S.PUBLISHER)).limit(k))
    w = Window.orderBy(F.desc("rows"), F.asc(S.PUBLISHER))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), S.PUBLISHER,
                      "rows", "clicks", (F.col("rows") / F.lit(total)).alias("share"))


def user_activity(df: DataFrame) -> DataFrame:
    """Per user: rows, clicks, distinct publishers, first and last time in seconds."""
    secs = C.event_seconds(S.TIMESTAMP)
    return df.where(F.col(S.USER).isNotNull()).groupBy(S.USER).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(S.LABEL)).alias("clicks"),
        F.count_distinct(S.PUBLISHER).alias("publishers"),
        F.min(secs).alias("first_seen"), F.max(secs).alias("last_seen"))


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col(S.TIMESTAMP).isNotNull()).withColumn(
        "_secs", C.event_seconds(S.TIMESTAMP))


def hour_start(seconds: Column) -> Column:
    return (F.floor(seconds / F.lit(3600)) * F.lit(3600)).cast("bigint")


def hourly_label_rate(df: DataFrame) -> DataFrame:
    """Rows, labelled rows and clicks per UTC hour (epoch seconds of its start)."""
    return (_timed(df).groupBy(hour_start(F.col("_secs")).alias("hour_start"))
            .agg(*_rate_aggs(F.col(S.LABEL))))


def hour_of_day_profile(df: DataFrame) -> DataFrame:
    """Rows, labelled rows, clicks and click rate per UTC hour of day."""
    hour = F.pmod(F.floor(F.col("_secs") / F.lit(3600)), F.lit(24)).cast("int")
    return _with_rate(_timed(df).groupBy(hour.alias("hour")).agg(*_rate_aggs(F.col(S.LABEL))))


def publisher_daily_rolling(df: DataFrame, days: int = 7) -> DataFrame:
    """Daily rows per publisher and the trailing ``days``-day total (calendar days)."""
    daily = (_timed(df).where(F.col(S.PUBLISHER).isNotNull())
             .groupBy(S.PUBLISHER, C.utc_day(F.col("_secs")).alias("day"))
             .agg(F.count(F.lit(1)).alias("rows")))
    w = (Window.partitionBy(S.PUBLISHER).orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("rows_7d", F.sum("rows").over(w))


def interest_codes(interests: Column) -> Column:
    """Distinct trimmed, non-empty codes of a comma-separated interest list."""
    pieces = F.transform(F.split(interests, ",", -1), lambda x: C.trim_space(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))


def interest_code_click_rate(df: DataFrame) -> DataFrame:
    """Click rate per interest code over the full interest lists."""
    codes = (df.where(F.col(S.INTERESTS).isNotNull())
             .select(F.explode(interest_codes(F.col(S.INTERESTS))).alias("code"), S.LABEL))
    return _with_rate(codes.groupBy("code").agg(*_rate_aggs(F.col(S.LABEL))))


def daily_click_rate(df: DataFrame, column: str = S.EXCHANGE) -> DataFrame:
    """Rows, labelled rows, clicks and click rate per UTC day and raw value of ``column``
    (NULL is one group)."""
    return _with_rate(_timed(df).groupBy(C.utc_day(F.col("_secs")).alias("day"), F.col(column))
                      .agg(*_rate_aggs(F.col(S.LABEL))))


# Upper edges of the floor-price bands; a band holds floors above the previous edge up
# to and including its own. Floors above the last edge form one more band.
FLOOR_BAND_EDGES = [0.5, 1.0, 2.0, 5.0, 10.0, 100.0]


def floor_band(floor: Column, edges: list[float] = FLOOR_BAND_EDGES) -> tuple[Column, Column]:
    """(band number, band name) of a raw floor price.

    Bands: 0 'missing' (NULL or NaN), 1 'negative', 2 'zero', then '(lo, hi]' for each
    edge starting at '(0, edges[0]]', and a last '> edges[-1]'.
    """
    number = (F.when(floor.isNull() | F.isnan(floor), F.lit(0))
              .when(floor < 0, F.lit(1))
              .when(floor == 0, F.lit(2)))
    name = (F.when(floor.isNull() | F.isnan(floor), F.lit("missing"))
            .when(floor < 0, F.lit("negative"))
            .when(floor == 0, F.lit("zero")))
    low = 0.0
    for i, high in enumerate(edges):
        number = number.when(floor <= high, F.lit(3 + i))
        name = name.when(floor <= high, F.lit(f"({low:g}, {high:g}]"))
        low = high
    number = number.otherwise(F.lit(3 + len(edges)))
    name = name.otherwise(F.lit(f"> {edges[-1]:g}"))
    return number, name


def floor_band_click_rate(df: DataFrame, edges: list[float] = FLOOR_BAND_EDGES) -> DataFrame:
    """Rows, labelled rows, clicks and click rate per raw floor-price band."""
    number, name = floor_band(F.col(S.BIDFLOOR), edges)
    return _with_rate(df.groupBy(number.alias("band"), name.alias("floor_band"))
                      .agg(*_rate_aggs(F.col(S.LABEL))))


def user_frequency_distribution(df: DataFrame) -> DataFrame:
    """How many users saw each number of impressions, with their rows and clicks.

    Two aggregations: impressions and clicks per user (partially aggregated before the
    shuffle, so a user holding a third of the rows costs one row per task), then users
    per impression count.
    """
    per_user = (df.where(F.col(S.USER).isNotNull()).groupBy(S.USER)
                .agg(F.count(F.lit(1)).alias("impressions"),
                     F.count_if(F.col(S.LABEL)).alias("clicks")))
    return per_user.groupBy("impressions").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("impressions").alias("rows"),
        F.sum("clicks").alias("clicks"))
