"""What was known of a user before each of its records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adscore import schema as S
from adscore.functions import columns as C
from adscore.operators.ranges import quantile_splits, with_range

#: Records of one time range. A task holds at most those of one user in one range.
RANGE_ROWS = 2_000_000


def user_history(impressions: DataFrame, requests: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Earlier impressions and clicks of the same user, for each impression and request.

    One row per input row: ``source``, impid, user, timestamp, then ``seen`` (impressions
    of the user at an earlier second), ``clicks`` among them and ``last_seen``, the second
    of the latest one. Requests count for nobody's history. Rows without user or time have
    none and count for none.

    Time is cut into ranges of about ``range_rows`` records, and a window works inside one
    range of one user, so a user with a large part of all records is spread over tasks.
    What the ranges before hold comes in as one record ahead of each range.
    """
    second = C.event_seconds(S.TIMESTAMP)
    common = [S.IMPID, S.USER, S.TIMESTAMP, second.alias("time")]
    clicked = F.coalesce(F.col(S.LABEL), F.lit(False)).cast("long")
    rows = (impressions.select(F.lit("impressions").alias("source"), *common, F.lit(1).cast("long").alias("shown"), clicked.alias("clicked"))
            .unionByName(requests.select(F.lit("bid_requests").alias("source"), *common, F.lit(0).cast("long").alias("shown"),
                                         F.lit(0).cast("long").alias("clicked")))
            .withColumn("shown_at", F.when(F.col("shown") > 0, F.col("time"))))
    known = rows.where(F.col(S.USER).isNotNull() & F.col("time").isNotNull()).withColumn("_time", F.col("time").cast("double"))
    ranges = math.ceil(known.count() / range_rows)
    ranged = with_range(known, "_time", quantile_splits(known, "_time", ranges), "range").drop("_time")

    before = Window.partitionBy(S.USER).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(S.USER, "range").agg(F.min("time").alias("first"), *_history())
    ahead = totals.select(S.USER, "range", (F.col("first") - 1).alias("time"),
                          *[f(c).over(before).alias(c) for f, c in ((F.sum, "shown"), (F.sum, "clicked"), (F.max, "shown_at"))])
    earlier = Window.partitionBy(S.USER, "range").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    counted = (ranged.unionByName(ahead.where("shown > 0"), allowMissingColumns=True)
               .select("source", S.IMPID, S.USER, S.TIMESTAMP, F.sum("shown").over(earlier).alias("seen"),
                       F.sum("clicked").over(earlier).alias("clicks"), F.max("shown_at").over(earlier).alias("last_seen"))
               .where("source IS NOT NULL"))
    unknown = rows.where(F.col(S.USER).isNull() | F.col("time").isNull()).select("source", S.IMPID, S.USER, S.TIMESTAMP)
    return counted.unionByName(unknown, allowMissingColumns=True).select(
        "source", S.IMPID, S.USER, S.TIMESTAMP, F.coalesce("seen", F.lit(0)).cast("long").alias("seen"),
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"), "last_seen")


def _history():
    return F.sum("shown").alias("shown"), F.sum("clicked").alias("clicked"), F.max("shown_at").alias("shown_at")
