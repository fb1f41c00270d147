"""Summaries, exact or with stated error bounds.

- distinct users per publisher: mergeable HLL sketches (``hll_sketch_agg``);
- floor-price quantiles: Spark's ``percentile_approx`` (rank error 1/accuracy);
- heavy-hitter users: exact counts, filtered by their share of all rows;
- click rate from a reproducible Bernoulli sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscore import schema as S


def approx_distinct_users(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per publisher: exact rows and an HLL estimate of distinct non-NULL users.

    With lg_config_k=14 the relative standard error is about 0.8%; small counts are
    kept exactly by the sketch's list and set modes.
    """
    return df.where(F.col(S.PUBLISHER).isNotNull()).groupBy(S.PUBLISHER).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(S.USER, lg_config_k)).alias("users"))


def approx_floor_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per raw exchange: priced rows and approximate 50th, 90th and 99th percentile floors."""
    floor = F.col(S.BIDFLOOR)
    priced = df.where(floor.isNotNull() & ~F.isnan(floor))
    q = F.percentile_approx(floor, [0.5, 0.9, 0.99], accuracy)
    return priced.groupBy(S.EXCHANGE).agg(F.count(F.lit(1)).alias("priced"), q.alias("_q")) \
        .select(S.EXCHANGE, "priced", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))


def heavy_hitters(df: DataFrame, column: str = S.USER, share: float = 0.005) -> DataFrame:
    """Items holding at least ``share`` of all rows, with their exact number of rows.
    NULL items count in the total only."""
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows_estimate"))
    return (counts.crossJoin(F.broadcast(total)).where(F.col("rows_estimate") >= share * F.col("_total"))
            .drop("_total"))


def sampled_click_rate(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Sampled rows, labelled rows, clicks and click rate of a Bernoulli sample.

    ``df`` must be as read from files: a hash of the seed, file name and row number
    chooses the rows, so the sample does not depend on how the files are split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    sample = df.where(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000))
    label = F.col(S.LABEL)
    return sample.agg(F.count(F.lit(1)).alias("sampled"), F.count(label).alias("labelled"),
                      F.count_if(label).alias("clicks")).withColumn(
        "click_rate", F.when(F.col("labelled") > 0, F.col("clicks") / F.col("labelled")))
