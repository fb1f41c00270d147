"""For each row, the latest earlier value of its key, without one task per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adscore.operators.ranges import quantile_splits, with_range


def latest_before(rows: DataFrame, key: str, time: str, order: list[str], value: str, output: str,
                  ranges: int = 64) -> DataFrame:
    """Add ``output``: the last ``value`` that is not null among the earlier rows of the
    same ``key``, in the order of ``time`` and then of ``order``.

    Time is cut into ranges of about equal row counts. A window works inside one range
    of one key, and what earlier ranges leave behind is carried over as one row each,
    so a key with a large part of all rows is spread over the ranges. Rows whose key or
    time is null get a null.
    """
    known = rows.withColumn("_time", F.col(time).cast("double"))
    splits = quantile_splits(known.where("_time is not null"), "_time", ranges)
    ranged = with_range(known, "_time", splits, "_range")
    place = F.struct(time, *order)
    inside = Window.partitionBy(key, "_range").orderBy(time, *order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.where(F.col(key).isNotNull()).groupBy(key, "_range")
               .agg(F.max_by(value, F.when(F.col(value).isNotNull(), place)).alias("_last"))
               .select(key, "_range", F.last("_last", ignorenulls=True).over(across).alias("_carried")).where("_carried is not null"))
    found = ranged.withColumn("_found", F.last(value, ignorenulls=True).over(inside)).join(carried, [key, "_range"], "left")
    usable = F.col(key).isNotNull() & F.col("_time").isNotNull()
    return found.withColumn(output, F.when(usable, F.coalesce("_found", "_carried"))).select(*rows.columns, output)
