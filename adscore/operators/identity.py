"""Row identity: stable row ids and joining stored results back by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscore.sources.storage import ensure_checkpoint_dir

ROW_ID = "row_id"


def with_row_id(df: DataFrame, name: str = ROW_ID) -> DataFrame:
    """Append a unique 64-bit id per row, assigned once.

    Ids come from ``monotonically_increasing_id`` (partition index in the upper bits),
    so no shuffle or global ordering is needed. The result is checkpointed to the
    session's reliable checkpoint folder: recomputing the plan could otherwise hand
    out different ids, so every later use reads the ids that were written once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.withColumn(name, F.monotonically_increasing_id()).checkpoint(eager=True)


def attach_by_row_id(stored: DataFrame, rows: DataFrame, key: str = ROW_ID) -> DataFrame:
    """Inner equi-join of separately stored results onto their rows by id.

    With unique ids on both sides each row gets exactly its own result; the join
    strategy is left to the optimizer (a broadcast only when a side is provably
    small, otherwise a shuffle on the id).
    """
    return stored.join(rows, on=key, how="inner")
