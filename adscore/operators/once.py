"""Columns evaluated exactly once per row, for expensive expressions such as JSON
parsing or model prediction.

The optimizer inlines ordinary projected expressions into the filters and
expressions that use them, so a filter on a parsed field (or on a model's
probability) would repeat the parse (or the prediction) for each reference. A
generator's output is neither inlined nor are filters moved below it, so columns
produced by a one-row generator are computed once, where they are defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def once_per_row(df: DataFrame, *columns) -> DataFrame:
    """Append ``columns`` (aliased Column expressions), each evaluated once per row."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))
