"""Frequency-rank vocabularies: ranks, and indices of rows."""

from __future__ import annotations

from collections import Counter

from adscore import schema as S
from adscore.operators import vocabulary as V
from adscore.plans.model import clean_training_rows
from adscore.sources.storage import read_table

from tables import data_dir


def _ranks(df):
    return sorted((r["column"], r["index"], r["value"], r["rows"]) for r in df.collect())


def _expected(rows, columns):
    """Ranks counted in plain Python."""
    out = []
    for c in columns:
        counts = Counter(r[c] for r in rows if r[c] is not None)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        out += [(c, float(i), value, n) for i, (value, n) in enumerate(ranked)]
    return sorted(out)


def test_ranks_with_ties_and_nulls(spark):
    # made-up values: ties on the count, broken by code point order, in two columns
    rows = ([("a", "x")] * 3 + [("b", "x")] * 3 + [("c", "y")] * 2 + [("É", "y")] * 2
            + [("d", "z"), ("a", "z")] + [(None, None)])
    df = spark.createDataFrame(rows, "p string, q string").repartition(3)
    assert _ranks(V.learn_vocabulary(df, ["p", "q"])) == _expected(df.collect(), ["p", "q"])


def test_ranks_of_the_impression_log_over_many_parts(spark):
    rows = clean_training_rows(read_table(spark, data_dir("sf0.01"), "impressions"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps every part of the sort
    try:
        found = _ranks(V.learn_vocabulary(rows))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert found == _expected(rows.select(*S.CATEGORY_COLUMNS).collect(), S.CATEGORY_COLUMNS)


def test_indices_do_not_depend_on_the_kind_of_join(spark):
    # made-up rows: an unseen value, a null and repeats
    learned = V.stored_vocabulary(spark.createDataFrame([("a",), ("b",), ("b",)], "p string"), ["p"])
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "new"), (4, None), (4, None)], "id int, p string")

    def indexed():
        out = V.apply_vocabulary(rows, learned, V.vocabulary_sizes(learned, ["p"]), ["p"])
        return sorted(map(tuple, out.collect()))

    expected = [(1, 1.0), (2, 0.0), (3, 2.0), (4, 2.0), (4, 2.0)]
    assert indexed() == expected
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert indexed() == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_empty_table_has_empty_vocabulary(spark):
    nothing = spark.createDataFrame([], "p string")
    assert V.index_columns(nothing, ["p"]).collect() == []
