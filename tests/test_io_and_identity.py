"""CSV round trips, row ids and joining stored predictions back."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from adscore.plans import analysis_queries
from adscore import schema as S
from adscore.operators.identity import attach_by_row_id, with_row_id
from adscore.plans import model_queries
from adscore.sources.storage import read_table

from tables import data_dir

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType()),
                       T.StructField("x", T.DoubleType()), T.StructField("n", T.LongType())])

# Made-up values that stress the CSV format.
ROWS = [("a", "", 1.0, 1), ("b", None, None, None), ("c", "  padded  ", float("nan"), 3),
        ("d", 'say "hi", then', -1.0, 4), ("e", "two\nlines", 0.0, 5), ("f", "null", 2.5, 6),
        ("g", "Ünïcødé ✓", 9999.0, 7), ("h", "NaN", 1e-9, 8), ("i", ",", 3.0, 9), ("j", '"', 4.0, 10)]


def _key(row):
    return repr(tuple(row))


def test_csv_sink_query_keeps_every_row(spark):
    tables = data_dir("sf0.01")
    back = model_queries.csv_sink(spark, tables)
    assert back.count() == read_table(spark, tables, "bid_requests").count()


def test_row_ids_are_unique_and_stable(spark):
    df = read_table(spark, data_dir("sf0.01"), "bid_requests")
    ided = with_row_id(df.union(df.limit(50)))
    n = ided.count()
    assert n == df.count() + 50
    assert ided.select("row_id").distinct().count() == n
    assert ided.where(F.col("row_id").isNull()).count() == 0
    first = sorted(r["row_id"] for r in ided.select("row_id").collect())
    again = sorted(r["row_id"] for r in ided.select("row_id").collect())
    assert first == again


def test_attach_predictions_loses_and_duplicates_nothing(spark):
    tables = data_dir("sf0.01")
    out = model_queries.attach_predictions(spark, tables)
    n = read_table(spark, tables, "bid_requests").count()
    assert out.count() == n
    assert out.select("row_id").distinct().count() == n
    assert out.columns == ["Label", "row_id", *S.REQUEST_COLUMNS]


def test_attach_by_row_id_inner_join(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "row_id long, v string")
    stored = spark.createDataFrame([(3, True), (1, False)], "row_id long, Label boolean")
    got = sorted(tuple(r) for r in attach_by_row_id(stored, rows).collect())
    assert got == [(1, False, "a"), (3, True, "c")]


def test_local_session_without_checkpoint_setting_gets_a_folder(tmp_path):
    import subprocess
    import sys
    # a Spark configuration folder with no defaults, so the session has no checkpoint setting
    (tmp_path / "spark-defaults.conf").write_text("spark.ui.enabled false\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "s = SparkSession.builder.master('local[1]').getOrCreate()\n"
        "assert s.conf.get('spark.checkpoint.dir', None) is None\n"
        "from adscore.sources.storage import checkpoint_root\n"
        "from adscore.operators.identity import with_row_id\n"
        "assert checkpoint_root(s) == checkpoint_root(s)\n"
        "assert with_row_id(s.range(5)).select('row_id').distinct().count() == 5\n"
        "s.stop()\n" % root)
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path))
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True,
                          text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]


def test_sample_does_not_depend_on_file_splits(spark, mid_dir):
    def ids():
        return analysis_queries.sampled_label_rate(spark, mid_dir).collect()
    whole = ids()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert ids() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
