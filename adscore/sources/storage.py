"""Table locations: reading the input tables and choosing shared scratch folders.

Intermediate and output folders of the packaged jobs live under the session's
``spark.checkpoint.dir``, the shared folder a cluster names for durable
intermediate data. Only a local-mode session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from adscore import schema as S

_TABLE_SCHEMAS = {
    "impressions": S.IMPRESSION_SCHEMA,
    "bid_requests": S.REQUEST_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    The impression and request logs are conformed to their declared schemas so that
    every job sees the same column order and types.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    schema = _TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    from pyspark.sql import functions as F
    present = set(df.columns)
    cols = [(F.col(f.name).cast(f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder, which is
    also registered as its checkpoint directory. Elsewhere the setting is required,
    because a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        # The session setting cannot be changed at runtime; registering the folder
        # as the context's checkpoint directory makes later calls find it.
        root = tempfile.mkdtemp(prefix="adscore-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/adscore/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back.

    Later steps neither compute it again nor depend on the executors that made it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The UTF-8 text of a small file on any file system that Spark reads; None if missing."""
    jvm = spark._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    files = file.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(file):
        return None
    opened = files.open(file)
    try:
        return bytes(opened.readAllBytes()).decode("utf-8")
    finally:
        opened.close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders right inside ``folder``, on any file system that Spark
    reads; none if it is missing."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(root)] if files.exists(root) else []


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its whole content in one step; False, and nothing changed,
    if ``path`` exists. Of several callers at once exactly one gets True.

    The text is written beside ``path`` first. Moving it there is atomic: as a rename that
    never replaces anything on a shared file system such as HDFS, and as a second link
    on a local or mounted one, whose own rename would replace.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(conf)
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}-{uuid.uuid4().hex}.draft")
    out = files.create(draft, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    try:
        if files.getScheme() == "file":
            os.link(files.makeQualified(draft).toUri().getPath(), files.makeQualified(target).toUri().getPath())
        elif not files.rename(draft, target):
            return False
        return True
    except FileExistsError:
        return False
    finally:
        files.delete(draft, False)


def application_path(spark: SparkSession, name: str, key: str) -> str:
    """A folder path that is stable within one Spark application for ``key``.

    Used to share one trained model between the jobs of an application that work on
    the same tables, so the model is trained once and then reused.
    """
    digest = hashlib.sha1(os.path.abspath(key).encode("utf-8")).hexdigest()[:16]
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/adscore/{app}/{name}-{digest}"
