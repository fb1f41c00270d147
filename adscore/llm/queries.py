"""The operators of this package over the tables of a folder, each as one job
``name(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscore.llm import bpe, decontamination, fertility, line_crf, line_dedup, ngram_join, secret_scan
from adscore.llm import toxicity as toxic
from adscore.llm import vector_links, whitening
from adscore.sources.storage import read_table


def tokenizer_fertility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and tokeniser measures of each document, and whether it is kept."""
    return fertility.quality_rules(read_table(spark, tables_dir, "documents"), fertility.default_vocabulary())


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of each document, with its toxic passages."""
    return toxic.toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in each document: counts and a digest of those that the plain
    patterns find, all spans, and how many look live."""
    found = secret_scan.secrets(read_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("found", lambda x: x["kind"] != "token")
    return found.select("doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
                        F.sha2(F.encode(listed(base), "UTF-8"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
                        F.size(F.filter("found", lambda x: x["live"])).alias("n_live"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents contain items of the benchmark."""
    return decontamination.benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of each document's encoding and of what it decodes to."""
    return bpe.encoding_digests(read_table(spark, tables_dir, "documents"), bpe.default_tokenizer())


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document."""
    return line_crf.quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def fuzzy_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that repeat, also roughly, an earlier document's."""
    return line_dedup.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document whose four-word shingles overlap by 85 % or more."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"), size=4, percent=85)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each embedding whose cosine with others of its label is 0.93 or more."""
    return vector_links.near_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding on the eight widest principal axes, scaled to a variance of 1.
    A deviation too large for a long is null."""
    found = whitening.whitened(read_table(spark, tables_dir, "embeddings"), components=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
