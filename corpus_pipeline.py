"""From raw documents to training tokens, in five stages.

Each stage takes (spark, documents, tables_dir) and returns the documents that it
keeps, with the same columns; the last one adds the tokens. ``run`` writes each stage's
result to the shared checkpoint folder before the next one reads it, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscore.llm import bpe, decontamination, line_crf, line_dedup, ngram_join
from adscore.llm.grouping import stored
from adscore.sources.storage import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects. It learns from the labelled ones
    among all documents."""
    return line_crf.good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier document's, and documents that consist of
    nothing else."""
    cleaned = line_dedup.without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.where("trim(text) <> ''")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = ngram_join.near_duplicates(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = decontamination.benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def add_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text, and what they decode to."""
    return bpe.encoded(docs, bpe.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", add_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, tables_dir)
