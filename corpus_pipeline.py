"""From raw documents to token files: the stages of a training corpus, in order.

Every stage takes all documents its predecessor kept and returns those that stay, with
the columns of the documents table. Between two stages the documents are written as
Parquet and read again, so a lost executor never sends the work back to the start.

    python corpus_pipeline.py TABLES_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtrack.llm import decontamination, language, mixing, simhash, token_files
from subtrack.llm.common import stored

#: A text whose code is longer than the text itself is in no language the model knows.
MOST_BITS_PER_BYTE = 8.0
MIX_SHARE = 0.8


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns held in one, ``row``, so that no working column of a stage can clash with them."""
    return docs.select(F.struct("*").alias("row"))


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language learned from the labelled ones, with ``lang`` set to it."""
    found = language.identify(whole_rows(docs), language.train(docs), "row.text")
    kept = found.where((F.col("prediction.lang") != language.UNKNOWN)
                       & (F.col("prediction.bits_per_byte") <= MOST_BITS_PER_BYTE))
    return kept.select(F.col("row").withField("lang", F.col("prediction.lang")).alias("row")).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.without_near_duplicates(whole_rows(docs), "row.text", "row.doc_id").select("row.*")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages, without the few passages they have."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(whole_rows(docs), benchmark, "row.text")
    kept = decontamination.without_passages(
        found.where(~decontamination.contaminated()).withColumn("text", F.col("row.text")))
    return kept.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the standard mixture, each at most once."""
    counted = whole_rows(docs).select(
        "row", "row.doc_id", "row.lang", "row.source", mixing.source_domain(F.col("row.source")).alias("domain"),
        mixing.word_count(F.col("row.text")).alias("n_tokens")).withColumnRenamed("row", "document")
    chosen = mixing.mix(stored(counted, "counted-documents"), mixing.WEIGHTS, MIX_SHARE, epochs=1)
    return chosen.select("document.*")


def as_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the corpus; returns what they hold of each document."""
    return token_files.documents_as_token_files(docs)


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
    ("token_files", as_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).show()
