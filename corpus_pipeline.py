"""A training corpus from raw documents: drop texts without a language, copies, near copies and
benchmark passages, then turn what is left into tokens.

Each stage is written as a table that the next one reads, so a lost executor repeats one stage at
most. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import bpe, decontaminate, exact_dedup, language_id, ngram_join
from ledgerlake.sources.sinks import write_and_read
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workspace import work_area


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language_id.keep_known_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs, work_area(spark, "drop_exact_copies"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return ngram_join.drop_near_copies(docs, work_area(spark, "drop_near_copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"), work_area(spark, "drop_leaks"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return bpe.encode_documents(docs, bpe.read_tokenizer())


STAGES = [
    ("language ID", keep_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; returns the token ids of the documents kept."""
    work, docs = work_area(spark, "corpus_pipeline"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, tables_dir), f"{work}/{number}")
    return docs
