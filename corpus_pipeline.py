"""From raw documents to a mixed training corpus, one written table per stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that the
next one works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.llm import decontamination, exact_dedup, language_id, mixing, near_dedup
from slotcast.llm.tables import read_table
from slotcast.session import run_dir, temporary_tables
from slotcast.sources.tables import write_and_reload


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has a language."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target sizes."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it.

    Only the stages' results are left in the end.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            docs = write_and_reload(spark, stage(spark, docs, tables_dir), path)
    return docs
