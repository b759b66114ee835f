"""A training corpus from raw documents, in five stages.

Each stage takes (spark, documents, tables_dir) and returns the documents that it keeps. Its result is
written to the shared folder and read back for the next one, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontora.llm.decontamination import decontaminate
from kontora.llm.exact_dedup import drop_duplicates
from kontora.llm.language_id import held_out, keep_identified, train_language_network
from kontora.llm.mixing import mix
from kontora.llm.ngram_join import keep_one_each
from kontora.llm.stored import stored
from kontora.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which a language can be told."""
    return keep_identified(docs, train_language_network(docs.filter(~held_out())))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without long passages of the benchmark."""
    return decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mix(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after another, over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
