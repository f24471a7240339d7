"""Prepare a document table for training: one language each, no repeated lines, no near copies, packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.jaccard import jaccard_components
from telemetra.llm.language_id import fit_dictionaries, identify_languages
from telemetra.llm.line_templates import drop_repeated_lines
from telemetra.llm.packing import pack_documents
from telemetra.llm.queries import BYTE_LEVEL_VOCABULARY, tokenizer_file
from telemetra.llm.tables import SMALL_BYTES, stored
from telemetra.plans_support import broadcast_if_small
from telemetra.runtime import ship_package


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is told with a clear margin; the rest, and texts without letters, go."""
    ship_package(spark)
    rest = [c for c in docs.columns if c != "text"]
    found = identify_languages(docs.select(*rest, "text"), fit_dictionaries(docs))
    return found.where("accepted").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that an earlier document has; a document with nothing else goes."""
    ship_package(spark)
    shorter = drop_repeated_lines(docs).where(F.trim("text") != "")
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word n-grams, keep the one with the smallest doc_id.

    A row that stands more than once is kept once.  Documents without an id or without words are near no other.
    """
    ship_package(spark)
    groups = jaccard_components(docs, words=5, percent=80)
    others = stored(groups.where("component_id <> doc_id").select("doc_id").distinct(), "others")
    kept = docs.join(broadcast_if_small(others, SMALL_BYTES), "doc_id", "left_anti").select(*docs.columns)
    # Only rows with a repeated id are compared whole.
    again = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    again = broadcast_if_small(again, SMALL_BYTES)
    return kept.join(again, "doc_id", "left_anti").unionByName(kept.join(again, "doc_id", "left_semi").distinct())


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    ship_package(spark)
    return pack_documents(docs, tokenizer_file(BYTE_LEVEL_VOCABULARY), capacity=1024, end_id=2)


STAGES = [("language", keep_identified), ("lines", drop_lines), ("similar", keep_one_of_similar), ("pack", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
