"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept, written as Parquet in between, so a stage can be rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.frames import read_documents, stored
from feedpulse.llm.length_packing import pack_documents
from feedpulse.llm.line_templates import drop_repeated_lines
from feedpulse.llm.ngram_join import drop_near_duplicates
from feedpulse.llm.quality_rules import keep_good_documents
from feedpulse.llm.spaced_seeds import drop_contaminated

LEAST_WORDS = 50


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the rules learnt from the labelled ones."""
    return keep_good_documents(docs, read_documents(spark, data_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has.

    A document that loses most of its text and keeps under ``LEAST_WORDS`` words goes: the rest of a near copy is
    a fragment.
    """
    kept = drop_repeated_lines(docs.withColumn("_length", F.length("text")))
    n_words = F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    kept = kept.where((F.col("n_dropped") == 0) | (2 * F.length("text") >= F.col("_length")) | (n_words >= LEAST_WORDS))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_documents(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of the remaining documents in sequences of 2048 ids."""
    return pack_documents(docs)


STAGES = [("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates), ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
