"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and decides on all of it:
low-quality documents go, boilerplate lines go, one document of each group of
near copies stays, documents that hold benchmark items go, and the rest is
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.llm import decontaminate, line_templates, packing, quality, simhash
from gridclimate.llm.common import table
from gridclimate.llm.tokens import default_tokenizer
from gridclimate.session import store_and_reload

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    accepted = quality.classify(docs, table(spark, folder, "labels")).where("predicted = 1").select("doc_id").distinct()
    return docs.join(accepted, "doc_id", "left_semi").select(COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that recur across documents."""
    return line_templates.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_leaks(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packing.piece_digests(packing.pack(docs, default_tokenizer()))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each one's result is stored before the next begins."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store_and_reload(stage(spark, docs, folder), spark, f"pipeline-{name}")
    return docs
