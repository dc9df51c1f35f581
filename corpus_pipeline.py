"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, and all but the
last return the columns of ``documents`` and ``row_id``.  That key is given to
every row at the start, as a ``doc_id`` may be null or stand for several rows;
it follows the order of ``doc_id``, with nulls first.  Every result is written to the
cluster's shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.contamination import contamination, is_contaminated
from martlet.llm.near_duplicates import near_duplicates
from martlet.llm.packing import packed
from martlet.llm.quality_rules import good_documents, quality
from martlet.llm.repeated_text import without_repeats
from martlet.llm.scratch import keyed, stored


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key per row, unless they have it already."""
    return docs if "row_id" in docs.columns else keyed(docs, "doc_id", "row_id")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    docs = with_key(docs)
    judged = quality(docs, good=good_documents(spark, sf_dir), returned=docs.columns, result="_quality")
    return judged.where("_quality.kept").drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, keep the document with the smallest id."""
    docs = with_key(docs)
    # Stored, so that Spark knows its size and shuffles the texts only if it is large.
    copies = stored(near_duplicates(docs, "row_id").where("row_id <> component_id").select("row_id"), "copies")
    return docs.join(copies, "row_id", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; a character cut in half goes whole."""
    docs = with_key(docs)
    return (without_repeats(docs, "row_id", whole_characters=True).withColumn("text", F.col("kept"))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~is_contaminated()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all documents out in training sequences."""
    return packed(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
