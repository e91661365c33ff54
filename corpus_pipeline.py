"""Turns the raw documents into packed training sequences.

Toxic documents go first, then lines that recur across documents, near-duplicates and documents
that hold benchmark passages; what is left is packed. Each stage is a function of
``(spark, docs, data_dir)`` and works on what its predecessor wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontaminate, linedup, packing, simhash, toxicity
from tidewater.llm.common import documents, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels does not reject."""
    return toxicity.drop_toxic(docs, toxicity.learned_toxicity(spark, data_dir))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones hold; those with nothing else left go."""
    rest = linedup.drop_recurring_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim(F.translate("text", "\n\t\r", "   ")) == "")
    return rest.where(~F.coalesce(emptied, F.lit(False))).withColumn(
        "n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))).drop("n_dropped")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, also of those that lost the lines they shared."""
    return simhash.drop_near_duplicates(docs, originals=documents(spark, data_dir))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the remaining documents and their places in training sequences."""
    return packing.packed_documents(docs, packing.vocabulary_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each result is written and read again."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
