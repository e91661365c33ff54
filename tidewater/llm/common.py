"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back, so that later steps neither
    repeat the work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def per_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> Callable:
    """Turn a function of one Arrow batch into one for ``mapInArrow``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = work(batch)
            if out is not None and out.num_rows:
                yield out

    return run


def column_texts(batch: pa.RecordBatch, name: str = "text") -> Iterator[str]:
    """The texts of a batch one after another; null reads as empty."""
    for value in batch.column(batch.schema.get_field_index(name)):
        yield value.as_py() or ""


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def row_key():
    """Identifies a document row by id and text, nulls included; only exact repeats share it."""
    return F.xxhash64(F.col("doc_id"), F.col("text"), F.col("doc_id").isNull(), F.col("text").isNull())


def one_row_each(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``kept.kept_key``; of exact repeats only one."""
    packed = docs.select(row_key().alias("row_key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    found = packed.join(kept, packed.row_key == kept.kept_key, "left_semi")
    turn = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return found.withColumn("turn", turn).where("turn = 1").select("row.*")


BITMAP_BITS = 2**25


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the places of all values of the long column ``key``.

    It tells most rows that have no partner in a join from the others before they are shuffled.
    """
    place = F.pmod("key", F.lit(BITMAP_BITS)) + 1  # Spark counts the places of a bitmap from one
    parts = keys.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in parts.collect():  # four megabytes at most
        bitmap[(row.part - 1) * 4096:row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are certainly not in the bitmap."""
    at = keys % BITMAP_BITS
    return (bitmap[at // 8] >> (at % 8).astype(np.uint8)) & 1 == 1
