"""Toxicity scores from logistic regression trained by FTRL-proximal.

A text is the set of its hashed features: words, word beginnings, neighbouring word pairs and pairs
with one word skipped. Follow-the-regularised-leader gives each weight its own learning rate, and
its L1 term leaves most weights at exactly zero, so the model is small enough to broadcast.
"""

from __future__ import annotations

import math
import re
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import documents

BITS = 20
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
WORD = re.compile(r"[^\W\d_]+")


def features(text: str) -> np.ndarray:
    """Hashed features of a text, repeats included; the last one is the constant."""
    words = [w.encode("utf-8", "surrogatepass") for w in WORD.findall(text.lower())]
    one = np.array([crc32(w) for w in words], np.uint64)
    starts = [np.array([crc32(w[:n], n) for w in words], np.uint64) for n in (4, 5)]
    pairs = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:] * np.uint64(31)
    skips = one[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + one[2:] * np.uint64(37)
    mixed = [(x ^ (x >> np.uint64(29))) & np.uint64(2**BITS - 1) for x in (one, *starts, pairs, skips)]
    return np.concatenate([x.astype(np.int64) for x in mixed] + [np.array([2**BITS])])


class Ftrl:
    """Logistic regression with per-coordinate learning rates and L1 sparsity."""

    def __init__(self, size: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 3.0, l2: float = 0.0):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = sigmoid(w.sum()) - label
        step = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - step * w
        self.n[at] += gradient**2


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, x))))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, passes: int = 3) -> DataFrame:
    """Non-zero weights ``feature, weight`` learned from ``labels`` (``doc_id, toxic``).

    At most ``rows`` labelled documents are used, picked by a hash of doc_id; their number bounds
    what is broadcast and the one task that learns. Labels that are null, and labels without a
    document, teach nothing.
    """
    picked = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def encode(batches):
        for batch in batches:
            found = [np.unique(features(t.as_py() or "")).astype(np.int32) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int32()))],
                                             names=["toxic", "features"])

    def learn(batches):
        seen = [(np.asarray(f.values), int(y.as_py())) for b in batches for f, y in zip(b.column(1), b.column(0))]
        model, order = Ftrl(2**BITS + 1), np.random.default_rng(0)
        for _ in range(passes):
            for i in order.permutation(len(seen)):
                model.learn(*seen[i])
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["feature", "weight"])

    encoded = texts.select("text", F.col("toxic").cast("int")).mapInArrow(encode, "toxic int, features array<int>")
    return encoded.repartition(1).mapInArrow(learn, "feature long, weight double")


def toxicity(spark: SparkSession, weights: DataFrame) -> Column:
    """Score from 0 to 1 of the column ``text``; null and empty texts get the score of no words."""
    table = np.zeros(2**BITS + 1)
    for row in weights.collect():  # bounded by the size of the feature space
        table[row.feature] = row.weight
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value

        def one(text):
            at = features(text or "")
            at = np.unique(at[model[at] != 0])
            return sigmoid(model[at].sum())

        return texts.map(one, na_action=None)

    return score(F.coalesce("text", F.lit("")))


def training_fold() -> Column:
    """True for labels that may be learned from; every fourth document is held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 != 2, F.lit(False))


def learned_toxicity(spark: SparkSession, data_dir: str) -> Column:
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(training_fold())
    return toxicity(spark, train(documents(spark, data_dir), labels))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    scored = documents(spark, data_dir).select("doc_id", (~training_fold()).alias("held_out"),
                                               learned_toxicity(spark, data_dir).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, score: Column, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score at least ``threshold``."""
    return docs.where(score < threshold)
