"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text is a bag of hashed terms: words, marks and the shapes of its words. Terms are weighted by how rare
they are among all documents, and a truncated singular value decomposition of the labelled texts gives the
space. Every document is compared with all labelled vectors, in blocks of exact cosine products, and its
nearest neighbours vote with their labels, each by its similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from itertools import islice
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import column_texts, documents

BITS = 15
DIMENSIONS = 48
LABELLED_ROWS = 8_000
NEIGHBOURS = 15
BLOCK_TEXTS = 256
THRESHOLD = 0.3
TERM = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


def hashed(term: str) -> int:
    return crc32(term.encode("utf-8", "surrogatepass")) % 2**BITS


@lru_cache(2**17)
def term_code(term: str) -> int:
    """The term's hash, lower case, and the number of its shape in ``SHAPES``."""
    if term.isalpha():
        shape = 2 if term.isupper() and len(term) > 1 else 1 if term[0].isupper() else 0
    else:
        shape = 3 if term[0].isdecimal() else 4
    return hashed(term.lower()) * 8 + shape


SHAPES = ("lower", "title", "upper", "digits", "marks", "again")
SHARES = np.array([0.0, 0.05, 0.1, 0.2, 0.4])
SHARE_TERMS = np.array([[hashed(f"{shape} {share}") for share in SHARES] for shape in SHAPES])


def hashed_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of a text and how often it holds each.

    Besides words and marks there is a term for each shape, for words that follow themselves, and for every
    share of the text that these reach.
    """
    found = TERM.findall(text)
    held = Counter(found)
    codes, counts = np.fromiter(map(term_code, held), np.int64, len(held)), np.fromiter(held.values(), float, len(held))
    shapes = np.bincount(codes % 8, counts, len(SHAPES))
    words = [word for word in found if word.isalpha()]
    shapes[-1] = sum(map(eq, words, islice(words, 1, None)))
    shape, share = np.nonzero((shapes[:, None] > 0) & (shapes[:, None] >= SHARES * len(found)))
    terms, where = np.unique(np.concatenate([codes // 8, SHARE_TERMS[shape, share]]), return_inverse=True)
    return terms, np.bincount(where, np.concatenate([counts, shapes[shape]]), len(terms))


def rarity(docs: DataFrame) -> np.ndarray:
    """Weight of every hashed term, from the number of all documents that hold it."""

    def tally(batches):
        held, n = np.zeros(2**BITS + 1, np.int64), 0
        for batch in batches:
            for text in column_texts(batch):
                held[hashed_terms(text)[0]] += 1
            n += batch.num_rows
        held[-1] = n
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["term", "held"])

    held = np.zeros(2**BITS + 1)
    counts = docs.select("text").mapInArrow(tally, "term long, held long").groupBy("term").agg(F.sum("held").alias("held"))
    for row in counts.collect():  # bounded by the size of the term space
        held[row.term] = row.held
    return np.log((1 + held[-1]) / (1 + held[:-1])) + 0.1


def weighted(text: str, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms of a text and their weights, of length one together."""
    terms, counts = hashed_terms(text)
    values = (1 + np.log(counts)) * rare[terms]
    return terms, (values / (np.linalg.norm(values) or 1)).astype(np.float32)


def decompose(rows: list[tuple[np.ndarray, np.ndarray]], dimensions: int, passes: int = 4) -> np.ndarray:
    """The leading right singular vectors of sparse ``rows``, a column each, by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal((2**BITS, dimensions)).astype(np.float32)
    for _ in range(passes):
        image = np.zeros_like(basis)
        for terms, values in rows:
            image[terms] += values[:, None] * (values @ basis[terms])
        basis = np.linalg.qr(image)[0]
    return basis


def train(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, dimensions: int = DIMENSIONS) -> dict:
    """A model from ``labels`` (``doc_id, quality``) of ``docs``: the projection and the labelled vectors.

    At most ``rows`` labelled documents are used, picked by a hash of doc_id; the number bounds the model, which
    is broadcast, and the one task that decomposes. Term weights come from all documents. Labels that are null
    or have no document teach nothing; a document that is labelled twice counts as good if one label says so.
    """
    picked = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rare = rarity(docs)

    def encode(batches):
        for batch in batches:
            found = [weighted(text, rare) for text in column_texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *[pa.array([f[k] for f in found], pa.list_(kind))
                                                                 for k, kind in enumerate((pa.int64(), pa.float32()))]],
                                             names=["quality", "terms", "values"])

    def learn(batches):
        seen = [(y.as_py(), np.asarray(t.values), np.asarray(v.values)) for b in batches for y, t, v in zip(*b.columns)]
        basis = decompose([(t, v) for _, t, v in seen], dimensions)
        vectors = np.array([unit(v @ basis[t]) for _, t, v in seen], np.float32).reshape(-1, dimensions)
        yield pa.RecordBatch.from_arrays([pa.array([x.astype(np.float32).tobytes()]) for x in
                                          (basis, vectors, np.array([y for y, _, _ in seen]))],
                                         names=["projection", "vectors", "labels"])

    encoded = texts.select("text", F.col("quality").cast("int")).mapInArrow(
        encode, "quality int, terms array<long>, values array<float>")
    model = encoded.repartition(1).mapInArrow(learn, "projection binary, vectors binary, labels binary").first()
    table = lambda data: np.frombuffer(data, np.float32).reshape(-1, dimensions)
    return {"projection": table(model.projection) * 1, "vectors": table(model.vectors), "rare": rare,
            "labels": np.frombuffer(model.labels, np.float32)}


def unit(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)


def votes(vectors: np.ndarray, model: dict, neighbours: int) -> np.ndarray:
    """Share of good labels among the nearest labelled vectors of each row, weighted by similarity."""
    labels, usual = model["labels"], float(model["labels"].mean()) if len(model["labels"]) else 0.5
    near = min(neighbours, len(labels))
    if not near:
        return np.full(len(vectors), usual)
    cosine = vectors @ model["vectors"].T
    at = np.argpartition(-cosine, near - 1, 1)[:, :near]
    weight = np.maximum(np.take_along_axis(cosine, at, 1), 0).astype(float) ** 4
    total = weight.sum(1)
    return np.where(total > 0, (weight * labels[at]).sum(1) / np.where(total > 0, total, 1), usual).clip(0, 1)


def quality(spark: SparkSession, model: dict, neighbours: int = NEIGHBOURS) -> Column:
    """Score from 0 to 1 of the column ``text``. Null and empty texts, and those without any labelled text's
    terms, get the mean label; without labels every score is 0.5."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model, scores = shared.value, []
        for start in range(0, len(texts), BLOCK_TEXTS):
            found = [weighted(text or "", model["rare"]) for text in texts[start:start + BLOCK_TEXTS]]
            vectors = np.array([unit(values @ model["projection"][terms]) for terms, values in found], np.float32)
            scores.append(votes(vectors, model, neighbours))
        return pd.Series(np.concatenate(scores or [np.zeros(0)]))

    return score(F.coalesce("text", F.lit("")))


def training_fold() -> Column:
    """True for labels that may be learned from; every fifth document is held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 != 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(training_fold())
    scored = docs.select("doc_id", (~training_fold()).alias("held_out"), quality(spark, train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
