"""Language identification by words, backing off to shorter and shorter character n-grams.

A word seen in training scores each language by its log frequency there. An unseen word scores by
its character 4-grams; if none of them was seen, by its 3-grams, and so on. A text's scores are the
sums over all its words.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import column_texts, documents, stored

TRAINING_ROWS = 20_000
TABLE_ROWS = 60_000
LONGEST_GRAM = 4
SMOOTHING = 0.5
UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")


def grams(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


def language_counts(docs: DataFrame, rows: int = TRAINING_ROWS, table_rows: int = TABLE_ROWS) -> DataFrame:
    """``size, term, lang, n``: how often words (size 0) and character n-grams (size n) occur in
    each language, for the most frequent terms of each size.

    Languages share the ``table_rows`` terms of a size, and the at most ``rows`` documents that are counted,
    in equal parts, so a large language leaves room for a small one. Documents are picked by a hash of doc_id.
    """
    known = docs.where("lang is not null and doc_id is not null")
    langs = max(1, known.select("lang").distinct().count())
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.select("doc_id", "lang").distinct().withColumn("turn", turn).where(F.col("turn") <= max(1, rows // langs))
    texts = known.join(F.broadcast(picked.select("doc_id", "lang")), ["doc_id", "lang"]).select("text", "lang")

    def count(batches):
        for batch in batches:
            words: dict[str, Counter] = {}
            for text, lang in zip(column_texts(batch), batch.column(1).to_pylist()):
                words.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
            rows_ = []
            for lang, seen in words.items():
                rows_ += [(0, w, lang, n) for w, n in seen.items()]
                for size in range(1, LONGEST_GRAM + 1):
                    parts: Counter = Counter()
                    for w, n in seen.items():
                        for g in grams(w, size):
                            parts[g] += n
                    rows_ += [(size, g, lang, n) for g, n in parts.items()]
            if rows_:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows_)], names=["size", "term", "lang", "n"])

    counts = (texts.mapInArrow(count, "size long, term string, lang string, n long")
              .groupBy("size", "term", "lang").agg(F.sum("n").alias("n")))
    counts = stored(counts, "language-counts")
    place = F.row_number().over(Window.partitionBy("size", "lang").orderBy(F.desc("n"), "term"))
    kept = counts.withColumn("place", place).where(F.col("place") <= max(1, table_rows // langs))
    return counts.join(kept.select("size", "term").distinct(), ["size", "term"])


class Backoff:
    """Scores texts with the tables of words and character n-grams."""

    def __init__(self, langs: list[str], tables: list[tuple[dict[str, int], np.ndarray]]):
        self.langs, self.tables = langs, tables

    def unseen(self, words: list[str]) -> np.ndarray:
        """Summed scores of words that are not in the table: each is the mean of its longest known n-grams."""
        rows: list[list[int]] = [[] for _ in self.tables]
        shares: list[list[float]] = [[] for _ in self.tables]
        for word in words:
            for size in range(LONGEST_GRAM, 0, -1):
                known = self.tables[size][0]
                found = [known[g] for g in grams(word, size) if g in known]
                if found:
                    rows[size] += found
                    shares[size] += [1 / len(found)] * len(found)
                    break
        return sum(np.array(s) @ t[1][r] for r, s, t in zip(rows, shares, self.tables) if r)

    def predict(self, text: str) -> tuple[str, float]:
        words = WORD.findall(text.lower())
        if not self.langs or not any(c.isalpha() for w in words for c in w):  # a fraction sign is no letter
            return UNKNOWN, 0.0
        known, scores = self.tables[0]
        rows = [known[w] for w in words if w in known]
        total = scores[rows].sum(0) + self.unseen([w for w in words if w not in known])
        best = int(total.argmax())
        return self.langs[best], float(1 / np.exp(total - total[best]).sum())


def language_model(counts: DataFrame) -> tuple[list[str], list[tuple[dict[str, int], np.ndarray]]]:
    """Log frequencies of the counted terms by language; bounded by the rows of ``counts``."""
    seen = counts.toPandas()
    langs = sorted(seen["lang"].unique())
    if not langs:
        return [], []
    tables = []
    for size in range(LONGEST_GRAM + 1):
        some = seen[seen["size"] == size].pivot_table(index="term", columns="lang", values="n", fill_value=0)
        some = some.reindex(columns=langs, fill_value=0)
        values = some.to_numpy(float).reshape(-1, len(langs)) + SMOOTHING
        tables.append(({t: i for i, t in enumerate(some.index)}, np.log(values / values.sum(0)) if len(values) else values))
    return langs, tables


def language(spark: SparkSession, counts: DataFrame) -> Column:
    """Struct ``lang, score`` for the column ``text``: the likeliest language and its probability.
    A text that is null or has no letter is ``und`` with score 0, as is any text if nothing was learned."""
    shared = spark.sparkContext.broadcast(language_model(counts))
    ready: list[Backoff] = []

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        ready or ready.append(Backoff(*shared.value))
        return pd.DataFrame([ready[0].predict(t or "") for t in texts], columns=["lang", "score"])

    return predict(F.coalesce("text", F.lit("")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds of them that are not held out."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language(spark, language_counts(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
