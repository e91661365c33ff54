"""A stored index of the words in a table's texts, and ranked searches that read only its matching part.

Layout of an index folder::

    <index>/postings/...   ``word, key, times, length``: one row for each word of each text, sorted by word
    <index>/titles/...     ``key, title`` of all texts
    <index>/size/...       one row: the number of texts and of all their words

The postings are cut by word and key, so a word that most texts hold is spread over many files, and a search
skips the files and row groups without its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}]+"
SATURATION = 1.2  # how soon more occurrences of a word stop to count
LENGTH_SHARE = 0.75  # how far long texts are held back


def words_of(text: Column) -> Column:
    """The longest runs of letters and decimal digits in ``text``, lower-cased; null has none."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), F.lower)


class WordIndex:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def build(self, texts: DataFrame) -> None:
        """Index ``key, title, texts``; the words of all elements of ``texts`` count, null elements are empty.

        Keys must be unique. A text without words is never found but counts in the mean length.
        """
        held = texts.select("key", "title", F.flatten(F.transform("texts", words_of)).alias("words"))
        held.select("key", "title", F.size("words").cast("long").alias("length")).write.parquet(f"{self.path}/titles")
        self.titles().agg(F.count(F.lit(1)).alias("texts"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")) \
            .write.parquet(f"{self.path}/size")
        found = held.select("key", F.size("words").cast("long").alias("length"), F.explode("words").alias("word"))
        found.groupBy("word", "key", "length").agg(F.count(F.lit(1)).alias("times")) \
            .repartitionByRange("word", "key").sortWithinPartitions("word", "key").write.parquet(f"{self.path}/postings")

    def titles(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/titles")

    def search(self, query: str) -> DataFrame:
        """``key, title, matched, score`` of every text with a word of ``query``.

        The score (Okapi BM25) rises with rare words and with repeats, and falls with the length of the text.
        ``matched`` is the number of distinct words found. A query without words finds nothing.
        """
        words = self.spark.range(1).select(F.array_distinct(words_of(F.lit(query)))).first()[0]
        texts, total = self.spark.read.parquet(f"{self.path}/size").select("texts", "words").first()
        hits = self.spark.read.parquet(f"{self.path}/postings").where(F.col("word").isin(words))
        spread = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))  # one row for each word of the query
        rarity = F.log(1 + (texts - F.col("n") + 0.5) / (F.col("n") + 0.5))
        relative = F.col("length") * texts / F.lit(max(total, 1))
        weight = (SATURATION + 1) * F.col("times") / (
            F.col("times") + SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * relative)
        scored = hits.join(spread, "word").groupBy("key").agg(
            F.count(F.lit(1)).cast("int").alias("matched"), F.sum(rarity * weight).alias("score"))
        return scored.join(self.titles(), "key").select("key", "title", "matched", "score")
