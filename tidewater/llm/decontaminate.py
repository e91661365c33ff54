"""Benchmark decontamination by winnowed fingerprints, in DataFrame functions throughout.

Of the word k-gram hashes of a text, the smallest in every sliding window of w is kept. Two texts
that share k + w - 1 consecutive words share such a window and therefore a kept hash, so joining
the kept hashes of documents and benchmark items misses no document. In the documents found this
way, hits are then extended to all words of every occurring window, compared by their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import documents, row_key, stored

WINDOW_WORDS = 10
HASH_WINDOW = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row, however often later expressions use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def slices(array: str, length: Column | int, make) -> Column:
    """``make`` of every run of ``length`` consecutive elements; none for shorter arrays."""
    last = F.size(array) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: make(i, F.slice(array, i + 1, length)))
                  ).otherwise(F.array())


def winnowed(texts: DataFrame, lengths: list[int], hash_window: int = HASH_WINDOW) -> DataFrame:
    """``texts`` (with a column ``words``) with the kept hashes for windows of each of ``lengths``
    words in ``print``, one row for each."""
    hashed = once(texts, "hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    kept = []
    for n in lengths:
        k = max(n - hash_window + 1, min(n, 5))  # short windows keep every hash: a few words are too common
        hashed = once(hashed, f"grams{n}", slices("hashes", k, lambda i, run, n=n: F.xxhash64(F.lit(n), run)))
        kept.append(slices(f"grams{n}", n - k + 1, lambda i, run: F.array_min(run)))
    columns = [c for c in texts.columns if c != "words"]
    return hashed.select(*columns, F.explode(F.array_distinct(F.concat(*kept))).alias("print"))


def benchmark_hits(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``row_key, n_hit, items`` for the rows of ``docs`` that hold a window of an item.

    A window is ``window_words`` consecutive words of an item; an item of fewer words, but not
    none, is one window. ``n_hit`` counts the document's words inside occurrences of windows,
    ``items`` lists the ids of their items as sorted strings. Null texts have no words.
    """
    items = stored(items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
                   .withColumn("length", F.least(F.size("words"), F.lit(window_words))), "benchmark-words")
    lengths = [r.length for r in items.select("length").distinct().orderBy("length").collect()]  # window_words at most
    if not lengths:
        return docs.select(row_key().alias("row_key"), F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<string>").alias("items")).where("false")
    prints = None
    for n in lengths:
        some = winnowed(items.where(F.col("length") == n).select("words"), [n]).distinct()
        prints = some if prints is None else prints.union(some)
    texts = docs.select(row_key().alias("row_key"), words(F.col("text")).alias("words"))
    found = stored(winnowed(texts, lengths).join(prints, "print").select("row_key").distinct(), "benchmark-candidates")

    spans = lambda n: slices("words", F.lit(n), lambda i, run: F.struct(
        i.alias("start"), (i + n).alias("end"), F.concat_ws(" ", run).alias("window")))
    item_windows = F.when(F.lit(False), F.array())
    for n in lengths:
        item_windows = F.when(F.col("length") == n, F.transform(spans(n), lambda s: s["window"])).otherwise(item_windows)
    windows = items.select("item_id", F.explode(item_windows).alias("window")).distinct()

    suspects = docs.select(row_key().alias("row_key"), "text").join(found, "row_key", "left_semi").distinct()
    suspects = once(suspects.select("row_key", "text"), "words", words(F.col("text"))).drop("text")
    placed = suspects.select("row_key", F.inline(F.concat(*[spans(n) for n in lengths])))
    hits = placed.join(windows, "window").groupBy("row_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda seen, s: F.struct((seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["to"]), F.lit(0))).alias("n"),
                                 F.greatest(seen["to"], s["end"]).alias("to")),
        lambda seen: seen["n"].cast("long"))
    return hits.select("row_key", covered.alias("n_hit"), "items")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words and which benchmark items it shares."""
    docs = documents(spark, data_dir)
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    hits = stored(benchmark_hits(docs, items), "benchmark-hits")
    counted = docs.select("doc_id", row_key().alias("row_key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(hits, "row_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", listed).cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the rows that hold a window of a benchmark item."""
    hits = stored(benchmark_hits(docs, items, window_words).select("row_key"), "contaminated-documents")
    packed = docs.select(row_key().alias("row_key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return packed.join(hits, "row_key", "left_anti").select("row.*")
