"""Ranked lexical search by pipelined term partitioning.

The terms of the items are dealt to a few owners, rarest terms first. An item travels from owner to owner as
a bundle that carries a sparse accumulator: the documents met so far and their scores. Each stage joins the
bundles with the postings of its own terms, adds what those contribute, and hands the bundles on; behind the
last owner the best documents are selected.

Documents are dealt into shards of bounded size, and a bundle belongs to one item and one shard, so no task
depends on how common a term is. Between stages a bundle drops the documents that cannot reach the shard's
best ones with all terms still to come; that never changes a result. Items are searched in blocks of bounded
size, whose terms are broadcast.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.common import column_texts, documents, stored

RESULTS = 10
OWNERS = 4
SHARD_ROWS = 8192
BLOCK_ITEMS = 512
BLOCK_BYTES = 2**24
# letters and digits of ASCII, upper case lowered, and all bytes of other characters; the rest separates terms
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

INDEX = "doc_id long, n long, terms array<int>, counts array<int>"
BUNDLE = "shard long, item int, places array<int>, scores array<long>"


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(LETTERS).split()


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from one array a row."""
    ends = np.cumsum([0] + [len(a) for a in arrays])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays or [np.zeros(0)]), kind))


def flat(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of a list column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    return np.repeat(np.arange(len(column)), lengths), column.flatten().to_numpy()


def index_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Length of every document that has terms, and how often it holds the terms that have numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def index(batches):
        get = shared.value.get
        for batch in batches:
            ids, lengths, terms, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0), column_texts(batch)):
                words = terms_of(text)
                if words:
                    found = np.fromiter(map(get, words, repeat(-1)), np.int32, len(words))
                    held, n = np.unique(found[found >= 0], return_counts=True)
                    ids.append(doc_id.as_py()), lengths.append(len(words)), terms.append(held), counts.append(n)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()),
                                              lists(terms, pa.int32()), lists(counts, pa.int32())],
                                             names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


def gain(counts: np.ndarray, lengths: np.ndarray, n_docs: int, total: int) -> np.ndarray:
    """What a term adds per unit of its weight, from its count in a document of the given length."""
    m = 25 + 75 * lengths.astype(np.int64) * n_docs // total
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * m)


def term_statistics(index: DataFrame, size: int, n_docs: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``size`` terms the number of documents that hold it and its greatest gain in any of them."""

    def tally(batches):
        held, most = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            rows, terms = flat(batch.column(1))
            held += np.bincount(terms, minlength=size)
            np.maximum.at(most, terms, gain(flat(batch.column(2))[1], batch.column(0).to_numpy()[rows], n_docs, total))
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(held[at]), pa.array(most[at])],
                                         names=["term", "held", "most"])

    held, most = np.zeros(size, np.int64), np.zeros(size, np.int64)
    parts = index.select("n", "terms", "counts").mapInArrow(tally, "term int, held long, most long")
    for row in parts.groupBy("term").agg(F.sum("held").alias("held"), F.max("most").alias("most")).collect():
        held[row.term], most[row.term] = row.held, row.most  # at most one row for each term of the block
    return held, most


def owned(index: DataFrame, owner: np.ndarray, stage: int) -> DataFrame:
    """``index`` with the postings of one owner's terms only; every document keeps its row."""

    def pick(batches):
        for batch in batches:
            rows, terms = flat(batch.column("terms"))
            mine = owner[terms] == stage
            ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(rows[mine], minlength=batch.num_rows))]), pa.int32())
            kept = [pa.ListArray.from_arrays(ends, pa.array(x[mine])) for x in (terms, flat(batch.column("counts"))[1])]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("shard", "row", "doc_id", "n")], *kept],
                                             names=["shard", "row", "doc_id", "n", "terms", "counts"])

    return index.select("shard", "row", "doc_id", "n", "terms", "counts").mapInArrow(
        pick, f"shard long, row long, {INDEX}")


def accumulated(bundles: pa.Table, rows: pa.Table, shared: dict) -> tuple[pa.Array, np.ndarray]:
    """Ids of a shard's documents, in order, and the items' scores for them after one more owner's terms.

    Documents without an id come last; the order is the same at every stage, so bundles name places in it.
    """
    rows, ids = rows.combine_chunks(), rows["doc_id"].combine_chunks()
    order = np.lexsort((rows["row"].to_numpy(), ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    scores = np.zeros((len(shared["to_come"]), len(order)), np.int64)
    for item, places, carried in zip(bundles["item"].to_numpy(), bundles["places"], bundles["scores"]):
        scores[item, places.values.to_numpy()] = carried.values.to_numpy()
    at, terms = flat(rows["terms"])
    gains = gain(flat(rows["counts"])[1], rows["n"].to_numpy()[at], shared["docs"], shared["terms"])
    by_term = np.argsort(terms, kind="stable")
    for postings in np.split(by_term, 1 + np.flatnonzero(np.diff(terms[by_term]))):
        if len(postings):
            items, weights = shared["uses"][terms[postings[0]]]
            scores[items[:, None], place[at[postings]]] += weights[:, None] * gains[postings]
    return ids.take(pa.array(order)), scores


def search_block(index: DataFrame, items: list[Counter], k: int, owners: int) -> DataFrame:
    """``item, doc_id, score``: the ``k`` best documents of every shard for items given as counts of numbered terms."""
    spark = index.sparkSession
    totals = index.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    size = 1 + max((term for item in items for term in item), default=0)
    held, most = term_statistics(index, size, totals.docs, totals.terms)
    owner = np.zeros(size, np.int32)
    owner[np.argsort(held, kind="stable")] = np.arange(size) * owners // size
    uses, to_come = {}, np.zeros((owners, len(items)), np.int64)
    for i, item in enumerate(items):
        for term, times in item.items():
            weight = times * math.floor(1000 * math.log((2 * totals.docs + 2) / (2 * int(held[term]) + 1)))
            uses.setdefault(term, []).append((i, weight))
            to_come[:owner[term], i] += weight * most[term]
    shared = spark.sparkContext.broadcast({
        "docs": totals.docs, "terms": totals.terms, "to_come": to_come.T,
        "uses": {term: tuple(np.array(x, np.int64) for x in zip(*found)) for term, found in uses.items()}})

    def pass_on(stage: int):
        def add(bundles: pa.Table, rows: pa.Table) -> pa.Table:
            found = []
            if rows.num_rows:
                _, scores = accumulated(bundles, rows, shared.value)
                for i, row in enumerate(scores):
                    cutoff = np.partition(row, -k)[-k] if len(row) >= k else 0
                    kept = np.flatnonzero((row > 0) & (row + shared.value["to_come"][i, stage] >= cutoff))
                    if len(kept):
                        found.append((i, kept, row[kept]))
            shard = rows["shard"][0].as_py() if found else 0
            return pa.table([pa.array([shard] * len(found), pa.int64()), pa.array([i for i, _, _ in found], pa.int32()),
                             lists([p for _, p, _ in found], pa.int32()), lists([s for _, _, s in found], pa.int64())],
                            names=["shard", "item", "places", "scores"])
        return add

    def select(bundles: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        ids = pa.array([], pa.int64())
        if rows.num_rows:
            ids, scores = accumulated(bundles, rows, shared.value)
            for i, row in enumerate(scores):
                met = np.flatnonzero(row)
                best = met[np.argsort(-row[met], kind="stable")[:k]]
                found.append((np.full(len(best), i, np.int32), best, row[best]))
        item, place, score = (np.concatenate(x) for x in zip(*found))
        return pa.table([pa.array(item), ids.take(pa.array(place)), pa.array(score)], names=["item", "doc_id", "score"])

    bundles = spark.createDataFrame([], BUNDLE)
    for stage in range(owners):
        met = bundles.groupBy("shard").cogroup(owned(index, owner, stage).groupBy("shard"))
        bundles = met.applyInArrow(pass_on(stage), BUNDLE) if stage < owners - 1 else met.applyInArrow(
            select, "item int, doc_id long, score long")
    return bundles


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS, owners: int = OWNERS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents (``doc_id, text``) that match each item (``item_id, text``) best.

    Only scores above zero count; equal ones rank by doc_id, documents without one last. Null, empty and
    termless texts match nothing and do not count as documents. Repeated document rows are documents of
    their own. Repeated items count once; items that share an id but not their text are ranked apart.
    """
    spark, asked = docs.sparkSession, stored(items.select("item_id", "text").where("text is not null").distinct(), "search-items")
    size = asked.agg(F.count(F.lit(1)).alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(1, -(-size.items // BLOCK_ITEMS), -(-size.bytes // BLOCK_BYTES))
    answers = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # bounded by the block size
        numbers: dict[bytes, int] = {}
        wanted = [Counter(numbers.setdefault(t, len(numbers)) for t in terms_of(row.text)) for row in rows]
        index = stored(index_terms(docs, numbers).withColumn("row", F.monotonically_increasing_id()), "search-index")
        shards = -(-index.count() // SHARD_ROWS) or 1
        found = search_block(index.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))), wanted, k, owners)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)],
                                      T.StructType([T.StructField("item", T.IntegerType()), asked.schema["item_id"]]))
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        answers.append(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, answers)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
