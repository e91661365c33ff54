"""Exact top-k search by inner product, in three phases with a uniform threshold.

The components of the vectors are dealt into parts, and each part is a score list of its own: the
total score of a candidate is the sum of its scores in all parts.

1. Each part gives its best candidates for every query. Their total scores are looked up, and the
   k-th best of them is a safe cutoff: no result can score less.
2. Every query gets its cutoff. A total that reaches it needs a score of at least cutoff / parts in
   some part, so each part returns just the entries that do. A block holds all parts of its vectors
   and drops the entries whose other parts leave them short of the cutoff.
3. The totals of the entries that came back are resolved exactly and ranked.

Equal vectors are searched once and expanded to rows at the end, so a vector that a third of the
rows share costs no more than any other. Queries and candidates meet in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored

RESULTS = 5
PARTS = 2
BLOCK_ROWS = 1024
SCALE = 256


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vec`` with components floor(scale * x). Rows without vec_id and vectors that are
    null or hold a null or non-finite component are left out."""
    double = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.transform(double, lambda x: F.floor(x * scale)).alias("vec")))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; short rows end in zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def part_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point is used only where it cannot round."""
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1]) < 2.0**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def search_blocks(queries: DataFrame, rows: DataFrame, width: int, parts: int, keep: int | None) -> DataFrame:
    """Entries ``query, part, v, score`` of every part: the ``keep`` best of each block, or with
    ``keep`` None all that reach their query's share of ``queries.cutoff`` and whose other parts do
    not leave them short of it."""
    n_rows, n_queries = rows.count(), queries.count()
    down, across = -(-n_rows // BLOCK_ROWS) or 1, -(-n_queries // BLOCK_ROWS) or 1
    # both sides number their blocks with the same type: equal numbers of two types are dealt to different tasks
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod("v", F.lit(n)).cast("int")
    left = rows.select(own(down).alias("i"), spread(across).alias("j"), "v", "vec")
    right = queries.select(spread(down).alias("i"), own(across).alias("j"), "v", "vec", "cutoff")
    bounds = np.linspace(0, width, parts + 1).astype(int)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            x, q = matrix(block["vec"], width), matrix(asked["vec"], width)
            names, queries_ = block["v"].to_numpy(), asked["v"].to_numpy()
            lists = [part_scores(q[:, a:b], x[:, a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            cutoff = asked["cutoff"].to_numpy()[:, None]
            hopeful = sum(lists) >= cutoff if keep is None else None
            for part, scores in enumerate(lists):
                if keep is None:
                    at = np.nonzero(hopeful & (scores * parts >= cutoff))
                else:
                    best = np.argpartition(-scores, min(keep, len(names)) - 1, 1)[:, :keep]
                    at = np.repeat(np.arange(len(best)), best.shape[1]), best.ravel()
                found.append((queries_[at[0]], np.full(len(at[0]), part, np.int32), names[at[1]], scores[at]))
        empty = [np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        return pa.table([np.concatenate(c) for c in zip(empty, *found)], names=["query", "part", "v", "score"])

    return (left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))
            .applyInArrow(search, "query long, part int, v long, score long"))


def total_scores(pairs: DataFrame, queries: DataFrame, rows: DataFrame) -> DataFrame:
    """``query, v, least_id, score`` with the exact inner product of each pair ``query, v``."""
    product = F.aggregate(F.zip_with("vec", "asked", lambda x, y: F.coalesce(x * y, F.lit(0))), F.lit(0).cast("long"),
                          lambda total, x: total + x)
    asked = queries.select(F.col("v").alias("query"), F.col("vec").alias("asked"))
    return pairs.join(rows, "v").join(asked, "query").select("query", "v", "least_id", product.alias("score"))


def top_k(vectors: DataFrame, asks: DataFrame, k: int = RESULTS, parts: int = PARTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the largest inner product
    for each row of ``asks`` (both ``vec_id, vec`` with integer components), the row itself left out.

    Ties go to the smaller vec_id. Missing components count as zero. Fewer rows give fewer results;
    an empty table gives none. Repeated rows count once.
    """
    named = vectors.select("vec_id", "vec", F.xxhash64("vec").alias("v")).distinct()
    turn = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    members = stored(named.withColumn("turn", turn).where(F.col("turn") <= k + 1), "vector-members")
    rows = members.where("turn = 1").select("v", "vec", F.col("vec_id").alias("least_id"))
    asked = stored(asks.select("vec_id", "vec", F.xxhash64("vec").alias("v")).distinct(), "query-vectors")
    queries = asked.groupBy("v").agg(F.any_value("vec").alias("vec"))
    width = members.agg(F.max(F.size("vec"))).first()[0] or 0
    if not width:
        width = 1

    first = search_blocks(queries.withColumn("cutoff", F.lit(0).cast("long")), rows, width, parts, k + 1)
    place = F.row_number().over(Window.partitionBy("query", "part").orderBy(F.desc("score"), "v"))
    leaders = first.withColumn("place", place).where(F.col("place") <= k + 1).select("query", "v").distinct()
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "least_id"))
    ranked = total_scores(leaders, queries, rows).withColumn("place", best).where(F.col("place") <= k + 1)
    cutoffs = ranked.groupBy("query").agg(F.when(F.count("v") > k, F.min("score")).alias("cutoff"))
    lowest = F.lit(-(2**62) // parts)  # fewer than k + 1 candidates: all of them are wanted
    told = queries.join(cutoffs.withColumnRenamed("query", "v"), "v", "left")
    told = stored(told.withColumn("cutoff", F.coalesce("cutoff", lowest)), "query-cutoffs")

    entries = search_blocks(told, rows, width, parts, None).select("query", "v").distinct()
    resolved = total_scores(entries, told, rows).withColumn("place", best).where(F.col("place") <= k + 1)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    hits = (resolved.select("query", "v", "score").join(members.select("v", "vec_id"), "v")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1))
    answers = asked.select(F.col("vec_id").alias("query_id"), F.col("v").alias("query")).join(hits, "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (answers.where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every 50th one."""
    vectors = integer_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
    vectors = stored(vectors, "integer-vectors")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
