"""Rank within groups that may be very large.

A window partitioned by the group sends each group to one task, so a group holding a third
of the rows becomes a third of the work in one place. Here the rows are sorted globally
instead (range partitioning splits a large group over many tasks), each row's position in
the sorted output comes from its partition and its place inside it, and a small per
(partition, group) count table turns those into positions within the group. Rows that tie
share the smallest position of their tie group, found with a combining aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def rank_desc_within(df: DataFrame, group: str, value: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows of the same ``group`` with a strictly larger ``value``
    (ties share a rank; null values rank after all others)."""
    ordered = df.orderBy(F.col(group).asc_nulls_first(), F.col(value).desc_nulls_last())
    mid = F.monotonically_increasing_id()
    # fix the ids once: a recomputed sort may order ties differently
    tagged = ordered.select("*", F.shiftright(mid, _LOCAL_BITS).alias("_part"),
                            mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local")).checkpoint(eager=True)
    parts = tagged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_start"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("_part").alias("_p"), F.col(group).alias("_og"), "_start",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = tagged.join(offsets, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_og"))) \
        .withColumn("_pos", F.col("_offset") + F.col("_local") - F.col("_start"))
    first = positioned.groupBy(group, value).agg(F.min("_pos").alias("_first")).select(
        F.col(group).alias("_g"), F.col(value).alias("_v"), "_first")
    ranked = positioned.join(first, F.col(group).eqNullSafe(F.col("_g")) & F.col(value).eqNullSafe(F.col("_v")))
    return ranked.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_first") + 1).cast("int").alias(name))


def with_previous(df: DataFrame, group: str, order: list[str], value: str, name: str = "previous") -> DataFrame:
    """Add ``name`` = ``value`` of the row before in the same ``group`` by ``order``, null for the first.

    Like the rank, this sorts all rows at once, so a group may span many tasks; only the last row of each
    task is told to the next one. ``order`` should tell all rows of a group apart.
    """
    mid = F.monotonically_increasing_id()
    tagged = df.orderBy(group, *order).select("*", F.shiftright(mid, _LOCAL_BITS).alias("_part"), mid.alias("_id"),
                                              F.struct(F.col(group).alias("g"), F.col(value).alias("v")).alias("_own")).checkpoint(eager=True)
    within = F.lag("_own").over(Window.partitionBy("_part").orderBy("_id"))
    # one row for each task of the sort
    ends = tagged.groupBy("_part").agg(F.max_by("_own", "_id").alias("_end"))
    ends = ends.select("_part", F.lag("_end").over(Window.orderBy("_part")).alias("_end"))
    joined = tagged.withColumn("_before", within).join(ends, "_part").withColumn("_before", F.coalesce("_before", "_end"))
    same = F.col("_before.g").eqNullSafe(F.col(group)) & F.col("_before").isNotNull()
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], F.when(same, F.col("_before.v")).alias(name))


def totals_before(df: DataFrame, order: str, values: list[str]) -> DataFrame:
    """``df`` with each of ``values`` replaced by its sum over all rows before, by ``order``, and ``previous``, the
    order value of the row before. All rows are sorted over many tasks; a task is told the sums before it."""
    mid = F.monotonically_increasing_id()
    tagged = df.orderBy(order).select("*", F.shiftright(mid, _LOCAL_BITS).alias("_part"), mid.alias("_id")).checkpoint(eager=True)
    by_task = Window.orderBy("_part")  # one row for each task of the sort
    tasks = tagged.groupBy("_part").agg(F.max(order).alias("_last"), *[F.sum(v).alias(f"_sum_{v}") for v in values]).select(
        "_part", F.lag("_last").over(by_task).alias("_last"),
        *[F.coalesce(F.sum(f"_sum_{v}").over(by_task.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_sum_{v}") for v in values])
    within = Window.partitionBy("_part").orderBy("_id")
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    sums = {v: F.coalesce(F.sum(v).over(earlier), F.lit(0)) for v in values}
    rows = tagged.select("_part", *[F.col(f"`{c}`") for c in df.columns if c not in values], F.lag(order).over(within).alias("_lag"),
                         *[total.alias(v) for v, total in sums.items()]).join(tasks, "_part")
    return rows.select(*[(F.col(c) + F.col(f"_sum_{c}")).alias(c) if c in values else F.col(f"`{c}`") for c in df.columns],
                       F.coalesce("_lag", "_last").alias("previous"))
