"""A table that holds the newest row of every key and is kept up to date by merges.

Rows are dealt into buckets by their key. A merge finds the keys whose row changes and rewrites only the
buckets that hold them; a merge that changes nothing writes nothing. Layout of a table folder::

    <table>/data/v=<N>/bucket=<B>/...   the buckets that merge N rewrote
    <table>/_merges/v=<N>/...           one row per finished merge

A bucket is read from the last merge that wrote it, so an interrupted merge is invisible, and a reader that
has begun is not disturbed. This is a single-writer convention.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import path_exists, scratch_dir

MERGES = "version long, buckets array<int>, dealt_over int, table_schema string"


class CurrentTable:
    """``buckets`` is the number for a new table; choose it so that one bucket is a comfortable file."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 16):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), list(keys), buckets

    def merges(self) -> list:
        """One small row for each finished merge, oldest first."""
        folder = f"{self.path}/_merges"
        if not path_exists(self.spark, folder):
            return []
        return sorted(self.spark.read.schema(MERGES).option("recursiveFileLookup", "true").parquet(folder).collect())

    def stored(self) -> DataFrame | None:
        merges = self.merges()
        if not merges:
            return None
        newest = {bucket: merge.version for merge in merges for bucket in merge.buckets}
        paths = [f"{self.path}/data/v={version}/bucket={bucket}" for bucket, version in sorted(newest.items())]
        return self.spark.read.schema(T.StructType.fromJson(json.loads(merges[-1].table_schema))).parquet(*paths)

    def read(self) -> DataFrame:
        """The newest row of every key, with the number of its ``copies`` over all merges."""
        rows = self.stored()
        if rows is None:
            raise FileNotFoundError(f"nothing has been merged into {self.path}")
        copies = F.aggregate(F.map_values("_copies"), F.lit(0).cast("long"), lambda n, more: n + more)
        return rows.withColumn("copies", copies).drop("_copies")

    def merge(self, rows: DataFrame, order: Sequence[str], batch: str) -> list[int]:
        """Take ``rows`` into the table; returns the buckets that were rewritten.

        Of each key the row with the greatest ``order`` stays, nulls losing; rows that lack a part of the key
        are left out. ``batch`` names the delivery a row came with. Deliveries are counted apart, so merging one
        again adds no copies, and one that comes again with more rows counts as the larger.
        """
        merges = self.merges()
        of = merges[-1].dealt_over if merges else self.buckets
        payload = [c for c in rows.columns if c not in self.keys]
        rank = lambda row="": F.struct(*[F.col(f"{row}{c}") for c in order])
        delivered = rows.dropna(subset=self.keys).groupBy(*self.keys, F.col(batch).cast("string").alias("_batch")).agg(
            F.max_by(F.struct(*payload, *[F.col(k).alias(f"_key_{k}") for k in self.keys]), rank()).alias("_row"),
            F.count(F.lit(1)).alias("_n"))
        rank_of = lambda row: F.struct(*[F.col(row)[f"_key_{c}" if c in self.keys else c] for c in order])
        incoming = delivered.groupBy(*self.keys).agg(
            F.max_by("_row", rank_of("_row")).alias("_new"),
            F.map_from_entries(F.collect_list(F.struct(F.coalesce("_batch", F.lit("")), "_n"))).alias("_more"))
        stored = self.stored()
        if stored is None:
            changed = incoming.select(*self.keys, *[F.col(f"_new.`{c}`").alias(c) for c in payload], F.col("_more").alias("_copies"))
        else:
            if set(stored.columns) != {*rows.columns, "_copies"}:
                raise ValueError(f"{self.path} has other columns than the rows to merge")
            held = stored.select(*self.keys, F.struct(*payload, *[F.col(k).alias(f"_key_{k}") for k in self.keys]).alias("_old"), "_copies")
            newer = F.col("_old").isNull() | (rank_of("_new") > rank_of("_old"))
            count = lambda name: F.coalesce(F.col(name), F.create_map().cast("map<string,bigint>"))
            copies = F.map_zip_with(count("_copies"), "_more", lambda _, a, b: F.greatest(a, b))
            more = F.exists(F.map_entries("_more"), lambda e: F.coalesce(F.try_element_at(count("_copies"), e.key), F.lit(0)) < e.value)
            winner = F.when(newer, F.col("_new")).otherwise(F.col("_old"))
            changed = incoming.join(held, self.keys, "left").where(newer | more).select(
                *self.keys, *[winner[c].alias(c) for c in payload], copies.alias("_copies"))
        folder = scratch_dir(self.spark, "merge")
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(of)).cast("int")
        changed = changed.withColumn("bucket", bucket)
        changed.write.parquet(folder)
        changes = self.spark.read.schema(changed.schema).parquet(folder)
        touched = sorted(r.bucket for r in changes.select("bucket").distinct().collect())
        if not touched:
            return []
        if stored is not None:
            kept = stored.withColumn("bucket", bucket).where(F.col("bucket").isin(touched)).join(changes, self.keys, "left_anti")
            changes = changes.unionByName(kept)
        version = merges[-1].version + 1 if merges else 0
        # rebalancing keeps a bucket in few files, and splits one that has grown large
        changes.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/data/v={version}")
        entry = [(version, touched, of, changed.drop("bucket").schema.json())]
        self.spark.createDataFrame(entry, MERGES).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/_merges/v={version}")
        return touched
