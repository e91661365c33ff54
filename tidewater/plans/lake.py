"""Jobs over the lake's own file listing: newest snapshots, version files, table history,
inventory, retention and freshness, plus routing of files to readers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import format_epoch_ms
from tidewater.operators.reshape import reorder_columns
from tidewater.session import read_table
from tidewater.sources.files import READERS

SNAPSHOT = ["workspace", "dataset", "snapshot_stamp"]
TABLE = ["workspace", "dataset"]


def bronze_snapshots(files: DataFrame) -> DataFrame:
    """One row per bronze snapshot with its completeness, file count and sizes."""
    return (
        files.where(F.col("layer") == "bronze")
        .groupBy(*SNAPSHOT)
        .agg(F.bool_and("is_complete").alias("complete"), F.count(F.lit(1)).alias("file_count"),
             F.sum("size_bytes").alias("size_bytes"), F.sum("row_count").alias("row_count"))
    )


def newest_complete(snapshots: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("snapshot_stamp", "file_count", "size_bytes", "row_count"), F.col("snapshot_stamp"))
    return (
        snapshots.where("complete").groupBy(*TABLE).agg(best.alias("s"))
        .select(*TABLE, "s.snapshot_stamp", F.col("s.file_count").cast("bigint").alias("file_count"),
                F.col("s.size_bytes").cast("bigint").alias("size_bytes"),
                F.col("s.row_count").cast("bigint").alias("row_count"))
    )


def latest_snapshot_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_complete(bronze_snapshots(read_table(spark, data_dir, "lake_files")))


def version_files(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    silver = read_table(spark, data_dir, "lake_files").where(F.col("layer") == "silver")
    if version is None:
        latest = silver.groupBy(*TABLE).agg(F.max("version").alias("version"))
        chosen = silver.join(latest, [*TABLE, "version"])
    else:
        chosen = silver.where(F.col("version") == version)
    return chosen.select(*TABLE, "version", "path", "size_bytes", "row_count")


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = read_table(spark, data_dir, "lake_files").where(F.col("layer") == "silver")
    first = F.min_by(F.struct("commit_ms", "operation", "user_metadata"), F.col("file_id"))
    per_version = silver.groupBy(*TABLE, "version").agg(first.alias("f"), F.count(F.lit(1)).alias("file_count"))
    out = per_version.select(
        F.col("f.commit_ms").alias("timestamp"), "version", F.col("f.operation").alias("operation"),
        F.col("f.user_metadata").alias("userMetadata"), *TABLE,
        format_epoch_ms(F.col("f.commit_ms")).alias("formatted"), "file_count")
    return reorder_columns(out, ["timestamp", "version", "operation", "userMetadata"]).orderBy(
        *TABLE, F.col("version").desc())


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "lake_files")
    keys = [*TABLE, "layer"]
    totals = files.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_files"), F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
        F.max(F.when(F.col("layer") == "silver", F.col("version"))).alias("current_version"))
    silver_current = (
        files.where(F.col("layer") == "silver").join(
            totals.select(*keys, "current_version"), [*keys])
        .where(F.col("version") == F.col("current_version"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("s_files"), F.sum("size_bytes").alias("s_bytes"))
    )
    bronze_current = newest_complete(bronze_snapshots(files)).select(
        *TABLE, F.lit("bronze").alias("layer"), F.col("snapshot_stamp").alias("newest_stamp"),
        F.col("file_count").alias("b_files"), F.col("size_bytes").alias("b_bytes"))
    joined = totals.join(silver_current, keys, "left").join(bronze_current, keys, "left")
    is_silver = F.col("layer") == "silver"
    return joined.select(
        *keys, "current_version", "newest_stamp",
        F.when(is_silver, F.coalesce("s_files", F.lit(0))).otherwise(F.coalesce("b_files", F.lit(0)))
        .cast("bigint").alias("current_files"),
        F.when(is_silver, F.coalesce("s_bytes", F.lit(0))).otherwise(F.coalesce("b_bytes", F.lit(0)))
        .cast("bigint").alias("current_bytes"),
        F.col("total_files").cast("bigint"), F.col("total_bytes").cast("bigint"), "last_modified")


def format_commit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "lake_files").where(F.col("commit_ms").isNotNull())
    return files.select("file_id", "commit_ms", format_epoch_ms(F.col("commit_ms")).alias("formatted"))


def reader_for(path: Column) -> tuple[Column, Column]:
    """(extension, reader) for a path: excel for xlsx/xls/xlsm, csv, parquet, json otherwise."""
    name = F.element_at(F.split(path, "/"), -1)
    ext = F.when(name.contains("."), F.lower(F.element_at(F.split(name, r"\."), -1))).otherwise(F.lit(""))
    readers = F.create_map(*[F.lit(x) for pair in READERS.items() for x in pair])
    return ext, F.coalesce(F.try_element_at(readers, ext), F.lit("json"))


def route_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "lake_files")
    ext, reader = reader_for(F.col("path"))
    return files.select("file_id", "path", ext.alias("ext"), reader.alias("reader"))


def snapshot_retention_plan(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    files = read_table(spark, data_dir, "lake_files").where(F.col("layer") == "bronze")
    snaps = bronze_snapshots(files)
    w = Window.partitionBy(*TABLE).orderBy(F.col("snapshot_stamp").desc())
    complete = snaps.where("complete").select(*SNAPSHOT, F.row_number().over(w).alias("rank"))
    newest = complete.where("rank = 1").select(*TABLE, F.col("snapshot_stamp").alias("newest"))
    marked_complete = complete.where(F.col("rank") > keep).select(*SNAPSHOT)
    marked_incomplete = snaps.where(~F.col("complete")).join(newest, TABLE) \
        .where(F.col("snapshot_stamp") < F.col("newest")).select(*SNAPSHOT)
    marked = marked_complete.unionByName(marked_incomplete)
    return files.join(marked, SNAPSHOT).select(*SNAPSHOT, "path", "size_bytes")


# dataset refresh cadence in days; anything not listed is refreshed monthly
CADENCE_DAYS = {
    "gas_flows": 1, "carbon_intensity": 1, "live_faults": 1, "flood_forecast": 1,
    "catalogue": 7, "charge_points_uk": 7, "charge_points_london": 7, "trade_barriers": 7,
}
DEFAULT_CADENCE_DAYS = 30


def dataset_freshness(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    latest = latest_snapshot_per_dataset(spark, data_dir)
    if as_of is None:
        as_of = read_table(spark, data_dir, "lake_files").select(F.max("modified_at")).first()[0]
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    cadence = F.coalesce(F.element_at(F.create_map(*[x for k, v in CADENCE_DAYS.items() for x in (F.lit(k), F.lit(v))]),
                                      F.col("dataset")), F.lit(DEFAULT_CADENCE_DAYS)).cast("int")
    stamp = F.try_to_timestamp(F.col("snapshot_stamp"), F.lit("yyyyMMdd_HHmmss"))
    age = (F.lit(int(as_of.timestamp() * 1_000_000)) - F.unix_micros(stamp)) / 3.6e9
    return latest.select(*TABLE, "snapshot_stamp", cadence.alias("cadence_days"), age.alias("age_hours")) \
        .withColumn("stale", F.col("age_hours") > 24 * F.col("cadence_days"))


# ---- independent restatements in SQL (DuckDB dialect), used to check the jobs above -------

NEWEST_COMPLETE_SNAPSHOT_SQL = """
WITH snaps AS (
  SELECT workspace, dataset, snapshot_stamp, bool_and(is_complete) AS complete, count(*) AS file_count,
         sum(size_bytes) AS size_bytes, sum(row_count) AS row_count
  FROM lake_files WHERE layer = 'bronze' GROUP BY workspace, dataset, snapshot_stamp
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY workspace, dataset ORDER BY snapshot_stamp DESC) AS pick
  FROM snaps WHERE complete
)
SELECT workspace, dataset, snapshot_stamp, CAST(file_count AS BIGINT) AS file_count,
       CAST(size_bytes AS BIGINT) AS size_bytes, CAST(row_count AS BIGINT) AS row_count
FROM ranked WHERE pick = 1
"""

RETENTION_PLAN_SQL = """
WITH snaps AS (
  SELECT workspace, dataset, snapshot_stamp, bool_and(is_complete) AS complete
  FROM lake_files WHERE layer = 'bronze' GROUP BY workspace, dataset, snapshot_stamp
), ranked AS (
  SELECT *, CASE WHEN complete THEN row_number() OVER (PARTITION BY workspace, dataset, complete
                                                       ORDER BY snapshot_stamp DESC) END AS complete_rank,
         max(CASE WHEN complete THEN snapshot_stamp END) OVER (PARTITION BY workspace, dataset) AS newest
  FROM snaps
), marked AS (
  SELECT workspace, dataset, snapshot_stamp FROM ranked
  WHERE (complete AND complete_rank > 3) OR (NOT complete AND snapshot_stamp < newest)
)
SELECT f.workspace, f.dataset, f.snapshot_stamp, f.path, f.size_bytes
FROM lake_files f JOIN marked m
  ON f.workspace = m.workspace AND f.dataset = m.dataset AND f.snapshot_stamp = m.snapshot_stamp
WHERE f.layer = 'bronze'
"""

COMMIT_TIME_TEXT_SQL = """
SELECT file_id, commit_ms,
       CASE WHEN commit_ms < 0 OR commit_ms > 253402300799999 THEN 'Invalid: ' || CAST(commit_ms AS VARCHAR)
            ELSE strftime(make_timestamp(commit_ms * 1000), '%Y-%m-%d %H:%M:%S') END AS formatted
FROM lake_files WHERE commit_ms IS NOT NULL
"""

READER_ROUTE_SQL = """
WITH named AS (SELECT file_id, path, regexp_extract(path, '[^/]*$') AS name FROM lake_files)
SELECT file_id, path, CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '[^.]*$')) ELSE '' END AS ext,
       CASE WHEN lower(regexp_extract(name, '[^.]*$')) IN ('xlsx', 'xls', 'xlsm') AND contains(name, '.') THEN 'excel'
            WHEN lower(regexp_extract(name, '[^.]*$')) = 'csv' AND contains(name, '.') THEN 'csv'
            WHEN lower(regexp_extract(name, '[^.]*$')) = 'parquet' AND contains(name, '.') THEN 'parquet'
            ELSE 'json' END AS reader
FROM named
"""

CURRENT_VERSION_FILES_SQL = """
SELECT workspace, dataset, version, path, size_bytes, row_count
FROM lake_files f
WHERE layer = 'silver' AND version = (SELECT max(version) FROM lake_files g WHERE g.layer = 'silver'
                                      AND g.workspace = f.workspace AND g.dataset = f.dataset)
"""

TABLE_HISTORY_SQL = """
WITH per_version AS (
  SELECT workspace, dataset, version, arg_min(commit_ms, file_id) AS commit_ms, arg_min(operation, file_id) AS operation,
         arg_min(user_metadata, file_id) AS user_metadata, count(*) AS file_count
  FROM lake_files WHERE layer = 'silver' GROUP BY workspace, dataset, version
)
SELECT commit_ms AS timestamp, version, operation, user_metadata AS userMetadata, workspace, dataset,
       CASE WHEN commit_ms < 0 OR commit_ms > 253402300799999 THEN 'Invalid: ' || CAST(commit_ms AS VARCHAR)
            ELSE strftime(make_timestamp(commit_ms * 1000), '%Y-%m-%d %H:%M:%S') END AS formatted,
       CAST(file_count AS BIGINT) AS file_count
FROM per_version
"""

LAKE_INVENTORY_SQL = f"""
WITH totals AS (
  SELECT workspace, dataset, layer, count(*) AS total_files, sum(size_bytes) AS total_bytes,
         max(modified_at) AS last_modified, max(CASE WHEN layer = 'silver' THEN version END) AS current_version
  FROM lake_files GROUP BY workspace, dataset, layer
), silver_current AS (
  SELECT f.workspace, f.dataset, count(*) AS files, sum(f.size_bytes) AS bytes
  FROM lake_files f JOIN totals t ON f.workspace = t.workspace AND f.dataset = t.dataset AND t.layer = 'silver'
  WHERE f.layer = 'silver' AND f.version = t.current_version GROUP BY f.workspace, f.dataset
), bronze_current AS ({NEWEST_COMPLETE_SNAPSHOT_SQL})
SELECT t.workspace, t.dataset, t.layer, CAST(t.current_version AS BIGINT) AS current_version,
       CASE WHEN t.layer = 'bronze' THEN b.snapshot_stamp END AS newest_stamp,
       CAST(CASE WHEN t.layer = 'silver' THEN coalesce(s.files, 0) ELSE coalesce(b.file_count, 0) END AS BIGINT)
         AS current_files,
       CAST(CASE WHEN t.layer = 'silver' THEN coalesce(s.bytes, 0) ELSE coalesce(b.size_bytes, 0) END AS BIGINT)
         AS current_bytes,
       CAST(t.total_files AS BIGINT) AS total_files, CAST(t.total_bytes AS BIGINT) AS total_bytes, t.last_modified
FROM totals t
LEFT JOIN silver_current s ON t.workspace = s.workspace AND t.dataset = s.dataset AND t.layer = 'silver'
LEFT JOIN bronze_current b ON t.workspace = b.workspace AND t.dataset = b.dataset AND t.layer = 'bronze'
"""

FRESHNESS_SQL = f"""
WITH latest AS ({NEWEST_COMPLETE_SNAPSHOT_SQL}),
as_of AS (SELECT max(modified_at) AS t FROM lake_files),
aged AS (
SELECT workspace, dataset, snapshot_stamp,
       CAST(CASE WHEN dataset IN ('gas_flows', 'carbon_intensity', 'live_faults', 'flood_forecast') THEN 1
                 WHEN dataset IN ('catalogue', 'charge_points_uk', 'charge_points_london', 'trade_barriers') THEN 7
                 ELSE 30 END AS INTEGER) AS cadence_days,
       (epoch_us((SELECT t FROM as_of))
        - epoch_us(CAST(try_strptime(snapshot_stamp, '%Y%m%d_%H%M%S') AS TIMESTAMP) AT TIME ZONE 'UTC')) / 3.6e9
         AS age_hours
FROM latest
)
SELECT *, age_hours > 24 * cadence_days AS stale FROM aged
"""
