"""Table-level jobs: profiles, previews, write summaries, storage-type copies, snapshot landing
and the versioned publish operations."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.lake.snapshots import complete_stamps, read_latest_snapshot, stamp_of, write_snapshot
from tidewater.lake.versions import TableExistsError, VersionedTable
from tidewater.operators.profile import column_profile as profile_columns
from tidewater.operators.profile import missing_values, preview, schema_text
from tidewater.operators.reshape import storage_types
from tidewater.session import read_table, scratch_dir


def missing_value_profile(spark: SparkSession, data_dir: str, table: str = "gas_flows") -> DataFrame:
    return missing_values(read_table(spark, data_dir, table)).select(
        F.col("position").cast("int"), "column_name", F.col("missing").cast("bigint"))


def column_profile(spark: SparkSession, data_dir: str, table: str = "gas_flows") -> DataFrame:
    return profile_columns(read_table(spark, data_dir, table)).select(
        F.col("position").cast("int"), "column_name", "data_type", F.col("non_null").cast("bigint"),
        F.col("rows").cast("bigint"))


def table_summary(spark: SparkSession, data_dir: str, table: str = "gas_flows") -> DataFrame:
    """Write the table as a new silver version, then summarise the completed write."""
    df = read_table(spark, data_dir, table)
    versioned = VersionedTable(spark, f"{scratch_dir(spark, 'summary')}/{table}")
    written = versioned.publish(df)
    return summary_frame(spark, table, written)


def summary_frame(spark: SparkSession, name: str, written: dict) -> DataFrame:
    row = Row(table_name=name, row_count=written["row_count"], column_count=written["column_count"],
              schema=schema_text(written["schema"]), size_mib=written["bytes"] / (1024 * 1024))
    return spark.createDataFrame([row], "table_name string, row_count bigint, column_count int, schema string, size_mib double")


def table_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return preview(read_table(spark, data_dir, "device_feed"), ["doc_id"], n)


def storage_typed_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry record, with the typed columns of those that convert, copied into storage types."""
    from tidewater.plans.devices import accepted_devices

    feed, typed = read_table(spark, data_dir, "device_feed"), accepted_devices(spark, data_dir)
    added = [c for c in typed.columns if c not in feed.columns]
    return storage_types(feed.join(typed.select("doc_id", *added), "doc_id", "left"))


# ---- snapshots -----------------------------------------------------------------------------

RAW_TABLES = ["catalogue_feed", "intensity_feed", "device_feed", "barrier_feed", "gas_flows", "fault_rows"]


def land_raw_feeds(spark: SparkSession, data_dir: str, root: str, run_at: datetime) -> DataFrame:
    """Write every raw feed unchanged as a snapshot stamped with ``run_at``; feed items are split
    into one dataset per source in a single partitioned write."""
    stamp = stamp_of(run_at)
    rows = []
    for name in RAW_TABLES:
        obs = Observation(f"land_{name}")
        write_snapshot(read_table(spark, data_dir, name).observe(obs, F.count(F.lit(1)).alias("n")), root, name, stamp)
        rows.append(Row(dataset=name, stamp=stamp, row_count=int(obs.get["n"])))
    items = read_table(spark, data_dir, "feed_items")
    staged = f"{root}/_feed_items/snapshot={stamp}"
    items.write.mode("overwrite").partitionBy("source_key").parquet(staged)
    counts = items.groupBy("source_key").count().collect()
    for r in counts:
        # each source's folder becomes that dataset's snapshot; its own _SUCCESS marks it complete
        src = spark.read.parquet(f"{staged}/source_key={r.source_key}").withColumn("source_key", F.lit(r.source_key))
        write_snapshot(src.select(*items.columns), root, r.source_key, stamp)
        rows.append(Row(dataset=r.source_key, stamp=stamp, row_count=int(r["count"])))
    return spark.createDataFrame(rows, "dataset string, stamp string, row_count bigint")


def land_bronze_snapshots(spark: SparkSession, data_dir: str, run_at: datetime | None = None) -> DataFrame:
    root = scratch_dir(spark, "landing")
    return land_raw_feeds(spark, data_dir, root, run_at or datetime.now(timezone.utc))


def newest_snapshot(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """The newest complete snapshot of a landed dataset (what readers of raw data load)."""
    return read_latest_snapshot(spark, root, dataset)


def snapshot_stamps(spark: SparkSession, root: str, dataset: str) -> list[str]:
    return complete_stamps(spark, root, dataset)


# ---- versioned publishing --------------------------------------------------------------------

def publish_modes_report(spark: SparkSession, first: DataFrame, second: DataFrame, root: str,
                         modes: tuple[str, ...] = ("append", "overwrite", "ignore", "error")) -> DataFrame:
    """For each write mode: publish ``first``, then ``second`` with that mode, and report the
    latest version and its row count. ``error`` leaves the table as ``first`` left it."""
    out = []
    for mode in modes:
        table = VersionedTable(spark, f"{root}/{mode}")
        table.publish(first, mode="overwrite")
        try:
            table.publish(second, mode=mode)
        except TableExistsError:
            pass
        latest = table.latest_version()
        out.append(Row(mode=mode, latest_version=latest, row_count=table.read(latest).count()))
    return spark.createDataFrame(out, "mode string, latest_version bigint, row_count bigint")


def publish_versions_report(spark: SparkSession, frames: list[DataFrame], root: str) -> DataFrame:
    """Publish each frame in turn as a full overwrite (data and schema), then read every version
    back and report its row and column counts: older versions stay readable as written."""
    table = VersionedTable(spark, root)
    for df in frames:
        table.publish(df, mode="overwrite")
    out = []
    for v in range(len(frames)):
        df = table.read(v)
        out.append(Row(version=v, row_count=df.count(), column_count=len(df.columns)))
    return spark.createDataFrame(out, "version bigint, row_count bigint, column_count int")

# ---- independent restatements in SQL (DuckDB dialect), used to check the jobs above -------
# the profiles default to the gas flow table, so these statements profile it too

PREVIEW_SQL = "SELECT * FROM device_feed ORDER BY doc_id LIMIT 100"

MISSING_VALUES_SQL = """
WITH present AS (
  SELECT column_name, count(*) AS non_null
  FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM gas_flows) ON COLUMNS(*) INTO NAME column_name VALUE v)
  GROUP BY column_name
)
SELECT CAST(c.ordinal_position - 1 AS INTEGER) AS position, c.column_name,
       CAST((SELECT count(*) FROM gas_flows) - coalesce(p.non_null, 0) AS BIGINT) AS missing
FROM information_schema.columns c LEFT JOIN present p ON p.column_name = c.column_name
WHERE c.table_name = 'gas_flows' AND (SELECT count(*) FROM gas_flows) - coalesce(p.non_null, 0) > 0
"""

COLUMN_PROFILE_SQL = """
WITH present AS (
  SELECT column_name, count(*) AS non_null
  FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM gas_flows) ON COLUMNS(*) INTO NAME column_name VALUE v)
  GROUP BY column_name
)
SELECT CAST(c.ordinal_position - 1 AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'BLOB' THEN 'binary'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(c.data_type) END AS data_type,
       CAST(coalesce(p.non_null, 0) AS BIGINT) AS non_null, CAST((SELECT count(*) FROM gas_flows) AS BIGINT) AS rows
FROM information_schema.columns c LEFT JOIN present p ON p.column_name = c.column_name
WHERE c.table_name = 'gas_flows'
"""
