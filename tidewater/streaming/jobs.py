"""Streaming versions of the registry, gas, fault and intensity jobs.

Each job lands its input table in a folder as time-ordered files, streams the first part,
stops, lands the rest and resumes from the same checkpoint: the result after the resume must
equal the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import carbon, devices, gas
from tidewater.session import read_table, scratch_dir
from tidewater.streaming.upserts import append_stream, read_upserts, run_upsert_stream, stage_by_time

FILES_PER_TRIGGER = 2  # at least; a long landing folder is read in about as few batches as a short one


def _two_phase(spark: SparkSession, table: DataFrame, time_col: str, purpose: str, run) -> str:
    """Land the first half (by time), run, land the rest, run again; returns the work folder."""
    root = scratch_dir(spark, purpose)
    bounds = table.select(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    if bounds.lo is None:
        stage_by_time(table, f"{root}/landing", time_col, 1)
        run(root)
        return root
    middle = bounds.lo + (bounds.hi - bounds.lo) / 2
    stage_by_time(table, f"{root}/landing", time_col, 4, upper=middle)
    run(root)
    stage_by_time(table, f"{root}/landing", time_col, 4, lower=middle)
    run(root)
    return root


def _stream(spark: SparkSession, root: str, schema) -> DataFrame:
    landed = len(spark.read.schema(schema).parquet(f"{root}/landing").inputFiles())
    files = max(FILES_PER_TRIGGER, landed // 4)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(f"{root}/landing")


def gas_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = read_table(spark, data_dir, "gas_flows")
    order = [gas.instant("lastUpdateDateTime"), F.col("fetched_at"), F.col("value")]
    values = ["value", "lastUpdateDateTime", "fetched_at"]

    def run(root):
        run_upsert_stream(spark, _stream(spark, root, flows.schema), ["id"], order, values,
                          f"{root}/current", f"{root}/_checkpoint")

    root = _two_phase(spark, flows, "fetched_at", "gas_stream", run)
    return read_upserts(spark, f"{root}/current", ["id"], values)


def device_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "device_feed")
    order = [F.col("download_id"), F.col("DateUpdated"), F.col("doc_id")]
    values = ["doc_id", "download_id", "DateDeleted"]

    def accepted(df: DataFrame) -> DataFrame:
        acc, _ = devices.convert_devices(devices.parsed_devices(df))
        return acc.where(F.col("ChargeDeviceRef") != "")

    def run(root):
        stream = _stream(spark, root, feed.schema)
        append_stream(devices.convert_devices(devices.parsed_devices(stream))[1], f"{root}/quarantine",
                      f"{root}/_checkpoint_quarantine")
        run_upsert_stream(spark, _stream(spark, root, feed.schema), ["ChargeDeviceRef"], order, values,
                          f"{root}/current", f"{root}/_checkpoint", transform=accepted)

    root = _two_phase(spark, feed, "fetched_at", "device_stream", run)
    current = read_upserts(spark, f"{root}/current", ["ChargeDeviceRef"], values)
    return current.select("ChargeDeviceRef", "doc_id", "download_id",
                          (~F.lower("DateDeleted").isin("", "n/a")).alias("deleted"))


def fault_stream_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "fault_rows")
    order = [F.col("fetched_at"), F.col("row_id")]
    values = ["PowerCutType", "RestoredDateTime", "fetched_at"]

    def run(root):
        run_upsert_stream(spark, _stream(spark, root, rows.schema), ["IncidentReference"], order, values,
                          f"{root}/current", f"{root}/_checkpoint")

    root = _two_phase(spark, rows, "fetched_at", "fault_stream", run)
    current = read_upserts(spark, f"{root}/current", ["IncidentReference"], values)
    open_ = current.where(F.col("RestoredDateTime").isNull() & ~F.col("PowerCutType").eqNullSafe(F.lit("Restored")))
    return open_.select("IncidentReference", "PowerCutType", F.col("fetched_at").alias("last_seen"))


def intensity_stream_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "intensity_feed")
    order = [F.col("requested_at"), F.col("response_id")]
    values = ["intensity_forecast", "response_id"]

    def run(root):
        run_upsert_stream(spark, _stream(spark, root, feed.schema), ["region_id", "start_period"], order, values,
                          f"{root}/current", f"{root}/_checkpoint", transform=carbon.period_rows)

    root = _two_phase(spark, feed, "requested_at", "intensity_stream", run)
    periods = read_upserts(spark, f"{root}/current", ["region_id", "start_period"], values)
    return periods.groupBy("region_id", F.date_trunc("hour", "start_period").alias("window_start")).agg(
        F.count(F.lit(1)).alias("periods"), F.avg("intensity_forecast").alias("mean_intensity"))



# ---- the final state of each stream restated in SQL (DuckDB dialect), used as checks --------

STREAM_DEDUP_SQL = f"""
SELECT id, value, lastUpdateDateTime, fetched_at FROM ({gas.WINNING_COPY_SQL})
"""

OPEN_INCIDENTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY IncidentReference ORDER BY fetched_at DESC, row_id DESC) AS pick
  FROM fault_rows
)
SELECT IncidentReference, PowerCutType, fetched_at AS last_seen
FROM ranked
WHERE pick = 1 AND RestoredDateTime IS NULL AND PowerCutType IS DISTINCT FROM 'Restored'
"""

HOURLY_WINDOWS_SQL = f"""
WITH h AS ({carbon.INTENSITY_HISTORY_SQL})
SELECT region_id, date_trunc('hour', start_period) AS window_start, CAST(count(*) AS BIGINT) AS periods,
       avg(intensity_forecast) AS mean_intensity
FROM h GROUP BY region_id, date_trunc('hour', start_period)
"""
