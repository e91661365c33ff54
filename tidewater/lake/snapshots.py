"""Bronze snapshots: a full copy of a raw feed per run, kept under a second-resolution stamp.

Layout: ``<root>/<dataset>/snapshot=<YYYYMMDD_HHMMSS>/``. Spark's output committer writes
``_SUCCESS`` only after every file of the job is committed, so a snapshot without it is an
unfinished upload and is never read. Earlier snapshots are never touched.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import list_dirs, path_exists

SUCCESS = "_SUCCESS"


def stamp_of(run_at: datetime) -> str:
    """UTC stamp ``YYYYMMDD_HHMMSS`` of a run time (naive times are taken as UTC)."""
    if run_at.tzinfo is None:
        run_at = run_at.replace(tzinfo=timezone.utc)
    return run_at.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")


def snapshot_path(root: str, dataset: str, stamp: str) -> str:
    return f"{root.rstrip('/')}/{dataset}/snapshot={stamp}"


def write_snapshot(df: DataFrame, root: str, dataset: str, stamp: str, fmt: str = "parquet") -> str:
    """Write ``df`` unchanged as the snapshot ``stamp`` of ``dataset``; returns its path.

    ``fmt="json"`` keeps nulls (``ignoreNullFields=false``) so a reload sees every field.
    """
    path = snapshot_path(root, dataset, stamp)
    if path_exists(df.sparkSession, f"{path}/{SUCCESS}"):
        raise FileExistsError(f"{path} is complete; snapshots are never modified")
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.save(path)
    return path


def complete_stamps(spark: SparkSession, root: str, dataset: str) -> list[str]:
    """Stamps of the finished snapshots of ``dataset``, oldest first.

    The dataset folder is matched exactly, so one name being a prefix of another never mixes them.
    """
    base = f"{root.rstrip('/')}/{dataset}"
    stamps = [d.split("=", 1)[1] for d in list_dirs(spark, base) if d.startswith("snapshot=")]
    return sorted(s for s in stamps if path_exists(spark, f"{snapshot_path(root, dataset, s)}/{SUCCESS}"))


def latest_stamp(spark: SparkSession, root: str, dataset: str) -> str:
    stamps = complete_stamps(spark, root, dataset)
    if not stamps:
        raise FileNotFoundError(f"no complete snapshot of {dataset} under {root}")
    return stamps[-1]


def read_latest_snapshot(spark: SparkSession, root: str, dataset: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the newest complete snapshot of ``dataset``; fails when there is none."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(snapshot_path(root, dataset, latest_stamp(spark, root, dataset)))
