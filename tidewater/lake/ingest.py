"""Takes a dataset into the lake: check, transform, bronze snapshot and, if wanted, a silver version."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidewater.lake.snapshots import read_latest_snapshot, stamp_of, write_snapshot
from tidewater.lake.versions import VersionedTable
from tidewater.operators import contracts as C
from tidewater.session import scratch_dir
from tidewater.sources.records import read_records


def ingest(spark: SparkSession, records: DataFrame, dataset: str, rules: Sequence[C.Rule] = (),
           transform: Callable[[DataFrame], DataFrame] | None = None, silver: bool = True,
           lake_root: str | None = None, run_at: datetime | None = None) -> DataFrame:
    """Store ``records`` as the bronze snapshot of ``run_at`` below ``lake_root`` and return what was stored.

    Records that break ``rules`` are counted and logged, and stay. ``transform`` gets the whole dataset
    before it is stored. With ``silver``, the snapshot is also published as a version. Without a folder
    and a time, a new folder and the present time are taken.
    """
    lake_root, run_at = lake_root or scratch_dir(spark, dataset), run_at or datetime.now(timezone.utc)
    observation = None
    if rules:
        records, observation = C.warn(records, rules, dataset)
    write_snapshot(transform(records) if transform else records, f"{lake_root}/bronze", dataset, stamp_of(run_at))
    if observation is not None:
        C.log_warnings(observation, dataset)
    bronze = read_latest_snapshot(spark, f"{lake_root}/bronze", dataset)
    if not silver:
        return bronze
    versioned = VersionedTable(spark, f"{lake_root}/silver/{dataset}")
    versioned.publish(bronze, run_at=run_at)
    return versioned.read()


def ingest_files(spark: SparkSession, path: str, dataset: str, envelope: str | None = None, sheet: str | None = None,
                 rules: Sequence[C.Rule] = (), transform: Callable[[DataFrame], DataFrame] | None = None,
                 lake_root: str | None = None, run_at: datetime | None = None) -> DataFrame:
    """Land the records of a JSON, CSV, Parquet or workbook file, or of a folder of such files, as a snapshot.

    The stored rows are ``reader, record`` as :func:`~tidewater.sources.records.read_records` gives them, or what
    ``transform`` makes of them. ``rules`` are checked on these rows before the transform; broken ones are counted
    and every record is kept. JSON documents that lack the key ``envelope`` fail the call, and nothing is stored.
    """
    records = read_records(spark, path, envelope, sheet)
    return ingest(spark, records, dataset, rules, transform, silver=False, lake_root=lake_root, run_at=run_at)
