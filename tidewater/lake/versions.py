"""Versioned silver tables on plain Parquet.

Layout of a table folder::

    <table>/data/v=<N>/...        the rows written by version N
    <table>/_history/v=<N>/...    one history row per committed version

Version N is readable once its history row exists (data is written first, so an interrupted
publish is invisible and a retry simply rewrites ``data/v=N``). Each history row records
``base_version``: an overwrite starts a new base, an append keeps the previous one, and a
read of version N loads ``data/v=base..N``. Old versions are never rewritten, so they stay
readable after any later publish. This is a single-writer convention; where a cluster has a
transactional table format, ``format("delta")`` gives the same operations.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import hadoop_fs, path_exists

HISTORY_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("operation", T.StringType()),
    T.StructField("userMetadata", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("base_version", T.LongType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("schema_json", T.StringType()),
])

MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


class TableExistsError(RuntimeError):
    pass


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def history_path(self) -> str:
        return f"{self.path}/_history"

    def data_path(self, version: int) -> str:
        return f"{self.path}/data/v={version}"

    def exists(self) -> bool:
        return path_exists(self.spark, self.history_path)

    def history(self) -> DataFrame:
        """One row per committed version, newest first (timestamp, version, operation, userMetadata, ...)."""
        if not self.exists():
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        # the declared schema also reads a folder that an interrupted first publish left without files
        rows = self.spark.read.schema(HISTORY_SCHEMA).option("basePath", self.history_path).parquet(self.history_path)
        return rows.select(*HISTORY_SCHEMA.fieldNames()).orderBy(F.col("version").desc())

    def _entries(self) -> list[Row]:
        # version metadata only: one small row per version
        return self.history().select("version", "base_version", "schema_json").collect()

    def latest_version(self) -> int | None:
        entries = self._entries()
        return max((r.version for r in entries), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of ``version`` (latest when None), with the schema that version was written with."""
        entries = {r.version: r for r in self._entries()}
        if not entries:
            raise FileNotFoundError(f"no committed version in {self.path}")
        v = max(entries) if version is None else version
        if v not in entries:
            raise ValueError(f"version {v} of {self.path} does not exist")
        entry = entries[v]
        schema = T.StructType.fromJson(json.loads(entry.schema_json))
        paths = [self.data_path(k) for k in range(entry.base_version, v + 1) if k in entries]
        return self.spark.read.schema(schema).parquet(*paths)

    def publish(
        self,
        df: DataFrame,
        mode: str = "overwrite",
        operation: str | None = None,
        user_metadata: str | None = None,
        run_at: datetime | None = None,
    ) -> dict | None:
        """Write ``df`` as a new version. Returns a summary of the completed write, or None when
        ``mode="ignore"`` finds an existing table. ``error`` raises without writing if the table exists."""
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode}")
        entries = self._entries()
        latest = max((r.version for r in entries), default=None)
        if latest is not None:
            if mode == "ignore":
                return None
            if mode in ("error", "errorifexists"):
                raise TableExistsError(f"{self.path} already exists")
        version = 0 if latest is None else latest + 1
        if mode == "append" and latest is not None:
            base = {r.version: r for r in entries}[latest].base_version
            df = aligned(df, self.read(latest).schema, self.path)
        else:
            base = version
        observation = Observation(f"publish_{version}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("overwrite").parquet(self.data_path(version))
        rows = int(observation.get.get("rows", 0) or 0)
        when = run_at or datetime.now(timezone.utc)
        if when.tzinfo is None:
            when = when.replace(tzinfo=timezone.utc)
        entry = Row(
            timestamp=int(when.timestamp() * 1000),
            version=version,
            operation=operation or ("WRITE" if mode == "append" else "CREATE OR REPLACE TABLE"),
            userMetadata=user_metadata,
            mode=mode,
            base_version=base,
            row_count=rows,
            column_count=len(df.columns),
            schema_json=df.schema.json(),
        )
        self.spark.createDataFrame([entry], HISTORY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.history_path}/v={version}"
        )
        return {
            "version": version,
            "row_count": rows,
            "column_count": len(df.columns),
            "schema": df.schema,
            "bytes": written_bytes(self.spark, self.data_path(version)),
        }


    def write_versions(self, df: DataFrame, version_col: str, versions: list[tuple[int, str | None]],
                       operation: str = "CREATE OR REPLACE TABLE", run_at: datetime | None = None) -> None:
        """Write many full-overwrite versions in one job (``version_col`` holds each row's version),
        then commit their history rows in version order. Used for backfills."""
        data = df.drop(version_col)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(version_col) \
            .parquet(f"{self.path}/data")
        when = run_at or datetime.now(timezone.utc)
        if when.tzinfo is None:
            when = when.replace(tzinfo=timezone.utc)
        entries = [
            Row(timestamp=int(when.timestamp() * 1000), version=v, operation=operation, userMetadata=meta,
                mode="overwrite", base_version=v, row_count=None, column_count=len(data.columns),
                schema_json=data.schema.json())
            for v, meta in versions
        ]
        history = self.spark.createDataFrame(entries, HISTORY_SCHEMA).withColumn("v", F.col("version"))
        history.repartition("v").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("v").parquet(self.history_path)


def aligned(df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """``df`` ready to append to rows of ``schema``: columns it lacks are null, new ones come last.
    A column of another type is refused, since the table could then not be read as a whole."""
    kinds = {f.name: f.dataType for f in schema}
    changed = [f"{f.name} is {f.dataType.simpleString()}, not {kinds[f.name].simpleString()}" for f in df.schema
               if f.name in kinds and f.dataType.simpleString() != kinds[f.name].simpleString()]
    if changed:
        raise ValueError(f"cannot append to {path}: {'; '.join(changed)}")
    old = [F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    return df.select(*old, *[F.col(f"`{c}`") for c in df.columns if c not in kinds])


def written_bytes(spark: SparkSession, path: str) -> int:
    fs, jpath = hadoop_fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength()) if fs.exists(jpath) else 0
