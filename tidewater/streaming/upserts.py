"""Structured Streaming upserts: keep one current row per key while records arrive.

The current row per key lives in Spark's state store (a streaming ``max`` over a struct led
by the ordering columns, so arrival order and lateness do not matter and nothing is
dropped). Each micro-batch's changed keys are written by ``foreachBatch`` into
``<sink>/batch=<id>``; rewriting a replayed batch id gives the same files, so a restart from
the checkpoint neither loses nor duplicates rows. Reading the table takes, per key, the row
of the newest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import path_exists


ROWS_PER_FILE = 100_000


def stage_by_time(df: DataFrame, path: str, time_col: str, files: int, lower=None, upper=None) -> None:
    """Land rows as Parquet files split by ``time_col`` ranges (a landing folder to stream from):
    ``files`` of them, or more where these would hold too many rows. ``lower``/``upper`` pick a
    slice of time for staged arrival."""
    if lower is not None:
        df = df.where(F.col(time_col) >= F.lit(lower))
    if upper is not None:
        df = df.where(F.col(time_col) < F.lit(upper))
    files = max(files, -(-df.count() // ROWS_PER_FILE))
    # rows of one time may fill several files
    df.repartitionByRange(files, time_col, F.xxhash64(*df.columns)).write.mode("append").parquet(path)


def run_upsert_stream(
    spark: SparkSession,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    sink: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run the stream until the landed input is consumed (``availableNow``), then stop."""
    rows = transform(source) if transform is not None else source
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(v) for v in values])
    state = rows.groupBy(*keys).agg(F.max(packed).alias("_row"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values],
                     *[F.col(f"_row._o{i}").alias(f"_o{i}") for i in range(len(order))]) \
            .write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    query = (state.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_upserts(spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current table: per key, the row written by the newest micro-batch."""
    if not path_exists(spark, sink):
        return None
    rows = spark.read.parquet(sink)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{v}").alias(v) for v in values])


def append_stream(source: DataFrame, path: str, checkpoint: str) -> None:
    """Stateless side output (for example a per-batch quarantine), appended file by file."""
    query = (source.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
