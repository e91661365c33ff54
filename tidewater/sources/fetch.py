"""HTTP sources: a table of requests fetched across the cluster.

Requests are rows; ``mapInPandas`` runs the GETs inside tasks, so the number of partitions
bounds the load put on a source. Redirects are followed, and every request lands with its
final URL, status and body (or the error), ready to be stored as a raw snapshot and parsed
with the JSON functions. ``file://`` URLs are served by the same code path.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence
from datetime import date, timedelta

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import scratch_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("final_url", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
])


class FetchFailed(RuntimeError):
    pass


def _get(url: str, timeout: float, retries: int) -> tuple[str | None, int | None, str | None, str | None]:
    last_error = None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return resp.geturl(), (resp.status or 200), body, None
        except urllib.error.HTTPError as exc:  # the server answered: keep its status and body
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            if exc.code < 500 or attempt == retries:
                return exc.geturl(), exc.code, body, None
            last_error = f"HTTP {exc.code}"
        except (urllib.error.URLError, OSError, ValueError) as exc:
            last_error = f"{type(exc).__name__}: {exc}"
        time.sleep(min(2 ** attempt, 10) * 0.1)
    return None, None, None, last_error


def fetch_requests(requests: DataFrame, partitions: int | None = None, timeout: float = 30.0,
                   retries: int = 2) -> DataFrame:
    """``request_id, url`` rows to ``request_id, url, final_url, status, body, error``."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for request_id, url in zip(pdf["request_id"], pdf["url"]):  # one body in memory at a time
                yield pd.DataFrame([(request_id, url, *_get(url, timeout, retries))], columns=RESPONSE_SCHEMA.names)

    reqs = requests.select(F.col("request_id").cast("long"), "url")
    if partitions:
        reqs = reqs.repartition(partitions)
    return reqs.mapInPandas(fetch, RESPONSE_SCHEMA)


def require_success(responses: DataFrame, what: str) -> DataFrame:
    """Land the responses, fail the load when any request did not return 200, and return what landed.

    Every request is sent once, and the rows returned are those that were checked.
    """
    path = scratch_dir(responses.sparkSession, "responses")
    responses.write.parquet(path)
    responses = responses.sparkSession.read.schema(responses.schema).parquet(path)
    bad = responses.where(F.col("status").isNull() | (F.col("status") != 200)).limit(5).collect()
    if bad:
        raise FetchFailed(f"{what}: {len(bad)}+ failed requests, e.g. {[(r.url, r.status, r.error) for r in bad]}")
    return responses


def region_requests(spark: SparkSession, base_url: str, region_ids: Sequence[int] = range(1, 18)) -> DataFrame:
    """One request per region id: ``<base_url><id>``."""
    ids = spark.createDataFrame([(int(i),) for i in region_ids], "request_id long")
    return ids.select("request_id", F.concat(F.lit(base_url), F.col("request_id").cast("string")).alias("url"))


def fetch_region_fanout(spark: SparkSession, base_url: str, region_ids: Sequence[int] = range(1, 18)) -> DataFrame:
    """All regions fetched concurrently (one partition per request); one failure fails the load."""
    ids = list(region_ids)
    return require_success(fetch_requests(region_requests(spark, base_url, ids), partitions=len(ids)), "regions")


def gas_window_requests(points: DataFrame, base_url: str, as_of: date, days: int = 7) -> DataFrame:
    """One request per point and direction for daily physical flows from ``as_of - days`` to
    ``as_of`` (CET gas days, no row limit); the service filters."""
    start = (as_of - timedelta(days=days)).isoformat()
    params = {"indicator": "Physical Flow", "periodType": "day", "timezone": "CET", "limit": "-1",
              "from": start, "to": as_of.isoformat()}
    fixed = urllib.parse.urlencode(params)
    point_direction = F.concat_ws("", F.col("pointKey"), F.lit("|"), F.col("direction"))
    return points.select(
        F.xxhash64("pointKey", "direction").alias("request_id"), "pointKey", "direction",
        F.concat(F.lit(base_url), F.lit("?" + fixed + "&pointDirection="), F.url_encode(point_direction)).alias("url"))
