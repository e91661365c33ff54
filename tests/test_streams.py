"""The device stream against the batch job over the same rows."""

import pytest

from tidewater.plans import devices
from tidewater.streaming import jobs, upserts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_devices_equal_the_batch_job(spark, data_root, folder):
    streamed = jobs.device_stream_upsert(spark, f"{data_root}/{folder}")
    batch = devices.device_latest_state(spark, f"{data_root}/{folder}").select(*streamed.columns)
    assert sorted(streamed.collect()) == sorted(batch.collect()) != []


def test_landed_files_stay_small_when_many_rows_share_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "ROWS_PER_FILE", 100)
    upserts.stage_by_time(spark.range(2000).selectExpr("id", "id div 1000 AS at"), f"{tmp_path}/landing", "at", 4)
    landed = spark.read.parquet(f"{tmp_path}/landing")
    sizes = [r["count"] for r in landed.groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 400
