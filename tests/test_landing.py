"""What is landed is what was checked, under the time of the run."""

import tempfile
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from tidewater.sources import fetch


def test_checked_responses_are_not_fetched_again(spark):
    folder = Path(tempfile.mkdtemp(prefix="payloads-"))
    for i in range(3):
        (folder / str(i)).write_text(f"first {i}")
    requests = spark.createDataFrame([(i, f"file://{folder}/{i}") for i in range(3)], "request_id long, url string")
    landed = fetch.require_success(fetch.fetch_requests(requests), "payloads")
    for i in range(3):
        (folder / str(i)).write_text("changed since")
    assert {r.request_id: r.body for r in landed.collect()} == {i: f"first {i}" for i in range(3)}


def test_a_failed_request_fails_the_load(spark):
    requests = spark.createDataFrame([(1, "file:///no/such/payload")], "request_id long, url string")
    with pytest.raises(fetch.FetchFailed, match="payloads"):
        fetch.require_success(fetch.fetch_requests(requests, retries=0), "payloads")
