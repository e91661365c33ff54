"""The common record form, and the ingest call for files."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidewater.lake.ingest import ingest_files
from tidewater.lake.snapshots import complete_stamps
from tidewater.operators.contracts import Rule

RECORD = {"id": "007", "name": ' Ünder "the"\r\nbridge, ', "size": "352.01", "open": "true"}


def test_missing_envelope_lands_nothing(spark, tmp_path, caplog):
    run = {"lake_root": f"{tmp_path}/lake", "run_at": datetime(2024, 5, 6, tzinfo=timezone.utc)}
    (tmp_path / "a.json").write_text('{"items": [{"n": 1}, {"n": 2}]}')
    with pytest.raises(KeyError, match="no list entities"):
        ingest_files(spark, f"{tmp_path}/a.json", "numbers", "entities", **run)
    assert complete_stamps(spark, f"{tmp_path}/lake/bronze", "numbers") == []
    rows = ingest_files(spark, f"{tmp_path}/a.json", "numbers", "items", rules=[Rule("n", "even", F.col("record.n") % 2 == 0)],
                        transform=lambda df: df.select(F.col("record.n").alias("n")), **run)
    assert sorted(r.n for r in rows.collect()) == ["1", "2"] and "'n|even': 1" in caplog.text
    assert complete_stamps(spark, f"{tmp_path}/lake/bronze", "numbers") == ["20240506_000000"]
