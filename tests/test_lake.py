"""Versioned tables, dated snapshots and batch files: exact round trips."""

import os
import tempfile
from datetime import datetime

import pytest
from tidewater.lake.snapshots import complete_stamps, read_latest_snapshot, stamp_of, write_snapshot
from tidewater.lake.versions import TableExistsError, VersionedTable


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="lake-", dir=os.environ.get("TMPDIR", "/tmp"))


def rows(df, order="a"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_versions_keep_every_earlier_state(spark, root):
    table = VersionedTable(spark, f"{root}/silver/t")
    first = spark.createDataFrame([(1, "x"), (2, None)], "a int, b string")
    second = spark.createDataFrame([(3, 1.5)], "a int, c double")
    assert table.publish(first, user_metadata="day 1")["version"] == 0
    assert table.publish(second)["version"] == 1  # overwrite may change the schema
    assert table.publish(spark.createDataFrame([(4, 2.5)], "a int, c double"), mode="append")["version"] == 2
    assert rows(table.read(0)) == [(1, "x"), (2, None)]
    assert rows(table.read(1)) == [(3, 1.5)]
    assert rows(table.read()) == [(3, 1.5), (4, 2.5)]
    assert table.publish(first, mode="ignore") is None
    with pytest.raises(TableExistsError):
        table.publish(first, mode="error")
    history = table.history().collect()
    assert [h.version for h in history] == [2, 1, 0]
    assert history[-1].userMetadata == "day 1"
    with pytest.raises(ValueError):
        table.read(7)


def test_latest_complete_snapshot_wins(spark, root):
    old = spark.createDataFrame([(1,)], "a int")
    new = spark.createDataFrame([(2,)], "a int")
    write_snapshot(old, f"{root}/bronze", "feed", stamp_of(datetime(2026, 1, 1, 6)))
    write_snapshot(new, f"{root}/bronze", "feed", stamp_of(datetime(2026, 1, 2, 6)))
    # a name that extends the dataset name must not be mixed in
    write_snapshot(spark.createDataFrame([(9,)], "a int"), f"{root}/bronze", "feed_extra",
                   stamp_of(datetime(2026, 1, 3, 6)))
    # an unfinished upload: folder present, no success marker
    os.makedirs(f"{root}/bronze/feed/snapshot=20260104_060000")
    assert complete_stamps(spark, f"{root}/bronze", "feed") == ["20260101_060000", "20260102_060000"]
    assert rows(read_latest_snapshot(spark, f"{root}/bronze", "feed")) == [(2,)]
    with pytest.raises(FileNotFoundError):
        read_latest_snapshot(spark, f"{root}/bronze", "nothing")


def test_append_adds_columns_and_refuses_other_types(spark, root):
    table = VersionedTable(spark, f"{root}/silver/t")
    table.publish(spark.createDataFrame([(1, "x")], "a int, b string"))
    table.publish(spark.createDataFrame([(2, True)], "a int, c boolean"), mode="append")
    assert rows(table.read()) == [(1, "x", None), (2, None, True)]
    with pytest.raises(ValueError):
        table.publish(spark.createDataFrame([("3",)], "a string"), mode="append")
    assert rows(table.read(0)) == [(1, "x")]


def test_table_recovers_from_a_stop_in_its_first_history_write(spark, root):
    os.makedirs(f"{root}/silver/t/_history/_temporary/0")
    table = VersionedTable(spark, f"{root}/silver/t")
    assert table.publish(spark.createDataFrame([(1,)], "a int"))["version"] == 0
    assert rows(table.read()) == [(1,)]


def test_complete_snapshots_are_never_overwritten(spark, root):
    write_snapshot(spark.range(1), root, "d", "20260101_000000")
    with pytest.raises(FileExistsError):
        write_snapshot(spark.range(2), root, "d", "20260101_000000")
