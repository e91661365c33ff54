"""Merges into a table of current rows, against all deliveries taken at once."""

import os
import random

from tidewater.lake.current import CurrentTable

SCHEMA = "ref string, at int, id long, name string, download int"


def files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def newest(rows):
    refs = {r[0] for r in rows if r[0] is not None}
    best = lambda ref: max((r for r in rows if r[0] == ref), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    return sorted((*best(ref), sum(r[0] == ref for r in rows)) for ref in refs)


def test_merges_equal_one_pass(spark, tmp_path):
    dice = random.Random(5)
    rows = [(f"r{dice.randint(0, 60)}" if i % 50 else None, dice.choice([None, 1, 2, 3]), i, f"n{i}", i // 100) for i in range(500)]
    table = CurrentTable(spark, str(tmp_path / "t"), ["ref"], buckets=8)
    merge = lambda some: table.merge(spark.createDataFrame(some, SCHEMA), ["at", "id"], "download")
    for download in (2, 0, 1, 4, 3):
        merge([r for r in rows if r[4] == download])
        seen = [r for r in rows if r[4] in (2, 0, 1, 4, 3)[:(2, 0, 1, 4, 3).index(download) + 1]]
        assert sorted(map(tuple, table.read().collect())) == newest(seen)
    before = files(tmp_path)
    assert merge(rows) == [] and merge([r for r in rows if r[4] == 3]) == [] and files(tmp_path) == before


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "t"), ["ref"], buckets=8)
    rows = [(f"r{i}", 1, i, "a", 0) for i in range(100)]
    assert len(table.merge(spark.createDataFrame(rows, SCHEMA), ["at", "id"], "download")) == 8
    changed = table.merge(spark.createDataFrame([("r5", 2, 500, "b", 1)], SCHEMA), ["at", "id"], "download")
    assert len(changed) == 1
    assert [d for d in os.listdir(tmp_path / "t/data/v=1") if d.startswith("bucket=")] == [f"bucket={changed[0]}"]
    assert table.read().count() == 100 and table.read().where("ref = 'r5'").first()[2:] == (500, "b", 1, 2)
