"""Operators checked on small built rows (odd rows included) against brute-force Python."""

import random
import struct

import pytest
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.text import (format_epoch_ms, parse_iso_z_date, strip_text, text_default,
                                      truthy_flag)
from tidewater.operators import contracts as C
from tidewater.operators.dedup import latest_per_key
from tidewater.operators.graph import connected_components, link_components
from tidewater.operators.reshape import fill_all_null_columns, flatten_recursive, reorder_columns, stringify


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.choice([1, 2, 3, None]), i, f"v{i}") for i in range(300)]
    rows += [rows[0], rows[1]]  # exact repeats
    df = spark.createDataFrame(rows, "k string, t int, seq int, payload string")
    got = {r.k: (r.t, r.seq, r.payload, r.n) for r in latest_per_key(
        df, ["k"], ["t", "seq"], [F.count(F.lit(1)).alias("n")]).collect()}
    want = {}
    for k, t, seq, payload in rows:
        # nulls lose: they sort below every value
        rank = (t is not None, t if t is not None else 0, seq)
        if k not in want or rank > want[k][0]:
            want[k] = (rank, (t, seq, payload))
    counts = {k: sum(1 for r in rows if r[0] == k) for k in want}
    assert got == {k: (*v[1], counts[k]) for k, v in want.items()}


def _components_by_hand(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for node, group in pairs:
        find(node)
        groups.setdefault(group, []).append(node)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    return {x: min(members) for members in comps.values() for x in members}


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randrange(200), f"g{rnd.randrange(150)}") for _ in range(260)]
    pairs += [(n, "hot") for n in range(0, 200, 3)]  # one group holding a third of all nodes
    pairs += [(500 + i, f"chain{i}") for i in range(20)] + [(501 + i, f"chain{i}") for i in range(20)]  # a long chain
    pairs += [(999, "alone")]
    df = spark.createDataFrame(pairs, "node long, group string")
    got = {r.node: r.component for r in connected_components(spark, df).collect()}
    assert got == _components_by_hand(pairs)


def test_contract_violations_split_and_fail(spark):
    df = spark.createDataFrame([(1, "10"), (2, "n/a"), (3, None), (4, "-5")], "id int, value string")
    rules = [C.Rule("value", "not_integer", ~F.col("value").rlike(r"^-?[0-9]+$"), F.col("value")),
             C.Rule("value", "missing", F.col("value").isNull())]
    found = sorted((r.id, r.code) for r in C.violations(df, rules, ["id"]).collect())
    assert found == [(2, "not_integer"), (3, "missing")]
    accepted, rejected = C.split(df, rules)
    assert sorted(r.id for r in accepted.collect()) == [1, 4]
    assert sorted(r.id for r in rejected.collect()) == [2, 3]
    with pytest.raises(C.ContractViolation):
        C.fail_on_violations(df, rules, ["id"], "values")
    C.fail_on_violations(df.where("id in (1, 4)"), rules, ["id"], "values")


def test_fill_reorder_and_stringify(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, "x")], "a int, b string, c string")
    filled = fill_all_null_columns(df)
    assert [tuple(r) for r in filled.orderBy("a").collect()] == [(1, "", None), (2, "", "x")]
    assert reorder_columns(df, ["c", "missing", "a"]).columns == ["c", "a", "b"]
    nested = spark.createDataFrame([(1, [1, 2], None)], "a int, l array<int>, s struct<x:int>")
    assert stringify(nested, null_text="N/A").first().asDict() == {"a": "1", "l": "[1,2]", "s": "N/A"}


def test_flatten_recursive_names_and_widths(spark):
    df = spark.createDataFrame(
        [({"x": 1, "y": {"z": "a"}}, [{"k": 1}, {"k": 2}]), (None, [])],
        "s struct<x:int, y:struct<z:string>>, l array<struct<k:int>>")
    flat = flatten_recursive(df)
    assert sorted(flat.columns) == ["l_0_k", "l_1_k", "s_x", "s_y_z"]
    first = flat.where("s_x = 1").first()
    assert (first.s_y_z, first.l_0_k, first.l_1_k) == ("a", 1, 2)


def test_text_functions_on_odd_values(spark):
    # made-up JSON documents covering absent keys, explicit nulls and text forms of numbers
    docs = ['{"f": true}', '{"f": "0"}', '{"f": "false"}', '{"f": 0}', '{"f": ""}', '{"f": null}', '{}',
            '{"f": []}', '{"f": [0]}', '{"f": 1.5}']
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, d string") \
        .select("i", J.node(J.parse(F.col("d")), "f").alias("v"))
    got = [r.t for r in df.select(truthy_flag(F.col("v")).alias("t")).orderBy("i").collect()]
    assert got == [True, True, True, False, False, False, False, False, True, True]
    texts = [r.t for r in df.select(text_default(F.col("v"), null_text="None").alias("t")).orderBy("i").collect()]
    assert texts[5] == "None" and texts[6] == "" and texts[1] == "0"

    names = spark.createDataFrame([(" a b\t",), (" x ",), (None,)], "s string")
    assert [r.t for r in names.select(strip_text(F.col("s")).alias("t")).collect()] == ["a b", "x", None]

    ms = spark.createDataFrame([(0,), (-1,), (253402300799999,), (253402300800000,), (1767225600123,)], "m long")
    assert [r.t for r in ms.select(format_epoch_ms(F.col("m")).alias("t")).collect()] == [
        "1970-01-01 00:00:00", "Invalid: -1", "9999-12-31 23:59:59", "Invalid: 253402300800000",
        "2026-01-01 00:00:00"]

    dates = spark.createDataFrame([("2026-03-01T10:00:00Z",), ("2026-03-01T10:00:00.123456Z",), ("2026-03-01",),
                                   ("2026-02-30T10:00:00Z",), ("2026-03-01T10:00:00+01:00",)], "s string")
    got = [str(r.d) if r.d else None for r in dates.select(parse_iso_z_date(F.col("s")).alias("d")).collect()]
    assert got == ["2026-03-01", "2026-03-01", None, None, None]


def _wkb_polygon(rings, big_endian=False):
    order = ">" if big_endian else "<"
    out = struct.pack("B", 0 if big_endian else 1)
    out += struct.pack(order + "II", 3, len(rings))
    for ring in rings:
        out += struct.pack(order + "I", len(ring))
        for x, y in ring:
            out += struct.pack(order + "dd", x, y)
    return out


def _inside_by_hand(px, py, rings):
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0 and min(x1, x2) <= px <= max(x1, x2) \
                    and min(y1, y2) <= py <= max(y1, y2):
                return False
            if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                inside = not inside
    return inside


def test_rank_within_large_group_matches_brute_force(spark):
    from tidewater.operators.rank import rank_desc_within

    rnd = random.Random(5)
    rows = [(i, "E" if i % 3 else rnd.choice(["S", "W", None]), rnd.choice([None, 1.0, 2.0, 2.0, 3.5, rnd.random()]))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, g string, v double").repartition(7)
    got = {r.id: r.rank for r in rank_desc_within(df, "g", "v").collect()}
    want = {}
    for i, g, v in rows:
        same = [w for _, h, w in rows if h == g]
        larger = sum(1 for w in same if w is not None and (v is None or w > v))
        want[i] = 1 + larger
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_gas_backfill_ends_as_last_weekly_refresh(spark, data_root, sf):
    from tidewater.plans import gas

    directory = f"{data_root}/{sf}"
    final = gas.gas_refresh_overwrite(spark, directory)
    weekly = gas.gas_flows_weekly(spark, directory, fail_on_violation=False).select(*final.columns)
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, weekly.collect()), key=str)
    assert final.count() > 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    found = link_components(spark, links).collect()
    assert len(found) == 1001 and {r.component for r in found} == {0}


def test_long_lists_flatten_completely(spark):
    df = spark.range(1).select(F.sequence(F.lit(1), F.lit(1500)).alias("n"))
    assert len(flatten_recursive(df).columns) == 1500


def test_every_gas_run_has_the_latest_copy_of_its_window(spark):
    from datetime import date, timedelta

    from tidewater.plans import gas

    rnd = random.Random(9)
    first = date(2026, 1, 1)
    rows = []
    for i in range(300):  # every third id moves between gas days
        home = rnd.randrange(12)
        day = rnd.randrange(20) if i % 3 == 0 else home
        rows.append((f"f{i % 90}" if i % 3 == 0 else f"g{i}", f"{first + timedelta(days=day)}T06:00:00+01:00", str(i),
                     f"2026-02-{rnd.randint(1, 28):02d}T00:00:00Z", i))
    flows = spark.createDataFrame(rows, "id string, periodFrom string, value string, lastUpdateDateTime string, fetched_at long")
    days = [first + timedelta(days=n) for n in range(20)]
    want = set()
    for d in days:
        seen = {}
        for row in rows:
            if d - timedelta(days=7) <= date.fromisoformat(row[1][:10]) <= d:
                seen[row[0]] = max(seen.get(row[0], row), row, key=lambda r: (r[3], r[4]))
        want |= {(d, *row) for row in seen.values()}
    runs = gas.winners_per_run(flows, days)
    got = [tuple(r) for r in runs.collect()]
    assert len(got) == len(want) and set(got) == want
