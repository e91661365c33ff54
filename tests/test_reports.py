"""Reports over several feeds, each against a plain loop over the same rows."""

import itertools
import json
import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import duckdb
import pytest

from tidewater.operators.nearest import RADIUS_KM, cubes_of, hopeful, nearest
from tidewater.operators.rank import with_previous
from tidewater.plans import carbon, devices, gas

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])


def catalogue_copies(path):
    """Parsed items with a text id, by id, oldest first."""
    copies = defaultdict(list)
    for entry, at, text in duckdb.sql(f"select entry_id, fetched_at, item_json from '{path}/catalogue_feed.parquet'").fetchall():
        try:
            item = json.loads(text)
        except ValueError:
            continue
        if isinstance(item, dict) and isinstance(item.get("id"), str) and item["id"]:
            copies[item["id"]].append((at, entry, item))
    return {key: sorted(rows, key=lambda r: r[:2]) for key, rows in copies.items()}


@FOLDERS
@pytest.mark.parametrize("factor", [3.0, 1.2])
def test_gas_anomalies(spark, data_root, folder, factor):
    days = defaultdict(dict)
    for r in gas.gas_daily_point_totals(spark, f"{data_root}/{folder}").collect():
        if r.records > r.unusable and r.gas_day:
            days[r.pointKey, r.direction][r.gas_day] = r.energy_kwh
    want = set()
    for (point, direction), energy in days.items():
        for day, e in energy.items():
            past = [energy[day - timedelta(i)] for i in range(1, 29) if day - timedelta(i) in energy]
            if past:
                m = float(statistics.median(past))
                if e * m < 0 or max(abs(e), abs(m)) > factor * min(abs(e), abs(m)):
                    want.add((day, point, direction, e, m, len(past)))
    got = [tuple(r) for r in gas.gas_point_direction_anomalies(spark, f"{data_root}/{folder}", factor).collect()]
    assert len(got) == len(want) and set(got) == want


@FOLDERS
def test_cleanest_windows(spark, data_root, folder):
    regions = defaultdict(dict)
    for r in carbon.carbon_intensity_history(spark, f"{data_root}/{folder}").collect():
        regions[r.region_id][r.start_period] = r.intensity_forecast
    want = {}
    for region, periods in regions.items():
        for day in {t.date() for t in periods}:
            held = [v for t, v in periods.items() if t.date() == day and v is not None]
            windows = []
            for t in periods:
                run = [periods.get(t + timedelta(minutes=30 * i)) for i in range(4)]
                if t.date() == day and None not in run:
                    windows.append((sum(run) / 4, t))
            if windows:
                want[region, day] = (min(windows)[1], min(windows)[0], len(windows), sum(held) / len(held))
    got = carbon.cleanest_charging_windows(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(want) and {(r.region_id, r.day): pytest.approx(tuple(r)[3:]) for r in got} == {k: v[1:] for k, v in want.items()}
    assert {(r.region_id, r.day): r.window_start for r in got} == {k: v[0] for k, v in want.items()}


def kilometres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return 2 * RADIUS_KM * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("n_places", [1, 3, 400])
def test_nearest_equals_all_pairs(spark, n_places):
    dice = random.Random(n_places)
    spot = lambda: (dice.choice([90.0, -90.0, 0.0, dice.uniform(-90, 90), dice.gauss(52, 1)]),
                    dice.choice([180.0, -180.0, 0.0, dice.uniform(-180, 180), dice.gauss(0, 1)]))
    places = [(f"p{i:03d}", *spot()) for i in range(n_places)]
    places += [("a", *places[0][1:])]  # in the same spot, and first in text order
    points = [spot() for _ in range(150)]
    got = nearest(spark.createDataFrame(points + points[:9], "lat double, lon double"),
                  spark.createDataFrame(places, "place_id string, lat double, lon double")).collect()
    assert {(r.lat, r.lon) for r in got} == set(points) and len(got) == len(set(points))
    for r in got:
        distances = {name: kilometres(r.lat, r.lon, a, b) for name, a, b in places}
        assert r.distance_km == pytest.approx(min(distances.values()), abs=1e-6)
        assert distances[r.place_id] == pytest.approx(r.distance_km, abs=1e-6) and r.place_id != "p000"


def test_far_points_look_at_few_places(spark):
    dice = random.Random(3)
    places = spark.createDataFrame([(dice.uniform(50, 56), dice.uniform(-4, 2)) for _ in range(3000)], "lat double, lon double")
    points = spark.createDataFrame([(0.0, 0.0, 2.0), (-40.0, 170.0, 2.0)], "lat double, lon double, most double")
    cubes = cubes_of(places, 9)
    assert cubes.count() > 800 and hopeful(points.crossJoin(cubes)).count() < 100


def test_nothing_near(spark):
    none = spark.createDataFrame([], "place_id string, lat double, lon double")
    assert nearest(spark.createDataFrame([(1.0, 2.0)], "lat double, lon double"), none).count() == 0
    assert nearest(none, spark.createDataFrame([("a", 1.0, 2.0)], none.schema)).count() == 0


@FOLDERS
def test_flood_exposure(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    areas = {}
    rows = duckdb.sql(f"select fetched_at, item_id, item_json from '{path}/feed_items.parquet' where source_key = 'flood_areas'").fetchall()
    for _, _, text in sorted(rows):
        item = json.loads(text)
        if item.get("@id") and item.get("lat") is not None and item.get("long") is not None:
            areas[item["@id"]] = (float(item["lat"]), float(item["long"]), item.get("label"), item.get("riverOrSea"))
    got = {r.ChargeDeviceRef: r for r in devices.charger_flood_exposure(spark, path).collect()}
    current = [r for r in devices.device_latest_state(spark, path).where("not deleted").collect() if r.Latitude and r.Longitude]
    assert areas and set(got) == {r.ChargeDeviceRef for r in current}
    for r in current[:300]:
        near = min((kilometres(float(r.Latitude), float(r.Longitude), a, b), name) for name, (a, b, _, _) in areas.items())
        found = got[r.ChargeDeviceRef]
        assert (found.area_id, found.label, found.riverOrSea) == (near[1], *areas[near[1]][2:])
        assert found.distance_km == pytest.approx(near[0], rel=1e-9, abs=1e-6)


def test_previous_row_across_tasks(spark):
    rows = [(None if i % 7 == 0 else "big" if i % 3 else f"g{i % 5}", i) for i in range(400)]
    got = {r.n: r.previous for r in with_previous(spark.createDataFrame(rows, "g string, n int").repartition(7), "g", ["n"], "n").collect()}
    assert got == {n: max((m for h, m in rows if h == g and m < n), default=None) for g, n in rows}
