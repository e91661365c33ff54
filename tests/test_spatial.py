"""The grid-based spatial jobs checked against testing every pair by hand."""

import math
import random

import pytest

from tests.test_operators import _components_by_hand
from tidewater.plans import devices


def _rings(wkt):
    body = wkt[len("POLYGON (("):-2]
    return [[tuple(float(v) for v in p.split(" ")) for p in ring.split(", ")] for ring in body.split("), (")]


def _current_points(spark, directory):
    rows = devices.current_devices(spark, directory, "PostCode", "Latitude", "Longitude").collect()
    out = []
    for r in rows:
        try:
            lat, lon = float(r.Latitude), float(r.Longitude)
        except (TypeError, ValueError):
            continue
        if not (math.isnan(lat) or math.isnan(lon)):
            out.append((r.ChargeDeviceRef, r.PostCode, lat, lon))
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_colocation_matches_every_pair(spark, data_root, sf):
    small_dir = f"{data_root}/{sf}"
    pts = _current_points(spark, small_dir)
    pairs = [(ref, ref) for ref, *_ in pts]
    norm = {ref: (pc or "").replace(" ", "").upper() for ref, pc, *_ in pts}
    for i, (a, _, alat, alon) in enumerate(pts):
        for b, _, blat, blon in pts[i + 1:]:
            if norm[a] == norm[b] and abs(alat - blat) <= 0.00045 and abs(alon - blon) <= 0.00075:
                pairs.append((a, f"{a}|{b}"))
                pairs.append((b, f"{a}|{b}"))
    comps = _components_by_hand(pairs)
    sizes = {}
    for c in comps.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.ChargeDeviceRef: (r.group_id, r.group_size) for r in devices.device_colocation_groups(spark, small_dir).collect()}
    assert any(n > 1 for n in sizes.values())
    assert got == {ref: (c, sizes[c]) for ref, c in comps.items()}
