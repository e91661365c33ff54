"""Fault, energy, register and drift reports against plain loops over the same rows."""

import json
from datetime import date

import duckdb
import pytest

from tidewater.lake.versions import VersionedTable
from tidewater.plans import devices, energy, gas
from tidewater.session import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_register_of_both_sources(spark, data_root, folder):
    path, number = f"{data_root}/{folder}", lambda x: None if x in (None, "") else float(x)
    want = {}
    rows = duckdb.sql(f"select fetched_at, item_id, item_json from '{path}/feed_items.parquet' where source_key = 'charge_points_london'").fetchall()
    for _, _, text in sorted(rows):
        d = json.loads(text)
        if d.get("chargedeviceref"):
            want[d["chargedeviceref"]] = ("london", (d.get("chargedevicename") or "").strip(), (d.get("devicenetworks") or "").strip(),
                                          number(d.get("latitude")), number(d.get("longitude")), number(d.get("rated_output_kw")))
    for r in devices.latest_state(devices.accepted_devices(spark, path), ["ChargeDeviceName", "DeviceNetworks", "Latitude", "Longitude", "Connectors"]).collect():
        listed = want.pop(r.ChargeDeviceRef, None)
        if not r.deleted:
            want[r.ChargeDeviceRef] = ("both" if listed else "national", r.ChargeDeviceName.strip(), r.DeviceNetworks.strip(), number(r.Latitude),
                                       number(r.Longitude), max((c.RatedOutputkW or 0 for c in r.Connectors), default=None))
    got = devices.charge_point_register(spark, path).collect()
    assert len(got) == len(want) and {r.ChargeDeviceRef: tuple(r)[1:] for r in got} == want


def test_second_backfill_adds_no_version(spark, small_dir, tmp_path):
    flows = read_table(spark, small_dir, "gas_flows")
    table, last = VersionedTable(spark, str(tmp_path / "gas")), gas.last_gas_day(flows)
    first = last.replace(day=1)
    assert gas.backfill_refresh(spark, flows, table, first, last.replace(day=3)) == 3
    assert gas.backfill_refresh(spark, flows, table, first, last.replace(day=5)) == 2
    rows = sorted(map(tuple, table.read().collect()))
    assert gas.backfill_refresh(spark, flows, table, first, last.replace(day=5)) == 0 and table.latest_version() == 4
    want = gas.weekly_latest(flows, last.replace(day=5)).select("id", "value").collect()
    accepted = {r[0] for r in rows}
    assert rows and accepted <= {r.id for r in want}
