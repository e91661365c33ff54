"""Rows of the feed jobs, worked out by hand from small records made up for these tests."""

import json
import tempfile
from datetime import date, datetime

import pytest

from tidewater.operators.contracts import ContractViolation
from tidewater.plans import carbon, devices

SEEN = datetime(2024, 5, 1, 12)


@pytest.fixture()
def folder(spark):
    """Writes tables given as ``name=(rows, schema)`` to a new folder and returns it."""

    def write(**tables):
        path = tempfile.mkdtemp(prefix="feeds-")
        for name, (rows, schema) in tables.items():
            spark.createDataFrame([tuple(json.dumps(x) if isinstance(x, dict) else x for x in r) for r in rows],
                                  schema).write.parquet(f"{path}/{name}.parquet")
        return path

    return write


def rows(df, key, *columns):
    """Rows by key; with ``columns``, only those."""
    return {r[key]: tuple(r[c] for c in columns) if columns else r.asDict(True) for r in df.collect()}


# ---- catalogue ----

ITEM = {"id": "a", "title": " Air ", "slug": "air", "createdAt": "2024-01-02T03:04:05Z", "updatedAt": "2024-01-02",
        "tags": ["x", "y"], "shares": {"users": [2.5], "orgs": []}, "author": None,
        "resources": {"r1": {"title": "R", "format": "CSV", "url": "u", "check_size": 12}, "r2": {"title": None}}}
CATALOGUE = ([(1, SEEN, ITEM), (2, SEEN, {"id": "b", "tags": ["x", None], "resources": {}}), (3, SEEN, "[1]")],
             "entry_id long, fetched_at timestamp, item_json string")


# ---- carbon intensity ----

def response(region):
    mix = [{"fuel": "gas", "perc": 10}, {"fuel": "wind", "perc": 60.5}, {"fuel": "gas", "perc": 39.5}]
    period = {"from": "2024-05-01T12:00Z", "to": "2024-05-01T12:30Z", "intensity": {"forecast": 80, "index": "low"},
              "generationmix": mix}
    return {"data": [{"regionid": region, "dnoregion": "North Grid", "shortname": "North", "data": [period, {}]}]}


def test_first_period_of_valid_responses(spark, folder):
    path = folder(intensity_feed=([(1, 4, SEEN, 200, response(4)), (2, 4, SEEN, 200, response("4")),
                                   (3, 4, SEEN, 500, response(4)), (4, 4, SEEN, 200, "cut off")],
                                  "response_id long, region_id int, requested_at timestamp, http_status int, body string"))
    found = rows(carbon.carbon_intensity_lenient(spark, path), "response_id")
    assert found == {1: {f"generationmix_{f}": None for f in carbon.FUELS} | {
        "response_id": 1, "region_id": 4, "dno_region": "North Grid", "short_name": "North",
        "start_period": "2024-05-01T12:00Z", "end_period": "2024-05-01T12:30Z", "intensity_forecast": 80.0,
        "intensity_index": "low", "generationmix_gas": 39.5, "generationmix_wind": 60.5}}
    with pytest.raises(ContractViolation):
        carbon.carbon_intensity(spark, path)


# ---- trade barriers ----

BARRIER = {"id": "B1", "title": "Tariff", "summary": "s", "location": "Aland", "is_resolved": False,
           "status_date": "2024-01-01", "last_published_on": "2024-02-01T00:00:00Z", "reported_on": None,
           "categories": [{}], "sectors": [{"name": "Food"}, {"name": "Steel"}],
           "country": {"name": "Aland", "trading_bloc": {"code": "T1", "name": "Bloc", "short_name": "the Bloc",
                                                         "overseas_regions": [{"id": "o1", "name": "Isle"}]}}}
LATER = BARRIER | {"is_resolved": True, "last_published_on": "2024-03-01T00:00:00Z", "country": {"name": "Aland"},
                   "reported_on": "2024-02-28T12:00:00Z"}
BARRIERS = ([(1, 1, SEEN, BARRIER), (2, 1, SEEN, LATER), (3, 1, SEEN, BARRIER | {"colour": "red"}),
             (4, 1, SEEN, {k: v for k, v in BARRIER.items() if k != "sectors"})],
            "barrier_row_id long, fetch_id long, fetched_at timestamp, barrier_json string")


# ---- charge devices ----

DEVICE = {"ChargeDeviceRef": "D1", "ChargeDeviceName": "\tMill Lane ", "DeviceNetworks": "Volt", "DateDeleted": "n/a",
          "AccessRestrictionFlag": "false", "Accessible24Hours": 0, "DeviceOwner": {"OrganisationName": "Town"},
          "DeviceController": {"Website": None},
          "ChargeDeviceLocation": {"Latitude": 51.5, "Longitude": -0.1, "Address": {"PostCode": "N1 1AA"}},
          "Connector": [{"ConnectorId": "1", "RatedOutputkW": "7.4", "TetheredCable": "0", "Validated": 1}, {}]}
FEED = "doc_id long, download_id long, fetched_at timestamp, scheme_code string, device_json string"


def day(n):
    return datetime(2024, 5, n)


DEVICES = ([(1, 1, day(1), "S", DEVICE), (2, 2, day(2), "S", DEVICE), (3, 3, day(3), "S", DEVICE | {"DeviceNetworks": "Amp"}),
            (4, 3, day(3), "S", DEVICE | {"Connector": None}), (5, 3, day(3), "S", "{"),
            (6, 3, day(3), "S", DEVICE | {"Connector": [{"RatedOutputkW": "fast"}]})], FEED)


def test_devices_are_converted_or_rejected(spark, folder):
    path = folder(device_feed=DEVICES)
    found = rows(devices.charge_points_uk(spark, path), "doc_id")
    assert set(found) == {1, 2, 3}
    expected = {c: "" for c in devices.OUTPUT_COLUMNS} | {
        "ChargeDeviceRef": "D1", "ChargeDeviceName": "Mill Lane", "DeviceNetworks": "Volt", "DateDeleted": "n/a",
        "OwnerName": "Town", "Latitude": "51.5", "Longitude": "-0.1", "PostCode": "N1 1AA", "AccessRestrictionFlag": True,
        "Accessible24Hours": False, "PaymentRequiredFlag": False, "ParkingFeesFlag": False}
    connectors = found[1].pop("Connectors")
    assert {c: found[1][c] for c in expected if c != "Connectors"} == {c: v for c, v in expected.items() if c != "Connectors"}
    assert [(c["ConnectorId"], c["RatedOutputkW"], c["TetheredCable"], c["Validated"]) for c in connectors] == [
        ("1", 7.4, False, True), ("", 0.0, False, False)]
    assert rows(devices.device_rejections(spark, path), "doc_id", "ChargeDeviceRef", "reason") == {
        4: ("D1", "connector_null"), 5: ("", "unparsable"), 6: ("D1", "rated_output_kw")}


def test_device_states_and_history(spark, folder):
    path = folder(device_feed=DEVICES)
    assert rows(devices.device_latest_state(spark, path), "ChargeDeviceRef", "doc_id", "DeviceNetworks", "deleted",
                "versions") == {"D1": (3, "Amp", False, 3)}
    assert rows(devices.device_history_scd2(spark, path), "version", "doc_id", "DeviceNetworks", "valid_from", "valid_to",
                "is_current") == {1: (1, "Volt", day(1), day(3), False), 2: (3, "Amp", day(3), None, True)}


SOUND = DEVICE | {"AccessRestrictionFlag": True, "Accessible24Hours": None, "Connector": [{"ConnectorId": "1"}]}
OPENING = {"Days": "Monday", "Hours": {"From": "08:00", "To": "18:00"}}


@pytest.mark.parametrize("change, expected", [
    ({}, set()),
    ({"DeviceAccess": {"RegularOpenings": [OPENING], "AnnualOpenings": [{"Date": "1 May", "Hours": OPENING["Hours"]}]}}, set()),
    ({"Colour": "red"}, {("$", "extra_forbidden", "Colour")}),
    ({"ChargeDeviceModel": 7}, {("ChargeDeviceModel", "string_type", "7")}),
    ({"OnStreetFlag": "yes"}, {("OnStreetFlag", "bool_type", "yes")}),
    ({"DeviceOwner": None}, {("DeviceOwner", "null_not_allowed", None)}),
    ({"DeviceOwner": "left out", "Connector": "left out"}, {("DeviceOwner", "missing", None), ("Connector", "missing", None)}),
    ({"DeviceOwner": "Town"}, {("DeviceOwner", "model_type", None)}),
    ({"DeviceController": {"TelephoneNo": 12}}, {("DeviceController.TelephoneNo", "string_type", "12")}),
    ({"ChargeDeviceLocation": {"Latitude": "51", "Longitude": 0.5, "LocationShortDescription": 1, "Address": {"UPRN": 5}}},
     {("ChargeDeviceLocation.Latitude", "float_type", "51"), ("ChargeDeviceLocation.Address.UPRN", "string_type", "5"),
      ("ChargeDeviceLocation.LocationShortDescription", "string_type", "1")}),
    ({"Connector": {}}, {("Connector", "list_type", None)}),
    ({"Connector": [{}, {"Validated": 1}]}, {("Connector.1.Validated", "string_type", "1")}),
    ({"DeviceAccess": {"RegularOpenings": [OPENING, {"Days": 1, "Hours": {"From": "08:00"}}]}},
     {("DeviceAccess.RegularOpenings.1.Days", "string_type", "1"), ("DeviceAccess.RegularOpenings.1.Hours.To", "missing", None)}),
])
def test_device_contract(spark, folder, change, expected):
    device = {k: v for k, v in (SOUND | change).items() if v != "left out"}
    found = devices.device_contract_violations(spark, folder(device_feed=([(1, 1, SEEN, "S", device)], FEED)))
    assert {(r.loc, r.code, r.value) for r in found.collect()} == expected


# ---- other feeds ----

STATEMENT = {"headline": "Rain", "pdf_url": None, "flood_risk_trend": {"day1": "low", "day3": None},
             "public_forecast": {"england_forecast": " Wet "}, "risk_areas": [{"id": 1}],
             "sources": [{"river": "high", "coastal": "low"}, {"river": "", "coastal": "medium"}, {"river": None}]}
ITEMS = [
         ("datastore_roadmap", {"dataset_name": "Trees", "status": "planned"})
         ]
