"""National charge-device registry jobs: conversion of raw device records with a quarantine,
the current state per device, its type-2 history, change detection and the network, area,
connector and co-location reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import json as J
from tidewater.functions.text import DECIMAL_TEXT, int_text_or_number, number_text_or_number, strip_text, text_default, truthy_flag
from tidewater.lake.current import CurrentTable
from tidewater.lake.snapshots import read_latest_snapshot, stamp_of, write_snapshot
from tidewater.lake.versions import VersionedTable
from tidewater.operators import contracts as C
from tidewater.operators.dedup import latest_per_key
from tidewater.operators.graph import connected_components
from tidewater.operators.nearest import nearest
from tidewater.session import read_table, scratch_dir

# output column -> path in the device record (text columns)
TEXT_FIELDS = [
    ("ChargeDeviceRef", ("ChargeDeviceRef",)), ("ChargeDeviceId", ("ChargeDeviceId",)),
    ("ChargeDeviceName", ("ChargeDeviceName",)), ("ChargeDeviceStatus", ("ChargeDeviceStatus",)),
    ("ChargeDeviceManufacturer", ("ChargeDeviceManufacturer",)), ("ChargeDeviceModel", ("ChargeDeviceModel",)),
    ("Latitude", ("ChargeDeviceLocation", "Latitude")), ("Longitude", ("ChargeDeviceLocation", "Longitude")),
    ("LocationType", ("LocationType",)), ("LocationDescription", ("ChargeDeviceLocation", "LocationLongDescription")),
    ("BuildingName", ("ChargeDeviceLocation", "Address", "BuildingName")),
    ("BuildingNumber", ("ChargeDeviceLocation", "Address", "BuildingNumber")),
    ("Street", ("ChargeDeviceLocation", "Address", "Street")),
    ("Thoroughfare", ("ChargeDeviceLocation", "Address", "Thoroughfare")),
    ("PostTown", ("ChargeDeviceLocation", "Address", "PostTown")),
    ("County", ("ChargeDeviceLocation", "Address", "County")),
    ("PostCode", ("ChargeDeviceLocation", "Address", "PostCode")),
    ("Country", ("ChargeDeviceLocation", "Address", "Country")),
    ("ControllerName", ("DeviceController", "OrganisationName")),
    ("ControllerContact", ("DeviceController", "TelephoneNo")),
    ("ControllerWebsite", ("DeviceController", "Website")),
    ("OwnerName", ("DeviceOwner", "OrganisationName")),
]
FLAG_FIELDS = ["AccessRestrictionFlag", "Accessible24Hours", "PaymentRequiredFlag", "ParkingFeesFlag"]
TAIL_TEXT = ["AccessRestrictionDetails", "PaymentDetails", "ParkingFeesDetails", "DeviceNetworks", "Attribution",
             "PublishStatus", "DeviceValidated", "DateCreated", "DateUpdated", "DateDeleted"]
OUTPUT_COLUMNS = [
    *[c for c, _ in TEXT_FIELDS], "AccessRestrictionFlag", "AccessRestrictionDetails", "Accessible24Hours",
    "PaymentRequiredFlag", "PaymentDetails", "ParkingFeesFlag", "ParkingFeesDetails", "DeviceNetworks",
    "Attribution", "PublishStatus", "DeviceValidated", "DateCreated", "DateUpdated", "DateDeleted", "Connectors",
]
CONNECTOR_TEXT = ["ConnectorId", "ConnectorType", "ChargeMethod", "ChargeMode", "ChargePointStatus"]
CONNECTOR_TEXT_TAIL = ["RatedOutputVoltage", "RatedOutputCurrent"]


def _columns(names: Sequence[str], **types: T.DataType) -> list[T.StructField]:
    return [T.StructField(c, types.get(c, T.StringType())) for c in names]


CONNECTOR_TYPE = T.StructType(_columns(
    [*CONNECTOR_TEXT, "RatedOutputkW", *CONNECTOR_TEXT_TAIL, "TetheredCable", "Validated"],
    RatedOutputkW=T.DoubleType(), TetheredCable=T.BooleanType(), Validated=T.BooleanType()))
# the published table: where a row comes from, then the output columns
DEVICE_SCHEMA = T.StructType(_columns(
    ["doc_id", "download_id", "fetched_at", *OUTPUT_COLUMNS], doc_id=T.LongType(), download_id=T.LongType(),
    fetched_at=T.TimestampType(), Connectors=T.ArrayType(CONNECTOR_TYPE), **{c: T.BooleanType() for c in FLAG_FIELDS}))
# top-level keys of the device contract (closed at this level)
DEVICE_KEYS = [
    "ChargeDeviceId", "ChargeDeviceRef", "ChargeDeviceName", "ChargeDeviceText", "ChargeDeviceStatus",
    "ChargeDeviceManufacturer", "ChargeDeviceModel", "AccessRestrictionDetails", "Attribution", "Bearing",
    "DateCreated", "DateDeleted", "DateUpdated", "DeviceNetworks", "DeviceValidated", "LocationType",
    "ParkingFeesDetails", "ParkingFeesUrl", "PaymentDetails", "PhysicalRestrictionText", "PublishStatus",
    "PublishStatusID", "RecordLastUpdated", "RecordLastUpdatedBy", "RecordModerated", "SubscriptionDetails",
    "AccessRestrictionFlag", "Accessible24Hours", "OnStreetFlag", "ParkingFeesFlag", "PaymentRequiredFlag",
    "PhysicalRestrictionFlag", "SubscriptionRequiredFlag", "DeviceAccess", "DeviceController", "DeviceOwner",
    "ChargeDeviceLocation", "Connector",
]
LOCATION_TEXT = ["LocationLongDescription", "LocationShortDescription"]
ADDRESS_KEYS = ["BuildingName", "BuildingNumber", "Country", "County", "DependantLocality", "DoubleDependantLocality",
                "PostCode", "PostTown", "Street", "SubBuildingName", "Thoroughfare", "UPRN"]
ORGANISATION_KEYS = ["OrganisationName", "SchemeCode", "TelephoneNo", "Website"]
CONNECTOR_KEYS = ["ChargeMethod", "ChargeMode", "ChargePointStatus", "ConnectorId", "ConnectorType", "Information",
                  "RatedOutputCurrent", "RatedOutputVoltage", "RatedOutputkW", "TetheredCable", "Validated"]
NESTED_KEYS = ["DeviceAccess", "DeviceController", "DeviceOwner", "ChargeDeviceLocation", "Connector"]
BOOLEAN_KEYS = ["AccessRestrictionFlag", "Accessible24Hours", "OnStreetFlag", "ParkingFeesFlag", "PaymentRequiredFlag",
                "PhysicalRestrictionFlag", "SubscriptionRequiredFlag"]
DEVICE_TEXT = [k for k in DEVICE_KEYS if k not in NESTED_KEYS + BOOLEAN_KEYS]
REASONS = ["address_null", "connector_null", "rated_output_kw", "tethered_cable", "validated", "unparsable"]


def parsed_devices(feed: DataFrame) -> DataFrame:
    return feed.select("doc_id", "download_id", "fetched_at", J.parse("device_json").alias("v"))


def _connectors(v: Column) -> Column:
    return F.coalesce(J.get(v, "Connector", type="array<variant>"), F.array().cast("array<variant>"))


def rejection_reason(v: Column) -> Column:
    """The first conversion rule a record breaks, or NULL when it converts."""
    conns = _connectors(v)
    address = J.node(v, "ChargeDeviceLocation", "Address")
    connector = J.node(v, "Connector")

    def any_conn(pred):
        return F.coalesce(F.exists(conns, pred), F.lit(False))

    def field_rejects(name, convert):
        return lambda c: J.node(c, name).isNotNull() & convert(J.node(c, name)).isNull()

    return (
        F.when(~J.is_object(v), F.lit("unparsable"))
        .when(F.coalesce(F.is_variant_null(address), F.lit(False)), F.lit("address_null"))
        .when(F.coalesce(F.is_variant_null(connector), F.lit(False)), F.lit("connector_null"))
        .when(any_conn(field_rejects("RatedOutputkW", number_text_or_number)), F.lit("rated_output_kw"))
        .when(any_conn(field_rejects("TetheredCable", int_text_or_number)), F.lit("tethered_cable"))
        .when(any_conn(field_rejects("Validated", int_text_or_number)), F.lit("validated"))
    )


def convert_connector(c: Column) -> Column:
    def int_flag(name):
        n = J.node(c, name)
        return F.when(n.isNull(), F.lit(False)).otherwise(int_text_or_number(n) != 0)

    return F.struct(
        *[text_default(J.node(c, f)).alias(f) for f in CONNECTOR_TEXT],
        F.when(J.node(c, "RatedOutputkW").isNull(), F.lit(0.0))
        .otherwise(number_text_or_number(J.node(c, "RatedOutputkW"))).alias("RatedOutputkW"),
        *[text_default(J.node(c, f)).alias(f) for f in CONNECTOR_TEXT_TAIL],
        int_flag("TetheredCable").alias("TetheredCable"),
        int_flag("Validated").alias("Validated"),
    )


def converted_devices(parsed: DataFrame) -> DataFrame:
    """Every record in the device layout with its rejection ``reason`` (NULL when it converts)
    and its text reference. All conversions are NULL-safe, so rejected records pass through."""
    v = F.col("v")
    cols = []
    for name, keys in TEXT_FIELDS:
        col = text_default(J.node(v, *keys))
        cols.append((strip_text(col) if name == "ChargeDeviceName" else col).alias(name))
    flags = {f: truthy_flag(J.node(v, f)).alias(f) for f in FLAG_FIELDS}
    tail = {f: text_default(J.node(v, f)).alias(f) for f in TAIL_TEXT}
    return parsed.select(
        "doc_id", "download_id", "fetched_at", *cols,
        flags["AccessRestrictionFlag"], tail["AccessRestrictionDetails"], flags["Accessible24Hours"],
        flags["PaymentRequiredFlag"], tail["PaymentDetails"], flags["ParkingFeesFlag"], tail["ParkingFeesDetails"],
        tail["DeviceNetworks"], tail["Attribution"], tail["PublishStatus"], tail["DeviceValidated"],
        tail["DateCreated"], tail["DateUpdated"], tail["DateDeleted"],
        F.transform(_connectors(v), convert_connector).alias("Connectors"),
        rejection_reason(v).alias("_reason"),
        F.coalesce(text_default(J.node(v, "ChargeDeviceRef")), F.lit("")).alias("_ref"),
    )


def split_converted(converted: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = converted.where(F.col("_reason").isNull()).drop("_reason", "_ref")
    rejected = converted.where(F.col("_reason").isNotNull()).select(
        "doc_id", F.col("_ref").alias("ChargeDeviceRef"), F.col("_reason").alias("reason"))
    return accepted, rejected


def convert_devices(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in the 37-column device layout plus doc_id/download_id/fetched_at,
    rejected ``doc_id, ChargeDeviceRef, reason``)."""
    return split_converted(converted_devices(parsed))


def accepted_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_devices(parsed_devices(read_table(spark, data_dir, "device_feed")))[0]


def run_device_refresh(spark: SparkSession, feed: DataFrame, lake_root: str, run_at: datetime) -> dict:
    parsed = parsed_devices(feed)
    checked, observation = C.warn(parsed, contract_rules_flat(F.col("v")), "charge_points_uk")
    # each record is parsed and converted once; both snapshots are written from the kept rows
    converted = converted_devices(checked).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted, rejected = split_converted(converted)
        stamp = stamp_of(run_at)
        write_snapshot(rejected, f"{lake_root}/quarantine", "charge_points_uk", stamp)
        write_snapshot(accepted, f"{lake_root}/bronze", "charge_points_uk", stamp)
    finally:
        converted.unpersist()
    C.log_warnings(observation, "charge_points_uk")
    table = VersionedTable(spark, f"{lake_root}/silver/charge_points_uk")
    bronze = read_latest_snapshot(spark, f"{lake_root}/bronze", "charge_points_uk")
    summary = table.publish(bronze.to(DEVICE_SCHEMA), run_at=run_at)
    return {"table": table, "summary": summary}


def charge_points_uk(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "device_feed")
    return run_device_refresh(spark, feed, scratch_dir(spark, "devices"), datetime.now(timezone.utc))["table"].read()


def device_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_devices(parsed_devices(read_table(spark, data_dir, "device_feed")))[1]


# ---- contract report ------------------------------------------------------------------------

def contract_rules_flat(v: Column) -> list[C.Rule]:
    """Record-level rules (no list positions) used for warn counters on the refresh."""
    unknown = F.array_except(F.coalesce(J.object_keys(v), F.array().cast("array<string>")),
                             F.array(*[F.lit(k) for k in DEVICE_KEYS]))
    rules = [C.Rule("$", "extra_forbidden", F.size(unknown) > 0, F.array_join(unknown, ","))]
    for key in ("DeviceController", "DeviceOwner", "ChargeDeviceLocation", "Connector"):
        n = J.node(v, key)
        rules.append(C.Rule(key, "missing", n.isNull()))
        rules.append(C.Rule(key, "null_not_allowed", F.coalesce(F.is_variant_null(n), F.lit(False))))
        shaped = J.is_array(n) if key == "Connector" else J.is_object(n)
        rules.append(C.Rule(key, "list_type" if key == "Connector" else "model_type",
                            n.isNotNull() & ~F.is_variant_null(n) & ~shaped))
    for key in ("Latitude", "Longitude"):
        n = J.node(v, "ChargeDeviceLocation", key)
        rules.append(C.Rule(f"ChargeDeviceLocation.{key}", "float_type",
                            J.node(v, "ChargeDeviceLocation").isNotNull() & ~J.is_json_number(n), F.try_variant_get(n, "$", "string")))
    for key in BOOLEAN_KEYS:
        n = J.node(v, key)
        rules.append(C.Rule(key, "bool_type", n.isNotNull() & ~F.is_variant_null(n) & ~J.is_json_boolean(n),
                            F.try_variant_get(n, "$", "string")))
    return rules


VIOLATIONS = "array<struct<loc:string,code:string,value:string>>"


def _violation(loc: Column, code: Column, n: Column) -> Column:
    return F.struct(loc.alias("loc"), code.alias("code"), F.try_variant_get(n, "$", "string").alias("value"))


def _not_text(v: Column, keys: list[str], place: Column) -> Column:
    """Violations of the optional text fields ``keys`` of the object ``v``, found at ``place``."""
    fields = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    wrong = F.filter(fields, lambda e: e["key"].isin(keys) & ~F.is_variant_null(e["value"]) & ~J.is_json_string(e["value"]))
    found = F.transform(wrong, lambda e: _violation(F.concat(place, e["key"]), F.lit("string_type"), e["value"]))
    return F.coalesce(found, F.array().cast(VIOLATIONS))


def _each(items: Column, check) -> Column:
    """Violations of all elements of a list; ``check`` gets the element and its position as text."""
    found = F.flatten(F.transform(items, lambda e, i: check(e, i.cast("string"))))
    return F.coalesce(found, F.array().cast(VIOLATIONS))


def _opening_violations(v: Column, kind: str, day: str) -> Column:
    """Openings name a day and the hours from and to, all of them text."""

    def check(opening, i):
        found = []
        for keys in ((day,), ("Hours", "From"), ("Hours", "To")):
            n = J.node(opening, *keys)
            place = F.concat(F.lit(f"DeviceAccess.{kind}."), i, F.lit("." + ".".join(keys)))
            code = F.when(n.isNull(), "missing").otherwise("string_type")
            found.append(F.when(~J.is_json_string(n), _violation(place, code, n)))
        return F.filter(F.array(*found), lambda e: e.isNotNull())

    return _each(J.get(v, "DeviceAccess", kind, type="array<variant>"), check)


def device_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of the nested device contract per record, with list positions in the path.

    One pass over the registry: each record's JSON is parsed once, the violations of the device, its
    location, organisations, opening times and connectors are gathered into one array, and that
    array is exploded."""
    parsed = parsed_devices(read_table(spark, data_dir, "device_feed"))
    v = F.col("v")
    invalid = F.array(F.struct(F.lit("$").alias("loc"), F.lit("json_invalid").alias("code"),
                               F.lit(None).cast("string").alias("value")))
    location = J.node(v, "ChargeDeviceLocation")
    found = F.concat(
        C.violation_array(contract_rules_flat(v)),
        _not_text(v, DEVICE_TEXT, F.lit("")),
        _not_text(location, LOCATION_TEXT, F.lit("ChargeDeviceLocation.")),
        _not_text(J.node(location, "Address"), ADDRESS_KEYS, F.lit("ChargeDeviceLocation.Address.")),
        *[_not_text(J.node(v, k), ORGANISATION_KEYS, F.lit(f"{k}.")) for k in ("DeviceController", "DeviceOwner")],
        _opening_violations(v, "RegularOpenings", "Days"), _opening_violations(v, "AnnualOpenings", "Date"),
        _each(J.get(v, "Connector", type="array<variant>"),
              lambda c, i: _not_text(c, CONNECTOR_KEYS, F.concat(F.lit("Connector."), i, F.lit(".")))))
    found = F.when(J.is_object(v), found).otherwise(invalid)
    return parsed.select("doc_id", F.explode(found).alias("e")).select("doc_id", "e.loc", "e.code", "e.value")


# ---- current state ----------------------------------------------------------------------------

STATE_ORDER = ["download_id", "DateUpdated", "doc_id"]


def latest_state(accepted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The latest row of each device with ``columns``, ``versions`` and ``deleted``. Only these and
    the columns that order the versions are shuffled."""
    needed = list(dict.fromkeys(["ChargeDeviceRef", *STATE_ORDER, "DateDeleted", *columns]))
    keyed = accepted.where(F.col("ChargeDeviceRef") != "").select(*needed)
    return latest_per_key(keyed, ["ChargeDeviceRef"], STATE_ORDER,
                          [F.count(F.lit(1)).alias("versions")]).withColumn(
        "deleted", ~F.lower("DateDeleted").isin("", "n/a"))


STATE_COLUMNS = ["ChargeDeviceRef", "doc_id", "download_id", "ChargeDeviceName", "DeviceNetworks", "PostCode",
                 "Latitude", "Longitude", "DateUpdated", "deleted", "versions"]


def device_table(spark: SparkSession, path: str) -> CurrentTable:
    return CurrentTable(spark, path, ["ChargeDeviceRef"])


def merge_devices(table: CurrentTable, accepted: DataFrame) -> list[int]:
    """Merge accepted registry records into the current-state table; returns the buckets rewritten."""
    held = [c for c in STATE_COLUMNS if c not in ("deleted", "versions")]
    rows = accepted.where(F.col("ChargeDeviceRef") != "").select(*held, "DateDeleted")
    return table.merge(rows, STATE_ORDER, "download_id")


def device_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state table after all downloads have been merged into it."""
    table = device_table(spark, scratch_dir(spark, "current-devices"))
    merge_devices(table, accepted_devices(spark, data_dir))
    deleted = ~F.lower("DateDeleted").isin("", "n/a")
    return table.read().withColumns({"deleted": deleted, "versions": F.col("copies")}).select(*STATE_COLUMNS)


def current_devices(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``ChargeDeviceRef`` and ``columns`` of the devices whose latest row is not a deletion."""
    latest = latest_state(accepted_devices(spark, data_dir), columns).where(~F.col("deleted"))
    return latest.select("ChargeDeviceRef", *columns)


def devices_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_devices(spark, data_dir, "PostCode", "Connectors")
    area = F.regexp_extract(F.upper(F.trim("PostCode")), r"^[A-Z]+", 0)
    kw = F.col("Connectors.RatedOutputkW")
    return cur.select(
        area.alias("postcode_area"), F.size("Connectors").alias("n"),
        F.aggregate(kw, F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0))).alias("kw"),
        F.exists("Connectors", lambda c: c["RatedOutputkW"] >= 50).alias("rapid"),
    ).groupBy("postcode_area").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("n").cast("bigint").alias("connectors"),
        F.sum("kw").alias("total_kw"), F.count_if("rapid").alias("rapid_devices"))


def connector_power_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_devices(spark, data_dir, "Connectors")
    conns = cur.select("ChargeDeviceRef", F.explode("Connectors").alias("c")).select(
        "ChargeDeviceRef", F.col("c.ConnectorType").alias("ConnectorType"), F.col("c.RatedOutputkW").alias("kw"))
    return conns.groupBy("ConnectorType").agg(
        F.count(F.lit(1)).alias("connectors"), F.count_distinct("ChargeDeviceRef").alias("devices"),
        F.avg("kw").alias("avg_kw"), F.min("kw").alias("min_kw"), F.max("kw").alias("max_kw"),
        F.count_if(F.col("kw") == 0.0).alias("zero_kw"))


def network_name(c: Column) -> Column:
    return F.lower(strip_text(c))


def network_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_devices(spark, data_dir, "DeviceNetworks")
    counts = cur.groupBy(network_name(F.col("DeviceNetworks")).alias("network")) \
        .agg(F.count(F.lit(1)).alias("devices"))
    # the grand total as a scalar subquery: one number, and the planner reuses the per-network
    # aggregation's shuffle for it, so the registry is parsed once
    total = counts.agg(F.sum("devices")).scalar()
    return counts.select("network", "devices", (F.col("devices") / total).cast("double").alias("share"))


def network_distinct_devices_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    parsed = parsed_devices(read_table(spark, data_dir, "device_feed")).where(J.is_object(F.col("v")))
    v = F.col("v")
    return parsed.select(network_name(text_default(J.node(v, "DeviceNetworks"))).alias("network"),
                         text_default(J.node(v, "ChargeDeviceRef")).alias("ref")).groupBy("network").agg(
        F.approx_count_distinct("ref", rsd).alias("approx_devices"))


def device_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parsed_devices(read_table(spark, data_dir, "device_feed")).where(J.is_object(F.col("v")))
    refs = parsed.select("download_id", text_default(J.node(F.col("v"), "ChargeDeviceRef")).alias("ChargeDeviceRef")) \
        .where(F.col("ChargeDeviceRef") != "").distinct()
    # the list of downloads is one row per weekly download: small enough for one ordered pass
    downloads = refs.select("download_id").distinct()
    pairs = downloads.select("download_id",
                             F.lead("download_id").over(Window.orderBy("download_id")).alias("next_download_id")) \
        .where(F.col("next_download_id").isNotNull())
    present = refs.join(pairs, "download_id")
    nxt = refs.select(F.col("download_id").alias("next_download_id"), "ChargeDeviceRef")
    return present.join(nxt, ["next_download_id", "ChargeDeviceRef"], "left_anti").select(
        "download_id", "next_download_id", "ChargeDeviceRef")


TRACKED = ["ChargeDeviceName", "DeviceNetworks", "ChargeDeviceStatus", "PostCode", "Latitude", "Longitude", "Connectors"]


def device_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = accepted_devices(spark, data_dir).where(F.col("ChargeDeviceRef") != "")
    w = Window.partitionBy("ChargeDeviceRef").orderBy("download_id", "doc_id")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    marked = acc.select("ChargeDeviceRef", "doc_id", "download_id", "fetched_at", *TRACKED,
                        (first | changed).alias("opens"))
    opened = marked.where("opens")
    wv = Window.partitionBy("ChargeDeviceRef").orderBy("download_id", "doc_id")
    versions = opened.select(
        "ChargeDeviceRef", F.row_number().over(wv).cast("int").alias("version"), "doc_id",
        "ChargeDeviceName", "DeviceNetworks", "ChargeDeviceStatus", "PostCode",
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(wv).alias("valid_to"))
    return versions.withColumn("is_current", F.col("valid_to").isNull())


# ---- co-location ------------------------------------------------------------------------------

LAT_STEP = 0.00045
LON_STEP = 0.00075


def device_colocation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices at one site: same postcode and within the lat/lon tolerance, linked transitively.

    Devices are placed on a grid whose cells are one tolerance wide, so every link joins a
    device to one in the same or an adjacent cell. A cell is one clique (its members are all
    within tolerance), so it enters the component search as one group instead of its pairs;
    only links across adjacent cells are tested, between their distinct coordinates and through
    an equi-join on cell keys. Two linked cells give one row, however many devices they hold.
    """
    cur = current_devices(spark, data_dir, "PostCode", "Latitude", "Longitude")
    pts = cur.select(
        "ChargeDeviceRef", F.upper(F.regexp_replace("PostCode", r"\s", "")).alias("pc"),
        F.col("Latitude").try_cast("double").alias("lat"), F.col("Longitude").try_cast("double").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    pts = pts.withColumns({"ci": F.floor(F.col("lat") / LAT_STEP), "cj": F.floor(F.col("lon") / LON_STEP)})
    cell = F.concat_ws("|", F.col("pc"), F.col("ci").cast("string"), F.col("cj").cast("string"))
    own = pts.select(F.col("ChargeDeviceRef").alias("node"), cell.alias("group"))
    # neighbours: the four "forward" adjacent cells, so each unordered cell pair is tested once
    offsets = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a, b in ((0, 1), (1, -1), (1, 0), (1, 1))])
    spots = pts.groupBy("pc", "ci", "cj", "lat", "lon").agg(F.min("ChargeDeviceRef").alias("ref"))
    probe = spots.select("*", F.explode(offsets).alias("o")).select(
        "pc", F.col("lat").alias("alat"), F.col("lon").alias("alon"),
        (F.col("ci") + F.col("o.di")).alias("ci"), (F.col("cj") + F.col("o.dj")).alias("cj"), cell.alias("acell"))
    linked = probe.join(spots, ["pc", "ci", "cj"]).where(
        (F.abs(F.col("lat") - F.col("alat")) <= LAT_STEP) & (F.abs(F.col("lon") - F.col("alon")) <= LON_STEP))
    cross = linked.groupBy("acell", "pc", "ci", "cj").agg(F.min("ref").alias("node")).select(
        "node", F.col("acell").alias("group"))
    labels = connected_components(spark, own.unionByName(cross))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("ChargeDeviceRef"), F.col("component").alias("group_id"), "group_size")


# ---- independent restatement in SQL (DuckDB dialect), used to check the job above ---------

DEVICE_REMOVALS_SQL = """
WITH parsed AS (
  SELECT download_id, CAST(device_json AS JSON) AS j FROM device_feed WHERE json_valid(device_json)
), refs AS (
  SELECT DISTINCT download_id,
         CASE WHEN (j->'ChargeDeviceRef') IS NULL OR json_type(j->'ChargeDeviceRef') = 'NULL' THEN ''
              WHEN json_type(j->'ChargeDeviceRef') = 'VARCHAR' THEN j->>'ChargeDeviceRef'
              ELSE CAST(j->'ChargeDeviceRef' AS VARCHAR) END AS ChargeDeviceRef
  FROM parsed WHERE json_type(j) = 'OBJECT'
), downloads AS (
  SELECT download_id, lead(download_id) OVER (ORDER BY download_id) AS next_download_id
  FROM (SELECT DISTINCT download_id FROM refs WHERE ChargeDeviceRef <> '')
)
SELECT r.download_id, d.next_download_id, r.ChargeDeviceRef
FROM refs r JOIN downloads d ON r.download_id = d.download_id
WHERE r.ChargeDeviceRef <> '' AND d.next_download_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM refs n WHERE n.download_id = d.next_download_id
                  AND n.ChargeDeviceRef = r.ChargeDeviceRef)
"""


# ---- flood exposure -------------------------------------------------------------------------

def located(df: DataFrame, lat: Column, lon: Column) -> DataFrame:
    """``df`` with ``lat`` and ``lon``, without the rows whose coordinates are not numbers in range."""
    return df.withColumns({"lat": lat, "lon": lon}).where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def charger_flood_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest flood warning area of every current charge device, and how far it is."""
    number = lambda c: F.when(F.col(c).rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))
    devices = located(current_devices(spark, data_dir, "Latitude", "Longitude"), number("Latitude"), number("Longitude"))
    devices = devices.select("ChargeDeviceRef", "lat", "lon").checkpoint()
    items = read_table(spark, data_dir, "feed_items").where("source_key = 'flood_areas'")
    v = F.col("v")
    items = items.select("fetched_at", "item_id", J.parse("item_json").alias("v")).select(
        "fetched_at", "item_id", J.get(v, "@id").alias("area_id"), J.get(v, "label").alias("label"),
        J.get(v, "riverOrSea").alias("riverOrSea"), number_text_or_number(J.node(v, "lat")).alias("a"),
        number_text_or_number(J.node(v, "long")).alias("b"))
    areas = located(items.where("area_id <> ''"), F.col("a"), F.col("b"))
    areas = latest_per_key(areas, ["area_id"], ["fetched_at", "item_id"]).checkpoint()
    near = nearest(devices, areas.select(F.col("area_id").alias("place_id"), "lat", "lon"))
    return devices.join(near, ["lat", "lon"]).withColumnRenamed("place_id", "area_id").join(
        areas.select("area_id", "label", "riverOrSea"), "area_id").select(
        "ChargeDeviceRef", "area_id", "label", "riverOrSea", "distance_km")


# ---- register of both sources ---------------------------------------------------------------

REGISTER_SCHEMA = T.StructType(_columns(
    ["ChargeDeviceRef", "source", "name", "network", "latitude", "longitude", "max_kw"],
    latitude=T.DoubleType(), longitude=T.DoubleType(), max_kw=T.DoubleType()))


def charge_point_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public charge devices of the national registry and the London feed, published as one table.

    A device in both takes its values from the national record, and one deleted there is left out.
    """
    number = lambda c: F.when(F.col(c).rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))
    national = latest_state(accepted_devices(spark, data_dir), ["ChargeDeviceName", "DeviceNetworks", "Latitude", "Longitude", "Connectors"])
    national = national.select(
        "ChargeDeviceRef", "deleted", strip_text(F.col("ChargeDeviceName")).alias("name"), strip_text(F.col("DeviceNetworks")).alias("network"),
        number("Latitude").alias("latitude"), number("Longitude").alias("longitude"),
        F.array_max(F.transform("Connectors", lambda c: F.coalesce(c.RatedOutputkW, F.lit(0.0)))).alias("max_kw"))
    v = F.col("v")
    items = read_table(spark, data_dir, "feed_items").where("source_key = 'charge_points_london'").select(
        "fetched_at", "item_id", J.parse("item_json").alias("v"))
    text = lambda key: F.coalesce(strip_text(J.get(v, key)), F.lit(""))
    london = latest_per_key(items.select(
        J.get(v, "chargedeviceref").alias("ChargeDeviceRef"), "fetched_at", "item_id", text("chargedevicename").alias("name"),
        text("devicenetworks").alias("network"), *[number_text_or_number(J.node(v, k)).alias(n) for k, n in (
            ("latitude", "latitude"), ("longitude", "longitude"), ("rated_output_kw", "max_kw"))]).where("ChargeDeviceRef <> ''"),
        ["ChargeDeviceRef"], ["fetched_at", "item_id"])
    pick = [F.when(F.col("n.deleted").isNotNull(), F.col(f"n.{c}")).otherwise(F.col(f"l.{c}")).alias(c)
            for c in ("name", "network", "latitude", "longitude", "max_kw")]
    source = F.when(F.col("l.item_id").isNull(), "national").when(F.col("n.deleted").isNull(), "london").otherwise("both")
    both = national.alias("n").join(london.alias("l"), "ChargeDeviceRef", "full").where(~F.coalesce("n.deleted", F.lit(False)))
    table = VersionedTable(spark, f"{scratch_dir(spark, 'register')}/silver/charge_point_register")
    table.publish(both.select("ChargeDeviceRef", source.alias("source"), *pick).to(REGISTER_SCHEMA))
    return table.read()
