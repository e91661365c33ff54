"""One entry point that runs every dataset refresh for a run time and reports a summary row
per published table. A failing dataset is reported and the others continue."""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession

from tidewater.plans import areas, barriers, carbon, catalogue, devices, faults, feeds, gas
from tidewater.session import read_table, scratch_dir

log = logging.getLogger("tidewater.refresh")

SILVER = ["catalogue_resources", "carbon_intensity", "charge_points_uk", "trade_barriers", "flood_forecast",
          "gas_flows_weekly", "flood_areas", "green_belt", "charge_points_london", "live_faults"]
BRONZE = ["catalogue_roadmap", "smart_meters", "renewable_planning", "heat_networks", "built_up_areas"]


def _feed_job(spark, data_dir, root, run_at):
    """Turns a feed's function into a job that lands it below ``root`` at ``run_at``."""
    def via_feed(fn):
        def run():
            df = fn(spark, data_dir, lake_root=f"{root}/feeds", run_at=run_at)
            return df.count(), len(df.columns)
        return run
    return via_feed


def _silver_jobs(spark, data_dir, root, run_at, as_of):
    def published(result):
        s = result["summary"]
        return s["row_count"], s["column_count"]

    via_feed = _feed_job(spark, data_dir, root, run_at)
    return {
        "catalogue_resources": lambda: published(catalogue.run_catalogue_refresh(spark, data_dir, f"{root}/catalogue", run_at)),
        "carbon_intensity": lambda: published(carbon.run_carbon_refresh(
            spark, read_table(spark, data_dir, "intensity_feed"), f"{root}/carbon", run_at, False)),
        "charge_points_uk": lambda: published(devices.run_device_refresh(
            spark, read_table(spark, data_dir, "device_feed"), f"{root}/devices", run_at)),
        "trade_barriers": lambda: published(barriers.run_barrier_refresh(
            spark, read_table(spark, data_dir, "barrier_feed"), f"{root}/barriers", run_at, False)),
        "flood_forecast": via_feed(feeds.flood_forecast),
        "gas_flows_weekly": lambda: published(gas.run_gas_refresh(
            spark, read_table(spark, data_dir, "gas_flows"), f"{root}/gas", as_of, run_at, False)),
        "flood_areas": via_feed(feeds.flood_areas),
        "green_belt": via_feed(feeds.green_belt),
        "charge_points_london": via_feed(feeds.charge_points_london),
        "live_faults": lambda: published(faults.run_live_faults(
            spark, read_table(spark, data_dir, "fault_rows"), f"{root}/faults", run_at, False)),
    }


def _bronze_jobs(spark, data_dir, root, run_at):
    via_feed = _feed_job(spark, data_dir, root, run_at)

    def areas_job():
        areas.run_area_ingest(spark, read_table(spark, data_dir, "area_features"), f"{root}/areas",
                              run_at.strftime("%Y%m%d"))
        from tidewater.lake.batches import read_day_batches

        df = read_day_batches(spark, f"{root}/areas/bronze/built_up_areas")
        return df.count(), len(df.columns) - 1

    return {
        "catalogue_roadmap": via_feed(feeds.catalogue_roadmap),
        "smart_meters": via_feed(feeds.smart_meters),
        "renewable_planning": via_feed(feeds.renewable_planning),
        "heat_networks": via_feed(feeds.heat_networks),
        "built_up_areas": areas_job,
    }


def refresh_all(spark: SparkSession, data_dir: str, run_at: datetime, as_of: date, root: str) -> DataFrame:
    if run_at.tzinfo is None:
        run_at = run_at.replace(tzinfo=timezone.utc)
    rows = []
    jobs = [("silver", name, job) for name, job in _silver_jobs(spark, data_dir, root, run_at, as_of).items()]
    jobs += [("bronze", name, job) for name, job in _bronze_jobs(spark, data_dir, root, run_at).items()]
    for layer, name, job in jobs:
        try:
            count, width = job()
            rows.append(Row(dataset=name, layer=layer, row_count=int(count), column_count=int(width), status="ok"))
        except Exception as exc:  # one dataset's failure is reported; the others still run
            log.error("refresh of %s failed: %s", name, exc)
            rows.append(Row(dataset=name, layer=layer, row_count=None, column_count=None, status="failed"))
    return spark.createDataFrame(rows, "dataset string, layer string, row_count bigint, column_count int, status string")


def refresh_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    as_of = gas.last_gas_day(read_table(spark, data_dir, "gas_flows"))
    return refresh_all(spark, data_dir, datetime.now(timezone.utc), as_of, scratch_dir(spark, "refresh"))

