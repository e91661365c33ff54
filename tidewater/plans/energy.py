"""The joint daily view of gas flows, carbon intensity and power cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.carbon import carbon_intensity_history
from tidewater.plans.faults import fault_daily_summary
from tidewater.plans.gas import gas_daily_point_totals

DISTRIBUTION_REGIONS = (1, 14)  # the regions behind them are whole countries and hold these again


def energy_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for every day that any of the three feeds reports; a feed without it leaves nulls."""
    flow = lambda direction: F.coalesce(F.sum(F.when(F.col("direction") == direction, F.col("energy_kwh"))), F.lit(0)).cast("bigint")
    gas = gas_daily_point_totals(spark, data_dir).groupBy(F.col("gas_day").alias("day")).agg(
        flow("entry").alias("entry_kwh"), flow("exit").alias("exit_kwh"))
    periods = carbon_intensity_history(spark, data_dir).where(F.col("region_id").between(*DISTRIBUTION_REGIONS))
    carbon = periods.groupBy(F.to_date("start_period").alias("day")).agg(F.avg("intensity_forecast").alias("mean_intensity"))
    faults = fault_daily_summary(spark, data_dir).select("day", "incidents", "customers")
    days = gas.join(carbon, "day", "full").join(faults, "day", "full").where("day is not null")
    return days.select("day", "entry_kwh", "exit_kwh", "mean_intensity", "incidents", "customers")
