"""Regional carbon-intensity jobs: the strict per-response table, the deduplicated half-hour
history and the daily, fuel-share and ranking views built on it, plus a forecast model."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.text import number_text_or_number
from tidewater.lake.snapshots import read_latest_snapshot, stamp_of, write_snapshot
from tidewater.lake.versions import VersionedTable
from tidewater.operators import contracts as C
from tidewater.operators.dedup import latest_per_key
from tidewater.session import read_table, scratch_dir

# the generation fuels reported by the intensity service, one output column each
FUELS = ["biomass", "coal", "imports", "gas", "nuclear", "other", "hydro", "solar", "wind"]

RENAMES = {"regionid": "region_id", "dnoregion": "dno_region", "shortname": "short_name",
           "from": "start_period", "to": "end_period"}


def parsed_responses(feed: DataFrame) -> DataFrame:
    return feed.select("response_id", "region_id", "requested_at", "http_status", J.parse("body").alias("v"))


def _mix_valid(mix_node: Column) -> Column:
    entries = F.try_variant_get(mix_node, "$", "array<variant>")
    ok = F.forall(entries, lambda e: J.is_json_string(J.node(e, "fuel")) & J.is_json_number(J.node(e, "perc")))
    return J.is_array(mix_node) & F.coalesce(ok, F.lit(False))


def strict_rules(v: Column) -> list[C.Rule]:
    region = J.node(v, "data", 0)
    period = J.node(v, "data", 0, "data", 0)
    return [
        C.Rule("http_status", "not_200", F.col("http_status") != 200),
        C.Rule("body", "unparsable", v.isNull()),
        C.Rule("data", "missing_or_empty", ~J.is_array(J.node(v, "data")) | region.isNull()),
        C.Rule("data.0.regionid", "not_integer", region.isNotNull() & ~J.is_json_integer(J.node(region, "regionid"))),
        C.Rule("data.0.dnoregion", "not_string", region.isNotNull() & ~J.is_json_string(J.node(region, "dnoregion"))),
        C.Rule("data.0.shortname", "not_string", region.isNotNull() & ~J.is_json_string(J.node(region, "shortname"))),
        C.Rule("data.0.data", "missing_or_empty", region.isNotNull() & (~J.is_array(J.node(region, "data")) | period.isNull())),
        C.Rule("data.0.data.0.from", "not_string", period.isNotNull() & ~J.is_json_string(J.node(period, "from"))),
        C.Rule("data.0.data.0.to", "not_string", period.isNotNull() & ~J.is_json_string(J.node(period, "to"))),
        C.Rule("data.0.data.0.intensity.forecast", "not_number",
               period.isNotNull() & ~J.is_json_number(J.node(period, "intensity", "forecast"))),
        C.Rule("data.0.data.0.intensity.index", "not_string",
               period.isNotNull() & ~J.is_json_string(J.node(period, "intensity", "index"))),
        C.Rule("data.0.data.0.generationmix", "invalid", period.isNotNull() & ~_mix_valid(J.node(period, "generationmix"))),
    ]


def pivot_mix(mix: Column, fuels: list[str]) -> list[Column]:
    """``generationmix_<fuel>`` columns; the last entry wins when a fuel repeats."""
    return [F.try_element_at(F.filter(mix, lambda e: e["fuel"] == f), F.lit(-1))["perc"].alias(f"generationmix_{f}")
            for f in fuels]


def first_period_rows(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    v = F.col("v")
    region = J.node(v, "data", 0)
    period = J.node(region, "data", 0)
    mix = F.try_variant_get(J.node(period, "generationmix"), "$", "array<struct<fuel:string,perc:double>>")
    return valid.select(
        "response_id",
        J.get(region, "regionid", type="bigint").alias("region_id"),
        J.get(region, "dnoregion").alias("dno_region"),
        J.get(region, "shortname").alias("short_name"),
        J.get(period, "from").alias("start_period"),
        J.get(period, "to").alias("end_period"),
        J.get(period, "intensity", "forecast", type="double").alias("intensity_forecast"),
        J.get(period, "intensity", "index").alias("intensity_index"),
        *pivot_mix(mix, FUELS),
        *keep,
    )


def run_carbon_refresh(spark: SparkSession, feed: DataFrame, lake_root: str, run_at: datetime,
                       fail_on_violation: bool = True) -> dict:
    """Strict check, quarantine, bronze snapshot and silver publish.

    Each body is parsed once: the first-period columns and the violations of every response are
    kept on disk and memory while the quarantine and bronze snapshots are written from them."""
    parsed = parsed_responses(feed)
    marked = C.with_violations(parsed, strict_rules(F.col("v")))
    rows = first_period_rows(marked, keep=("_violations",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = F.size("_violations") > 0
        if fail_on_violation:
            found = rows.where(bad).select("response_id", "_violations").limit(5).collect()
            if found:
                raise C.ContractViolation(f"carbon_intensity: contract violated, e.g. {[r.asDict(True) for r in found]}")
        quarantine = rows.where(bad).select("response_id", F.col("_violations")[0]["loc"].alias("reason"))
        write_snapshot(quarantine, f"{lake_root}/quarantine", "carbon_intensity", stamp_of(run_at))
        write_snapshot(rows.where(~bad).drop("_violations"), f"{lake_root}/bronze", "carbon_intensity",
                       stamp_of(run_at))
    finally:
        rows.unpersist()
    bronze = read_latest_snapshot(spark, f"{lake_root}/bronze", "carbon_intensity")
    table = VersionedTable(spark, f"{lake_root}/silver/carbon_intensity")
    return {"table": table, "summary": table.publish(bronze, run_at=run_at)}


def carbon_intensity(spark: SparkSession, data_dir: str, fail_on_violation: bool = True) -> DataFrame:
    feed = read_table(spark, data_dir, "intensity_feed")
    return run_carbon_refresh(spark, feed, scratch_dir(spark, "carbon"), datetime.now(timezone.utc), fail_on_violation)["table"].read()


def carbon_intensity_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh with region responses that break the contract quarantined, not fatal."""
    return carbon_intensity(spark, data_dir, fail_on_violation=False)


# ---- half-hour history ----------------------------------------------------------------------

def period_rows(feed: DataFrame) -> DataFrame:
    """Every (region, period) of every 200 response that parses, before deduplication."""
    parsed = parsed_responses(feed).where((F.col("http_status") == 200) & F.col("v").isNotNull())
    regions = parsed.select("response_id", "requested_at",
                            F.explode(F.try_variant_get(J.node(F.col("v"), "data"), "$", "array<variant>")).alias("r"))
    periods = regions.select("response_id", "requested_at", J.get(F.col("r"), "regionid", type="bigint").alias("region_id"),
                             F.explode(J.get(F.col("r"), "data", type="array<variant>")).alias("p"))
    p = F.col("p")
    mix = F.try_variant_get(J.node(p, "generationmix"), "$", "array<struct<fuel:string,perc:double>>")
    fuels = F.array_distinct(F.transform(F.filter(mix, lambda e: e["fuel"].isNotNull()), lambda e: e["fuel"]))
    last_perc = F.transform(fuels, lambda f: F.struct(
        f.alias("fuel"), F.try_element_at(F.filter(mix, lambda e: e["fuel"] == f), F.lit(-1))["perc"].alias("perc")))
    fmt = F.lit("yyyy-MM-dd'T'HH:mm'Z'")
    return periods.select(
        "region_id",
        F.try_to_timestamp(J.get(p, "from"), fmt).alias("start_period"),
        F.try_to_timestamp(J.get(p, "to"), fmt).alias("end_period"),
        number_text_or_number(J.node(p, "intensity", "forecast")).alias("intensity_forecast"),
        J.get(p, "intensity", "index").alias("intensity_index"),
        F.map_from_entries(last_perc).alias("generation_mix"),
        "response_id", "requested_at",
    ).where(F.col("region_id").isNotNull() & F.col("start_period").isNotNull())


def intensity_history(feed: DataFrame) -> DataFrame:
    latest = latest_per_key(period_rows(feed), ["region_id", "start_period"], ["requested_at", "response_id"])
    return latest.select("region_id", "start_period", "end_period", "intensity_forecast", "intensity_index",
                         "generation_mix", "response_id")


def carbon_intensity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return intensity_history(read_table(spark, data_dir, "intensity_feed"))


def carbon_regional_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    h = intensity_history(read_table(spark, data_dir, "intensity_feed"))
    high = F.lower("intensity_index").isin("high", "very high")
    return h.groupBy("region_id", F.to_date("start_period").alias("day")).agg(
        F.count(F.lit(1)).alias("periods"), F.avg("intensity_forecast").alias("mean_intensity"),
        F.min("intensity_forecast").alias("min_intensity"), F.max("intensity_forecast").alias("max_intensity"),
        F.count_if(high).alias("high_periods"))


def cleanest_charging_windows(spark: SparkSession, data_dir: str, periods: int = 4) -> DataFrame:
    """For each region and day the unbroken run of ``periods`` half-hours with the lowest mean forecast.

    Every half-hour is added to the windows that it is part of; those that miss one are dropped. So no region
    has to be sorted in one place.
    """
    history = intensity_history(read_table(spark, data_dir, "intensity_feed")).select("region_id", "start_period", "intensity_forecast")
    offsets = F.explode(F.array(*[F.expr(f"interval {30 * i} minutes") for i in range(periods)]))
    parts = history.where("intensity_forecast is not null").withColumn("offset", offsets)
    windows = parts.groupBy("region_id", (F.col("start_period") - F.col("offset")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("intensity_forecast").alias("mean_intensity")).where(F.col("n") == periods)
    best = windows.groupBy("region_id", F.to_date("window_start").alias("day")).agg(
        F.min(F.struct("mean_intensity", "window_start")).alias("best"), F.count(F.lit(1)).alias("windows"))
    days = history.groupBy("region_id", F.to_date("start_period").alias("day")).agg(F.avg("intensity_forecast").alias("day_mean"))
    return best.join(days, ["region_id", "day"]).select(
        "region_id", "day", "best.window_start", "best.mean_intensity", "windows", "day_mean")


def carbon_fuel_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    h = intensity_history(read_table(spark, data_dir, "intensity_feed")).withColumn("day", F.to_date("start_period"))
    rows_per_day = h.groupBy("day").agg(F.count(F.lit(1)).alias("day_rows"))
    fuels = h.select("day", "region_id", "start_period", F.explode("generation_mix").alias("fuel", "perc")) \
        .withColumn("fuel", F.lower("fuel"))
    per_fuel = fuels.groupBy("day", "fuel").agg(
        F.avg("perc").alias("avg_perc"), F.count_distinct("region_id", "start_period").alias("reported"))
    return per_fuel.join(rows_per_day, "day").select(
        "day", "fuel", "avg_perc", "reported", (F.col("day_rows") - F.col("reported")).alias("missing"))


def carbon_region_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    h = intensity_history(read_table(spark, data_dir, "intensity_feed"))
    w = Window.partitionBy("start_period")
    return h.select(
        "start_period", "region_id", "intensity_forecast",
        F.rank().over(w.orderBy(F.col("intensity_forecast").asc_nulls_last())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(w).cast("int").alias("regions"))


# ---- forecast model ---------------------------------------------------------------------------

MODEL_CUT = datetime(2026, 5, 1, tzinfo=timezone.utc)


def _slot(ts: Column) -> Column:
    return (F.hour(ts) * 2 + (F.minute(ts) >= 30).cast("int")).alias("slot")


def fit_intensity_profile(train: DataFrame) -> dict[str, DataFrame]:
    """Additive model: overall mean + region effect + (region, half-hour-of-day) effect,
    each estimated from grouped means and shrunk towards the coarser level."""
    mu = train.agg(F.avg("intensity_forecast").alias("mu"))
    region = train.groupBy("region_id").agg(F.avg("intensity_forecast").alias("region_mean"),
                                            F.count(F.lit(1)).alias("region_n"))
    slot = train.groupBy("region_id", _slot(F.col("start_period"))).agg(
        F.avg("intensity_forecast").alias("slot_mean"), F.count(F.lit(1)).alias("slot_n"))
    return {"mu": mu, "region": region, "slot": slot}


def predict_intensity(model: dict[str, DataFrame], rows: DataFrame, shrink: float = 5.0) -> DataFrame:
    keyed = rows.select("region_id", "start_period", _slot(F.col("start_period")))
    # the overall mean is a single number, applied as a scalar subquery
    joined = keyed.withColumn("mu", model["mu"].scalar().cast("double"))
    joined = joined.join(model["region"], "region_id", "left").join(model["slot"], ["region_id", "slot"], "left")
    region_level = F.coalesce(
        (F.col("region_mean") * F.col("region_n") + F.col("mu") * shrink) / (F.col("region_n") + shrink), F.col("mu"))
    slot_level = F.coalesce(
        (F.col("slot_mean") * F.col("slot_n") + region_level * shrink) / (F.col("slot_n") + shrink), region_level)
    return joined.select("region_id", "start_period", slot_level.alias("predicted"))


def carbon_intensity_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    h = intensity_history(read_table(spark, data_dir, "intensity_feed")).where(F.col("intensity_forecast").isNotNull())
    cut = F.lit(MODEL_CUT).cast("timestamp")
    train = h.where(F.col("start_period") < cut)
    evaluate = intensity_history(read_table(spark, data_dir, "intensity_feed")).where(F.col("start_period") >= cut)
    return predict_intensity(fit_intensity_profile(train), evaluate)


# ---- independent restatements in SQL (DuckDB dialect), used to check the jobs above -------

INTENSITY_HISTORY_SQL = """
WITH ok AS (
  SELECT response_id, requested_at, CAST(body AS JSON) AS j
  FROM intensity_feed WHERE http_status = 200 AND json_valid(body)
), regions AS (
  SELECT response_id, requested_at, unnest(CAST(j->'data' AS JSON[])) AS r
  FROM ok WHERE json_type(j->'data') = 'ARRAY'
), periods AS (
  SELECT response_id, requested_at, TRY_CAST(r->>'regionid' AS BIGINT) AS region_id,
         unnest(CAST(r->'data' AS JSON[])) AS p
  FROM regions WHERE json_type(r->'data') = 'ARRAY'
), numbered AS (
  SELECT row_number() OVER () AS row_no, * FROM periods
), rows AS (
  SELECT row_no, response_id, requested_at, region_id,
         CAST(try_strptime(p->>'from', '%Y-%m-%dT%H:%MZ') AS TIMESTAMP) AT TIME ZONE 'UTC' AS start_period,
         CAST(try_strptime(p->>'to', '%Y-%m-%dT%H:%MZ') AS TIMESTAMP) AT TIME ZONE 'UTC' AS end_period,
         CASE WHEN json_type(p->'intensity'->'forecast') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(p->'intensity'->>'forecast' AS DOUBLE)
              WHEN json_type(p->'intensity'->'forecast') = 'VARCHAR'
                   AND regexp_full_match(p->'intensity'->>'forecast',
                                         '\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*')
                THEN TRY_CAST(trim(p->'intensity'->>'forecast') AS DOUBLE) END AS intensity_forecast,
         CASE WHEN json_type(p->'intensity'->'index') = 'VARCHAR' THEN p->'intensity'->>'index' END
           AS intensity_index,
         CASE WHEN json_type(p->'generationmix') = 'ARRAY' THEN CAST(p->'generationmix' AS JSON[]) END AS mix
  FROM numbered
  WHERE region_id IS NOT NULL
), entries AS (
  SELECT row_no, unnest(mix) AS e, unnest(range(1, len(mix) + 1)) AS pos FROM rows WHERE mix IS NOT NULL
), last_entry AS (
  SELECT row_no, e->>'fuel' AS fuel, arg_max(TRY_CAST(e->>'perc' AS DOUBLE), pos) AS perc
  FROM entries WHERE json_type(e->'fuel') = 'VARCHAR' GROUP BY row_no, e->>'fuel'
), mixes AS (
  SELECT row_no, map(list(fuel ORDER BY fuel), list(perc ORDER BY fuel)) AS generation_mix
  FROM last_entry GROUP BY row_no
), with_mix AS (
  SELECT r.*, CASE WHEN r.mix IS NULL THEN NULL ELSE coalesce(m.generation_mix, MAP {}) END AS generation_mix
  FROM rows r LEFT JOIN mixes m ON r.row_no = m.row_no
  WHERE r.start_period IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region_id, start_period ORDER BY requested_at DESC, response_id DESC)
              AS pick
  FROM with_mix
)
SELECT region_id, start_period, end_period, intensity_forecast, intensity_index, generation_mix, response_id
FROM ranked WHERE pick = 1
"""

REGIONAL_DAILY_MEAN_SQL = f"""
WITH h AS ({INTENSITY_HISTORY_SQL})
SELECT region_id, CAST(timezone('UTC', start_period) AS DATE) AS day, CAST(count(*) AS BIGINT) AS periods,
       avg(intensity_forecast) AS mean_intensity, min(intensity_forecast) AS min_intensity,
       max(intensity_forecast) AS max_intensity,
       CAST(count(*) FILTER (WHERE lower(intensity_index) IN ('high', 'very high')) AS BIGINT) AS high_periods
FROM h GROUP BY region_id, CAST(timezone('UTC', start_period) AS DATE)
"""

REGION_RANK_SQL = f"""
WITH h AS ({INTENSITY_HISTORY_SQL})
SELECT start_period, region_id, intensity_forecast,
       CAST(rank() OVER (PARTITION BY start_period ORDER BY intensity_forecast ASC NULLS LAST) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY start_period) AS INTEGER) AS regions
FROM h
"""

FUEL_SHARE_DAILY_SQL = f"""
WITH h AS ({INTENSITY_HISTORY_SQL}),
days AS (SELECT *, CAST(timezone('UTC', start_period) AS DATE) AS day FROM h),
day_rows AS (SELECT day, count(*) AS n FROM days GROUP BY day),
fuels AS (
  SELECT day, region_id, start_period, lower(unnest(map_keys(generation_mix))) AS fuel,
         unnest(map_values(generation_mix)) AS perc
  FROM days WHERE generation_mix IS NOT NULL
)
SELECT f.day, fuel, avg(perc) AS avg_perc, CAST(count(DISTINCT (region_id, start_period)) AS BIGINT) AS reported,
       CAST(any_value(d.n) - count(DISTINCT (region_id, start_period)) AS BIGINT) AS missing
FROM fuels f JOIN day_rows d ON f.day = d.day
GROUP BY f.day, fuel
"""
