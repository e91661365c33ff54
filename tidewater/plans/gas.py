"""Gas flow jobs: revision-aware deduplication of daily physical-flow records and the daily,
weekly and national views built on the latest revisions.

Every fetch re-reads the trailing week, so a record id arrives many times. All jobs start
from one combining aggregation per id (``latest_revision``), which reduces repeats inside each
map task before the shuffle even for a point that carries a large share of the rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import INTEGER_TEXT
from tidewater.lake.snapshots import stamp_of, write_snapshot
from tidewater.lake.versions import VersionedTable
from tidewater.operators import contracts as C
from tidewater.operators.reshape import fill_all_null_columns
from tidewater.session import read_table, scratch_dir

FLOW_COLUMNS = [
    "id", "indicator", "periodType", "periodFrom", "periodTo", "operatorKey", "operatorLabel", "tsoEicCode",
    "pointKey", "pointLabel", "directionKey", "unit", "value", "flowStatus", "lastUpdateDateTime",
    "interruptionType", "generalRemarks", "isArchived",
]


def gas_day(period_from: Column | str = "periodFrom") -> Column:
    """The calendar date written at the start of the period text (no zone shift)."""
    c = F.col(period_from) if isinstance(period_from, str) else period_from
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def instant(c: str) -> Column:
    return F.try_to_timestamp(F.col(c))


def revision_order() -> list[Column]:
    """Greatest wins: update instant, landing time, then value text (nulls lose)."""
    return [instant("lastUpdateDateTime").alias("_o_updated"), F.col("fetched_at").alias("_o_fetched"),
            F.col("value").alias("_o_value")]


REVISION_KEYS = ["id", "lastUpdateDateTime", "value", "fetched_at"]


def latest_revision(flows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per id with ``copies`` (all rows) and ``revisions`` (distinct update/value pairs).

    Two combining aggregations: first per (id, update time, value), which folds exact repeats
    and re-fetched copies of a revision, then per id over the few revisions left. ``keep`` names
    the other columns a caller needs; only those ride along (and are read from the files),
    since struct fields carried through an aggregate are not pruned by the optimizer.
    """
    if keep is not None:
        flows = flows.select(*REVISION_KEYS, *[c for c in keep if c not in REVISION_KEYS])
    payload = F.struct(*revision_order(), *[F.col(c) for c in flows.columns])
    # no shuffle by id alone: a record re-sent very many times would then sit in one task,
    # while these combining aggregations fold its copies inside each map task first
    per_revision = flows.groupBy("id", "lastUpdateDateTime", "value").agg(
        F.max(payload).alias("best"), F.count(F.lit(1)).alias("copies"))
    per_id = per_revision.groupBy("id").agg(
        F.max("best").alias("best"), F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("revisions"))
    return per_id.select("id", *[F.col(f"best.{c}").alias(c) for c in flows.columns if c != "id"],
                         F.col("copies").cast("bigint"), F.col("revisions").cast("bigint"))


def gas_flow_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_revision(read_table(spark, data_dir, "gas_flows"),
                             ["pointKey", "directionKey", "periodFrom", "value_quoted"])
    return latest.select("id", "pointKey", "directionKey", "periodFrom", "value", "value_quoted",
                         "lastUpdateDateTime", "fetched_at", "copies", "revisions")


TOTALS_INPUT = ["periodFrom", "pointKey", "directionKey"]


def daily_point_totals(latest: DataFrame) -> DataFrame:
    usable = F.col("value").rlike(INTEGER_TEXT)
    return (
        latest.select(gas_day().alias("gas_day"), "pointKey", F.lower("directionKey").alias("direction"),
                      F.when(usable, F.col("value").try_cast("bigint")).alias("kwh"), usable.alias("usable"))
        .groupBy("gas_day", "pointKey", "direction")
        .agg(F.coalesce(F.sum("kwh"), F.lit(0)).cast("bigint").alias("energy_kwh"),
             F.count(F.lit(1)).alias("records"),
             F.count_if(~F.coalesce("usable", F.lit(False))).alias("unusable"))
    )


def gas_daily_point_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_point_totals(latest_revision(read_table(spark, data_dir, "gas_flows"), TOTALS_INPUT))


def gas_national_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = daily_point_totals(latest_revision(read_table(spark, data_dir, "gas_flows"), TOTALS_INPUT))
    points = read_table(spark, data_dir, "flow_points").select(F.col("point_key").alias("pointKey"), "country_code")
    # the point list is a small reference table; the planner broadcasts it when its size allows
    joined = totals.join(points, "pointKey", "left")
    orphans = joined.where(F.col("country_code").isNull()).groupBy("gas_day").agg(
        F.sum("energy_kwh").alias("orphan_kwh"))
    known = joined.where(F.col("country_code").isNotNull()).groupBy("gas_day", "country_code").agg(
        F.sum(F.when(F.col("direction") == "entry", F.col("energy_kwh"))).cast("bigint").alias("entry_kwh"),
        F.sum(F.when(F.col("direction") == "exit", F.col("energy_kwh"))).cast("bigint").alias("exit_kwh"),
    )
    return known.join(orphans, "gas_day", "left").select(
        "gas_day", "country_code", "entry_kwh", "exit_kwh",
        (F.coalesce("entry_kwh", F.lit(0)) - F.coalesce("exit_kwh", F.lit(0))).cast("bigint").alias("net_kwh"),
        F.coalesce("orphan_kwh", F.lit(0)).cast("bigint").alias("orphan_kwh"),
    )


def gas_flow_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = daily_point_totals(latest_revision(read_table(spark, data_dir, "gas_flows"), TOTALS_INPUT))
    day_no = F.unix_date("gas_day")
    w = Window.partitionBy("pointKey", "direction").orderBy(day_no)
    prev = F.max("energy_kwh").over(w.rangeBetween(-7, -7))
    out = totals.select(
        "gas_day", "pointKey", "direction", "energy_kwh",
        prev.alias("prev_week_kwh"),
        F.sum("energy_kwh").over(w.rangeBetween(-6, 0)).cast("bigint").alias("rolling_7d_kwh"),
    )
    change = F.when(F.col("prev_week_kwh").isNull() | (F.col("prev_week_kwh") == 0), F.lit(None)).otherwise(
        100.0 * (F.col("energy_kwh") - F.col("prev_week_kwh")) / F.col("prev_week_kwh"))
    return out.select("gas_day", "pointKey", "direction", "energy_kwh", "prev_week_kwh",
                      change.cast("double").alias("change_pct"), "rolling_7d_kwh")


def gas_point_direction_anomalies(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Days whose energy differs by more than ``factor`` from the median of the four weeks before.

    A day counts when its energy and the median have opposite signs, or when the greater of their absolute
    values exceeds ``factor`` times the smaller. Days without a usable record take no part.
    """
    totals = gas_daily_point_totals(spark, data_dir).where("records > unusable and gas_day is not null")
    # a point has one row a day, so a window holds 28 values at most
    trailing = Window.partitionBy("pointKey", "direction").orderBy(F.unix_date("gas_day")).rangeBetween(-28, -1)
    days = totals.withColumn("past", F.sort_array(F.collect_list("energy_kwh").over(trailing))).where(F.size("past") > 0)
    middle = lambda shift: F.element_at("past", F.floor((F.size("past") + shift) / 2).cast("int")).cast("double")
    median, energy = (middle(1) + middle(2)) / 2, F.col("energy_kwh")
    days = days.select("gas_day", "pointKey", "direction", "energy_kwh", median.alias("median_kwh"),
                       F.size("past").cast("bigint").alias("history_days"))
    greater, smaller = F.greatest(F.abs(energy), F.abs("median_kwh")), F.least(F.abs(energy), F.abs("median_kwh"))
    return days.where((F.signum(energy) * F.signum("median_kwh") < 0) | (greater > factor * smaller))


def gas_flows_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_revision(read_table(spark, data_dir, "gas_flows"), ["pointKey", "pointLabel", "periodFrom"])
    points = read_table(spark, data_dir, "flow_points")
    joined = latest.join(points, latest["pointKey"] == points["point_key"], "left")
    return joined.select(
        "id", "pointKey", F.coalesce(points["point_label"], latest["pointLabel"]).alias("point_label"),
        "point_type", "country_code", "is_active", "periodFrom", "value")


def gas_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value changes between consecutive distinct revisions of each record.

    Copies are folded to distinct (id, update time, value) first, so the per-id ordering only
    sees the handful of real revisions of each record.
    """
    flows = read_table(spark, data_dir, "gas_flows")
    revisions = flows.groupBy("id", "lastUpdateDateTime", "value").agg(F.min("fetched_at").alias("first_seen"))
    w = Window.partitionBy("id").orderBy(instant("lastUpdateDateTime").asc_nulls_first(),
                                         F.col("value").asc_nulls_first(), F.col("lastUpdateDateTime"))
    with_prev = revisions.select(
        "id", "value", "lastUpdateDateTime", "first_seen",
        F.lag("value").over(w).alias("old_value"), F.lag("lastUpdateDateTime").over(w).alias("old_updated"),
        F.row_number().over(w).alias("n"))
    return with_prev.where((F.col("n") > 1) & ~F.col("value").eqNullSafe(F.col("old_value"))).select(
        "id", "old_value", F.col("value").alias("new_value"), "old_updated",
        F.col("lastUpdateDateTime").alias("new_updated"), "first_seen")


def gas_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = read_table(spark, data_dir, "gas_flows")
    end = instant("periodTo")
    late = flows.where(F.col("fetched_at") > end + F.expr("INTERVAL 7 DAYS"))
    return late.select("id", "fetched_at", "periodTo",
                       ((F.unix_micros("fetched_at") - F.unix_micros(end)) / 3.6e9).alias("delay_hours"))


def gas_point_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days inside each point/direction's span, found from consecutive present days
    (no calendar cross product)."""
    latest = latest_revision(read_table(spark, data_dir, "gas_flows"), TOTALS_INPUT)
    days = latest.select("pointKey", F.lower("directionKey").alias("direction"), gas_day().alias("gas_day")) \
        .where(F.col("gas_day").isNotNull()).distinct()
    w = Window.partitionBy("pointKey", "direction").orderBy("gas_day")
    gaps = days.select("pointKey", "direction", "gas_day", F.lead("gas_day").over(w).alias("next_day")) \
        .where(F.datediff("next_day", "gas_day") > 1)
    return gaps.select(
        "pointKey", "direction",
        F.explode(F.sequence(F.date_add("gas_day", 1), F.date_sub("next_day", 1))).alias("gas_day"),
        (F.datediff("next_day", "gas_day") - 1).cast("int").alias("gap_length"))


def gas_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = daily_point_totals(latest_revision(read_table(spark, data_dir, "gas_flows"), TOTALS_INPUT))
    q = F.percentile_approx("energy_kwh", [0.5, 0.95], 10000)
    return totals.groupBy("pointKey", "direction").agg(F.count(F.lit(1)).alias("days"), q.alias("q")).select(
        "pointKey", "direction", "days", F.col("q")[0].cast("bigint").alias("p50_kwh"),
        F.col("q")[1].cast("bigint").alias("p95_kwh"))


# ---- strict contract and the weekly refresh ------------------------------------------------

def strict_rules() -> list[C.Rule]:
    value_bad = (~F.col("value_quoted")) & F.col("value").isNotNull() & ~F.col("value").rlike(INTEGER_TEXT)
    direction_bad = ~F.col("directionKey").isin("entry", "exit")
    return [C.Rule("value", "not_integer", value_bad, F.col("value")),
            C.Rule("directionKey", "unknown_direction", direction_bad, F.col("directionKey"))]


def gas_flow_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = read_table(spark, data_dir, "gas_flows")
    return C.violations(flows, strict_rules(), ["id", "fetched_at"])


def value_rules() -> list[C.Rule]:
    return [strict_rules()[0]]


def weekly_window(flows: DataFrame, as_of: date) -> DataFrame:
    d = gas_day()
    return flows.where(d.between(F.lit(as_of - timedelta(days=7)), F.lit(as_of)))


def weekly_latest(flows: DataFrame, as_of: date) -> DataFrame:
    return latest_revision(weekly_window(flows, as_of))


def weekly_result(flows: DataFrame, as_of: date, fail_on_violation: bool = True) -> tuple[DataFrame, DataFrame]:
    """Latest copy per id in the week up to ``as_of``; returns (accepted, quarantined)."""
    latest = weekly_latest(flows, as_of)
    if fail_on_violation:
        C.fail_on_violations(latest, value_rules(), ["id"], "gas_flows")
    accepted, quarantined = C.split(latest, value_rules())
    return fill_all_null_columns(accepted.select(*FLOW_COLUMNS)), quarantined


def run_gas_refresh(spark: SparkSession, flows: DataFrame, lake_root: str, as_of: date, run_at: datetime,
                    fail_on_violation: bool = True) -> dict:
    """Check, land the window as bronze and overwrite silver as a new version.

    A day already published is skipped, so re-running a day or restarting after a failure
    leaves the same table."""
    table = VersionedTable(spark, f"{lake_root}/silver/gas_flows")
    done = {r.userMetadata: r.asDict() for r in table.history().select(
        "userMetadata", "version", "row_count", "column_count").collect()}
    tag = f"as_of={as_of.isoformat()}"
    if tag in done:
        return {"table": table, "summary": done[tag], "version": done[tag]["version"]}
    window = weekly_window(flows, as_of)
    accepted, quarantined = weekly_result(flows, as_of, fail_on_violation)
    write_snapshot(quarantined, f"{lake_root}/quarantine", "gas_flows", stamp_of(run_at))
    write_snapshot(window, f"{lake_root}/bronze", "gas_flows", stamp_of(run_at))
    summary = table.publish(accepted, mode="overwrite", user_metadata=tag, run_at=run_at)
    return {"table": table, "summary": summary, "version": summary["version"]}


def last_gas_day(flows: DataFrame) -> date:
    return flows.select(F.max(gas_day())).first()[0]


def gas_flows_weekly(spark: SparkSession, data_dir: str, as_of: date | None = None,
                     fail_on_violation: bool = True) -> DataFrame:
    flows = read_table(spark, data_dir, "gas_flows")
    as_of = as_of or last_gas_day(flows)
    result = run_gas_refresh(spark, flows, scratch_dir(spark, "gas"), as_of, datetime.now(timezone.utc), fail_on_violation)
    return result["table"].read()


def gas_refresh_overwrite(spark: SparkSession, data_dir: str, fail_on_violation: bool = False) -> DataFrame:
    """Daily refreshes from the first to the last gas day, each overwriting silver.

    The per-day windows of the whole backfill are written in one job (each record joins the
    eight run days whose window holds it), one version per day; the history rows
    are then committed in day order, so the final version is the last day's refresh.
    """
    flows = read_table(spark, data_dir, "gas_flows")
    bounds = flows.select(F.min(gas_day()).alias("lo"), F.max(gas_day()).alias("hi")).first()
    root = scratch_dir(spark, "gas_backfill")
    table = VersionedTable(spark, f"{root}/silver/gas_flows")
    backfill_refresh(spark, flows, table, bounds.lo, bounds.hi, fail_on_violation)
    return table.read().select("id", "pointKey", "directionKey", "periodFrom", "value", "lastUpdateDateTime")


ROWS_PER_TASK = 100_000  # winners; each is written to up to eight versions


def winners_per_run(flows: DataFrame, days: list[date]) -> DataFrame:
    """``as_of`` and the columns of ``flows``: per run day and id the latest copy of its window.

    The run on day d sees every copy whose gas day lies in d-7..d. Nearly every id has a single gas day, so
    that one winner serves all its runs: it is shuffled once and fans out only where it is written. An id
    whose copies name several gas days has a winner for each run.
    """
    spark = flows.sparkSession
    flows = flows.withColumn("_day", gas_day()).where("_day IS NOT NULL")
    payload = F.struct(*revision_order(), *[F.col(c) for c in flows.columns if c != "_day"])
    columns = [c for c in flows.columns if c != "_day"]
    spans = flows.groupBy("id").agg(F.min("_day").alias("first"), F.max("_day").alias("last"))
    path = scratch_dir(spark, "moved-flows")
    counted = Observation()
    spans.observe(counted, F.count(F.lit(1)).alias("ids")).where("first < last").select(F.col("id").alias("moved")).write.parquet(path)
    moved = spark.read.schema(T.StructType([T.StructField("moved", flows.schema["id"].dataType)])).parquet(path)
    runs = F.explode(F.sequence("_day", F.date_add("_day", 7))).alias("as_of")

    single = flows.groupBy("id").agg(F.max(payload).alias("best"), F.min("_day").alias("_day"), F.max("_day").alias("last"))
    # neighbouring gas days share a task, so that a task writes to few versions
    tasks = max(8, -(-(counted.get["ids"] or 0) // ROWS_PER_TASK))
    single = single.where("_day = last").select("_day", "best").repartitionByRange(tasks, "_day", F.xxhash64("best.id"))
    several = flows.join(moved, flows["id"].eqNullSafe(moved["moved"]), "left_semi")
    several = several.groupBy("id", "_day").agg(F.max(payload).alias("best")).select("id", "best", runs)
    several = several.where(F.col("as_of").isin(days)).groupBy("as_of", "id").agg(F.max("best").alias("best"))
    found = single.select(runs, "best").where(F.col("as_of").isin(days)).union(several.select("as_of", "best"))
    return found.select("as_of", *[F.col(f"best.{c}").alias(c) for c in columns])


def backfill_refresh(spark: SparkSession, flows: DataFrame, table: VersionedTable, first: date, last: date,
                     fail_on_violation: bool = False) -> int:
    """Publish one version for each day that has none yet; returns how many these were."""
    published = {r.userMetadata for r in table.history().select("userMetadata").collect()}  # one row for each version
    start = table.latest_version()
    start = 0 if start is None else start + 1
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    days = [d for d in days if f"as_of={d.isoformat()}" not in published]
    if not days:
        return 0
    per_day = winners_per_run(flows, days)
    if fail_on_violation:
        C.fail_on_violations(per_day, value_rules(), ["as_of", "id"], "gas_flows")
    accepted, _ = C.split(per_day, value_rules())
    versioned = accepted.withColumn("v", (F.array_position(F.lit(days), F.col("as_of")) - 1 + start).cast("int"))
    table.write_versions(versioned.select("v", *FLOW_COLUMNS), "v",
                         [(start + i, f"as_of={d.isoformat()}") for i, d in enumerate(days)])
    return len(days)


def gas_flows_weekly_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly refresh at the last gas day with violating records quarantined, not fatal."""
    return gas_flows_weekly(spark, data_dir, fail_on_violation=False)


# ---- independent restatements in SQL (DuckDB dialect), used to check the jobs above -------

WINNING_COPY_SQL = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(lastUpdateDateTime AS TIMESTAMPTZ) DESC NULLS LAST,
                            fetched_at DESC, value DESC NULLS LAST) AS pick,
         count(*) OVER (PARTITION BY id) AS copies
  FROM gas_flows
), revisions AS (
  SELECT id, count(*) AS revisions FROM (SELECT DISTINCT id, lastUpdateDateTime, value FROM gas_flows) GROUP BY id
)
SELECT r.* EXCLUDE (pick, copies), CAST(copies AS BIGINT) AS copies, CAST(v.revisions AS BIGINT) AS revisions
FROM ranked r JOIN revisions v ON r.id = v.id
WHERE pick = 1
"""

LATEST_REVISION_SQL = f"""
SELECT id, pointKey, directionKey, periodFrom, value, value_quoted, lastUpdateDateTime, fetched_at, copies, revisions
FROM ({WINNING_COPY_SQL})
"""

DAILY_POINT_TOTALS_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}),
marked AS (
  SELECT TRY_CAST(substr(periodFrom, 1, 10) AS DATE) AS gas_day, pointKey, lower(directionKey) AS direction,
         coalesce(regexp_full_match(value, '-?[0-9]+'), false) AS usable, value
  FROM latest
)
SELECT gas_day, pointKey, direction,
       CAST(coalesce(sum(CASE WHEN usable THEN TRY_CAST(value AS BIGINT) END), 0) AS BIGINT) AS energy_kwh,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE NOT usable) AS BIGINT) AS unusable
FROM marked
GROUP BY gas_day, pointKey, direction
"""

NATIONAL_DAILY_BALANCE_SQL = f"""
WITH totals AS ({DAILY_POINT_TOTALS_SQL}),
joined AS (SELECT t.*, p.country_code FROM totals t LEFT JOIN flow_points p ON t.pointKey = p.point_key),
orphans AS (SELECT gas_day, sum(energy_kwh) AS orphan_kwh FROM joined WHERE country_code IS NULL GROUP BY gas_day),
known AS (
  SELECT gas_day, country_code,
         CAST(sum(CASE WHEN direction = 'entry' THEN energy_kwh END) AS BIGINT) AS entry_kwh,
         CAST(sum(CASE WHEN direction = 'exit' THEN energy_kwh END) AS BIGINT) AS exit_kwh
  FROM joined WHERE country_code IS NOT NULL GROUP BY gas_day, country_code
)
SELECT k.gas_day, country_code, entry_kwh, exit_kwh,
       CAST(coalesce(entry_kwh, 0) - coalesce(exit_kwh, 0) AS BIGINT) AS net_kwh,
       CAST(coalesce(orphan_kwh, 0) AS BIGINT) AS orphan_kwh
FROM known k LEFT JOIN orphans o ON k.gas_day = o.gas_day
"""

WEEKLY_CHANGE_SQL = f"""
WITH totals AS ({DAILY_POINT_TOTALS_SQL})
SELECT t.gas_day, t.pointKey, t.direction, t.energy_kwh, p.energy_kwh AS prev_week_kwh,
       CASE WHEN p.energy_kwh IS NULL OR p.energy_kwh = 0 THEN NULL
            ELSE 100.0 * (t.energy_kwh - p.energy_kwh) / p.energy_kwh END AS change_pct,
       CAST((SELECT sum(r.energy_kwh) FROM totals r
             WHERE r.pointKey IS NOT DISTINCT FROM t.pointKey AND r.direction IS NOT DISTINCT FROM t.direction
               AND r.gas_day BETWEEN t.gas_day - 6 AND t.gas_day) AS BIGINT) AS rolling_7d_kwh
FROM totals t
LEFT JOIN totals p ON p.pointKey IS NOT DISTINCT FROM t.pointKey AND p.direction IS NOT DISTINCT FROM t.direction
                  AND p.gas_day = t.gas_day - 7
"""

FLOWS_ENRICHED_SQL = f"""
SELECT l.id, l.pointKey, coalesce(p.point_label, l.pointLabel) AS point_label, p.point_type, p.country_code,
       p.is_active, l.periodFrom, l.value
FROM ({WINNING_COPY_SQL}) l
LEFT JOIN flow_points p ON l.pointKey = p.point_key
"""

REVISION_LOG_SQL = """
WITH revisions AS (
  SELECT id, lastUpdateDateTime, value, min(fetched_at) AS first_seen
  FROM gas_flows GROUP BY id, lastUpdateDateTime, value
), ordered AS (
  SELECT *,
         lag(value) OVER w AS old_value, lag(lastUpdateDateTime) OVER w AS old_updated, row_number() OVER w AS n
  FROM revisions
  WINDOW w AS (PARTITION BY id ORDER BY TRY_CAST(lastUpdateDateTime AS TIMESTAMPTZ) ASC NULLS FIRST,
               value ASC NULLS FIRST, lastUpdateDateTime)
)
SELECT id, old_value, value AS new_value, old_updated, lastUpdateDateTime AS new_updated, first_seen
FROM ordered
WHERE n > 1 AND value IS DISTINCT FROM old_value
"""

LATE_ARRIVALS_SQL = """
SELECT id, fetched_at, periodTo,
       (epoch_us(fetched_at) - epoch_us(TRY_CAST(periodTo AS TIMESTAMPTZ))) / 3.6e9 AS delay_hours
FROM gas_flows
WHERE fetched_at > TRY_CAST(periodTo AS TIMESTAMPTZ) + INTERVAL 7 DAY
"""

COVERAGE_GAPS_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}),
days AS (
  SELECT DISTINCT pointKey, lower(directionKey) AS direction, TRY_CAST(substr(periodFrom, 1, 10) AS DATE) AS gas_day
  FROM latest WHERE TRY_CAST(substr(periodFrom, 1, 10) AS DATE) IS NOT NULL
), spans AS (
  SELECT pointKey, direction, min(gas_day) AS lo, max(gas_day) AS hi FROM days GROUP BY pointKey, direction
), calendar AS (
  SELECT pointKey, direction, CAST(d AS DATE) AS gas_day
  FROM spans, LATERAL generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
), missing AS (
  SELECT c.* FROM calendar c
  WHERE NOT EXISTS (SELECT 1 FROM days x WHERE x.pointKey IS NOT DISTINCT FROM c.pointKey
                    AND x.direction IS NOT DISTINCT FROM c.direction AND x.gas_day = c.gas_day)
), grouped AS (
  SELECT *, gas_day - CAST(row_number() OVER (PARTITION BY pointKey, direction ORDER BY gas_day) AS INTEGER) AS run
  FROM missing
)
SELECT pointKey, direction, gas_day,
       CAST(count(*) OVER (PARTITION BY pointKey, direction, run) AS INTEGER) AS gap_length
FROM grouped
"""

STRICT_CHECK_SQL = """
SELECT id, fetched_at, 'value' AS loc, 'not_integer' AS code, value
FROM gas_flows
WHERE NOT value_quoted AND value IS NOT NULL AND NOT regexp_full_match(value, '-?[0-9]+')
UNION ALL
SELECT id, fetched_at, 'directionKey' AS loc, 'unknown_direction' AS code, directionKey AS value
FROM gas_flows
WHERE directionKey NOT IN ('entry', 'exit')
"""

# the refresh at the last gas day, violating records quarantined; interruptionType is null in
# every row of the feed and so becomes ''
WEEKLY_REFRESH_SQL = """
WITH last_day AS (SELECT max(TRY_CAST(substr(periodFrom, 1, 10) AS DATE)) AS d FROM gas_flows),
win AS (
  SELECT * FROM gas_flows
  WHERE TRY_CAST(substr(periodFrom, 1, 10) AS DATE) BETWEEN (SELECT d FROM last_day) - 7 AND (SELECT d FROM last_day)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(lastUpdateDateTime AS TIMESTAMPTZ) DESC NULLS LAST,
                               fetched_at DESC, value DESC NULLS LAST) AS pick
  FROM win
), accepted AS (
  SELECT * FROM ranked
  WHERE pick = 1 AND NOT (NOT value_quoted AND value IS NOT NULL AND NOT regexp_full_match(value, '-?[0-9]+'))
)
SELECT id, indicator, periodType, periodFrom, periodTo, operatorKey, operatorLabel, tsoEicCode, pointKey, pointLabel,
       directionKey, unit, value, flowStatus, lastUpdateDateTime,
       CASE WHEN (SELECT count(interruptionType) FROM accepted) = 0 THEN '' ELSE interruptionType END
         AS interruptionType,
       generalRemarks, isArchived
FROM accepted
"""
