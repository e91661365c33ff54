"""Record contracts as column expressions.

A rule is a named boolean column that is true when a record breaks it. Rules are evaluated
inside the scan (no Python), violations are reported as rows ``(loc, code)`` per record, and
the three ways the jobs react are offered: warn (count and keep), fail (abort before any
write) and quarantine (split into accepted and rejected frames).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("tidewater.contracts")


@dataclass(frozen=True)
class Rule:
    loc: str
    code: str
    broken: Column  # true when the record violates the rule
    value: Column | None = None  # offending text, for reports


class ContractViolation(RuntimeError):
    """Raised when a fail-mode contract finds a violation; carries a small sample."""


def violation_array(rules: Sequence[Rule]) -> Column:
    """Array of ``struct(loc, code, value)`` for the rules a record breaks (possibly empty)."""
    entries = [
        F.when(F.coalesce(r.broken, F.lit(False)),
               F.struct(F.lit(r.loc).alias("loc"), F.lit(r.code).alias("code"),
                        (r.value if r.value is not None else F.lit(None).cast("string")).alias("value")))
        for r in rules
    ]
    if not entries:
        return F.array().cast("array<struct<loc:string,code:string,value:string>>")
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def with_violations(df: DataFrame, rules: Sequence[Rule], name: str = "_violations") -> DataFrame:
    return df.withColumn(name, violation_array(rules))


def violations(df: DataFrame, rules: Sequence[Rule], id_cols: Sequence[str]) -> DataFrame:
    """One row per record and broken rule: ``id_cols..., loc, code, value``."""
    return (
        with_violations(df, rules)
        .select(*id_cols, F.explode("_violations").alias("_v"))
        .select(*id_cols, "_v.loc", "_v.code", "_v.value")
    )


def summarize(violation_rows: DataFrame, id_col: str) -> DataFrame:
    """``(loc, code, violations, items)`` from per-record violation rows."""
    return violation_rows.groupBy("loc", "code").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct(id_col).alias("items")
    )


def warn(df: DataFrame, rules: Sequence[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Attach violation counters to ``df`` without dropping any row.

    The counts fill in when the returned frame is written; call :func:`log_warnings` after.
    """
    observation = Observation(f"contract_{name}")
    metrics = [F.count(F.lit(1)).alias("records")]
    metrics += [F.count_if(F.coalesce(r.broken, F.lit(False))).alias(f"{r.loc}|{r.code}") for r in rules]
    return df.observe(observation, *metrics), observation


def log_warnings(observation: Observation, name: str) -> dict:
    counts = dict(observation.get)
    broken = {k: v for k, v in counts.items() if k != "records" and v}
    if broken:
        log.warning("%s: %d records, violations per path: %s", name, counts.get("records", 0), broken)
    return counts


def fail_on_violations(df: DataFrame, rules: Sequence[Rule], id_cols: Sequence[str], name: str, sample: int = 5) -> None:
    """Abort with a bounded sample when any record breaks a rule."""
    bad = violations(df, rules, id_cols)
    found = bad.limit(sample).collect()
    if found:
        raise ContractViolation(f"{name}: contract violated, e.g. {[r.asDict() for r in found]}")


def split(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Accepted records and quarantined records (with their violations)."""
    marked = with_violations(df, rules)
    ok = F.size("_violations") == 0
    return marked.where(ok).drop("_violations"), marked.where(~ok)
