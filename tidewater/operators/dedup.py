"""Latest-row-per-key selection.

One aggregation with ``max_by`` over a struct of the whole row: Spark combines map-side, so
a key that holds a large share of the input is reduced inside every map task before the
shuffle and never gathered into one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest (nulls lose).

    ``order`` should end in a unique column so that the winner is deterministic.
    ``extra`` are additional aggregate columns over all rows of the key (counts, minima, ...).
    """
    payload = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in payload])
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    winners = df.groupBy(*keys).agg(F.max_by(row, ordering).alias("__winner"), *extra)
    extra_names = [c for c in winners.columns if c not in keys and c != "__winner"]
    return winners.select(*keys, *[F.col(f"__winner.`{c}`").alias(c) for c in payload], *extra_names)
