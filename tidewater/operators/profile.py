"""Table profiles: missing values, column schema panel, write summaries and previews.
Each profile is one aggregation over the whole table; only the one-row result is collected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str):
    return F.col(f"`{name}`")


def _missing(field: T.StructField):
    c = _q(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_values(df: DataFrame) -> DataFrame:
    """``position, column_name, missing`` for columns with any null (or NaN in a float column)."""
    fields = df.schema.fields
    row = df.agg(*[F.count_if(_missing(f)).alias(f"c{i}") for i, f in enumerate(fields)])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("missing"))
        for i, f in enumerate(fields)])).alias("s")).select("s.*")
    return stacked.where(F.col("missing") > 0)


def column_profile(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, non_null, rows`` for every column."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(_q(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"),
                 F.col("rows").alias("rows"))
        for i, f in enumerate(fields)])).alias("s")).select("s.*")


def schema_text(schema: T.StructType) -> str:
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)


def preview(df: DataFrame, order: Sequence[str], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k, no global sort)."""
    if not 5 <= n <= 100:
        raise ValueError("preview size must be between 5 and 100")
    return df.orderBy(*order).limit(n)
