"""Schema-driven reshaping: all-null column filling, text conversion, storage types,
recursive flattening and column ordering. Discovery passes (which columns are all null, how
wide a list gets) are single aggregations whose small result is the only thing collected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> Column:
    return F.col(f"`{name}`")


def fill_all_null_columns(df: DataFrame, fill: str = "") -> DataFrame:
    """Columns that are null in every row become string columns holding ``fill``; columns
    with any value are unchanged. One aggregation decides which columns are empty."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(q(c)).alias(c) for c in df.columns]).first()
    if not counts["__rows"]:
        return df
    empty = {c for c in df.columns if counts[c] == 0}
    return df.select(*[(F.lit(fill).alias(c) if c in empty else q(c)) for c in df.columns])


def stringify(df: DataFrame, null_text: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Every column except ``keep`` as text: scalars cast, nested values as compact JSON;
    nulls become ``null_text`` when given."""
    out = []
    for f in df.schema.fields:
        c = q(f.name)
        if f.name in keep:
            out.append(c)
            continue
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            text = F.to_json(c)
        else:
            text = c.cast("string")
        out.append((F.coalesce(text, F.lit(null_text)) if null_text is not None else text).alias(f.name))
    return df.select(*out)


# scalar storage types kept as they are; everything else is stored as text
STORAGE_SCALARS = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.BooleanType, T.StringType,
                   T.DateType, T.TimestampType)


def storage_types(df: DataFrame) -> DataFrame:
    """Lists, maps and structs to JSON text; the eight storage scalars kept; other types to text."""
    out = []
    for f in df.schema.fields:
        c = q(f.name)
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            out.append(F.to_json(c).alias(f.name))
        elif isinstance(f.dataType, STORAGE_SCALARS):
            out.append(c)
        else:
            out.append(c.cast("string").alias(f.name))
    return df.select(*out)


def reorder_columns(df: DataFrame, preferred: Sequence[str]) -> DataFrame:
    """Preferred columns first (those present), then the rest in their order."""
    first = [c for c in preferred if c in df.columns]
    return df.select(*[q(c) for c in first], *[q(c) for c in df.columns if c not in first])


def flatten_recursive(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten structs and lists of structs/scalars to ``a_b_0_c`` columns.

    Struct fields are lifted with their path; a list becomes one column per position up to
    the longest list seen (one aggregation finds the widths); empty containers add no column;
    a list directly inside a list is kept as JSON text; the later name wins a clash.
    """
    while True:
        fields = df.schema.fields
        nested = [f for f in fields if isinstance(f.dataType, (T.StructType, T.ArrayType))
                  and not (isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.ArrayType))]
        if not nested:
            break
        arrays = [f.name for f in nested if isinstance(f.dataType, T.ArrayType)]
        widths = {}
        if arrays:
            row = df.agg(*[F.coalesce(F.max(F.size(q(a))), F.lit(0)).alias(a) for a in arrays]).first()
            widths = {a: int(row[a] or 0) for a in arrays}
        cols: dict[str, Column] = {}
        for f in fields:
            c = q(f.name)
            if isinstance(f.dataType, T.StructType):
                for sub in f.dataType.fields:
                    cols[f"{f.name}{sep}{sub.name}"] = c.getField(sub.name)
            elif f.name in widths:
                for i in range(widths[f.name]):
                    cols[f"{f.name}{sep}{i}"] = F.get(c, i)
            elif isinstance(f.dataType, T.ArrayType):
                cols[f.name] = F.to_json(c)
            else:
                cols[f.name] = c
        df = df.select(*[v.alias(k) for k, v in cols.items()])
    return df
