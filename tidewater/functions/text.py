"""Scalar column functions used by the dataset jobs: text defaults, flags, numbers, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.json import is_json_integer, is_json_number, is_json_string

__all__ = ["is_json_integer", "is_json_number", "is_json_string"]

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def text_default(v: Column, missing: str = "", null_text: str = "") -> Column:
    """Variant to text: absent gives ``missing``, JSON null gives ``null_text``.

    Strings are kept as sent; numbers, booleans and nested values are rendered as JSON.
    """
    return (
        F.when(v.isNull(), F.lit(missing))
        .when(F.is_variant_null(v), F.lit(null_text))
        .otherwise(F.try_variant_get(v, "$", "string"))
    )


def null_to_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def strip_text(c: Column) -> Column:
    """Remove surrounding white space of any kind (tabs and Unicode spaces included)."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def join_list(a: Column, sep: str = ", ") -> Column:
    """Join a list of strings; null or empty gives ``""``."""
    return F.coalesce(F.array_join(a, sep), F.lit(""))


def truthy_flag(v: Column) -> Column:
    """Python-style truthiness of a JSON value.

    False for absent, null, false, 0, empty string, list or object; any other value is true,
    including the strings ``"0"`` and ``"false"``.
    """
    t = F.schema_of_variant(v)
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t == "STRING", F.length(s) > 0)
        .when(t.startswith("ARRAY"), F.coalesce(F.array_size(F.try_variant_get(v, "$", "array<variant>")), F.lit(0)) > 0)
        .when(t.startswith("OBJECT"), F.to_json(v) != "{}")
        .otherwise(F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(True)))
    )


def int_text_or_number(v: Column) -> Column:
    """A JSON integer, or a string holding an integer literal, as a long; else NULL."""
    t = F.schema_of_variant(v)
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "bigint"))
        .when((t == "STRING") & F.trim(s).rlike(r"^[-+]?[0-9]+$"), F.trim(s).try_cast("bigint"))
    )


def number_text_or_number(v: Column) -> Column:
    """A JSON number, or a string holding a decimal literal, as a double; else NULL."""
    t = F.schema_of_variant(v)
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
               F.try_variant_get(v, "$", "double"))
        .when((t == "STRING") & s.rlike(DECIMAL_TEXT), F.trim(s).try_cast("double"))
    )


def parse_iso_z_date(c: Column) -> Column:
    """Date of ``yyyy-MM-ddTHH:mm:ss[.fraction]Z`` text; anything else (date only, offsets,
    impossible calendar dates) is NULL."""
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$")
    ts = F.try_to_timestamp(F.substring(c, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return F.when(shaped & ts.isNotNull(), F.to_date(ts))


def parse_instant(c: Column) -> Column:
    """ISO-8601 text with a zone offset (or Z) to a UTC timestamp; NULL if unparsable."""
    return F.try_to_timestamp(c)


def parse_local(c: Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss") -> Column:
    """Local-time text without zone to ``timestamp_ntz``; NULL if unparsable.

    Parsed in the UTC session zone, so the wall-clock fields are kept unchanged.
    """
    return F.try_to_timestamp(c, F.lit(pattern)).cast("timestamp_ntz")


MAX_EPOCH_MS = 253402300799999  # 9999-12-31T23:59:59.999Z


def format_epoch_ms(c: Column) -> Column:
    """Epoch milliseconds to UTC text ``YYYY-MM-DD HH:MM:SS``, or ``Invalid: <n>`` when out of range."""
    ok = (c >= 0) & (c <= MAX_EPOCH_MS)
    return F.when(c.isNull(), F.lit(None)).when(
        ok, F.date_format(F.timestamp_millis(F.when(ok, c)), "yyyy-MM-dd HH:mm:ss")
    ).otherwise(F.concat(F.lit("Invalid: "), c.cast("string")))


def snake_header(c: str) -> str:
    """Spreadsheet header to a column name: lower case, runs of other characters -> ``_``."""
    import re

    return re.sub(r"[^a-z0-9]+", "_", c.lower()).strip("_")
