"""JSON access on Variant columns.

Feeds arrive as JSON text. Parsing once to ``VARIANT`` keeps the difference between an
absent key (SQL NULL) and an explicit JSON ``null`` (a variant null), which several
contracts treat differently, and lets every field be read with a typed, JVM-side
``try_variant_get`` instead of a Python parser.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def path(*keys: str | int) -> str:
    """A variant path for nested keys; names with hyphens, spaces or ``@`` are quoted."""
    out = "$"
    for key in keys:
        if isinstance(key, int):
            out += f"[{key}]"
        elif _PLAIN.fullmatch(key):
            out += f".{key}"
        else:
            out += '["' + key.replace('"', '\\"') + '"]'
    return out


def parse(text: Column | str) -> Column:
    """Parse JSON text to a variant; unparsable text gives NULL."""
    return F.try_parse_json(text if isinstance(text, Column) else F.col(text))


def node(v: Column, *keys: str | int) -> Column:
    """The variant at ``keys``; SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(v, path(*keys), "variant")


def get(v: Column, *keys: str | int, type: str = "string") -> Column:
    """Typed value at ``keys``; NULL when absent, JSON null or not convertible."""
    return F.try_variant_get(v, path(*keys), type)


def is_present(v: Column, *keys: str | int) -> Column:
    return node(v, *keys).isNotNull()


def is_json_null(v: Column) -> Column:
    """True for an explicit JSON null, false for a value, NULL for absent."""
    return F.is_variant_null(v)


def json_type(v: Column) -> Column:
    """JSON type name of a variant: object, array, string, boolean, integer, number or null."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .otherwise(F.lit("number"))
    )


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def object_keys(v: Column) -> Column:
    """Top-level keys of a JSON object variant, in document order."""
    return F.json_object_keys(F.to_json(v))


def is_json_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def is_json_integer(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def is_json_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
                      F.lit(False))


def is_json_boolean(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "BOOLEAN", F.lit(False))
