"""Zipped GeoPackages decoded inside tasks.

A GeoPackage is an SQLite database (OGC 12-128r18): ``gpkg_contents`` names the feature
tables, ``gpkg_geometry_columns`` their geometry column, and each geometry blob is a small
header (magic ``GP``, flags, SRS id, optional envelope) followed by standard WKB. Archives are
read with ``binaryFile``; in the task the first member ending in ``gpkg`` (lowest name) is
opened in memory with ``sqlite3`` and its default (first) feature table is read. The spatial
reference id is returned, never used to transform coordinates.
"""

from __future__ import annotations

import io
import sqlite3
import struct
import sys
import zipfile
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURE_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
    T.StructField("layer", T.StringType()), T.StructField("fid", T.LongType()),
    T.StructField("srs_id", T.IntegerType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.BinaryType()),
])
ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}


class ArchiveError(ValueError):
    pass


def split_geometry(blob: bytes) -> tuple[int, bytes]:
    """(srs id, WKB) of a GeoPackage geometry blob."""
    if blob[:2] != b"GP":
        raise ArchiveError("not a GeoPackage geometry")
    flags = blob[3]
    order = "<" if flags & 1 else ">"
    (srs_id,) = struct.unpack_from(order + "i", blob, 4)
    envelope = ENVELOPE_BYTES.get((flags >> 1) & 7)
    if envelope is None:
        raise ArchiveError("bad envelope flag")
    return srs_id, bytes(blob[8 + envelope:])


def gpkg_member(z: zipfile.ZipFile) -> str:
    members = sorted(n for n in z.namelist() if "/" not in n.rstrip("/") and n.endswith("gpkg"))
    if not members:
        raise ArchiveError("archive holds no GeoPackage")
    return members[0]


def read_features(content: bytes):
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        member = gpkg_member(z)
        data = z.read(member)
    db = sqlite3.connect(":memory:")
    try:
        db.deserialize(data)
        layer = db.execute("SELECT table_name FROM gpkg_contents WHERE data_type = 'features' "
                           "ORDER BY rowid LIMIT 1").fetchone()
        if layer is None:
            raise ArchiveError("GeoPackage has no feature table")
        layer = layer[0]
        geom_col = db.execute("SELECT column_name FROM gpkg_geometry_columns WHERE table_name = ?",
                              (layer,)).fetchone()[0]
        cur = db.execute(f'SELECT * FROM "{layer}"')
        names = [d[0] for d in cur.description]
        pk = next((n for n in names if n.lower() == "fid"), None)
        for row in cur:
            rec = dict(zip(names, row))
            blob = rec.pop(geom_col)
            srs, wkb = split_geometry(blob) if blob is not None else (None, None)
            fid = rec.pop(pk) if pk else None
            props = {k: (None if v is None else str(v)) for k, v in rec.items()}
            yield member, layer, fid, srs, props, wkb
    finally:
        db.close()


FEATURES_AT_ONCE = 1_000


def read_geopackage_archives(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``archive, member, layer, fid, srs_id, properties, geometry`` for every feature of every
    archive; the decoded rows are repartitioned so later stages spread over the cluster."""
    files = spark.read.format("binaryFile").load(paths)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                for some in batched(read_features(bytes(content)), FEATURES_AT_ONCE):
                    yield pd.DataFrame([(path, *feature) for feature in some], columns=FEATURE_SCHEMA.fieldNames())

    decoded = files.select("path", "content").mapInPandas(decode, FEATURE_SCHEMA)
    return decoded.repartition(spark.sparkContext.defaultParallelism)
