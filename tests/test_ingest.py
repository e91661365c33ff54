"""Reading files by extension, unwrapping documents and storing datasets; all input is made up here."""

import json
import tempfile
import zipfile
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidewater.lake.ingest import ingest
from tidewater.lake.snapshots import complete_stamps
from tidewater.operators.contracts import Rule
from tidewater.plans.devices import DEVICE_SCHEMA, charge_points_uk

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


@pytest.fixture()
def folder():
    return Path(tempfile.mkdtemp(prefix="files-"))


def workbook(path, **sheets):
    with zipfile.ZipFile(path, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>{names}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="r{i}" Target="worksheets/{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        for i, rows in enumerate(sheets.values()):
            cells = "".join("<row>" + "".join(f'<c r="{"ABC"[c]}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                                              for c, v in enumerate(row) if v is not None) + "</row>"
                            for r, row in enumerate(rows, 1))
            z.writestr(f"xl/worksheets/{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>')


def test_ingest_checks_transforms_and_stores(spark, folder, caplog):
    run_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    stored = ingest(spark, spark.range(4), "numbers", [Rule("id", "odd", F.col("id") % 2 == 1)],
                    lambda df: df.withColumn("double", F.col("id") * 2), lake_root=str(folder), run_at=run_at)
    assert sorted(tuple(r) for r in stored.collect()) == [(i, 2 * i) for i in range(4)]
    assert complete_stamps(spark, f"{folder}/bronze", "numbers") == ["20240506_070809"]
    assert "'id|odd': 2" in caplog.text


def test_devices_are_published_with_the_declared_schema(spark, small_dir):
    assert charge_points_uk(spark, small_dir).schema.simpleString() == DEVICE_SCHEMA.simpleString()
