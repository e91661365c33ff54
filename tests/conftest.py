import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["gas_flows", "flow_points", "device_feed", "catalogue_feed", "intensity_feed", "barrier_feed",
          "feed_items", "fault_rows", "area_features", "lake_files"]


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-", dir=os.environ.get("TMPDIR", "/tmp")))
    yield session


def duck_for(directory: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``directory`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{directory}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
