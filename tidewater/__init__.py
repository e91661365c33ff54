"""tidewater: Spark jobs that turn raw open-data feeds into clean, versioned lake tables.

Layers:

* ``functions`` -- column expressions (text defaults, JSON access, dates, geometry).
* ``operators`` -- DataFrame -> DataFrame building blocks (latest-per-key, contracts,
  reshaping, connected components, spatial joins, profiling).
* ``sources``   -- readers for feed tables, spreadsheets, zipped GeoPackages and HTTP payloads.
* ``lake``      -- bronze snapshots, batch files and versioned silver tables on plain Parquet.
* ``plans``     -- the dataset jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the upsert and window jobs.
"""

__version__ = "0.1.0"
