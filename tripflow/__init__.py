"""tripflow: a Spark-native daily load and reporting engine for bike-share trips.

The library extracts days of trips from a source table, writes them into a
Parquet lake partitioned by ``date=YYYY-MM-DD/hour=HH``, publishes the lake as
an external catalog table, keeps a ledger of loaded days, and reports on the
trips with built-in DataFrame operations only.

Sub-packages:

* ``functions`` -- column expressions (calendar parts, partition keys, route
  labels, target day) and ranking helpers.
* ``sources``   -- source scans, the hourly lake (write, read, listing) and
  the catalog (publish an external table).
* ``operators`` -- reports, data audits, approximate sketches, the station
  graph and learned models.
* ``plans``     -- side-effecting jobs: daily load, range load, backfill,
  late-row reload, quarantine and compaction.
* ``streaming`` -- Structured Streaming versions of the load and reports.

``tripflow.jobs`` holds ready-to-run entry points that read the tables from a
folder and return result DataFrames.
"""

__all__ = ["session", "schema", "jobs"]
