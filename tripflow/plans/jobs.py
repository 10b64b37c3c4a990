"""Ready-to-run lake jobs.

Each function takes a ``SparkSession`` and the folder holding the input
tables, creates a fresh workspace (lake, ledger, catalog database) under the
shared ``spark.checkpoint.dir``, performs its load or lake operation, and
returns what it reads back from the files or the published table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import target_day, utc_hour
from tripflow.operators import reports, rollup, sketches, stations
from tripflow.plans import corrections, loads, stored_reports
from tripflow.plans.ledger import ledger_rows, missing_days as find_missing_days
from tripflow.schema import PARTITION_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.session import configure, new_table_name, new_workspace
from tripflow.sources import catalog, lake
from tripflow.sources.tables import extract_days, read_table, scan, scan_where as filter_where

UTC = _dt.timezone.utc

# Job parameters of the scheduled deployment.
LOAD_ZONE = "Asia/Taipei"
LOAD_LAG_DAYS = 1
DAILY_LOGICAL_TIME = _dt.datetime(2024, 7, 8, 17, 0, tzinfo=UTC)
CATCH_UP_FIRST = _dt.date(2024, 6, 1)
CATCH_UP_LAST = _dt.date(2024, 12, 31)
YEAR_FIRST = _dt.date(2024, 1, 1)
YEAR_LAST = _dt.date(2024, 12, 31)
EXTRACT_DAY = _dt.date(2024, 7, 7)
EMPTY_DAY = _dt.date(2024, 2, 10)
RANGE_FIRST = _dt.date(2024, 7, 1)
RANGE_LAST = _dt.date(2024, 7, 31)
WEEK_LAST = _dt.date(2024, 7, 7)
THREE_DAYS_LAST = _dt.date(2024, 7, 3)
NEXT_DAY = _dt.date(2024, 7, 4)
REWRITE_DAY = _dt.date(2024, 7, 2)
REWRITE_HOUR = 7
SCAN_PREDICATE = "duration_minutes > 120 AND bike_type = 'electric'"

WANTED_TRIPS = [str(n + i) for n, many in ((20_000_000_000, 100), (20_090_000_000, 10)) for i in range(many)]
ACTIVE_DAYS = 30

COUNT_SCHEMA = "date STRING, hour STRING, row_count BIGINT"


def _setup(spark: SparkSession, name: str) -> loads.Workspace:
    configure(spark)
    return loads.Workspace(new_workspace(spark, name), database=new_table_name("tripflow"))


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips")


def _table_counts(spark: SparkSession, ws: loads.Workspace) -> DataFrame:
    """Per-partition row counts read through the published table name."""
    if not spark.catalog.tableExists(ws.table):
        return spark.createDataFrame([], COUNT_SCHEMA)
    return lake.partition_counts(spark.table(ws.table))


def _table_totals(spark: SparkSession, ws: loads.Workspace) -> DataFrame:
    """Rows and ride minutes per partition, read through the published table name."""
    return spark.table(ws.table).groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("duration_minutes").alias("total_minutes")
    )


def _build_lake(spark: SparkSession, trips: DataFrame, ws: loads.Workspace, publish: bool = True) -> None:
    """Write every timed trip into the lake as the daily loads would, and publish it."""
    lake.write_hourly(trips, ws.lake)
    if publish:
        catalog.publish(spark, ws.table, ws.lake, database_location=ws.database_location)


# Loads -----------------------------------------------------------------------


def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the target day of the run at 2024-07-08 17:00 UTC and publish the lake."""
    ws = _setup(spark, "daily-load")
    result = loads.daily_load(spark, _trips(spark, tables_dir), ws, DAILY_LOGICAL_TIME, LOAD_ZONE, LOAD_LAG_DAYS)
    day = result.days[0]
    return lake.partition_counts(lake.read_lake(spark, ws.lake, day, day))


def backfill_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up every day since 2024-06-01 without a successful run, in one job."""
    ws = _setup(spark, "backfill")
    runs = read_table(spark, tables_dir, "scheduled_runs")
    result = loads.backfill(
        spark, _trips(spark, tables_dir), ws, CATCH_UP_FIRST, CATCH_UP_LAST, runs, LOAD_ZONE, LOAD_LAG_DAYS
    )
    return ledger_rows(spark, ws.ledger, result.load_id)


def publish_lake_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole source into the lake, publish it, and count rows per partition through the table."""
    ws = _setup(spark, "publish")
    _build_lake(spark, _trips(spark, tables_dir), ws)
    return _table_counts(spark, ws)


def load_day_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load July 2024 in one job and read the range back from the lake."""
    ws = _setup(spark, "load-range")
    loads.load_range(spark, _trips(spark, tables_dir), ws, RANGE_FIRST, RANGE_LAST)
    return lake.partition_counts(lake.read_lake(spark, ws.lake, RANGE_FIRST, RANGE_LAST))


def reload_days_with_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the loaded days that rows received after their load have changed."""
    ws = _setup(spark, "reload-late")
    trips = _trips(spark, tables_dir)
    _build_lake(spark, trips, ws)
    affected, _ = loads.reload_days_with_late_rows(
        spark,
        trips,
        read_table(spark, tables_dir, "late_trips"),
        read_table(spark, tables_dir, "scheduled_runs"),
        ws,
        LOAD_ZONE,
        LOAD_LAG_DAYS,
    )
    return affected


def upsert_late_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge late and re-sent trips into the lake by trip id; rows and minutes per hour afterwards."""
    ws = _setup(spark, "upsert-late")
    _build_lake(spark, _trips(spark, tables_dir), ws)
    corrections.upsert_trips(spark, ws, read_table(spark, tables_dir, "late_trips"), "late-trips")
    return _table_totals(spark, ws)


def refresh_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the nine reports, append the late rows to the lake, refresh the reports and list them."""
    ws = _setup(spark, "reports")
    _build_lake(spark, _trips(spark, tables_dir), ws)
    stored_reports.refresh_reports(spark, ws)
    late = read_table(spark, tables_dir, "late_trips").select(*TRIP_COLUMNS)
    sizes = lake.hour_sizes(late)
    lake.write_hourly(late, ws.lake, mode="append", sizes=sizes)
    catalog.publish(spark, ws.table, ws.lake, sorted(sizes), ws.database_location)
    stored_reports.refresh_reports(spark, ws)
    return stored_reports.all_reports(spark, ws)


def add_source_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append late rows with their time of receipt, a column new to the lake; how far each hour has it."""
    ws = _setup(spark, "new-column")
    _build_lake(spark, _trips(spark, tables_dir), ws)
    loads.append_with_new_columns(spark, ws, read_table(spark, tables_dir, "late_trips"))
    return spark.table(ws.table).groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("received_at").alias("rows_with_column"),
        F.max("received_at").alias("last_received_at"),
    )


def find_trips_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up 110 trips by id in a published lake that is written to be searched."""
    ws = _setup(spark, "find-trips")
    lake.write_hourly(_trips(spark, tables_dir), ws.lake, find_by="trip_id")
    catalog.publish(spark, ws.table, ws.lake, database_location=ws.database_location)
    return lake.rows_with(spark.table(ws.table), "trip_id", WANTED_TRIPS).select(*PARTITION_COLUMNS, *TRIP_COLUMNS)


def active_bikes_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different bikes ridden in the 30 days up to each day of 2024, from stored daily sketches."""
    ws = _setup(spark, "active-bikes")
    for name in ("trips", "late_trips"):
        sketches.add_to_daily_bikes(spark, f"{ws.root}/daily_bikes", read_table(spark, tables_dir, name))
    return sketches.active_bikes(spark, f"{ws.root}/daily_bikes", YEAR_FIRST, YEAR_LAST, ACTIVE_DAYS)


def unify_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a second lake with each station's name of the day, and count names in both."""
    ws = _setup(spark, "unify-names")
    trips = _trips(spark, tables_dir)
    _build_lake(spark, trips, ws)
    unified = loads.Workspace(f"{ws.root}/unified", ws.database, "trips_with_names_of_the_day")
    history = stations.station_name_history(trips)
    lake.write_hourly(
        stations.with_names_of_the_day(trips, history), unified.lake, sizes=lake.hour_sizes(trips)
    )
    catalog.publish(spark, unified.table, unified.lake, database_location=ws.database_location)
    before, after = (
        stations.name_usage(spark.table(w.table)).select(
            F.col("station_name").alias(f"name_{when}"),
            F.col("departures").alias(f"departures_{when}"),
            F.col("arrivals").alias(f"arrivals_{when}"),
        )
        for w, when in ((ws, "before"), (unified, "after"))
    )
    joined = before.join(after, F.col("name_before").eqNullSafe(F.col("name_after")), "full")
    counts = [f"{way}_{when}" for way in ("departures", "arrivals") for when in ("before", "after")]
    return joined.select(
        F.coalesce("name_before", "name_after").alias("station_name"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
    )


def quarantine_untimed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that cannot be placed in a date/hour folder, set aside before the lake write."""
    ws = _setup(spark, "quarantine")
    return loads.quarantine_untimed(spark, scan(spark, f"{tables_dir}/trips.parquet"), ws)


def load_publish_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill 2024 into an empty lake, publish it, and report busiest hours from the table."""
    ws = _setup(spark, "year")
    loads.backfill(spark, _trips(spark, tables_dir), ws, YEAR_FIRST, YEAR_LAST)
    if not spark.catalog.tableExists(ws.table):
        return spark.createDataFrame([], "day DATE, busiest_hour_of_the_day BIGINT")
    return reports.busiest_hours_per_day(spark.table(ws.table))


def busiest_hours_per_day_from_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the hourly route rollup of all trips, then report busiest hours from the stored rollup."""
    configure(spark)
    root = f"{new_workspace(spark, 'rollup')}/rollup"
    rollup.write_rollup(rollup.hourly_route_rollup(_trips(spark, tables_dir)), root)
    return rollup.busiest_hours_per_day(rollup.read_rollup(spark, root))


def compact_lake_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the lake, compact every hour folder, and report rows and files per folder."""
    ws = _setup(spark, "compact")
    _build_lake(spark, _trips(spark, tables_dir), ws)
    loads.compact(spark, ws)
    counts = lake.partition_counts(lake.read_lake(spark, ws.lake))
    files = lake.files_per_partition(spark, ws.lake)
    return counts.join(files, PARTITION_COLUMNS, "left").select(
        "date", "hour", "row_count", F.coalesce("files", F.lit(0)).cast("long").alias("files")
    )


def skip_empty_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load 2024-02-10, a day without trips: nothing written, the day recorded with 0 rows."""
    ws = _setup(spark, "empty-day")
    result = loads.load_days(spark, _trips(spark, tables_dir), ws, [EMPTY_DAY])
    return ledger_rows(spark, ws.ledger, result.load_id)


# Scans -------------------------------------------------------------------------


def extract_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of 2024-07-07, half-open in UTC."""
    configure(spark)
    return extract_days(_trips(spark, tables_dir), EXTRACT_DAY)


def extract_day_whole_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of 2024-07-07 between 00:00:00 and 23:59:59 inclusive."""
    configure(spark)
    return extract_days(_trips(spark, tables_dir), EXTRACT_DAY, whole_second_end=True)


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row through the declared ten-column schema."""
    configure(spark)
    return scan(spark, f"{tables_dir}/trips.parquet")


def scan_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips matching a predicate given as SQL text."""
    configure(spark)
    return filter_where(scan(spark, f"{tables_dir}/trips.parquet"), SCAN_PREDICATE)


def read_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """late_trips read through the ten declared trip columns; its extra column is ignored."""
    configure(spark)
    return scan(spark, f"{tables_dir}/late_trips.parquet")


def read_partition_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per folder for 2024-07-01..07 read from the lake with pruning on date."""
    ws = _setup(spark, "partition-range")
    _build_lake(spark, _trips(spark, tables_dir), ws, publish=False)
    return lake.partition_counts(lake.read_lake(spark, ws.lake, RANGE_FIRST, WEEK_LAST))


def trips_per_day_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trip counts for July 2024, touching only that month's lake folders."""
    ws = _setup(spark, "day-range")
    _build_lake(spark, _trips(spark, tables_dir), ws, publish=False)
    return reports.trips_per_day(lake.read_lake(spark, ws.lake, RANGE_FIRST, RANGE_LAST))


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of 2024-07-07 written as Parquet and read back."""
    ws = _setup(spark, "roundtrip")
    path = f"{ws.root}/day"
    extract_days(_trips(spark, tables_dir), EXTRACT_DAY).select(*TRIP_COLUMNS).write.parquet(path)
    return spark.read.schema(TRIP_SCHEMA).parquet(path)


def write_hourly_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of 2024-07-01..03 written into date/hour folders, counted per folder."""
    ws = _setup(spark, "hourly")
    lake.write_hourly(extract_days(_trips(spark, tables_dir), RANGE_FIRST, THREE_DAYS_LAST), ws.lake)
    return lake.partition_counts(lake.read_lake(spark, ws.lake))


def overwrite_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite hour 07 of 2024-07-02 with its even-digit trip ids; every other hour stays."""
    ws = _setup(spark, "overwrite")
    trips = _trips(spark, tables_dir)
    lake.write_hourly(extract_days(trips, RANGE_FIRST, THREE_DAYS_LAST), ws.lake)
    rewrite = extract_days(trips, REWRITE_DAY).where(
        (utc_hour("start_time") == REWRITE_HOUR) & F.col("trip_id").rlike("[02468]$")
    )
    lake.write_hourly(rewrite, ws.lake)
    return lake.partition_counts(lake.read_lake(spark, ws.lake))


def register_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a lake of 2024-07-01..03 and count rows per partition through the table."""
    ws = _setup(spark, "register")
    loads.load_range(spark, _trips(spark, tables_dir), ws, RANGE_FIRST, THREE_DAYS_LAST)
    return _table_counts(spark, ws)


def replace_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After publishing 07-01..03, load 07-04 and publish again; count through the table."""
    ws = _setup(spark, "replace")
    trips = _trips(spark, tables_dir)
    loads.load_range(spark, trips, ws, RANGE_FIRST, THREE_DAYS_LAST)
    loads.load_days(spark, trips, ws, [NEXT_DAY])
    return _table_counts(spark, ws)


# Run log -------------------------------------------------------------------------


def target_day_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct run's logical time and the day it loads."""
    configure(spark)
    runs = read_table(spark, tables_dir, "scheduled_runs")
    return (
        runs.select("run_id", "logical_time")
        .dropDuplicates(["run_id"])
        .withColumn("target_day", target_day("logical_time", LOAD_ZONE, LOAD_LAG_DAYS))
    )


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of 2024-06-01..12-31 without a successful load run."""
    configure(spark)
    runs = read_table(spark, tables_dir, "scheduled_runs")
    return find_missing_days(spark, CATCH_UP_FIRST, CATCH_UP_LAST, runs, None, LOAD_ZONE, LOAD_LAG_DAYS)


def list_data_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files per (date, hour) in a storage listing of the lake prefix."""
    configure(spark)
    return lake.data_files_in_listing(read_table(spark, tables_dir, "lake_objects"))

