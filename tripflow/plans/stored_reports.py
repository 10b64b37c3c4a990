"""The nine reports as stored tables, kept up to date without recounting what didn't change.

A refresh compares the lake's data files with the list kept from the refresh before.
Days whose files differ are recounted from the published table into the hourly route
rollup; all other days keep their stored rollup rows.  The reports are then computed from
the rollup, which is small beside the trips, and replace their tables.

The file list is stored last.  A refresh that stopped midway thus finds the same days
changed when it runs again, and a file that arrives while one runs is found by the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import as_date
from tripflow.operators import rollup
from tripflow.plans.loads import Workspace
from tripflow.schema import TRIP_COLUMNS

REPORTS = {
    "trips_per_day": rollup.trips_per_day,
    "avg_duration_per_day": rollup.avg_duration_per_day,
    "top_start_stations": rollup.top_start_stations,
    "avg_trips_per_hour": rollup.avg_trips_per_hour,
    "most_common_route": rollup.most_common_route,
    "trips_per_month": rollup.trips_per_month,
    "longest_avg_duration_station": rollup.longest_avg_duration_station,
    "busiest_hours_per_day": rollup.busiest_hours_per_day,
    "busiest_day": rollup.busiest_day,
}

_DAY_FILES = "date STRING, files BIGINT, content BIGINT"


def report_table(ws: Workspace, report: str) -> str:
    """The catalog name of a stored report."""
    return f"{ws.database}.report_{report}"


def _day_files(spark: SparkSession, lake: str) -> DataFrame:
    """(date, files, content) per day of the lake; content changes with any file's name, size or time."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(lake)
        .select("path", "length", "modificationTime")  # contents are never read
    )
    return files.groupBy(F.regexp_extract("path", r"/date=([^/]*)/", 1).alias("date")).agg(
        F.count(F.lit(1)).alias("files"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("content")
    )


def _seen_files(spark: SparkSession, path: str) -> DataFrame:
    """The latest stored file list; none before the first refresh."""
    try:
        lists = spark.read.schema(f"{_DAY_FILES}, taken TIMESTAMP").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], _DAY_FILES)
        raise
    newest = lists.agg(F.max("taken")).first()[0]
    return lists.where(F.col("taken") == F.lit(newest)).drop("taken")


def _recount(spark: SparkSession, ws: Workspace, days: list[str], root: str, fresh: bool) -> None:
    """Renew these days in the stored rollup; a month's file holds other days too, which are copied."""
    trips = spark.table(ws.table).where(F.col("date").isin(days)).select(*TRIP_COLUMNS)
    rows = rollup.hourly_route_rollup(trips)
    if not fresh:
        months = sorted({day[:7] for day in days})
        kept = rollup.read_rollup(spark, root).where(
            F.date_format("extract_date", "yyyy-MM").isin(months) & ~F.col("extract_date").isin([as_date(d) for d in days])
        )
        rows = rows.unionByName(kept)
    # Written from a checkpoint, as the months that are read are also the ones replaced.
    rollup.write_rollup(rows.checkpoint(), root)


def refresh_reports(spark: SparkSession, ws: Workspace) -> list[str]:
    """Bring the stored reports up to date with the published table; returns the days recounted."""
    root, seen_at = f"{ws.root}/rollup", f"{ws.root}/rollup_files"
    now = _day_files(spark, ws.lake).checkpoint()
    seen = _seen_files(spark, seen_at)
    same = now.join(seen, ["date", "files", "content"], "left_semi").select("date")
    changed = now.select("date").unionByName(seen.select("date")).distinct().join(same, "date", "left_anti")
    days = sorted(r["date"] for r in changed.collect())  # one row per day
    if days:
        spark.sql(f"REFRESH TABLE {ws.table}")
        _recount(spark, ws, days, root, fresh=seen.isEmpty())
        # A month that the lake lost keeps its stored rows, so only days that the lake holds count.
        held = F.broadcast(now.select(F.to_date("date").alias("extract_date")))  # one row per day
        stored = rollup.read_rollup(spark, root).join(held, "extract_date", "left_semi")
        for name, report in REPORTS.items():
            report(stored).coalesce(1).write.mode("overwrite").saveAsTable(report_table(ws, name))
        now.withColumn("taken", F.current_timestamp()).coalesce(1).write.mode("append").parquet(seen_at)
    return days


def _listed(report: DataFrame, name: str, label: Column, value: Column, order: list[Column]) -> DataFrame:
    """A stored report's rows in the common form; each has at most 24 rows a day, ordered in one task."""
    place = F.row_number().over(Window.orderBy(*order)).cast("long")
    return report.select(
        F.lit(name).alias("report"), place.alias("position"), label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def all_reports(spark: SparkSession, ws: Workspace) -> DataFrame:
    """(report, position, label, value): all stored reports in one list, each in its own order."""
    day, nothing = F.col("extract_date"), F.lit(None)
    month = F.concat(F.lpad(F.col("extract_year").cast("string"), 4, "0"), F.lit("-"), F.lpad(F.col("extract_month").cast("string"), 2, "0"))
    hour = F.lpad(F.col("extract_hour").cast("string"), 2, "0")
    station = F.col("start_station_name")
    forms = {
        "trips_per_day": (day, F.col("trip_count"), [day]),
        "avg_duration_per_day": (day, F.col("average_trip_duration_minutes"), [day]),
        "top_start_stations": (station, F.col("number_of_trip"), [F.col("number_of_trip").desc(), station.asc_nulls_first()]),
        "avg_trips_per_hour": (hour, F.col("avg_trip_number_count_per_hour"), [F.col("extract_hour")]),
        "most_common_route": (F.col("route"), nothing, [F.col("route")]),
        "trips_per_month": (month, F.col("number_of_trips"), [month]),
        "longest_avg_duration_station": (station, nothing, [station]),
        "busiest_hours_per_day": (F.col("day"), F.col("busiest_hour_of_the_day"), [F.col("day"), F.col("busiest_hour_of_the_day")]),
        "busiest_day": (day, nothing, [day]),
    }
    lists = [_listed(spark.table(report_table(ws, name)), name, *form) for name, form in forms.items()]
    result = lists[0]
    for more in lists[1:]:
        result = result.unionByName(more)
    return result
