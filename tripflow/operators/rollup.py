"""Hourly route rollup: a compact table the nine reports can be answered from.

The rollup holds one row per (UTC date, UTC hour, start station name, end
station name) with the trip count (``count(trip_id)``), the sum of the trip
durations and the number of rows that have a duration.  Its size is bounded
by hours times routes active in each hour, not by the number of trips, so on
a large trip table the daily reports read a table orders of magnitude smaller
than the trips, and a dashboard can rerun them without touching the trips.

Every report here equals its counterpart over the trips exactly: counts add
up, and because durations are whole minutes, ``sum(duration) / count(duration)``
is the same double that ``avg`` returns (integer sums stay exact in a double
up to 2**53).  Groups and NULL handling follow the trip reports: a NULL
start time forms the NULL date and hour, NULL station names are groups.

On disk the rollup is partitioned by ``month=YYYY-MM`` and written with
dynamic partition overwrite: twelve folders a year keep listing and opening
cheap, and refreshing the days a load or a late-row reload touched rewrites
only their months' folders.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import as_date, route_label, utc_date, utc_hour
from tripflow.functions.ranking import arg_max, top_k
from tripflow.operators import reports
from tripflow.sources import lake
from tripflow.sources.tables import extract_days

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("extract_date", T.DateType()),
        T.StructField("extract_hour", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("duration_total", T.LongType()),
        T.StructField("duration_rows", T.LongType()),
    ]
)

# Upper bound on rows in one written file.
MAX_ROWS_PER_FILE = 2_000_000

# The folder key is text, so an unset month reads back as NULL, not as a parse error.
_FILE_SCHEMA = T.StructType(list(ROLLUP_SCHEMA.fields) + [T.StructField("month", T.StringType())])


def _month_key(date):
    return F.date_format(date, "yyyy-MM")


def hourly_route_rollup(trips: DataFrame) -> DataFrame:
    """The rollup of a trip DataFrame; partial aggregation runs before the shuffle."""
    return trips.groupBy(
        utc_date("start_time").alias("extract_date"),
        utc_hour("start_time").alias("extract_hour"),
        "start_station_name",
        "end_station_name",
    ).agg(
        F.count("trip_id").alias("trip_count"),
        F.sum("duration_minutes").alias("duration_total"),
        F.count("duration_minutes").alias("duration_rows"),
    )


# Storage -------------------------------------------------------------------


def write_rollup(rollup: DataFrame, root: str) -> None:
    """Write rollup rows into ``root/month=YYYY-MM/``, replacing only the months present.

    Rows are hashed on (month, date), so one task writes at most a day of
    rollup rows, bounded by 24 times the routes active that day whatever the
    number of trips, and a month folder gets about one file per day.
    """
    (
        rollup.withColumn("month", _month_key(F.col("extract_date")))
        .repartition("month", "extract_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy("month")
        .parquet(root)
    )


def _month_span(first: _dt.date, last: _dt.date) -> tuple[_dt.date, _dt.date]:
    """First day of ``first``'s month and last day of ``last``'s month."""
    following = (last.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)
    return first.replace(day=1), following - _dt.timedelta(days=1)


def refresh_from_lake(spark: SparkSession, lake_root: str, root: str, days: Sequence[_dt.date | str]) -> None:
    """After a load of ``days``: recompute their months' rollup from the hourly lake.

    The lake's folders then hold the loaded days with any merged late rows,
    so the rollup follows what the published table serves.  Only the listed
    months' ``date=`` folders are opened.  The lake holds no untimed rows, so
    a rollup kept this way has no NULL-date group.
    """
    ordered = sorted({as_date(d) for d in days})
    if not ordered:
        return
    first, last = _month_span(ordered[0], ordered[-1])
    write_rollup(hourly_route_rollup(lake.read_lake(spark, lake_root, first, last)), root)


def refresh_days(trips: DataFrame, root: str, first: _dt.date, last: _dt.date) -> None:
    """Recompute the stored rollup of the months holding the UTC days ``first``..``last``.

    A month folder is replaced whole, so the trips of those whole months are
    read; the month bounds are pushed into the trip scan.  A month whose
    trips are all gone keeps its old folder: dynamic overwrite replaces only
    months that have rows.
    """
    write_rollup(hourly_route_rollup(extract_days(trips, *_month_span(first, last))), root)


def read_rollup(spark: SparkSession, root: str, first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
    """The stored rollup, optionally only the dates ``first``..``last``.

    The bounds prune month folders and then filter dates inside the files.
    """
    df = spark.read.schema(_FILE_SCHEMA).parquet(root)
    if first is not None:
        df = df.where((F.col("month") >= first.strftime("%Y-%m")) & (F.col("extract_date") >= F.lit(first)))
    if last is not None:
        df = df.where((F.col("month") <= last.strftime("%Y-%m")) & (F.col("extract_date") <= F.lit(last)))
    return df.drop("month")


# The nine reports from the rollup -----------------------------------------


def _trips_summed(alias: str):
    return F.sum("trip_count").alias(alias)


def _mean_duration(alias: str):
    return F.try_divide(F.sum("duration_total"), F.sum("duration_rows")).cast("double").alias(alias)


def _daily(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("extract_date").agg(_trips_summed("trip_count"))


def _hourly(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("extract_date", "extract_hour").agg(_trips_summed("count_trip_number"))


def trips_per_day(rollup: DataFrame) -> DataFrame:
    return _daily(rollup).orderBy(F.col("extract_date").asc_nulls_first())


def avg_duration_per_day(rollup: DataFrame) -> DataFrame:
    return (
        rollup.groupBy("extract_date")
        .agg(_mean_duration("average_trip_duration_minutes"))
        .orderBy(F.col("extract_date").asc_nulls_first())
    )


def top_start_stations(rollup: DataFrame, k: int = 5) -> DataFrame:
    counts = rollup.groupBy("start_station_name").agg(_trips_summed("number_of_trip"))
    return top_k(counts, "number_of_trip", ["start_station_name"], k)


def avg_trips_per_hour(rollup: DataFrame) -> DataFrame:
    return reports.per_hour_average(_hourly(rollup))


def most_common_route(rollup: DataFrame) -> DataFrame:
    counts = rollup.groupBy(route_label().alias("route")).agg(_trips_summed("trip_count"))
    return arg_max(counts, "trip_count", "route")


def trips_per_month(rollup: DataFrame) -> DataFrame:
    return (
        rollup.groupBy(
            F.year("extract_date").cast("long").alias("extract_year"),
            F.month("extract_date").cast("long").alias("extract_month"),
        )
        .agg(_trips_summed("number_of_trips"))
        .orderBy(F.col("extract_year").asc_nulls_first(), F.col("extract_month").asc_nulls_first())
    )


def longest_avg_duration_station(rollup: DataFrame) -> DataFrame:
    means = rollup.groupBy("start_station_name").agg(_mean_duration("avg_duration_minutes"))
    return arg_max(means, "avg_duration_minutes", "start_station_name")


def busiest_hours_per_day(rollup: DataFrame) -> DataFrame:
    return reports.busiest_hours(_hourly(rollup))


def busiest_day(rollup: DataFrame) -> DataFrame:
    return arg_max(_daily(rollup), "trip_count", "extract_date")
