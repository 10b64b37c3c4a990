"""Reports over the trip table.

Every report takes a DataFrame with the trip columns and returns a small
result DataFrame.  Conventions shared by all of them:

* trips are counted with ``count(trip_id)``: NULL ids are skipped, repeated
  rows and repeated ids count each time, so a group can count 0;
* dates and hours are UTC parts of ``start_time``; a NULL ``start_time``
  forms its own NULL group;
* station and plan names are grouped exactly as stored (case, spaces and
  Unicode distinguish them) and NULL is a group that can rank;
* ties are broken by the key ascending with NULLs first.

All are built from ``groupBy``/``agg`` with partial aggregation before the
shuffle, so a hot key (one station holding a large share of trips) sends one
pre-aggregated row per task, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import route_label, utc_date, utc_hour, utc_month, utc_year
from tripflow.functions.ranking import arg_max, rows_at_max, top_k, top_k_per_group, with_group_max


def trips_counted():
    """count(trip_id): NULL ids skipped, repeats counted."""
    return F.count("trip_id")


def _asc(*cols: str):
    return [F.col(c).asc_nulls_first() for c in cols]


# Shared aggregates -------------------------------------------------------


def daily_counts(trips: DataFrame) -> DataFrame:
    """(extract_date, trip_count) for every date present."""
    return trips.groupBy(utc_date("start_time").alias("extract_date")).agg(trips_counted().alias("trip_count"))


def hourly_counts(trips: DataFrame) -> DataFrame:
    """(extract_date, extract_hour, count_trip_number) for every (date, hour) present."""
    return trips.groupBy(
        utc_date("start_time").alias("extract_date"), utc_hour("start_time").alias("extract_hour")
    ).agg(trips_counted().alias("count_trip_number"))


def hourly_counts_with_daily_max(trips: DataFrame) -> DataFrame:
    """Hourly counts with each date's highest hourly count attached."""
    return with_group_max(hourly_counts(trips), "count_trip_number", ["extract_date"], "max_count_trip_number")


def route_counts(trips: DataFrame) -> DataFrame:
    """(route, trip_count) for every route label, the NULL route included."""
    return trips.groupBy(route_label().alias("route")).agg(trips_counted().alias("trip_count"))


def station_durations(trips: DataFrame) -> DataFrame:
    """(start_station_name, avg_duration_minutes, trip_count) per start name."""
    return trips.groupBy("start_station_name").agg(
        F.avg("duration_minutes").alias("avg_duration_minutes"), trips_counted().alias("trip_count")
    )


# The nine questions ------------------------------------------------------


def trips_per_day(trips: DataFrame) -> DataFrame:
    return daily_counts(trips).orderBy(*_asc("extract_date"))


def avg_duration_per_day(trips: DataFrame) -> DataFrame:
    return (
        trips.groupBy(utc_date("start_time").alias("extract_date"))
        .agg(F.avg("duration_minutes").alias("average_trip_duration_minutes"))
        .orderBy(*_asc("extract_date"))
    )


def top_start_stations(trips: DataFrame, k: int = 5) -> DataFrame:
    counts = trips.groupBy("start_station_name").agg(trips_counted().alias("number_of_trip"))
    return top_k(counts, "number_of_trip", ["start_station_name"], k)


def avg_trips_per_hour(trips: DataFrame) -> DataFrame:
    """Per hour: its trips over the number of days that had a row in that hour.

    Days without rows in the hour are not in the divisor, and the NULL hour
    has divisor 0, which gives NULL rather than an error.
    """
    return per_hour_average(hourly_counts(trips))


def per_hour_average(hourly: DataFrame) -> DataFrame:
    """The hour-of-day averages from (extract_date, extract_hour, count_trip_number) rows."""
    return (
        hourly.groupBy("extract_hour")
        .agg(
            F.try_divide(F.sum("count_trip_number"), F.count("extract_date"))
            .cast("double")
            .alias("avg_trip_number_count_per_hour")
        )
        .orderBy(*_asc("extract_hour"))
    )


def most_common_route(trips: DataFrame) -> DataFrame:
    return arg_max(route_counts(trips), "trip_count", "route")


def trips_per_month(trips: DataFrame) -> DataFrame:
    return (
        trips.groupBy(utc_year("start_time").alias("extract_year"), utc_month("start_time").alias("extract_month"))
        .agg(trips_counted().alias("number_of_trips"))
        .orderBy(*_asc("extract_year", "extract_month"))
    )


def longest_avg_duration_station(trips: DataFrame) -> DataFrame:
    return arg_max(station_durations(trips), "avg_duration_minutes", "start_station_name")


def busiest_hours_per_day(trips: DataFrame) -> DataFrame:
    """For every date, all hours tied for its highest count (at most 24 rows per date)."""
    return busiest_hours(hourly_counts(trips))


def busiest_hours(hourly: DataFrame) -> DataFrame:
    """The busiest hours of each date from (extract_date, extract_hour, count_trip_number) rows."""
    return (
        rows_at_max(hourly, "count_trip_number", ["extract_date"])
        .select(F.col("extract_date").alias("day"), F.col("extract_hour").alias("busiest_hour_of_the_day"))
        .orderBy(*_asc("day", "busiest_hour_of_the_day"))
    )


def busiest_day(trips: DataFrame) -> DataFrame:
    return arg_max(daily_counts(trips), "trip_count", "extract_date")


# Further reports ---------------------------------------------------------


def busiest_hour_overall(trips: DataFrame) -> DataFrame:
    counts = trips.groupBy(utc_hour("start_time").alias("extract_hour")).agg(trips_counted().alias("trip_count"))
    return top_k(counts, "trip_count", ["extract_hour"], 1)


def station_duration_ranking(trips: DataFrame, k: int = 10, min_trips: int = 30) -> DataFrame:
    """The ``k`` stations with the longest mean trip among those with ``min_trips`` trips."""
    eligible = station_durations(trips).where(
        (F.col("trip_count") >= min_trips) & F.col("avg_duration_minutes").isNotNull()
    )
    ranked = top_k(eligible, "avg_duration_minutes", ["start_station_name"], k)
    w = Window.orderBy(F.col("avg_duration_minutes").desc_nulls_last(), F.col("start_station_name").asc_nulls_first())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "start_station_name",
        "avg_duration_minutes",
        "trip_count",
    )


def station_daily_summary(trips: DataFrame) -> DataFrame:
    return trips.groupBy(utc_date("start_time").alias("extract_date"), "start_station_name").agg(
        trips_counted().alias("trip_count"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.sum("duration_minutes").alias("total_minutes"),
    )


def route_pair_counts(trips: DataFrame) -> DataFrame:
    """Per directed (start, end) name pair; pairs sharing a label stay apart."""
    return trips.groupBy("start_station_name", "end_station_name").agg(
        trips_counted().alias("trip_count"), F.avg("duration_minutes").alias("avg_duration_minutes")
    )


def hourly_demand_by_station(trips: DataFrame) -> DataFrame:
    """Per (station, hour): trips over the dates the station had rows in that hour."""
    per_day = (
        trips.where(F.col("start_time").isNotNull())
        .groupBy("start_station_name", utc_date("start_time").alias("d"), utc_hour("start_time").alias("extract_hour"))
        .agg(trips_counted().alias("n"))
    )
    return per_day.groupBy("start_station_name", "extract_hour").agg(
        (F.sum("n") / F.count("d")).cast("double").alias("avg_trips")
    )


def top_stations_per_month(trips: DataFrame, k: int = 5) -> DataFrame:
    counts = (
        trips.where(F.col("start_time").isNotNull())
        .groupBy(
            utc_year("start_time").alias("extract_year"),
            utc_month("start_time").alias("extract_month"),
            "start_station_name",
        )
        .agg(trips_counted().alias("trip_count"))
    )
    return top_k_per_group(counts, ["extract_year", "extract_month"], "trip_count", ["start_station_name"], k).select(
        "extract_year",
        "extract_month",
        F.col("rank").cast("int").alias("rank"),
        "start_station_name",
        "trip_count",
    )


def subscriber_monthly_summary(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        utc_year("start_time").alias("extract_year"),
        utc_month("start_time").alias("extract_month"),
        "subscriber_type",
    ).agg(trips_counted().alias("trip_count"), F.avg("duration_minutes").alias("avg_duration_minutes"))


def bike_usage_summary(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("bike_id").isNotNull())
        .groupBy("bike_id")
        .agg(
            trips_counted().alias("trip_count"),
            F.sum("duration_minutes").alias("total_minutes"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )


def net_station_flow_per_day(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net docked change per (day, station name).

    Each trip is turned into a departure at its start name and an arrival at
    its end name in one pass (``explode``), then aggregated once, so the
    table is scanned a single time.
    """
    ends = F.array(
        F.struct(F.col("start_station_name").alias("station_name"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_name").alias("station_name"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    flows = (
        trips.where(F.col("start_time").isNotNull() & F.col("trip_id").isNotNull())
        .select(utc_date("start_time").alias("extract_date"), F.explode(ends).alias("e"))
        .select("extract_date", "e.*")
        .where(F.col("station_name").isNotNull())
    )
    return (
        flows.groupBy("extract_date", "station_name")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def round_trip_share_by_station(trips: DataFrame) -> DataFrame:
    rt = F.col("end_station_name") == F.col("start_station_name")
    return (
        trips.where(F.col("trip_id").isNotNull() & F.col("start_station_name").isNotNull())
        .groupBy("start_station_name")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.count_if(F.coalesce(rt, F.lit(False))).alias("round_trips"))
        .withColumn("share", (F.col("round_trips") / F.col("trip_count")).cast("double"))
    )


def day_over_day_change(trips: DataFrame) -> DataFrame:
    """Daily counts beside the previous calendar day's count.

    The previous day is found by an equi-join on ``date - 1`` rather than a
    global window, so no single task has to see every date.
    """
    daily = daily_counts(trips.where(F.col("start_time").isNotNull()))
    prev = daily.select(
        F.date_add("extract_date", 1).alias("extract_date"), F.col("trip_count").alias("prev_day_count")
    )
    return (
        daily.join(prev, "extract_date", "left")
        .withColumn("change", F.col("trip_count") - F.col("prev_day_count"))
        .select("extract_date", "trip_count", "prev_day_count", "change")
        .orderBy("extract_date")
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    hourly = hourly_counts(trips.where(F.col("start_time").isNotNull()))
    weekday = (F.weekday("extract_date") + 1).cast("int")
    return (
        hourly.groupBy(weekday.alias("weekday"), "extract_hour")
        .agg(F.sum("count_trip_number").alias("total_trips"), F.count("extract_date").alias("days"))
        .withColumn("avg_trips", (F.col("total_trips") / F.col("days")).cast("double"))
    )


def trip_subtotals(trips: DataFrame) -> DataFrame:
    """Trips and mean duration for every choice among month, rider plan and bike type.

    ``by_month``, ``by_plan`` and ``by_bike_type`` tell what a row is split by, and so a
    subtotal from a group of NULLs.  The trips are read and summed once; the subtotals are
    added up from those sums.
    """
    dimensions = {"by_month": "month", "by_plan": "subscriber_type", "by_bike_type": "bike_type"}
    finest = trips.groupBy(F.trunc(utc_date("start_time"), "month").alias("month"), "subscriber_type", "bike_type").agg(
        trips_counted().alias("trips"),
        F.sum("duration_minutes").alias("minutes"),
        F.count("duration_minutes").alias("timed"),
    )
    levels = finest.cube(*dimensions.values()).agg(
        *[(F.grouping(column) == 0).alias(flag) for flag, column in dimensions.items()],
        F.sum("trips").alias("trip_count"),
        F.try_divide(F.sum("minutes"), F.sum("timed")).cast("double").alias("avg_duration_minutes"),
    )
    return levels.select(
        *dimensions,
        F.year("month").cast("long").alias("extract_year"),
        F.month("month").cast("long").alias("extract_month"),
        "subscriber_type",
        "bike_type",
        "trip_count",
        "avg_duration_minutes",
    )
