"""Ready-to-run jobs.

Each function takes a ``SparkSession`` and the folder that holds the input
tables as ``<name>.parquet`` (``trips``, ``late_trips``, ``scheduled_runs``,
``lake_objects``) and returns the job's result as a DataFrame.  Jobs that
write create a fresh workspace under ``spark.checkpoint.dir`` for their lake,
ledger, catalog database and checkpoints, and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import columns
from tripflow.functions.columns import utc_date
from tripflow.operators import audits, fleet, graph, models, reports, rollup, sketches, stations
from tripflow.session import checkpoint_root, configure
from tripflow.sources.tables import read_table


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "trips")


YEAR_FIRST = _dt.date(2024, 1, 1)
YEAR_LAST = _dt.date(2024, 12, 31)


# Reports -------------------------------------------------------------------


def trips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per UTC day of start time, ascending."""
    return reports.trips_per_day(_trips(spark, tables_dir))


def avg_duration_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean duration per UTC day."""
    return reports.avg_duration_per_day(_trips(spark, tables_dir))


def top_start_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five start station names with the most trips."""
    return reports.top_start_stations(_trips(spark, tables_dir))


def avg_trips_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trips per hour of day over the days that had that hour."""
    return reports.avg_trips_per_hour(_trips(spark, tables_dir))


def most_common_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent route label."""
    return reports.most_common_route(_trips(spark, tables_dir))


def trips_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per UTC year and month."""
    return reports.trips_per_month(_trips(spark, tables_dir))


def longest_avg_duration_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The start station name with the highest mean duration."""
    return reports.longest_avg_duration_station(_trips(spark, tables_dir))


def busiest_hours_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour tied for its date's highest count."""
    return reports.busiest_hours_per_day(_trips(spark, tables_dir))


def busiest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date with the most trips."""
    return reports.busiest_day(_trips(spark, tables_dir))


def busiest_hour_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour of the day with the most trips over all dates."""
    return reports.busiest_hour_overall(_trips(spark, tables_dir))


def hourly_route_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, duration sum and timed rows per date, hour and station pair: the reports' compact input."""
    return rollup.hourly_route_rollup(_trips(spark, tables_dir))


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_counts(_trips(spark, tables_dir))


def hourly_counts_with_daily_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_counts_with_daily_max(_trips(spark, tables_dir))


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_counts(_trips(spark, tables_dir))


def station_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.station_durations(_trips(spark, tables_dir))


def station_duration_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.station_duration_ranking(_trips(spark, tables_dir))


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.station_daily_summary(_trips(spark, tables_dir))


def route_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_pair_counts(_trips(spark, tables_dir))


def hourly_demand_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_demand_by_station(_trips(spark, tables_dir))


def top_stations_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_stations_per_month(_trips(spark, tables_dir))


def subscriber_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.subscriber_monthly_summary(_trips(spark, tables_dir))


def bike_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bike_usage_summary(_trips(spark, tables_dir))


def net_station_flow_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.net_station_flow_per_day(_trips(spark, tables_dir))


def round_trip_share_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.round_trip_share_by_station(_trips(spark, tables_dir))


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.day_over_day_change(_trips(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(_trips(spark, tables_dir))


# Per-trip column helpers ---------------------------------------------------


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: UTC date, hour, year, month and hour start of start_time."""
    parts = columns.calendar_parts(_trips(spark, tables_dir))
    return parts.select(
        "trip_id", "start_time", "extract_date", "extract_hour", "extract_year", "extract_month", "hour_start"
    )


def partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per timed trip: the lake folder texts date and hour."""
    trips = _trips(spark, tables_dir).where("start_time IS NOT NULL")
    return columns.partition_keys(trips).select("trip_id", "start_time", "date", "hour")



# Audits ------------------------------------------------------------------------


def duplicate_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids carried by more than one source row, with their distinct versions."""
    return audits.duplicate_trip_ids(_trips(spark, tables_dir))


def dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source without exact repeated rows."""
    return audits.dedupe_exact_rows(_trips(spark, tables_dir))


def null_profile_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, rows lacking the columns reports and partitions depend on."""
    return audits.null_profile_per_day(_trips(spark, tables_dir))


def station_name_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start station ids that appear under more than one name."""
    return audits.station_name_id_conflicts(_trips(spark, tables_dir))


def run_ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each day's latest successful run reported vs rows in the source."""
    runs = read_table(spark, tables_dir, "scheduled_runs")
    return audits.run_ledger_reconciliation(_trips(spark, tables_dir), runs)


def latest_run_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target day: attempts, success and the latest attempt's state."""
    configure(spark)
    return audits.latest_run_per_day(read_table(spark, tables_dir, "scheduled_runs"))


def hours_missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of loaded days with source trips but no data file in the lake listing."""
    trips = _trips(spark, tables_dir)
    runs = read_table(spark, tables_dir, "scheduled_runs")
    listing = read_table(spark, tables_dir, "lake_objects")
    return audits.hours_missing_files(trips, runs, listing)


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bike: trips and starts away from where the previous trip ended."""
    trips = _trips(spark, tables_dir)
    checkpoint_root(spark)
    return audits.bike_relocations(trips)


# Approximate sketches ------------------------------------------------------------


def approx_distinct_bikes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bikes per day, within 5%."""
    return sketches.approx_distinct_bikes_per_day(_trips(spark, tables_dir))


def approx_distinct_trips_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trip ids per month, within 2%."""
    return sketches.approx_distinct_trips_per_month(_trips(spark, tables_dir))


def approx_duration_quantiles_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per start station."""
    return sketches.approx_duration_quantiles_by_station(_trips(spark, tables_dir))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes carrying at least 1% of trips, from one bounded-memory pass."""
    trips = _trips(spark, tables_dir)
    checkpoint_root(spark)
    return sketches.approx_top_routes(trips)


# Station graph -------------------------------------------------------------------


def station_route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations grouped into areas linked by at least 50 trips between two names."""
    trips = _trips(spark, tables_dir)
    checkpoint_root(spark)
    return graph.station_route_components(trips)


# Models --------------------------------------------------------------------------

def forecast_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's hourly trips per start station, from all history, recent weeks weighing more."""
    trips = _trips(spark, tables_dir)
    last = trips.agg(F.max(utc_date("start_time"))).first()[0]
    if last is None:
        return spark.createDataFrame([], "start_station_name STRING, forecast_hour TIMESTAMP, expected_trips DOUBLE")
    return models.forecast_demand(trips, last + _dt.timedelta(days=1))


def predict_trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration model fitted on trips before November 2024 and applied to the later trips."""
    trips = _trips(spark, tables_dir)
    checkpoint_root(spark)
    split = F.col("start_time") < F.lit(_dt.datetime(2024, 11, 1, tzinfo=_dt.timezone.utc))
    model = models.fit_duration_model(trips.where(split))
    later = trips.where(~split & F.col("trip_id").isNotNull()).select(
        "trip_id", "start_time", "start_station_name", "end_station_name", "bike_type", "subscriber_type",
        "duration_minutes",
    )
    return models.predict_duration(later, model)


def cluster_stations_by_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start stations clustered by 24-hour demand profile into commuter, leisure and mixed."""
    trips = _trips(spark, tables_dir)
    checkpoint_root(spark)
    return models.cluster_station_profiles(trips)


def station_ids_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start station names that appear under more than one start station id."""
    return audits.station_ids_per_name(_trips(spark, tables_dir))


def late_row_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start day: late rows and how many hours after the trip they arrived."""
    configure(spark)
    return audits.late_row_latency(read_table(spark, tables_dir, "late_trips"))


def trip_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration by month, plan and bike type, with all subtotals."""
    return reports.trip_subtotals(_trips(spark, tables_dir))


# Stations and fleet over time ------------------------------------------------------


def station_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which name each station id carried in which period."""
    return stations.station_name_history(_trips(spark, tables_dir))


def fleet_position_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes per station at the end of every day of 2024."""
    return fleet.fleet_position_per_day(_trips(spark, tables_dir), YEAR_FIRST, YEAR_LAST)


def peak_rides_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most rides under way at once on every day of 2024, and when that was reached."""
    return fleet.peak_rides_under_way(_trips(spark, tables_dir), YEAR_FIRST, YEAR_LAST)


def busiest_60_minutes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 60 minutes of each day in which most trips start."""
    return fleet.busiest_60_minutes_per_day(_trips(spark, tables_dir))
