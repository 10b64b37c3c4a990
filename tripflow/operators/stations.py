"""Station names over time: which name each station carried when, and trips renamed by it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import utc_date


def station_id_of(text: str) -> Column:
    """A station id delivered as text: digits, '.0' after them allowed; NULL for anything else."""
    digits = F.regexp_extract(text, r"\A([0-9]+)(?:\.0)?\z", 1)
    return F.nullif(digits, F.lit("")).try_cast("long")


def station_name_history(trips: DataFrame) -> DataFrame:
    """(station_id, valid_from, station_name, valid_to): the periods in which a station kept its name.

    Both ends of a trip show a station's name on its start date.  The name seen most that
    day counts, ties going to the smallest; successive days with one name form a period,
    which lasts until the next one starts.  ``valid_to`` is NULL for the current name.

    Sightings are counted before they are compared, so a busy station sends a few rows per
    day, and a station's periods are found among one row per day.
    """
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("station_name")),
        F.struct(station_id_of("end_station_id").alias("station_id"), F.col("end_station_name").alias("station_name")),
    )
    sightings = (
        trips.where(F.col("start_time").isNotNull())
        .select(utc_date("start_time").alias("day"), F.explode(ends).alias("end"))
        .select("day", "end.*")
        .where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
        .groupBy("station_id", "day", "station_name")
        .agg(F.count(F.lit(1)).alias("seen"))
    )
    most_seen = F.min(F.struct((-F.col("seen")).alias("rank"), "station_name"))["station_name"]
    daily = sightings.groupBy("station_id", "day").agg(most_seen.alias("station_name"))
    in_order = Window.partitionBy("station_id").orderBy("day")
    renamed = ~F.lag("station_name").over(in_order).eqNullSafe(F.col("station_name"))
    periods = daily.withColumn("renamed", renamed).where("renamed")
    return periods.select(
        "station_id",
        F.col("day").alias("valid_from"),
        "station_name",
        F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to"),
    )


def with_names_of_the_day(trips: DataFrame, history: DataFrame) -> DataFrame:
    """``trips`` with both station names as ``history`` has them for the ids on the start date.

    A name stays as it is where the id is missing or unreadable, or has no period that day.
    """
    columns = trips.columns
    for side, station in (("start", F.col("start_station_id")), ("end", station_id_of("end_station_id"))):
        name = f"{side}_station_name"
        period = history.select(
            F.col("station_id").alias("_id"), "valid_from", "valid_to", F.col("station_name").alias("_name")
        )
        day = utc_date("start_time")
        valid = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
        trips = trips.join(period, (station == F.col("_id")) & valid, "left")
        trips = trips.withColumn(name, F.coalesce("_name", name)).select(*columns)
    return trips


def name_usage(trips: DataFrame) -> DataFrame:
    """(station_name, departures, arrivals) by count of trip ids, NULL being a name."""
    sides = F.array(
        F.struct(F.col("start_station_name").alias("station_name"), F.lit(1).alias("out"), F.lit(0).alias("in")),
        F.struct(F.col("end_station_name").alias("station_name"), F.lit(0).alias("out"), F.lit(1).alias("in")),
    )
    rows = trips.select(F.col("trip_id").isNotNull().cast("long").alias("n"), F.explode(sides).alias("s"))
    return rows.groupBy("s.station_name").agg(
        F.sum(F.col("s.out") * F.col("n")).alias("departures"), F.sum(F.col("s.in") * F.col("n")).alias("arrivals")
    )
