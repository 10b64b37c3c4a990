"""The fleet over time: where bikes stand each night, and how many are ridden at once."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import utc_date, utc_midnight

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
# Longer than any range of dates; keeps the end of an absurdly long ride a valid number.
_LONGEST_RIDE_MINUTES = 10**10


def fleet_position_per_day(trips: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """(day, station_name, bikes): bikes by the end of their latest trip, at the end of each day.

    A bike stands where its latest trip ended, however long ago; NULL is a place of its own.
    Only the days on which a bike changes place are kept, as one bike less here and one more
    there.  Their running sum per station holds until its next change, so neither idle bikes
    nor quiet days cost a row before the result is laid out by day.
    """
    day = F.greatest(utc_date("start_time"), F.lit(first))  # earlier trips set the first day's places
    latest = F.max(F.struct("start_time", "end_station_name"))["end_station_name"]
    seen = F.col("bike_id").isNotNull() & (F.col("start_time") < F.lit(utc_midnight(last + _dt.timedelta(days=1))))
    nights = trips.where(seen).groupBy("bike_id", day.alias("day")).agg(latest.alias("place"))

    of_bike = Window.partitionBy("bike_id").orderBy("day")
    before = F.lag(F.struct("place")).over(of_bike)
    moves = nights.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.place").eqNullSafe(F.col("place"))
    )
    changes = F.array(
        F.struct(F.col("place").alias("station_name"), F.lit(1).alias("change")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before.place").alias("station_name"), F.lit(-1).alias("change"))),
    )
    net = (
        moves.select("day", F.explode(F.array_compact(changes)).alias("c"))
        .groupBy("day", F.col("c.station_name").alias("station_name"))
        .agg(F.sum("c.change").alias("change"))
    )
    of_station = Window.partitionBy("station_name").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(of_station), 1), F.lit(last))
    held = net.select("day", "station_name", F.sum("change").over(of_station).alias("bikes"), until.alias("until"))
    nightly = F.explode(F.sequence("day", "until")).alias("day")
    return held.where(F.col("bikes") > 0).select(nightly, "station_name", "bikes")


def peak_rides_under_way(trips: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """(day, peak_rides, reached_at): the most rides under way at one instant of each day, and the first such instant.

    A ride counts from its start up to, not including, the instant ``duration_minutes``
    later.  Starts and ends are summed per instant, and the running sum is taken hour by
    hour: what is under way when an hour begins comes from the hours' totals, 24 rows a day,
    so no task has to see a whole day.
    """
    begin, end = (F.unix_micros(F.lit(utc_midnight(d))) for d in (first, last + _dt.timedelta(days=1)))
    start = F.unix_micros("start_time")
    minutes = F.least(F.col("duration_minutes"), F.lit(_LONGEST_RIDE_MINUTES))
    turns = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct((start + minutes * _MICROS_PER_MINUTE).alias("at"), F.lit(-1).alias("change")),
    )
    rides = trips.where(
        F.col("trip_id").isNotNull() & F.col("start_time").isNotNull() & (F.col("duration_minutes") > 0)
    )
    changes = rides.select(F.explode(turns).alias("t")).select(F.greatest("t.at", begin).alias("at"), "t.change")
    days = trips.sparkSession.range((last - first).days + 1)
    midnights = days.select((begin + F.col("id") * 24 * _MICROS_PER_HOUR).alias("at"), F.lit(0).alias("change"))
    instants = changes.where(F.col("at") < end).unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    instants = instants.withColumn("hour", F.floor(F.col("at") / _MICROS_PER_HOUR))

    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("hour").agg(F.sum("change").alias("total"))
    carried = hours.select("hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    running = instants.withColumn("so_far", so_far).join(carried, "hour")
    best = F.max(F.struct((F.col("carried") + F.col("so_far")).alias("rides"), (-F.col("at")).alias("first")))
    return (
        running.groupBy(utc_date(F.timestamp_micros("at")).alias("day"))
        .agg(best.alias("best"))
        .select("day", F.col("best.rides").alias("peak_rides"), F.timestamp_micros(-F.col("best.first")).alias("reached_at"))
    )


def busiest_60_minutes_per_day(trips: DataFrame) -> DataFrame:
    """(day, window_start, trip_count): the 60 minutes within each day in which most trips start, the earliest if several.

    The earliest of the fullest windows either opens the day or has a trip in its last
    minute, as it could begin earlier otherwise.  So one window per minute with trips is
    enough: the one that ends with it, summed over at most 1,440 rows a day.
    """
    minute = F.floor(F.unix_micros("start_time") / _MICROS_PER_MINUTE)
    started = trips.where(F.col("start_time").isNotNull() & F.col("trip_id").isNotNull())
    counts = started.groupBy(utc_date("start_time").alias("day"), F.pmod(minute, F.lit(1440)).alias("minute"))
    last_hour = Window.partitionBy("day").orderBy("minute").rangeBetween(-59, 0)
    windows = counts.count().select(
        "day", F.greatest(F.col("minute") - 59, F.lit(0)).alias("opens"), F.sum("count").over(last_hour).alias("trips")
    )
    best = windows.groupBy("day").agg(F.max(F.struct("trips", (-F.col("opens")).alias("first"))).alias("best"))
    opens = (F.unix_date("day") * F.lit(1440).cast("long") - F.col("best.first")) * _MICROS_PER_MINUTE
    return best.select("day", F.timestamp_micros(opens).alias("window_start"), F.col("best.trips").alias("trip_count"))
