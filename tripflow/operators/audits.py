"""Data-quality audits of the source and of the load runs.

The source is dirty by nature (repeated deliveries, corrected durations under
the same id, renamed stations, untimed rows); these audits measure that
without changing it.  The run-log audits compare what the scheduler recorded
with what the source holds.

Grouping is always done in two levels where a single key could be hot: first
by the full row (or the finest key), which spreads a hot id over many tasks
and removes repeats map-side, then by the coarse key over the much smaller
intermediate result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import date_key, hour_key, target_day, utc_date
from tripflow.schema import TRIP_COLUMNS


# Distinct rows that a task holds while it looks for repeats; at 300 bytes each, 150 MB.
ROWS_PER_TASK = 500_000


def _tasks_for(trips: DataFrame) -> int:
    """So many tasks that each gets about ``ROWS_PER_TASK`` rows, however large the table is."""
    return max(trips.sparkSession.sparkContext.defaultParallelism, -(-trips.count() // ROWS_PER_TASK))


def duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """(trip_id, rows, versions) for ids carried by two or more rows."""
    per_version = (
        trips.select(*TRIP_COLUMNS)
        .where(F.col("trip_id").isNotNull())
        .groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_version.groupBy("trip_id")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def dedupe_exact_rows(trips: DataFrame) -> DataFrame:
    """One row per distinct row over all ten columns (NULL equals NULL).

    Rows are dealt out before repeats are removed: most differ, so a task that removed
    those of its whole input split first would hold nearly all of it in memory.
    """
    return trips.select(*TRIP_COLUMNS).repartition(_tasks_for(trips), *TRIP_COLUMNS).dropDuplicates()


def null_profile_per_day(trips: DataFrame) -> DataFrame:
    """Per UTC day: rows and rows lacking each column the reports depend on."""
    return trips.groupBy(utc_date("start_time").alias("extract_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("trip_id").isNull()).alias("null_trip_id"),
        F.count_if(F.col("start_station_name").isNull()).alias("null_start_station_name"),
        F.count_if(F.col("end_station_name").isNull()).alias("null_end_station_name"),
        F.count_if(F.col("duration_minutes").isNull()).alias("null_duration"),
    )


def station_name_id_conflicts(trips: DataFrame) -> DataFrame:
    """Start station ids seen under two or more exact names, with the names sorted."""
    pairs = (
        trips.where(F.col("start_station_id").isNotNull() & F.col("start_station_name").isNotNull())
        .select("start_station_id", "start_station_name")
        .distinct()
    )
    return (
        pairs.groupBy("start_station_id")
        .agg(F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("start_station_name")).alias("names"))
        .where(F.col("name_count") >= 2)
    )


def _distinct_runs(run_log: DataFrame, zone: str, lag_days: int) -> DataFrame:
    """Run records once per run_id (copies are identical), with their target day."""
    return run_log.dropDuplicates(["run_id"]).withColumn("day", target_day("logical_time", zone, lag_days))


def run_ledger_reconciliation(
    trips: DataFrame, run_log: DataFrame, zone: str = "Asia/Taipei", lag_days: int = 1
) -> DataFrame:
    """Per day with a successful run: rows its latest success reported vs rows in the source."""
    latest = (
        _distinct_runs(run_log, zone, lag_days)
        .where(F.col("state") == "success")
        .groupBy("day")
        .agg(F.max_by(F.struct("run_id", "rows_written"), F.struct("ended_at", "run_id")).alias("r"))
        .select("day", F.col("r.run_id").alias("run_id"), F.col("r.rows_written").alias("reported_rows"))
    )
    source = (
        trips.where(F.col("start_time").isNotNull())
        .groupBy(utc_date("start_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    return (
        latest.join(source, "day", "left")
        .withColumn("source_rows", F.coalesce("source_rows", F.lit(0)).cast("long"))
        .withColumn("difference", F.col("reported_rows") - F.col("source_rows"))
        .select("day", "run_id", "reported_rows", "source_rows", "difference")
    )


def latest_run_per_day(run_log: DataFrame, zone: str = "Asia/Taipei", lag_days: int = 1) -> DataFrame:
    """Per target day: attempts, whether any succeeded, and the latest attempt's state."""
    order = F.struct("started_at", "run_id")
    return (
        _distinct_runs(run_log, zone, lag_days)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.bool_or(F.col("state") == "success").alias("succeeded"),
            F.max_by("state", order).alias("latest_state"),
            F.max_by("ended_at", order).alias("latest_ended_at"),
        )
    )


def hours_missing_files(
    trips: DataFrame, run_log: DataFrame, listing: DataFrame, zone: str = "Asia/Taipei", lag_days: int = 1
) -> DataFrame:
    """Hours of successfully loaded days that have source rows but no data file listed."""
    loaded = (
        _distinct_runs(run_log, zone, lag_days)
        .where(F.col("state") == "success")
        .select(F.col("day").cast("string").alias("date"))
        .distinct()
    )
    hours = (
        trips.where(F.col("start_time").isNotNull())
        .groupBy(date_key("start_time").alias("date"), hour_key("start_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .join(loaded, "date", "left_semi")
    )
    name = F.col("object_name")
    covered = (
        listing.where(name.startswith("trips/") & name.endswith(".parquet"))
        .select(
            F.regexp_extract(name, "(^|/)date=([^/]*)", 2).alias("date"),
            F.regexp_extract(name, "(^|/)hour=([^/]*)", 2).alias("hour"),
        )
        .where(name.contains("date=") & name.contains("hour="))
        .distinct()
    )
    return hours.join(covered, ["date", "hour"], "left_anti")


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Per bike: trips, and how often a trip started away from where the previous one ended.

    A bike's trips form a sequence ordered by (start_time, trip_id), with
    the station names breaking the remaining ties so the result is stable.
    A single bike may hold a large share of all rows, so the sequence is not
    built in one window partition per bike: the distinct rows are
    range-partitioned on (bike_id, start_time, trip_id, ...), which cuts even
    one hot bike into many balanced tasks, and checkpointed once.  Each task
    pairs neighbouring rows with ``lag``; its first row takes the last row of
    the preceding non-empty task from a table with one row per task (the only
    broadcast, bounded by the number of tasks).  Needs a checkpoint folder.
    """
    rows = (
        dedupe_exact_rows(trips.where(F.col("bike_id").isNotNull() & F.col("start_time").isNotNull()))
        .select("bike_id", "start_time", "trip_id", "start_station_name", "end_station_name")
    )
    order = [
        F.col("bike_id"),
        F.col("start_time"),
        F.col("trip_id").asc_nulls_first(),
        F.col("start_station_name").asc_nulls_first(),
        F.col("end_station_name").asc_nulls_first(),
    ]
    ranged = rows.repartitionByRange(_tasks_for(trips), *order).withColumn("part", F.spark_partition_id()).checkpoint()
    in_part = Window.partitionBy("part").orderBy(*order)
    seq = ranged.withColumns(
        {
            "prev_bike": F.lag("bike_id").over(in_part),
            "prev_end": F.lag("end_station_name").over(in_part),
            "first": F.row_number().over(in_part) == 1,
        }
    )
    tail = F.max_by(
        F.struct("bike_id", "end_station_name"),
        F.struct("bike_id", "start_time", "trip_id", "start_station_name", "end_station_name"),
    )
    carry = (
        ranged.groupBy("part")
        .agg(tail.alias("tail"))
        .select("part", F.lag("tail").over(Window.orderBy("part")).alias("carry"))
    )
    stitched = seq.join(F.broadcast(carry), "part", "left").select(
        "bike_id",
        "start_station_name",
        F.when(F.col("first"), F.col("carry.bike_id")).otherwise(F.col("prev_bike")).alias("prev_bike"),
        F.when(F.col("first"), F.col("carry.end_station_name")).otherwise(F.col("prev_end")).alias("prev_end"),
    )
    moved = (
        (F.col("prev_bike") == F.col("bike_id"))
        & F.col("prev_end").isNotNull()
        & F.col("start_station_name").isNotNull()
        & (F.col("prev_end") != F.col("start_station_name"))
    )
    return stitched.groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.coalesce(moved, F.lit(False))).alias("relocations")
    )


def station_ids_per_name(trips: DataFrame) -> DataFrame:
    """Start station names used by two or more start station ids, with the ids sorted."""
    pairs = (
        trips.where(F.col("start_station_id").isNotNull() & F.col("start_station_name").isNotNull())
        .select("start_station_name", "start_station_id")
        .distinct()
    )
    return (
        pairs.groupBy("start_station_name")
        .agg(F.count(F.lit(1)).alias("id_count"), F.array_sort(F.collect_list("start_station_id")).alias("ids"))
        .where(F.col("id_count") >= 2)
    )


def late_row_latency(late: DataFrame) -> DataFrame:
    """Per UTC start day of late rows: how many arrived and how many hours after the trip began.

    The maximum delay per day is what a streaming watermark has to allow for
    if no late row may be dropped.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("start_time")) / F.lit(3_600_000_000)
    return (
        late.where(F.col("start_time").isNotNull())
        .groupBy(utc_date("start_time").alias("extract_date"))
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.avg(delay).alias("avg_delay_hours"),
            F.max(delay).cast("double").alias("max_delay_hours"),
        )
    )
