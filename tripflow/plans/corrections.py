"""Corrections of a lake that is already loaded: merging newer deliveries by trip id,
undoing a load, and repairing hours that no longer hold what the source holds.

All find out first which hours change, build the new content of just those, and then
replace them.  Hours are the unit of change everywhere: Spark replaces an hour's folder
as a whole, so an interrupted job leaves every hour either old or new, and running it
again finishes the rest.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.ledger import undo_in_ledger
from tripflow.plans.loads import LoadResult, Workspace, load_days
from tripflow.schema import PARTITION_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.sources import catalog
from tripflow.sources.lake import hour_sizes, read_lake, with_partition_keys, write_hourly
from tripflow.sources.tables import extract_days

Hour = tuple[str, str]

LOG_SCHEMA = "hours array<struct<date:string,hour:string>>, finished boolean"
# Bits for each delivered trip id, and the most bits (16 MB) that are sent to every task to tell them from other ids.
BITS_PER_ID = 16
MOST_BITS = 1 << 27
# Longs in one row of these bits.
LONGS = 512
DAMAGE_SCHEMA = "date STRING, hour STRING, rows_before BIGINT, rows_after BIGINT"


def _hours_of(rows: DataFrame) -> list[Hour]:
    """The distinct (date, hour) of ``rows``: at most 24 for each day."""
    return sorted((r["date"], r["hour"]) for r in rows.select(*PARTITION_COLUMNS).distinct().collect())


def _in_hours(rows: DataFrame, hours: Iterable[Hour]) -> DataFrame:
    """The rows of these hours, at most 24 for each day; the dates tell the scan which folders to open."""
    hours = list(hours)
    wanted = rows.sparkSession.createDataFrame(hours, "date STRING, hour STRING")
    rows = rows.where(F.col("date").isin(sorted({date for date, _ in hours})))
    return rows.join(F.broadcast(wanted), PARTITION_COLUMNS, "left_semi")


def replace_hours(spark: SparkSession, ws: Workspace, hours: Iterable[Hour], rows: DataFrame) -> None:
    """Make each of ``hours`` hold exactly its share of ``rows``, and publish the change.

    ``rows`` must not be read from those hours themselves.  An hour without rows loses
    its folder and its partition.
    """
    sizes = hour_sizes(rows)
    write_hourly(rows, ws.lake, sizes=sizes)
    emptied = sorted(set(hours) - set(sizes))
    catalog.publish(
        spark, ws.table, ws.lake, sorted(sizes), ws.database_location, known_nonempty=bool(sizes)
    )
    if emptied and spark.catalog.tableExists(ws.table):
        catalog.empty_partitions(spark, ws.table, emptied)
        spark.sql(f"REFRESH TABLE {ws.table}")


# Merging by trip id ------------------------------------------------------------


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The rows to merge: per trip id the one received last, and every row without an id.

    Ties go to the greatest start time, then duration, then the other columns, NULL being
    the lowest value, so the choice doesn't depend on the order of rows.  Rows without a
    start time have no place in the lake and are left out.
    """
    timed = deliveries.where(F.col("start_time").isNotNull())
    first = ["received_at", "start_time", "duration_minutes"]
    newest = F.max(F.struct(*first, *[c for c in TRIP_COLUMNS if c not in first and c != "trip_id"]))
    chosen = timed.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(newest.alias("newest"))
    chosen = chosen.select("trip_id", "newest.*").select(*TRIP_COLUMNS)
    return chosen.unionByName(timed.where(F.col("trip_id").isNull()).select(*TRIP_COLUMNS))


def _bit_of(trip_id: Column, bits: int) -> tuple[Column, Column, Column]:
    """The row, the long in it and the bit in that which stand for a trip id."""
    at = F.xxhash64(trip_id).bitwiseAND(bits - 1)
    long = F.call_function("shiftright", at, F.lit(6))
    return F.call_function("shiftright", long, F.lit(9)), long.bitwiseAND(LONGS - 1).cast("int"), at.bitwiseAND(63).cast("int")


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose trip_id may be among ``ids``, and those whose trip_id is surely not, told without a shuffle.

    Every id sets one bit by its hash, and every task gets these bits.  However many ids
    there are, the bits take at most 16 MB; more ids only let more other rows pass.
    """
    bits = min(MOST_BITS, 1 << max(15, (BITS_PER_ID * ids.count()).bit_length()))
    row, long, bit = _bit_of(F.col("trip_id"), bits)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    longs = ids.where(F.col("trip_id").isNotNull()).groupBy(row.alias("row"), long.alias("long")).agg(F.bit_or(one).alias("set"))
    held = longs.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("long", "set"))).alias("longs"))
    every = F.transform(F.sequence(F.lit(0), F.lit(LONGS - 1)), lambda i: F.coalesce(F.try_element_at("longs", i), F.lit(0)))
    held = F.broadcast(held.select(F.col("row").alias("_row"), every.alias("_longs")))
    is_set = F.call_function("shiftright", F.get("_longs", long), bit).bitwiseAND(1) == 1
    return tuple(rows.join(held, (row == F.col("_row")) & is_set, how) for how in ("left_semi", "left_anti"))


def _stage_merge(spark: SparkSession, ws: Workspace, deliveries: DataFrame, staged: str) -> list[Hour]:
    """Write the new content of every hour that the merge changes; returns those hours."""
    latest_deliveries(deliveries).write.mode("overwrite").parquet(f"{staged}/deliveries")
    merged = with_partition_keys(spark.read.schema(TRIP_SCHEMA).parquet(f"{staged}/deliveries"))
    lake = read_lake(spark, ws.lake)

    same = F.lit(True)
    for c in TRIP_COLUMNS:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    # Most of the lake has no newer delivery and need not be dealt out by trip id.
    perhaps, _ = split_by_ids(lake, merged)
    found = perhaps.alias("old").join(merged.alias("new"), F.col("old.trip_id") == F.col("new.trip_id"))
    found = found.select("old.trip_id", "old.date", "old.hour", same.alias("same"))
    found.write.mode("overwrite").parquet(f"{staged}/replaced")
    found = spark.read.schema("trip_id STRING, date STRING, hour STRING, same BOOLEAN").parquet(f"{staged}/replaced")

    # A trip that the lake already holds once, exactly as delivered, changes nothing.
    known = found.groupBy("trip_id").agg(F.count(F.lit(1)).alias("rows"), F.every("same").alias("same"))
    known = known.where((F.col("rows") == 1) & F.col("same")).select("trip_id")
    new_rows = merged.join(known, "trip_id", "left_anti")
    replaced = found.join(known, "trip_id", "left_anti")
    hours = _hours_of(new_rows.select(*PARTITION_COLUMNS).unionByName(replaced.select(*PARTITION_COLUMNS)))

    perhaps, others = split_by_ids(_in_hours(lake, hours), merged)
    kept = perhaps.join(replaced.select("trip_id").distinct(), "trip_id", "left_anti")
    content = others.select(*TRIP_COLUMNS).unionByName(kept.select(*TRIP_COLUMNS)).unionByName(new_rows.select(*TRIP_COLUMNS))
    content.write.mode("overwrite").parquet(f"{staged}/content")
    return hours


def _read_log(spark: SparkSession, log: str) -> list:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise


def _log(spark: SparkSession, log: str, hours: list[Hour], finished: bool) -> None:
    spark.createDataFrame([(hours, finished)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def upsert_trips(spark: SparkSession, ws: Workspace, deliveries: DataFrame, merge_id: str) -> list[Hour]:
    """Merge ``deliveries`` (ten trip columns and received_at) into the lake by trip id.

    The latest delivery of a trip replaces all lake rows with its id, whatever their hour;
    rows without an id are added.  Only hours that gain or lose rows are rewritten, and
    they are returned.

    ``merge_id`` names the batch.  The new content is staged under it before the lake
    changes, so a merge that stopped midway is finished from there by calling it again,
    and a finished one is not repeated: rows without an id never come in twice.
    """
    staged = f"{ws.root}/merges/{merge_id}"
    entries = _read_log(spark, f"{staged}/log")
    if entries:
        hours = [(h["date"], h["hour"]) for h in entries[0]["hours"]]
    else:
        hours = _stage_merge(spark, ws, deliveries, staged)
        _log(spark, f"{staged}/log", hours, finished=False)
    if not any(e["finished"] for e in entries):
        replace_hours(spark, ws, hours, spark.read.schema(TRIP_SCHEMA).parquet(f"{staged}/content"))
        _log(spark, f"{staged}/log", hours, finished=True)
    return hours


# Undoing a load ------------------------------------------------------------------


def load_days_undoably(spark: SparkSession, source: DataFrame, ws: Workspace, days: Sequence[_dt.date | str]) -> LoadResult:
    """Load ``days`` as :func:`load_days` does, first setting aside the hours that the load replaces."""

    def set_aside(result: LoadResult) -> None:
        hours = sorted(result.hour_counts)
        kept = f"{ws.root}/replaced/{result.load_id}"
        _in_hours(read_lake(spark, ws.lake), hours).select(*TRIP_COLUMNS).write.parquet(f"{kept}/content")
        _log(spark, f"{kept}/log", hours, finished=False)

    return load_days(spark, source, ws, days, before_write=set_aside)


def undo_load(spark: SparkSession, ws: Workspace, load_id: str) -> list[Hour]:
    """Give every hour that a load replaced its earlier rows back, and remove the hours that it added.

    The rows come from what the load set aside, not from the source.  The load's ledger
    rows stop counting, so days that only it loaded are missing again.  Undo the latest
    load first: an hour that a later load replaced as well would lose that load's rows.
    """
    kept = f"{ws.root}/replaced/{load_id}"
    entries = _read_log(spark, f"{kept}/log")
    if not entries:
        raise ValueError(f"load {load_id} set nothing aside and cannot be undone")
    hours = [(h["date"], h["hour"]) for h in entries[0]["hours"]]
    replace_hours(spark, ws, hours, spark.read.schema(TRIP_SCHEMA).parquet(f"{kept}/content"))
    undo_in_ledger(spark, ws.ledger, load_id)
    return hours


# Repairing from the source --------------------------------------------------------


def _row_hash(salt: int) -> Column:
    """A hash of all ten columns; the NULL columns are hashed as a mask, as NULLs alone leave no trace."""
    nulls = [F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(TRIP_COLUMNS)]
    return F.xxhash64(F.lit(salt), sum(nulls[1:], nulls[0]), *TRIP_COLUMNS)


def hour_fingerprints(rows: DataFrame) -> DataFrame:
    """(date, hour, row_count, print1, print2): equal for equal multisets of rows in any order.

    ``rows`` has the ten trip columns, date and hour.  Row hashes are added up, not
    combined by XOR, so a row that is there twice counts twice; two sums of 64-bit hashes
    make chance agreement as good as impossible.
    """
    total = [F.sum(_row_hash(salt).cast("decimal(20,0)")).alias(f"print{salt}") for salt in (1, 2)]
    return rows.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"), *total)


def damaged_hours(lake_rows: DataFrame, source: DataFrame) -> DataFrame:
    """(date, hour, rows_before, rows_after) for hours in which lake and source hold different rows."""
    ours = hour_fingerprints(lake_rows).alias("ours")
    theirs = hour_fingerprints(with_partition_keys(source)).alias("theirs")
    differs = F.lit(False)
    for c in ("row_count", "print1", "print2"):
        differs = differs | ~F.col(f"ours.{c}").eqNullSafe(F.col(f"theirs.{c}"))
    rows = [F.coalesce(f"{side}.row_count", F.lit(0)) for side in ("ours", "theirs")]
    return (
        ours.join(theirs, PARTITION_COLUMNS, "full_outer")
        .where(differs)
        .select(*PARTITION_COLUMNS, rows[0].alias("rows_before"), rows[1].alias("rows_after"))
    )


def repair_from_source(spark: SparkSession, ws: Workspace, source: DataFrame) -> DataFrame:
    """Make every hour of the lake hold exactly its source rows again; returns the hours that didn't.

    Both sides are read once and compared by one row per hour.  Only damaged hours are
    read again and rewritten; an hour that the source no longer has is removed.  The
    report is stored before the lake changes.  An interrupted repair is resumed by
    repairing again, which finds what is still damaged.
    """
    report = f"{ws.root}/repairs/{uuid.uuid4().hex}"
    damaged_hours(read_lake(spark, ws.lake), source).write.parquet(report)
    damaged = spark.read.schema(DAMAGE_SCHEMA).parquet(report)
    hours = _hours_of(damaged)
    if hours:
        window = extract_days(source.select(*TRIP_COLUMNS), hours[0][0], hours[-1][0])
        replace_hours(spark, ws, hours, _in_hours(with_partition_keys(window), hours))
    return damaged
