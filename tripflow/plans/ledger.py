"""The load ledger and the run log.

The ledger records every day a load finished, zero-row days included, as
``(day DATE, row_count BIGINT, load_id STRING, loaded_at TIMESTAMP)`` Parquet
rows appended after the lake write commits.  A load that is taken back gets one more
row, marked ``undone``, after which none of its rows count.  Catch-up looks at the ledger and at the run log of
the scheduler (``scheduled_runs``), never at the lake's contents, so a day
with no trips still counts as done.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import as_date, target_day
from tripflow.schema import LEDGER_SCHEMA


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger rows of all loads but undone ones; a ledger that was never written reads as empty."""
    try:
        rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        return rows.join(rows.where("undone").select("load_id"), "load_id", "left_anti").select(*rows.columns)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def append_ledger(spark: SparkSession, ledger: str, counts: Iterable[tuple[_dt.date, int]], load_id: str) -> None:
    """Append one row per loaded day; called only after the lake write committed."""
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [(as_date(d), int(n), load_id, now, False) for d, n in counts]
    if rows:
        spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger)


def undo_in_ledger(spark: SparkSession, ledger: str, load_id: str) -> None:
    """Take a load's rows out of the account of loaded days."""
    now = _dt.datetime.now(_dt.timezone.utc)
    row = spark.createDataFrame([(None, None, load_id, now, True)], LEDGER_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(ledger)


def compare_with_lake(ledger_rows: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """(day, ledger_rows, lake_rows, difference) for every day in the ledger.

    A day's latest ledger row counts.  A positive difference is what earlier loads left in
    hours that the latest one didn't replace; a negative one means that rows were lost.
    """
    latest = ledger_rows.groupBy("day").agg(F.max_by("row_count", "loaded_at").alias("ledger_rows"))
    held = lake_rows.groupBy(F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias("lake_rows"))
    lake = F.coalesce("lake_rows", F.lit(0))
    return latest.join(held, "day", "left").select(
        "day", "ledger_rows", lake.alias("lake_rows"), (lake - F.col("ledger_rows")).alias("difference")
    )

def ledger_rows(spark: SparkSession, ledger: str, load_id: str) -> DataFrame:
    """The (day, row_count) rows one load recorded, ascending by day."""
    return (
        read_ledger(spark, ledger)
        .where(F.col("load_id") == load_id)
        .select("day", "row_count")
        .orderBy("day")
    )


def successful_days(run_log: DataFrame, zone: str = "Asia/Taipei", lag_days: int = 1) -> DataFrame:
    """Target days having at least one run in state exactly 'success'."""
    return (
        run_log.where(F.col("state") == "success")
        .select(target_day("logical_time", zone, lag_days).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )


def day_range(spark: SparkSession, first: str | _dt.date, last: str | _dt.date) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive; none when first > last."""
    first_d, last_d = as_date(first), as_date(last)
    n = max((last_d - first_d).days + 1, 0)
    return spark.range(n).select(F.date_add(F.lit(first_d), F.col("id").cast("int")).alias("day"))


def missing_days(
    spark: SparkSession,
    first: str | _dt.date,
    last: str | _dt.date,
    run_log: DataFrame | None = None,
    ledger: DataFrame | None = None,
    zone: str = "Asia/Taipei",
    lag_days: int = 1,
) -> DataFrame:
    """Days in the range with neither a successful run nor a ledger row."""
    done = spark.createDataFrame([], "day DATE")
    if run_log is not None:
        done = done.unionByName(successful_days(run_log, zone, lag_days))
    if ledger is not None:
        done = done.unionByName(ledger.select("day"))
    return day_range(spark, first, last).join(done, "day", "left_anti").orderBy("day")
