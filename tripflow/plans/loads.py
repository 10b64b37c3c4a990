"""Side-effecting load jobs: daily load, range load, backfill, late-row reload,
quarantine of untimed rows and lake compaction.

Every load follows the same plan, whatever the number of days:

1. one narrow pass over the source window (only ``start_time`` is read)
   counts rows per (date, hour) -- at most 24 rows per day reach the driver;
2. if the window holds rows, one job writes them with dynamic partition
   overwrite, replacing only the hours present;
3. after the write commits, one ledger row per day is appended, zero-row
   days included;
4. the lake is published, registering only the hours written.

A multi-day backfill is therefore a single scan and a single write job, not a
loop of daily jobs.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import as_date, date_key, hour_key, target_day, target_day_of, utc_date
from tripflow.plans.ledger import append_ledger, missing_days, read_ledger
from tripflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.sources.catalog import declare_columns, publish
from tripflow.sources.lake import hour_sizes, read_lake, write_hourly, write_in_buckets
from tripflow.sources.tables import extract_days


@dataclass
class Workspace:
    """Folders and catalog names of one lake deployment."""

    root: str
    database: str = "tripflow"
    table_name: str = "trips"

    @property
    def lake(self) -> str:
        return f"{self.root}/lake"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"

    @property
    def database_location(self) -> str:
        return f"{self.root}/catalog/{self.database}.db"

    @property
    def table(self) -> str:
        return f"{self.database}.{self.table_name}"


@dataclass
class LoadResult:
    """What one load did: its id, the days it covered and rows per hour written."""

    load_id: str
    days: list[_dt.date]
    hour_counts: dict[tuple[str, str], int] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(self.hour_counts.values())

    def day_counts(self) -> list[tuple[_dt.date, int]]:
        per_day = {d: 0 for d in self.days}
        for (date_text, _), n in self.hour_counts.items():
            day = _dt.date.fromisoformat(date_text)
            per_day[day] = per_day.get(day, 0) + n
        return sorted(per_day.items())


def _window(source: DataFrame, days: Sequence[_dt.date]) -> DataFrame:
    """Source rows starting on any of ``days``: a pushed-down range plus a day set."""
    batch = extract_days(source, min(days), max(days))
    span = (max(days) - min(days)).days + 1
    if span != len(set(days)):
        batch = batch.where(utc_date("start_time").isin(sorted(set(days))))
    return batch


def load_days(
    spark: SparkSession,
    source: DataFrame,
    ws: Workspace,
    days: Sequence[_dt.date | str],
    extra_rows: DataFrame | None = None,
    publish_table: bool = True,
    before_write: Callable[[LoadResult], None] | None = None,
) -> LoadResult:
    """Load the trips of ``days`` (UTC, half-open) into the lake in one job.

    ``extra_rows`` (ten trip columns) are added to the same days' folders,
    which is how late-arriving rows are merged into a reload.
    ``before_write`` is told which hours are about to be replaced.
    """
    day_list = sorted({as_date(d) for d in days})
    load_id = uuid.uuid4().hex
    if not day_list:
        return LoadResult(load_id, [])
    batch = _window(source.select(*TRIP_COLUMNS), day_list)
    if extra_rows is not None:
        batch = batch.unionByName(_window(extra_rows.select(*TRIP_COLUMNS), day_list))
    hour_rows = (
        batch.groupBy(date_key("start_time").alias("date"), hour_key("start_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    result = LoadResult(load_id, day_list, {(r["date"], r["hour"]): r["n"] for r in hour_rows})
    if before_write is not None:
        before_write(result)
    if result.rows > 0:
        write_hourly(batch, ws.lake, sizes=result.hour_counts)
    if publish_table:
        publish(
            spark, ws.table, ws.lake, sorted(result.hour_counts), ws.database_location, known_nonempty=result.rows > 0
        )
    # The ledger comes last: a day stopped before this is loaded and published again.
    append_ledger(spark, ws.ledger, result.day_counts(), load_id)
    return result


def daily_load(
    spark: SparkSession,
    source: DataFrame,
    ws: Workspace,
    logical_time: _dt.datetime,
    zone: str = "Asia/Taipei",
    lag_days: int = 1,
) -> LoadResult:
    """Load the target day of a run with logical time ``logical_time`` and publish."""
    return load_days(spark, source, ws, [target_day_of(logical_time, zone, lag_days)])


def load_range(
    spark: SparkSession, source: DataFrame, ws: Workspace, first: str | _dt.date, last: str | _dt.date
) -> LoadResult:
    """Load every day from ``first`` to ``last`` inclusive in one job."""
    first_d, last_d = as_date(first), as_date(last)
    days = [first_d + _dt.timedelta(days=i) for i in range((last_d - first_d).days + 1)]
    return load_days(spark, source, ws, days)


def backfill(
    spark: SparkSession,
    source: DataFrame,
    ws: Workspace,
    first: str | _dt.date,
    last: str | _dt.date,
    run_log: DataFrame | None = None,
    zone: str = "Asia/Taipei",
    lag_days: int = 1,
) -> LoadResult:
    """Load, in one job, every day in the range without a successful run or ledger row."""
    todo = missing_days(spark, first, last, run_log, read_ledger(spark, ws.ledger), zone, lag_days)
    days = [r["day"] for r in todo.collect()]
    return load_days(spark, source, ws, days)


def late_row_days(
    late: DataFrame, run_log: DataFrame, zone: str = "Asia/Taipei", lag_days: int = 1
) -> DataFrame:
    """(day, late_rows, loaded_at) for loaded days that rows received after the load changed."""
    loaded = (
        run_log.where(F.col("state") == "success")
        .groupBy(target_day("logical_time", zone, lag_days).alias("day"))
        .agg(F.max("ended_at").alias("loaded_at"))
        .where(F.col("loaded_at").isNotNull())
    )
    timed = late.where(F.col("start_time").isNotNull()).withColumn("day", utc_date("start_time"))
    return (
        timed.join(loaded, "day")
        .where(F.col("received_at") > F.col("loaded_at"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("loaded_at").alias("loaded_at"))
    )


def reload_days_with_late_rows(
    spark: SparkSession,
    source: DataFrame,
    late: DataFrame,
    run_log: DataFrame,
    ws: Workspace,
    zone: str = "Asia/Taipei",
    lag_days: int = 1,
) -> tuple[DataFrame, LoadResult]:
    """Reload the days that late rows changed: their hours are rewritten from
    the source plus every late row of that day.  Returns the affected days and
    the load result."""
    affected = late_row_days(late, run_log, zone, lag_days).orderBy("day")
    days = [r["day"] for r in affected.select("day").collect()]
    result = load_days(spark, source, ws, days, extra_rows=late)
    return affected, result


def quarantine_untimed(spark: SparkSession, source: DataFrame, ws: Workspace) -> DataFrame:
    """Set aside rows without a start time, write the rest to the lake.

    The set-aside rows of each run go to their own folder
    ``<quarantine>/load_id=<id>``; the function returns them read back.
    """
    rows = source.select(*TRIP_COLUMNS)
    folder = f"{ws.quarantine}/load_id={uuid.uuid4().hex}"
    rows.where(F.col("start_time").isNull()).write.parquet(folder)
    write_hourly(rows.where(F.col("start_time").isNotNull()), ws.lake)
    return spark.read.schema(TRIP_SCHEMA).parquet(folder)


# Rows per output file targeted by compaction.
COMPACT_ROWS_PER_FILE = 1_000_000


def compact(
    spark: SparkSession,
    ws: Workspace,
    first: str | _dt.date | None = None,
    last: str | _dt.date | None = None,
) -> None:
    """Rewrite every (date, hour) folder of the range into few large files.

    The rows are first checkpointed to the shared checkpoint folder, which
    cuts the plan's dependency on the files being replaced.  Each folder is
    split into ``max(1, rows // 1,000,000)`` hash buckets, one file each, so a
    hot hour is written by several tasks while a quiet hour becomes one file;
    folders are never merged or split across dates or hours.
    """
    rows = read_lake(spark, ws.lake, first, last).select(*TRIP_COLUMNS).checkpoint(eager=True)
    sizes = hour_sizes(rows)
    buckets = {key: max(1, n // COMPACT_ROWS_PER_FILE) for key, n in sizes.items()}
    write_in_buckets(rows, ws.lake, buckets, sum(sizes.values()))
    publish(spark, ws.table, ws.lake, database_location=ws.database_location)


def append_with_new_columns(spark: SparkSession, ws: Workspace, rows: DataFrame) -> None:
    """Append trips to the published lake with every column they have, also those it did not have before.

    New columns are declared first, which changes no file, then the rows are added
    beside the present ones, and hours that are new are registered.  Known columns keep
    their types.  Rows without a start time are left out.
    """
    further = declare_columns(spark, ws.table, rows)
    types = {f.name: f.dataType for f in spark.table(ws.table).schema.fields}
    typed = rows.select(*[F.col(f"`{name}`").cast(types[name]).alias(name) for name in [*TRIP_COLUMNS, *further]])
    sizes = hour_sizes(typed)
    write_hourly(typed, ws.lake, mode="append", sizes=sizes, further=further)
    publish(spark, ws.table, ws.lake, sorted(sizes), ws.database_location)
