"""Publishing the lake as an external catalog table.

The table owns no data: it declares the ten trip columns plus the string
partition columns ``date`` and ``hour`` over the lake folder.  Publishing is
idempotent:

* no ``.parquet`` file under the lake (or no folder at all): nothing is
  created, no error;
* table missing, or its location or columns differ: (re)create it and
  recover all partitions from the folder tree (columns that
  :func:`declare_columns` added are no difference);
* table unchanged: register only the given new partitions (or recover them
  all when none are given) and refresh cached file listings.

Dropping and recreating is only done for an *external* table, whose files
survive the drop; a managed table under the same name is refused.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.schema import LAKE_SCHEMA, PARTITION_COLUMNS, TRIP_SCHEMA, trip_ddl
from tripflow.sources.lake import has_data_files

# Partitions per ALTER TABLE ... ADD statement.
_ADD_BATCH = 500


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _norm_location(loc: str) -> str:
    loc = loc.rstrip("/")
    for prefix in ("file://", "file:"):
        if loc.startswith(prefix):
            return loc[len(prefix):]
    return loc


def table_details(spark: SparkSession, table: str) -> dict[str, str]:
    """Type and Location of a table from DESCRIBE TABLE EXTENDED."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {r["col_name"]: r["data_type"] for r in rows if r["col_name"] in ("Type", "Location")}


def further_columns(spark: SparkSession, table: str) -> list[str]:
    """Columns that the table declares after the ten of a trip and before its partition columns."""
    return spark.table(table).columns[len(TRIP_SCHEMA) : -len(PARTITION_COLUMNS)]


def declare_columns(spark: SparkSession, table: str, rows: DataFrame) -> list[str]:
    """Declare the columns that ``rows`` has and the table lacks; returns all further columns of ``rows``.

    Only the definition changes.  Rows in earlier files read NULL there.  Names are
    compared without case, as the catalog does.
    """
    known = {name.lower() for name in spark.table(table).columns}
    new = [f for f in rows.schema.fields if f.name.lower() not in known]
    if new:
        declared = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({declared})")
    given = {name.lower() for name in rows.columns}
    return [name for name in further_columns(spark, table) if name.lower() in given]


def _same_definition(spark: SparkSession, table: str, lake: str) -> bool:
    details = table_details(spark, table)
    if details.get("Type", "").upper() == "MANAGED":
        raise ValueError(f"{table} is a managed table; refusing to replace it and delete its files")
    same_place = _norm_location(details.get("Location", "")) == _norm_location(lake)
    added = further_columns(spark, table)
    fields = [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema.fields if f.name not in added]
    wanted = [(f.name, f.dataType.simpleString()) for f in LAKE_SCHEMA.fields]
    return same_place and fields == wanted


def _create(spark: SparkSession, table: str, lake: str) -> None:
    spark.sql(
        f"CREATE TABLE {table} ({trip_ddl()}, `date` STRING, `hour` STRING) "
        f"USING PARQUET PARTITIONED BY (`date`, `hour`) LOCATION {_quote(lake)}"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def add_partitions(spark: SparkSession, table: str, partitions: Iterable[Sequence[str]]) -> None:
    """Register (date, hour) partitions that are not yet in the catalog."""
    specs = [f"PARTITION (`date`={_quote(d)}, `hour`={_quote(h)})" for d, h in partitions]
    for i in range(0, len(specs), _ADD_BATCH):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(specs[i : i + _ADD_BATCH]))


def empty_partitions(spark: SparkSession, table: str, partitions: Iterable[Sequence[str]]) -> None:
    """Leave each (date, hour) without rows, folder or catalog entry.

    An hour is overwritten with no rows, which is how Spark itself gives up its files.
    """
    none = spark.createDataFrame([], TRIP_SCHEMA)
    for date, hour in partitions:
        spec = f"PARTITION (`date`={_quote(date)}, `hour`={_quote(hour)})"
        spark.sql(f"INSERT OVERWRITE {table} {spec} SELECT * FROM {{none}}", none=none)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {spec}")


def publish(
    spark: SparkSession,
    table: str,
    lake: str,
    partitions: Iterable[Sequence[str]] | None = None,
    database_location: str | None = None,
    known_nonempty: bool = False,
) -> bool:
    """Publish ``lake`` as ``database.table``; returns False when the lake is empty.

    ``partitions`` lists the (date, hour) folders a load just wrote; when the
    table already exists unchanged only those are registered, so a daily
    load does not relist a lake of thousands of folders.  ``known_nonempty``
    skips the check for data files when the caller has just written some.
    """
    if not known_nonempty and not has_data_files(spark, lake):
        return False
    if "." in table:
        database = table.split(".")[0]
        where = f" LOCATION {_quote(database_location)}" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    if not spark.catalog.tableExists(table):
        _create(spark, table, lake)
    elif not _same_definition(spark, table, lake):
        spark.sql(f"DROP TABLE {table}")
        _create(spark, table, lake)
    elif partitions is not None:
        add_partitions(spark, table, partitions)
    else:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {table}")
    return True
