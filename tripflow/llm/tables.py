"""Helpers for tables that are written once and read several times."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import new_workspace

# A numbering slice is one sort in one task; at a million rows it stays small.
ROWS_PER_SLICE = 1_000_000
LEAST_SLICES = 64
# The most rows of a narrow table that are sent to every task; at 100 bytes each, 50 MB.
BROADCAST_ROWS = 500_000

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and values such as generated row ids stay the same for every later reader.
    What was shuffled for it is not needed again and is removed from the executors' disks.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def wrapped(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, text, rest), so that columns added to it clash with none of its own."""
    rest = F.struct(F.lit(None).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", rest.alias("rest"))


def unwrapped(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The original ``columns`` of a wrapped table."""
    return docs.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in columns])


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` wrote in this run and that nothing will read again."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def number_within(rows: DataFrame, keys: list[str], row_id: str, name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each group of ``keys``.

    ``rows`` must be stored and carry a unique ``row_id``.  No group is brought
    to one task: rows are numbered inside slices of a group, and the slices'
    counts, summed in order, give each slice its first number.
    """
    slices = LEAST_SLICES + rows.count() // ROWS_PER_SLICE
    cut = rows.withColumn("_slice", F.pmod(F.col(row_id), F.lit(slices)))
    group = [*keys, "_slice"]
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        cut.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    )
    inside = F.row_number().over(Window.partitionBy(*group).orderBy(row_id))
    return (
        cut.withColumn("_inside", inside - 1)
        .join(firsts, group)
        .withColumn(name, F.col("_first") + F.col("_inside"))
        .drop("_slice", "_inside", "_first")
    )


def sent_if_small(narrow: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A stored, narrow table marked for broadcast if its row count allows; else it is joined by shuffle."""
    return F.broadcast(narrow) if narrow.count() <= most else narrow


def pairs_across(nodes: DataFrame, key: str, parts: DataFrame, fits: Column) -> DataFrame:
    """Distinct stored pairs (a, b), a < b, of nodes that meet in a ``key`` but lie in different components.

    ``nodes`` has (key, node, room) and columns that ``fits`` reads as a_... and b_...;
    ``parts`` has (node, component), and a node without a component is its own.  Two
    nodes pair only if their ``room`` adds up to 0 or more and ``fits`` holds, which is
    symmetric.  Keys whose nodes all belong together, however many, produce nothing.
    """
    placed = nodes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spread = placed.groupBy(key).agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.max("room").alias("most")
    )
    mixed = placed.join(spread.where(F.col("low") < F.col("high")).select(key, "most"), key)
    # A node without room for the roomiest one of its key pairs with none.
    mixed = stored(mixed.where(F.col("room") + F.col("most") >= 0).drop("most"), "mixed-keys")
    inside = mixed.groupBy(key, "component").agg(F.count(F.lit(1)).alias("n"), F.max("room").alias("most"))
    a, b = (inside.select(*[F.col(c).alias(f"{side}_{c}") for c in inside.columns]) for side in "ab")
    members_a, members_b = (mixed.select(*[F.col(c).alias(f"{side}_{c}") for c in mixed.columns]) for side in "ab")
    # The smaller component is a, so that its few members look for partners among the many.
    smaller = F.struct("a_n", "a_component") < F.struct("b_n", "b_component")
    pairs = a.join(b, (F.col(f"a_{key}") == F.col(f"b_{key}")) & smaller & (F.col("a_most") + F.col("b_most") >= 0))
    pairs = pairs.select(f"a_{key}", "a_component", "b_component", "b_most").join(members_a, [f"a_{key}", "a_component"])
    pairs = pairs.where(F.col("a_room") + F.col("b_most") >= 0).withColumnRenamed("b_component", "other")
    met = (F.col(f"a_{key}") == F.col(f"b_{key}")) & (F.col("other") == F.col("b_component"))
    found = pairs.join(members_b, met & (F.col("a_room") + F.col("b_room") >= 0) & fits)
    found = found.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()
    result = stored(found, "pairs-across")
    discard(mixed)
    return result


def number_in_order(rows: DataFrame, keys: list[str], order: list[str], number: str, name: str) -> DataFrame:
    """``rows`` stored with ``number``: their gapless place from 0 in ``order`` (nulls first) within ``keys``.

    Rows are dealt out by ranges of keys and order, so a group of any size lies in
    consecutive ranges.  The ranges' counts, summed in order, give each its first number.
    """
    span = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    dealt = stored(rows.repartitionByRange(*span).withColumn("_range", F.spark_partition_id()), name)
    group = [*keys, "_range"]
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    firsts = firsts.select(
        *[F.col(c).alias(f"_{c}") for c in group], F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")
    )
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    inside = F.row_number().over(Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    return (
        dealt.withColumn("_inside", inside - 1)
        .join(sent_if_small(firsts), same)
        .withColumn(number, F.col("_first") + F.col("_inside"))
        .select(*rows.columns, number)
    )
