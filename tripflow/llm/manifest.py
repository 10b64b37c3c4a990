"""A hash tree over a dataset, with a proof for every row.

Each row's columns are hashed to a leaf.  Within a group (a source, say) the leaves
ascend by key, and every ``FAN`` consecutive nodes are hashed to one parent until
one node is left, the group's subroot.  The subroots, in the groups' order, form a
tree of the same kind, whose last node is the root.  Whoever knows the root can
check one row by its proof, the siblings on its way up, without the other rows.

The tree is built by windows.  At height h the node of ``FAN**h`` leaves sits in
the row of its first leaf, so lag and lead columns at offsets of ``FAN**h`` rows hold
its siblings; the slot in its run says which of them count, and the run's first row
hashes the parent.  A window covers a block of ``BLOCK`` rows, not a group, and the
blocks' top nodes are the rows of the next pass, so no group lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import number_in_order, sent_if_small, stored

FAN = 3
HEIGHTS = 7  # levels built within one block
BLOCK = FAN**HEIGHTS

# The most block tops sent to every task with their steps, which take up to 2 kB each.
SENT_TOPS = 10_000

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """One row's leaf: each value as ``<bytes>:<text>``, or ``-`` for null, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return digest(
        *[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    )


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to with these siblings."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(steps: Column) -> Column:
    """One hash over all siblings, from the leaf's own up to those below the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _climb_block(rows: DataFrame) -> DataFrame:
    """Add ``top`` and ``steps`` to rows (tree, place, n, node): the way from each node to its block's top.

    ``place`` counts from 0 among the ``n`` nodes of a tree.
    """
    rows = rows.withColumn("block", F.floor(F.col("place") / BLOCK))
    block = Window.partitionBy("tree", "block").orderBy("place")
    none = F.lit("")
    levels = []
    for height in range(HEIGHTS):
        width = FAN**height
        index = F.col("place") / width  # whole in rows that hold a node of this height
        slot = F.pmod(F.floor(index), F.lit(FAN))
        grows = (F.col("n") > width) & (F.pmod("place", F.lit(width)) == 0)
        # Beyond a run's end there is no row to lead to, so the last run is short by itself.
        left = [F.when(slot >= k, F.lag("node", k * width).over(block)) for k in range(FAN - 1, 0, -1)]
        right = [F.when(slot + k < FAN, F.lead("node", k * width).over(block)) for k in range(1, FAN)]
        joined = [F.concat(*[F.coalesce(c, none) for c in side]) for side in (left, right)]
        level = f"level{height}"
        siblings = F.struct(joined[0].alias("left"), joined[1].alias("right"))
        rows = rows.withColumn(level, F.when(grows, siblings))
        parent = digest(F.col(f"{level}.left"), F.col("node"), F.col(f"{level}.right"))
        rows = rows.withColumn(
            "node", F.when(F.col("n") <= width, F.col("node")).when(grows & (slot == 0), parent)
        )
        levels.append(level)
    # A leaf's ancestor at any height is the last node of that height at or before it.
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    steps = F.array_compact(F.array(*[F.last(level, ignorenulls=True).over(so_far) for level in levels]))
    top = F.first("node").over(block.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumns({"steps": steps, "top": top}).drop("node", *levels)


def climb(nodes: DataFrame, name: str) -> DataFrame:
    """``nodes`` (tree, place, n, node, ...) with each tree's ``root`` and the ``steps`` from the node to it.

    ``nodes`` must be stored.  A tree of one node is its own root, with no steps.
    """
    own = nodes.withColumn("kept", F.col("node"))
    climbed = _climb_block(own).withColumnRenamed("kept", "node")
    if nodes.where(F.col("n") > BLOCK).isEmpty():
        return climbed.withColumnRenamed("top", "root").drop("block")
    tops = climbed.where(F.pmod("place", F.lit(BLOCK)) == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("node")
    )
    above = climb(stored(tops, name), name).select(
        "tree", F.col("place").alias("block"), F.col("steps").alias("above"), "root"
    )
    joined = climbed.join(sent_if_small(above, SENT_TOPS), ["tree", "block"])
    return joined.withColumn("steps", F.concat("steps", "above")).drop("block", "top", "above")


def dataset_manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = LEAF_COLUMNS,
    group: str = "source",
    key: str = "doc_id",
    received: dict[str, str] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``leaf``, ``steps``, ``subroot``, ``root``.

    ``steps`` holds the siblings (left, right) from the leaf up to the root.  With
    ``received``, which names for some columns another column holding the value as a
    reader received it, two more columns say what becomes of the received row:
    ``folded_root``, the root that it leads to, and ``verified``, whether that is the root.

    Null keys and the null group come first.  Rows with equal keys follow their leaves,
    so repeated rows change places without effect.  An empty table has no rows and no
    root.  Other columns of ``docs`` take no part, whatever their names.
    """
    copy = [F.col((received or {}).get(c, c)) for c in columns]
    leaf = leaf_digest(*[F.col(c) for c in columns])
    hashed = docs.select(
        F.col(group).cast("string").alias("source"), F.col(key).alias("key"), leaf.alias("node"),
        (leaf_digest(*copy) if received else F.lit(None).cast("string")).alias("copy"),
    )
    # Stored first, as dealing out by ranges reads its rows twice.
    placed = number_in_order(stored(hashed, "hashed-rows"), ["source"], ["key", "node"], "place", "leaves")
    sizes = stored(placed.groupBy("source").agg(F.count(F.lit(1)).alias("n")), "group-sizes")
    trees = stored(number_in_order(sizes, [], ["source"], "tree", "groups"), "trees")
    tree_of = sent_if_small(trees.withColumnRenamed("source", "_source"))
    leaves = placed.join(tree_of, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    grown = climb(stored(leaves, "placed-leaves"), "block-tops")

    groups = trees.count()
    subroots = grown.where(F.col("place") == 0).select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(groups).alias("n"), F.col("root").alias("node")
    )
    above = climb(stored(subroots, "subroots"), "subroot-tops").select(
        F.col("place").alias("tree"), F.col("steps").alias("above"), F.col("root").alias("whole")
    )
    rows = grown.join(sent_if_small(above, SENT_TOPS), "tree").select(
        F.col("key").alias(key),
        F.col("node").alias("leaf"),
        F.concat("steps", "above").alias("steps"),
        F.col("root").alias("subroot"),
        F.col("whole").alias("root"),
        "copy",
    )
    if not received:
        return rows.drop("copy")
    rows = rows.withColumn("folded_root", folded(F.col("copy"), F.col("steps"))).drop("copy")
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
