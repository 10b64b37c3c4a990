"""Documents into a few shards of near-equal size, equal texts kept together.

Groups are placed by best-fit decreasing: from the largest to the smallest,
each goes to the fullest shard that still has room.  The capacity is the
smallest for which the wanted number of shards suffices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tables import number_within, stored

# Groups above this part of all bytes are placed one by one, so there are at most
# as many of them.  Smaller ones are first gathered into as many parcels.
PARCELS = 4096


class _Node:
    __slots__ = ("key", "left", "right", "height")

    def __init__(self, key):
        self.key, self.left, self.right, self.height = key, None, None, 1


def _height(node) -> int:
    return node.height if node else 0


def _rotate(node, side: str, other: str):
    top = getattr(node, other)
    setattr(node, other, getattr(top, side))
    setattr(top, side, node)
    for x in (node, top):
        x.height = 1 + max(_height(x.left), _height(x.right))
    return top


def _balanced(node):
    node.height = 1 + max(_height(node.left), _height(node.right))
    for side, other in (("left", "right"), ("right", "left")):
        deep = getattr(node, other)
        if _height(deep) > _height(getattr(node, side)) + 1:
            if _height(getattr(deep, side)) > _height(getattr(deep, other)):
                setattr(node, other, _rotate(deep, other, side))
            return _rotate(node, side, other)
    return node


def _insert(node, key):
    if node is None:
        return _Node(key)
    side = "left" if key < node.key else "right"
    setattr(node, side, _insert(getattr(node, side), key))
    return _balanced(node)


def _remove(node, key):
    if key == node.key:
        if node.left is None or node.right is None:
            return node.left or node.right
        heir = node.right
        while heir.left:
            heir = heir.left
        node.key, key = heir.key, heir.key
        node.right = _remove(node.right, key)
    else:
        side = "left" if key < node.key else "right"
        setattr(node, side, _remove(getattr(node, side), key))
    return _balanced(node)


def _tightest(node, size: int):
    """The smallest (room, bin) whose room is at least ``size``."""
    found = None
    while node:
        if node.key[0] >= size:
            found, node = node.key, node.left
        else:
            node = node.right
    return found


def best_fit_decreasing(sizes: Sequence[int], capacity: int, most: int | None = None) -> list[int] | None:
    """The bin of each size, opening a bin only when none has room.

    The bins' free room is kept in a height-balanced search tree.  Returns None
    as soon as more than ``most`` bins would be needed; a size above the
    capacity raises ValueError.
    """
    if sizes and max(sizes) > capacity:
        raise ValueError("a group is larger than a shard")
    bins, opened, tree = [0] * len(sizes), 0, None
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        place = _tightest(tree, sizes[i])
        if place is None:
            if most is not None and opened == most:
                return None
            place, opened = (capacity, opened), opened + 1
        else:
            tree = _remove(tree, place)
        tree = _insert(tree, (place[0] - sizes[i], place[1]))
        bins[i] = place[1]
    return bins


def fewest_bytes_per_shard(sizes: Sequence[int], shards: int) -> list[int]:
    """Bins for at most ``shards`` bins, under the smallest capacity found by bisection."""
    if not sizes:
        return []
    low, high = max(max(sizes), -(-sum(sizes) // shards)), max(sizes) + -(-sum(sizes) // shards)
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(sizes, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return best_fit_decreasing(sizes, low)


def balanced_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """Bins of near-equal load: a size above an equal share of what is left gets a bin of its own."""
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    left, alone = sum(sizes), 0
    while alone < min(len(order), shards - 1) and sizes[order[alone]] * (shards - alone) > left:
        left -= sizes[order[alone]]
        alone += 1
    bins = [0] * len(sizes)
    for place, i in enumerate(order[:alone]):
        bins[i] = place
    rest = order[alone:]
    for i, place in zip(rest, fewest_bytes_per_shard([sizes[i] for i in rest], shards - alone), strict=True):
        bins[i] = alone + place
    return bins


def assign_shards(spark: SparkSession, groups: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """Place ``groups`` (group_id long, bytes long).

    Returns two small tables, both of at most ``PARCELS`` rows: the shard of
    each large group (group_id, shard) and of each parcel of the others
    (parcel, shard), the parcel being group_id modulo ``PARCELS``.
    """
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    is_large = F.col("bytes") * PARCELS > total
    large = groups.where(is_large).select("group_id", "bytes").collect()
    parcels = (
        groups.where(~is_large)
        .groupBy(F.pmod("group_id", F.lit(PARCELS)).alias("parcel"))
        .agg(F.sum("bytes").alias("bytes"))
        .collect()
    )
    units = sorted([(r["bytes"], 0, r["group_id"]) for r in large] + [(r["bytes"], 1, r["parcel"]) for r in parcels])
    placed = list(zip(units, balanced_shards([u[0] for u in units], shards), strict=True))
    return (
        spark.createDataFrame([(u[2], b) for u, b in placed if u[1] == 0], "group_id long, shard int"),
        spark.createDataFrame([(u[2], b) for u, b in placed if u[1] == 1], "parcel long, shard int"),
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus one; a null text has no bytes and
    counts as an equal of the empty one.  Repeated rows are separate documents
    of one group.  ``slot`` numbers a shard's documents from 0 without gaps.  A
    group larger than an equal share has a shard to itself, and the others share the rest equally.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group_id"),
            F.monotonically_increasing_id().alias("row_id"),
        ),
        "shard-sizes",
    )
    groups = rows.groupBy("group_id").agg(F.sum("size").alias("bytes"))
    large, parcels = assign_shards(docs.sparkSession, groups, shards)
    placed = (
        rows.join(F.broadcast(large.withColumnRenamed("shard", "own")), "group_id", "left")
        .withColumn("parcel", F.pmod("group_id", F.lit(PARCELS)))
        .join(F.broadcast(parcels), "parcel", "left")
        .select("doc_id", "size", "text_crc32", "row_id", F.coalesce("own", "shard").alias("shard"))
    )
    return number_within(placed, ["shard"], "row_id", "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
