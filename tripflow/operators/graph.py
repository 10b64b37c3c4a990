"""Station graph: connected service areas.

Two station names are linked when trips between them, both directions
together, reach a threshold.  Components are found by turning every component
into a star around its smallest node: each round links the neighbours of every
node with the smallest of them, first the larger neighbours and then the smaller
ones, until no link changes.  Paths shorten by halves, so a long chain takes a
few rounds, not one for each link.  Every round is checkpointed, so the plan does
not grow and lost executors cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_links(trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """Undirected links (a < b) between different names with at least ``min_trips`` trips."""
    s, e = F.col("start_station_name"), F.col("end_station_name")
    return (
        trips.where(F.col("trip_id").isNotNull() & s.isNotNull() & e.isNotNull() & (s != e))
        .groupBy(F.least(s, e).alias("a"), F.greatest(s, e).alias("b"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .where(F.col("trips") >= min_trips)
        .select("a", "b")
    )


def _linked_to_smallest(links: DataFrame, keep) -> DataFrame:
    """Links (a > b) from each node's kept neighbours, and from itself, to the smallest among them."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    moved = links.join(smallest, "node").where(keep).select(F.col("other").alias("a"), F.col("least").alias("b"))
    own = smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node."""
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = edges.where(F.col("a") != F.col("b")).select(a, b).distinct().checkpoint()
    before, now = None, _fingerprint(links)
    while before != now:
        down = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        up = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        larger = _linked_to_smallest(down.unionByName(up), F.col("other") > F.col("node")).checkpoint()
        links = _linked_to_smallest(
            larger.select(F.col("a").alias("node"), F.col("b").alias("other")), F.lit(True)
        ).checkpoint()
        before, now = now, _fingerprint(links)
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def station_route_components(trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """(station_name, component, size) for every linked station name."""
    comps = connected_components(route_links(trips, min_trips))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("station_name"), "component", "size")
