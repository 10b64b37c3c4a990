"""Documents whose sets of word n-grams are similar, joined exactly.

Every document's n-grams are put in one global order, frequent ones first.  Two
similar sets share some of their last, rarest n-grams, which is how candidates
meet.  Candidates are compared in a prefix tree: sets that begin alike share the
count of what they have in common with the probe, and whole branches are left
when what remains of them cannot reach the wanted similarity.

Large groups of near copies are not compared pair by pair.  Members are first
compared with one set of their group, and only sets that this leaves in different
components are compared further, so every component is complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import discard, pairs_across, sent_if_small, stored
from tripflow.llm.words import mix, shingles, text_blocks, word_hashes
from tripflow.operators.graph import connected_components

WIDTH = 5
# Similarity in percent: linked if 100 * shared >= PERCENT * union.
PERCENT = 80
# N-grams whose rank is known; the rest count as rare.  This affects speed, not results.
RANKED = 1 << 18
# Bits that tell whether an even or odd number of a set's n-grams fall on each.
PARITY_BITS = 256
# Members of a prefix tree.
LOT = 64


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for block in text_blocks(texts):
        yield block.first, shingles(*word_hashes(block), width)


def frequent_ngrams(docs: DataFrame, width: int = WIDTH) -> np.ndarray:
    """The n-grams that most documents share, most frequent first.

    Tasks report those that three documents or more share among some thousands.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def sums() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(found), return_counts=True)
            return pa.record_batch([grams[n > 2].view(np.int64), n[n > 2]], ["gram", "n"])

        for batch in batches:
            for _, sets in _sets(batch["text"], width):
                found += sets
                size += sum(map(len, sets))
                if size > 1 << 22:
                    yield sums()
                    found, size = [], 0
        if found:
            yield sums()

    # Few large tasks see enough documents each to tell which n-grams are frequent.
    texts = docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    counts = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "gram").limit(RANKED).select("gram").toArrow()
    return top["gram"].to_numpy().view(np.uint64)


class GlobalOrder:
    """Puts sets of n-grams in one order: by rank, then by hash."""

    def __init__(self, frequent: np.ndarray):
        self.ranks = np.argsort(frequent, kind="stable")
        self.sorted = frequent[self.ranks]

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        """``grams``, which are sorted by hash, in global order."""
        if not len(self.sorted) or not len(grams):
            return grams
        at = np.minimum(np.searchsorted(self.sorted, grams), len(self.sorted) - 1)
        known = self.sorted[at] == grams
        if not known.any():
            return grams
        return np.concatenate([grams[known][np.argsort(self.ranks[at[known]])], grams[~known]])


def rare_part(size: int, percent: int = PERCENT) -> int:
    """How many of a set's rarest n-grams are sure to hold one of each similar set."""
    return size - -(-percent * size // 100) + 1 if size else 0


def parity(grams: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """For each value of the lowest bits, whether an odd number of ``grams`` has it, as longs."""
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def long_parity(grams: np.ndarray) -> np.ndarray:
    """The parity in a power of two of bits, one for each n-gram or more, which tells large sets apart too."""
    return parity(grams, max(64, 1 << (len(grams) - 1).bit_length()))


@dataclass
class _Branch:
    run: np.ndarray
    shortest: int
    longest: int
    members: list[int] = field(default_factory=list)
    below: dict[int, _Branch] = field(default_factory=dict)


class PrefixTree:
    """Ordered sets of n-grams, stored so that equal beginnings are stored once."""

    def __init__(self, sets: list[np.ndarray]):
        self.root = _Branch(np.empty(0, np.uint64), 0, 1 << 62)
        for member, grams in enumerate(sets):
            self._insert(member, grams)

    def _insert(self, member: int, grams: np.ndarray) -> None:
        branch, at, size = self.root, 0, len(grams)
        while at < size:
            first = int(grams[at])
            child = branch.below.get(first)
            if child is None:
                branch.below[first] = child = _Branch(grams[at:], size, size)
            else:
                n = min(len(child.run), size - at)
                differ = np.flatnonzero(child.run[:n] != grams[at : at + n])
                same = int(differ[0]) if len(differ) else n
                if same < len(child.run):
                    upper = _Branch(child.run[:same], child.shortest, child.longest)
                    child.run = child.run[same:]
                    upper.below[int(child.run[0])] = child
                    branch.below[first] = child = upper
                child.shortest, child.longest = min(child.shortest, size), max(child.longest, size)
            branch, at = child, at + len(child.run)
        branch.members.append(member)

    def similar(self, probe: np.ndarray, percent: int = PERCENT) -> list[int]:
        """Members whose similarity with ``probe`` is at least ``percent``."""
        own, size, found = np.sort(probe), len(probe), []
        if not size:
            return found
        open_branches = [(child, 0, 0) for child in self.root.below.values()]
        while open_branches:
            branch, shared, depth = open_branches.pop()
            at = np.minimum(np.searchsorted(own, branch.run), size - 1)
            shared += int((own[at] == branch.run).sum())
            depth += len(branch.run)
            if (100 + percent) * shared >= percent * (size + depth):
                found += branch.members
            if (100 + percent) * (shared + branch.longest - depth) >= percent * (size + branch.longest) and (
                100 * size >= percent * branch.shortest
            ):
                open_branches += [(child, shared, depth) for child in branch.below.values()]
        return found


def _least_shared(a: Column, b: Column, percent: int) -> Column:
    """N-grams that the rare parts of two similar sets of these sizes share at least."""
    shared = F.ceil(F.lit(percent) * (a + b) / (100 + percent))
    spare = [shared - F.ceil(F.lit(percent) * n / 100) + 1 for n in (a, b)]
    return F.greatest(F.lit(1), F.least(*spare))


def _may_be_similar(percent: int) -> Column:
    """Whether the sizes and long parities of a and b allow the sets to be similar."""
    a, b = F.col("a_marks"), F.col("b_marks")
    length = F.least(F.size(a), F.size(b))

    def folded(marks: Column) -> Column:
        """Half as many bits with the same meaning."""
        halves = F.slice(marks, F.lit(1), length), F.slice(marks, length + 1, length)
        return F.when(F.size(marks) > length, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(marks)

    differing = F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differing, F.lit(0), lambda n, more: n + more)
    close = (100 + percent) * apart <= (100 - percent) * (F.col("a_size") + F.col("b_size"))
    return close | (F.greatest(F.size(a), F.size(b)) > 2 * length)


def _compared(candidates: DataFrame, sketches: DataFrame, sets_of, percent: int) -> DataFrame:
    """Those of the stored ``candidates`` (a, b) of sets of fitting sizes that are similar.

    Whole sets, which ``sets_of(ids)`` returns, are compared only where sketches allow it.
    """
    pairs = candidates
    for side in "ab":
        known = [F.col(c).alias(f"{side}_{c}") for c in ("size", "marks")]
        pairs = pairs.join(sketches.select(F.col("set_id").alias(side), *known), side)
    pairs = stored(pairs.where(_may_be_similar(percent)).select("a", "b"), "near-pairs")
    discard(candidates)
    ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    # Dealt out once for both sides of the pairs.
    stored_sets = stored(sets_of(ends), "compared-sets")
    sets = stored_sets.repartition("set_id")
    lots = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / LOT).cast("int").alias("lots"))
    members = (
        pairs.join(lots, "a")
        .select("a", F.pmod(F.xxhash64("b"), F.col("lots")).cast("int").alias("lot"), "b")
        .join(sets.select(F.col("set_id").alias("b"), F.col("grams").alias("b_grams")), "b")
    )
    probes = lots.join(sets.select(F.col("set_id").alias("a"), "grams"), "a").select(
        F.col("a").alias("probe"), F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("part"), "grams"
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            arrays = [np.asarray(x.values).view(np.uint64) for x in left["b_grams"]]
            found = PrefixTree(arrays).similar(np.asarray(right["grams"][0].values).view(np.uint64), percent)
        return left.select(["a", "b"]).take(pa.array(found, pa.int64()))

    found = members.groupBy("a", "lot").cogroup(probes.groupBy("probe", "part")).applyInArrow(compare, "a long, b long")
    found = stored(found, "ngram-links")
    discard(stored_sets, pairs)
    return found


def shared_ngrams(rare: DataFrame) -> DataFrame:
    """The stored rows of ``rare`` whose n-gram several sets have, each with that n-gram's ``centre``.

    ``rare`` has a row (gram, set_id, size, rarer) for each rare n-gram of each set,
    ``rarer`` being how many of the set's n-grams come after it in the global order.
    """
    # The set with the fewest n-grams of its own is the likeliest to be similar to many.
    own = F.struct((F.col("rarer") / F.col("size")).alias("share"), "set_id", "size")
    # A window deals the n-grams out once; nearly all belong to one set and go no further.
    one_gram = Window.partitionBy("gram")
    ends = {"first": F.min("set_id").over(one_gram), "last": F.max("set_id").over(one_gram)}
    met = rare.withColumns({"centre": F.min(own).over(one_gram), **ends}).where(F.col("first") < F.col("last"))
    # Documents with equal sets give equal rows, of which one is enough.
    return stored(met.drop("first", "last").distinct(), "shared-ngrams")


def similar_sets(met: DataFrame, sketches: DataFrame, sets_of, percent: int = PERCENT) -> DataFrame:
    """(node, component) over sets with a similar other one.

    ``met`` comes from :func:`shared_ngrams` and is deleted; ``sketches`` has (set_id, size,
    parity, marks), ``marks`` being the long parity, and ``sets_of(ids)`` returns the ordered
    n-grams of the sets it is given.
    """
    a, b = F.col("a_size"), F.col("b_size")
    fitting = (100 * a >= percent * b) & (100 * b >= percent * a)
    to_centre = met.where(F.col("centre.set_id") != F.col("set_id")).select(
        F.col("centre.set_id").alias("a"), F.col("set_id").alias("b"), F.col("centre.size").alias("a_size"), F.col("size").alias("b_size")
    )
    counted = to_centre.where(fitting).groupBy("a", "b", "a_size", "b_size").agg(F.count(F.lit(1)).alias("n"))
    likely = counted.where(F.col("n") >= _least_shared(a, b, percent)).select("a", "b")
    links = _compared(stored(likely, "likely-pairs"), sketches, sets_of, percent)
    parts = connected_components(links)
    # Two sets share none of the n-grams after the last one they have in common.  They can
    # only be similar if, both together, those are few enough for their sizes.
    room = (100 - percent) * F.col("size") - (100 + percent) * F.col("rarer")
    nodes = met.select("gram", "set_id", room.alias("room"), "size").join(sketches.select("set_id", "parity"), "set_id")
    # Every bit in which the parities differ is an n-gram that only one of the two has.
    apart = sum(F.bit_count(F.col("a_parity")[i].bitwiseXOR(F.col("b_parity")[i])) for i in range(PARITY_BITS // 64))
    close = fitting & ((100 + percent) * apart <= (100 - percent) * (a + b))
    across = pairs_across(nodes.withColumnRenamed("set_id", "node"), "gram", parts, close)
    discard(met)
    more = _compared(across, sketches, sets_of, percent)
    return parts if more.isEmpty() else connected_components(links.unionByName(more))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked when the sets of their ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; a component is named by
    its smallest doc_id.  A document with fewer words has its whole word
    sequence as its one shingle; one without words or text has none and is
    linked with nothing.  Repeated rows are documents of one component.
    """
    frequent = frequent_ngrams(docs, width)
    shared = docs.sparkSession.sparkContext.broadcast(GlobalOrder(frequent))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = shared.value
        for batch in batches:
            for first, sets in _sets(batch["text"], width):
                sizes = np.array(list(map(len, sets)))
                names = np.array([mix(g).sum() for g in sets], np.uint64)
                rare = [order(g)[len(g) - rare_part(len(g), percent) :].view(np.int64) for g in sets]
                ends = np.concatenate([[0], np.cumsum(list(map(len, rare)))]).astype(np.int32)
                ids, text_ids = (batch[c].slice(first, len(sets)) for c in ("doc_id", "text_id"))
                lists = pa.ListArray.from_arrays(ends, np.concatenate(rare))
                parities, marks = (pa.array([mark(g) for g in sets], pa.list_(pa.int64())) for mark in (parity, long_parity))
                yield pa.record_batch(
                    [ids, text_ids, sizes, mix(names + sizes.astype(np.uint64)).view(np.int64), parities, marks, lists],
                    ["doc_id", "text_id", "size", "set_id", "parity", "marks", "rare"],
                )

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = shared.value
        for batch in batches:
            for first, sets in _sets(batch["text"], width):
                ordered = [order(g).view(np.int64) for g in sets]
                ends = np.concatenate([[0], np.cumsum(list(map(len, ordered)))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ordered))
                yield pa.record_batch([batch["set_id"].slice(first, len(sets)), lists], ["set_id", "grams"])

    schema = "doc_id long, text_id long, size long, set_id long, parity array<long>, marks array<long>, rare array<long>"
    whole = stored(texts.mapInArrow(digest, schema), "ngram-sets")
    rare = whole.where(F.col("size") > 0).select("set_id", "size", F.posexplode("rare").alias("at", "gram"), F.size("rare").alias("n"))
    met = shared_ngrams(rare.select("set_id", "size", "gram", (F.col("n") - F.col("at") - 1).alias("rarer")))
    sketches = whole.where(F.col("size") > 0).select("set_id", "size", "parity", "marks").distinct()
    sketches = stored(sketches, "set-sketches")
    rows = stored(whole.drop("rare", "parity", "marks"), "set-names")
    discard(whole)

    def sets_of(ids: DataFrame) -> DataFrame:
        one_text = rows.join(ids, "set_id", "left_semi").groupBy("set_id").agg(F.min("text_id").alias("text_id"))
        wanted = sent_if_small(stored(one_text, "wanted-texts"))
        found = texts.select("text_id", "text").join(wanted, "text_id").dropDuplicates(["text_id"])
        return found.select("set_id", "text").mapInArrow(in_order, "set_id long, grams array<long>")

    parts = similar_sets(met, sketches, sets_of, percent)
    nodes = rows.where(F.col("size") > 0).groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    nodes = nodes.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = nodes.where(F.col("component").isNotNull())
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    groups = named.join(smallest, "component").select("set_id", "smallest")
    groups = groups.unionByName(
        nodes.where(F.col("component").isNull() & (F.col("n") > 1)).select("set_id", F.col("first").alias("smallest"))
    )
    return rows.join(groups, "set_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("smallest", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each group of near duplicates.

    Documents without words belong to no group and stay.
    """
    kept = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row_id")), "documents")
    groups = near_duplicates(kept.select(F.col("row_id").alias("doc_id"), F.col("doc.text").alias("text")))
    later = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("row_id"))
    return kept.join(sent_if_small(stored(later, "later-duplicates")), "row_id", "left_anti").select("doc.*")
