"""Mix sources to target weights by repeating and thinning their documents.

A source's target is its share of all words; target over size is its repetition
rate.  Each document is taken floor(rate) times, and once more with a probability
of the rate's fraction, decided by a hash of its id, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import number_in_order, sent_if_small, stored

MOST_REPEATS = 3
# One draw can miss the target of a source with a few very long documents by far,
# so each source uses the one of these seeds whose draw comes nearest.
SEEDS = 64

_WORD = r"[^ \t-\r]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def recurring_weights(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``sources`` (source, ...) with ``weight``: the given ones in turn, by code point, the null source last."""
    keyed = sources.withColumn("_null", F.col("source").isNull())
    placed = number_in_order(keyed, [], ["_null", "source"], "_place", "sources").drop("_null")
    in_turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    return placed.withColumn("weight", in_turn).drop("_place")


def source_targets(sources: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: all words shared out by weight.

    No target exceeds ``most`` times its source's size; the excess goes to the others
    by weight until none is above.  Every pass settles at least one source for good,
    and only sums reach the driver.
    """
    ceiling = F.col("source_size") * F.lit(float(most))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, settled = 0.0, None
    while True:
        full = ceiling <= F.col("weight") * F.lit(level)
        sums = sources.agg(
            F.count_if(full).alias("full"),
            F.sum(F.when(full, ceiling)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if sums["full"] == settled:
            break
        settled = sums["full"]
        level = (total - (sums["given"] or 0)) / sums["weight"] if sums["weight"] else float("inf")
    return sources.withColumn("target", F.least(ceiling, F.col("weight") * F.lit(level)))


def _drawn(seed: Column | int) -> Column:
    """A number from 0 up to 1 that the document's id and the seed decide."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _repetition(sized: DataFrame, most: float, weigh) -> DataFrame:
    """Per source of ``sized`` (doc_id, source, size): source_size, target, whole and part of its rate, seed."""
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    rates = source_targets(stored(weigh(sizes), "source-weights"), most)
    rates = rates.select(
        F.col("source").alias("_source"), "source_size", "target", F.floor(rate).alias("_whole"),
        (rate - F.floor(rate)).alias("_part"),
    )
    rates = stored(rates, "source-rates")
    drawn = [F.sum(F.when(_drawn(seed) < F.col("_part"), F.col("size")).otherwise(0)) for seed in range(SEEDS)]
    misses = F.array(*[F.abs(words - F.max("_part") * F.max("source_size")) for words in drawn])
    seeds = (
        sized.join(sent_if_small(rates), F.col("source").eqNullSafe(F.col("_source")))
        .groupBy("_source")
        .agg(misses.alias("misses"))
        .select(
            F.col("_source").alias("source"),
            (F.array_position("misses", F.array_min("misses")) - 1).cast("int").alias("_seed"),
        )
    )
    return stored(rates.join(seeds, F.col("source").eqNullSafe(F.col("_source"))).drop("source"), "repetition")


def _copies() -> Column:
    return (F.col("_whole") + (_drawn(F.col("_seed")) < F.col("_part")).cast("long")).cast("int")


def _sized(docs: DataFrame) -> DataFrame:
    size = word_count(F.col("text")).alias("size")
    return stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), size), "document-sizes")


def mixing_plan(docs: DataFrame, most: float = MOST_REPEATS, weigh=recurring_weights) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, copies.

    ``copies`` says how often the mix takes the document.  ``weigh`` adds the column
    ``weight`` to a table of sources.  Texts that are null or without words have size 0
    and may be taken or not; a source without words has target 0.  Repeated rows are
    taken alike.  A source of few documents comes as near its target as whole
    documents allow.  An empty table gives an empty plan.
    """
    sized = _sized(docs)
    rates = _repetition(sized, most, weigh)
    rows = sized.join(sent_if_small(rates), F.col("source").eqNullSafe(F.col("_source")))
    return rows.select("doc_id", "source", "size", "source_size", "target", _copies().alias("copies"))


def mixed_documents(docs: DataFrame, most: float = MOST_REPEATS, weigh=recurring_weights) -> DataFrame:
    """The mix itself: the rows of ``docs``, all their columns unchanged, each as often as the plan takes it."""
    rates = _repetition(_sized(docs), most, weigh)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "source")
    rows = rows.join(sent_if_small(rates), F.col("source").cast("string").eqNullSafe(F.col("_source")))
    return rows.select(F.explode(F.array_repeat("_row", _copies())).alias("_row")).select("_row.*")
