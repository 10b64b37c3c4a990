"""Score texts by a small language model of the corpus.

The model keeps the logarithm of each n-gram's count in one Bloom filter: an
n-gram of level q is entered q times, together with the numbers 1 to q, and its
level is read back by asking for 1, 2, 3 ... until the filter says no.  All single
words and pairs of words are kept.  The filter grows with the corpus; when it is too
large for a task's memory, the words' levels are looked up first and stored with the
texts, which are then read once for each part of the pairs.  Each part adds the score of
its own pairs, so no more is stored for many parts than for two.  Counts are gathered
over all training documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.language import fold
from tripflow.llm.tables import discard, stored
from tripflow.llm.words import mix, text_blocks, word_hashes

# A task holds so many segments of the filter, of so many bits each, 32 MB in all.
SEGMENTS = 64
# The fewest segments of a filter, a power of two as all their numbers.
LEAST_SEGMENTS = 64
SEGMENT_BITS = 1 << 22
HASHES = 4
# Counts that every task knows by heart belong to words with at least this share
# of all tokens, so there are at most 1 / share of them.
COMMON_SHARE = 1 / (1 << 22)
PAIR_WEIGHT = 0.1

_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0xA24BAED4963EE407)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block (first row, token hashes, tokens per document); an end token closes each document."""
    for block in text_blocks(texts):
        words, counts = word_hashes(block)
        ends = np.cumsum(counts)
        yield block.first, np.insert(words, ends, _END), counts + 1


def _pairs(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a document's first follows an end token."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(counts) - counts] = _END
    return mix(before * _PAIR + tokens)


def _sums(found: list[np.ndarray]) -> pa.RecordBatch:
    values, times = np.unique(np.concatenate(found), return_counts=True)
    return pa.record_batch([values.view(np.int64), times], ["gram", "n"])


def _counted(texts: DataFrame, grams) -> DataFrame:
    """(gram, n) over all texts; each task adds up a few million at a time before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for _, tokens, counts in _tokens(batch["text"]):
                found.append(grams(tokens, counts))
                size += len(found[-1])
                if size > 1 << 22:
                    yield _sums(found)
                    found, size = [], 0
        if size:
            yield _sums(found)

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class Lookup:
    """Counts of some words, by hash."""

    def __init__(self, rows: DataFrame):
        table = rows.select("gram", "n").toArrow()
        self.words = table["gram"].to_numpy().view(np.uint64)
        self.counts = np.append(table["n"].to_numpy(), 0)
        self.index = None

    def __getstate__(self):
        return {"words": self.words, "counts": self.counts, "index": None}

    def __call__(self, words: np.ndarray) -> np.ndarray:
        if self.index is None:
            self.index = pd.Index(self.words)
        return self.counts[self.index.get_indexer(words)]


def level(n):
    """Quantised logarithm of a count, from 1."""
    return F.floor(F.log2(n)).cast("int") + 1


def _positions(grams: np.ndarray, step: int) -> Iterator[np.ndarray]:
    """Bits of an n-gram's segment that stand for "this n-gram has at least this level"."""
    marked = mix(grams + np.uint64(0x9E3779B97F4A7C15) * np.asarray(step, np.uint64))
    second = (marked >> np.uint64(32)) | np.uint64(1)
    for i in range(HASHES):
        yield (marked + np.uint64(i) * second) % np.uint64(SEGMENT_BITS)


class CountFilter:
    """Some segments of the Bloom filter of quantised counts, from number ``first`` of ``segments``."""

    def __init__(self, bits: np.ndarray, first: int, segments: int):
        self.bits, self.first, self.segments = bits, first, segments

    @classmethod
    def build(cls, grams: DataFrame, first: int, segments: int) -> CountFilter:
        """Enter (gram, level); each task fills the segments of the n-grams it holds."""

        def fill(rows: pa.Table) -> pa.Table:
            keys, levels = rows["gram"].to_numpy().view(np.uint64), rows["level"].to_numpy()
            bits = np.zeros(SEGMENT_BITS, bool)
            for step in range(1, int(levels.max()) + 1):
                for at in _positions(keys[levels >= step], step):
                    bits[at] = True
            return pa.table({"segment": [rows["segment"][0].as_py()], "bits": [np.packbits(bits).tobytes()]})

        held = min(SEGMENTS, segments)
        segment = F.shiftrightunsigned("gram", 65 - segments.bit_length())
        chosen = grams.select("gram", "level", segment.alias("segment"))
        chosen = chosen.where(F.col("segment").between(first, first + held - 1))
        filled = chosen.groupBy("segment").applyInArrow(fill, "segment long, bits binary")
        size = SEGMENT_BITS // 8
        whole = np.zeros(held * size, np.uint8)
        for row in filled.collect():
            at = (row["segment"] - first) * size
            whole[at : at + size] = np.frombuffer(row["bits"], np.uint8)
        return cls(whole, first, segments)

    def _places(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The segment of each n-gram, counted from this part's first, and whether this part has it."""
        segment = (grams >> np.uint64(65 - self.segments.bit_length())).astype(np.int64) - self.first
        return segment, (segment >= 0) & (segment < len(self.bits) * 8 // SEGMENT_BITS)

    def _levels(self, grams: np.ndarray) -> np.ndarray:
        segment, here = self._places(grams)
        start = segment.astype(np.uint64) * np.uint64(SEGMENT_BITS)
        left = np.flatnonzero(here)
        found, step = np.zeros(len(grams), np.uint8), 1
        while len(left):
            there = np.ones(len(left), bool)
            for at in _positions(grams[left], step):
                at += start[left]
                there &= (self.bits[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8)) & 128 > 0
            left = left[there]
            found[left] = step
            step += 1
        return found

    def holds(self, grams: np.ndarray) -> np.ndarray:
        """Whether this part of the filter is the one that tells an n-gram's level."""
        return self._places(grams)[1]

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each n-gram; 0 for one that was not entered or belongs to another part."""
        found, here = np.zeros(len(grams), np.uint8), self.holds(grams)
        distinct, where = np.unique(grams[here], return_inverse=True)
        found[here] = self._levels(distinct)[where]
        return found

    def read(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Per token its level and that of its pair with the one before it."""
        return np.column_stack([self.levels(tokens), self.levels(_pairs(tokens, counts))])


@dataclass
class LanguageModel:
    """What the workers need to score texts."""

    common: Lookup
    tokens: int  # training tokens
    words: int  # distinct training words
    single_mass: float  # the summed counts of the filter's words, as their levels give them
    unseen: float  # probability of meeting one of the words that training texts lack
    unseen_words: float  # how many such words there are, as estimated
    texts: int  # training texts, each of which an end token closes
    word_levels: int  # the summed levels of all words, which are as many entries of the filter

    def score(self, tokens: np.ndarray, counts: np.ndarray, levels: np.ndarray, chosen=slice(None)) -> np.ndarray:
        """log10 probability of each token, or of the ``chosen`` ones, after the one before it."""
        single, pair = levels.T.astype(np.int64)
        # What the token before occurs, by its level; the last place is for the start of a text.
        times = np.append(2.0 ** np.arange(64) - 1, self.texts)
        before = np.empty_like(single)
        before[1:] = single[:-1]
        before[np.cumsum(counts) - counts] = 64
        single, pair, before = single[chosen], pair[chosen], times[before[chosen]]
        new = self.unseen / self.unseen_words
        alone = np.where(single > 0, (1 - self.unseen) * middle(single) / self.single_mass, new)
        # A pair's level stands for its smallest count here and the first word's for its
        # largest, so that no word's followers add up to more than one.
        together = np.where(pair > 0, 2.0 ** (pair - 1), 0) / np.maximum(before, 1)
        weight = np.where(before > 0, PAIR_WEIGHT, 0)
        return np.log10(weight * np.minimum(together, 1) + (1 - weight) * alone)


def middle(levels: np.ndarray) -> np.ndarray:
    """The count that a level stands for: the geometric middle of its range, 1 for level 1."""
    return np.where(levels > 1, 2.0 ** (levels - 0.5), 1.0)


def segments_for(entries: int, least: int = LEAST_SEGMENTS) -> int:
    """How many segments, a power of two, a filter of so many entries has."""
    segments = least
    while entries > segments * SEGMENT_BITS * np.log(2) / HASHES:
        segments *= 2
    return segments


def train(texts: DataFrame, words: DataFrame) -> tuple[LanguageModel, DataFrame, int]:
    """The model of training texts and their stored word counts (gram, n), its n-grams, and their filter's segments."""
    often = [F.count_if(F.col("n") == times) for times in (1, 2)]
    ends = F.max(F.when(F.col("gram") == int(_END.astype(np.int64)), F.col("n")))
    tokens, distinct, once, twice, ends = words.agg(F.sum("n"), F.count("n"), *often, ends).first()
    tokens = tokens or 0
    common = Lookup(words.where(F.col("n") >= COMMON_SHARE * tokens))
    pairs = _counted(texts, _pairs).select("gram", level("n").alias("level"), F.lit(False).alias("single"))
    grams = stored(words.select("gram", level("n").alias("level"), F.lit(True).alias("single")).unionByName(pairs), "n-grams")
    sizes = {(r["level"], r["single"]): r["count"] for r in grams.groupBy("level", "single").count().collect()}
    word_levels = sum(q * n for (q, single), n in sizes.items() if single)
    mass = sum(float(middle(np.array(q))) * n for (q, single), n in sizes.items() if single)
    unseen = min(0.5, max(once, 1) / max(tokens, 1))
    # Chao's estimate of the words not met yet, from those met once and twice.
    unseen_words = max(1.0, once * max(once - 1, 1) / (2 * (twice + 1)))
    model = LanguageModel(common, tokens, distinct, max(mass, 1.0), unseen, unseen_words, ends or 1, word_levels)
    return model, grams, segments_for(sum(q * n for (q, _), n in sizes.items()))


def _stored_levels(batch: pa.RecordBatch, first: int, n: int) -> np.ndarray:
    """The levels that are stored for the words of ``n`` texts from row ``first``."""
    return np.frombuffer(b"".join(batch["levels"].slice(first, n).to_pylist()), np.uint8)


def _with_word_levels(texts: DataFrame, shared) -> DataFrame:
    """``texts`` stored with the ``levels`` of their words, as far as this part of the filter and those before it tell."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for batch in batches:
            levels = []
            for first, tokens, counts in _tokens(batch["text"]):
                found = held.levels(tokens)
                if held.first:
                    found = np.maximum(found, _stored_levels(batch, first, len(counts)))
                ends = np.cumsum(counts)
                levels += [found[end - n : end].tobytes() for end, n in zip(ends.tolist(), counts.tolist(), strict=True)]
            columns = [pa.array(levels, pa.binary()) if name == "levels" else batch[name] for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return stored(texts.mapInArrow(add, texts.schema), "word-levels")


def _scores_of_part(texts: DataFrame, model, shared) -> DataFrame:
    """(row_id, more): what the pairs in one more part of the filter add to each text's score."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, counts in _tokens(batch["text"]):
                likely = _likelihoods(batch, first, tokens, counts, model.value, shared.value)
                yield pa.record_batch([batch["row_id"].slice(first, len(counts)), pa.array(likely)], ["row_id", "more"])

    return stored(texts.select("row_id", "text", "levels").mapInArrow(add, "row_id long, more double"), "part-scores")


def _likelihoods(
    batch: pa.RecordBatch, first: int, tokens: np.ndarray, counts: np.ndarray, model: LanguageModel, held: CountFilter
) -> np.ndarray:
    """Per text, the summed log10 probabilities of the tokens whose pairs this part of the filter holds."""
    owner = np.repeat(np.arange(len(counts)), counts)
    if batch["levels"].null_count:  # one filter holds all words and pairs
        return np.bincount(owner, model.score(tokens, counts, held.read(tokens, counts)), len(counts))
    pairs = _pairs(tokens, counts)
    levels = np.column_stack([_stored_levels(batch, first, len(counts)), held.levels(pairs)])
    here = np.flatnonzero(held.holds(pairs))
    # Without any such token the sums come as integers.
    return np.bincount(owner[here], model.score(tokens, counts, levels, here), len(counts)).astype(np.float64)


_PARTS = pa.schema(
    [("row_id", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64())]
    + [("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()), ("gram", pa.int64())]
)


def score_documents(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Score every whole text, learning from the documents whose fold is not 0.

    One row per document: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score.  ``base_score`` sums the log10 probabilities of single
    tokens with 0.1 added to each exact count; ``score`` is the model's.  A null
    text is empty: its end token is all that is scored.  Repeated rows are
    scored each, and a null doc_id is in fold 0.
    """
    spark = docs.sparkSession
    learnt = docs.where(fold("doc_id", folds) != 0).select("text")
    words = stored(_counted(learnt, lambda tokens, counts: tokens), "word-counts")
    model, grams, segments = train(learnt, words)
    total = model.tokens + 0.1 * (model.words + 1)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with what its common tokens add up to, and a row per rarer token."""
        known = shared.value
        for batch in batches:
            rows = batch["row_id"].to_numpy()
            for first, tokens, counts in _tokens(batch["text"]):
                n = len(counts)
                owner = np.repeat(np.arange(n), counts)
                times = known.common(tokens)
                found = times > 0
                base = np.bincount(owner[found], np.log10((times[found] + 0.1) / total), n)
                likely = _likelihoods(batch, first, tokens, counts, known, held.value)
                own, ids, held_out = (batch[c].slice(first, n) for c in ("row_id", "doc_id", "held_out"))
                sums = [own, ids, held_out, counts, np.bincount(owner[found], minlength=n), base, likely]
                yield pa.record_batch([*sums, pa.nulls(n, pa.int64())], schema=_PARTS)
                rest = tokens[~found].view(np.int64)
                nothing = [pa.nulls(len(rest), kind) for kind in _PARTS.types[1:-1]]
                yield pa.record_batch([rows[first + owner[~found]], *nothing, rest], schema=_PARTS)

    chosen = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        (fold("doc_id", folds) == 0).alias("held_out"),
        "text",
        F.lit(None).cast("binary").alias("levels"),
    )
    pairs, texts, further = grams, None, []
    if segments > SEGMENTS:
        only_words, pairs = grams.where("single"), grams.where("NOT single")
        word_segments = segments_for(model.word_levels, 2)
        for part in range(0, word_segments, SEGMENTS):
            held = spark.sparkContext.broadcast(CountFilter.build(only_words, part, word_segments))
            before, texts = texts, _with_word_levels(chosen if texts is None else texts, held)
            held.unpersist()
            if before is not None:
                discard(before)
        chosen = texts
        for part in range(SEGMENTS, segments, SEGMENTS):
            held = spark.sparkContext.broadcast(CountFilter.build(pairs, part, segments))
            further.append(_scores_of_part(chosen, shared, held))
            held.unpersist()
    held = spark.sparkContext.broadcast(CountFilter.build(pairs, 0, segments))
    discard(grams)
    schema = "row_id long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, gram long"
    parts = stored(chosen.mapInArrow(score, schema), "token-scores")
    if texts is not None:
        discard(texts)
    rare = (
        parts.where(F.col("gram").isNotNull())
        .select("row_id", "gram")
        .join(words, "gram", "left")
        .groupBy("row_id")
        .agg(
            F.count("n").alias("rare_known"),
            F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / total)).alias("rare_base"),
        )
    )
    whole = parts.where(F.col("gram").isNull())
    if further:
        more = reduce(DataFrame.unionByName, further).groupBy("row_id").agg(F.sum("more").alias("more"))
        whole = whole.join(more, "row_id").withColumn("score", F.col("score") + F.col("more"))
    return (
        whole.join(rare, "row_id", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
            "score",
        )
    )
