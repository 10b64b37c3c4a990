"""Align the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE, B a SentencePiece model.  Both split the same bytes,
a space and the text.  A link is a pair of tokens whose bytes overlap; a cut is a
place where tokens of both end, and the cuts divide a text into groups that hold
the same bytes on both sides.

A text's links lie on one path: from a pair of overlapping tokens, the one that ends
first gives way to its successor, or both do at a cut.  One numpy vector holds the
current pair of every text of a batch, and each step moves all of them on and drops
the finished ones.  A long text is walked in several stretches at once, as the pair
that covers any byte lies on its path; so a batch takes few steps, however long its
longest text is.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import sent_if_small, stored

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"

# How the byte-level tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_CHARS = 1 << 20
STRIDE = 1024  # the longest stretch of bytes walked from one start
# Pair counts sent to every task: 16 bytes each, 16 MB at most.
SENT_PAIRS = 1_000_000
CHUNK_LINKS = 4_000_000


def _characters_as_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Ids of both tokenizers, and the bytes that each id stands for."""

    def __init__(self, a_path: str, b_path: str):
        with open(a_path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"] for t in described["added_tokens"]}
        byte_of = _characters_as_bytes()
        # Ids follow the order of merges, so they serve as ranks.
        ranks = {
            bytes(byte_of[c] for c in token): rank
            for token, rank in described["model"]["vocab"].items()
            if token not in special
        }
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_lengths = np.array([len(t) for t in self.a_bytes])
        self.b_lengths = np.array([len(t) for t in self.b_bytes])

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(re.fullmatch(r"<0x(..)>", piece)[1], 16)])
        return b"" if self.b.is_control(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids by A and by B; none for a text that is null, empty or not kept whole by both."""
        a_ids, b_ids = [], []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1), strict=True):
            a = self.a.encode_ordinary(f" {text}") if text else []
            whole = f" {text}".encode()
            kept = text and all(
                b"".join(map(known.__getitem__, ids)) == whole for known, ids in ((self.a_bytes, a), (self.b_bytes, b))
            )
            a_ids.append(a if kept else [])
            b_ids.append(b if kept else [])
        return a_ids, b_ids


@lru_cache(maxsize=1)
def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    """The worker's own tokenizers, kept from task to task."""
    return TokenizerPair(a_path, b_path)


@dataclass
class Alignment:
    """Links and cuts of a batch of texts, whose tokens are numbered through."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_bounds: np.ndarray  # first A token of each text, and the number of all
    b_bounds: np.ndarray
    a_ends: np.ndarray  # byte at which each A token ends, counted through the batch
    link_a: np.ndarray  # the A token of each link, in order
    link_b: np.ndarray
    cut_a: np.ndarray  # the last A token of each group, in order
    cut_b: np.ndarray

    def links_per_text(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.link_a, self.a_bounds))

    def groups_per_text(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.cut_a, self.a_bounds))


def align(
    a_ids: list[list[int]], b_ids: list[list[int]], a_lengths: np.ndarray, b_lengths: np.ndarray, stride: int = STRIDE
) -> Alignment:
    """Walk all texts of a batch at once.  Both sides of a text hold the same bytes."""
    a_bounds, b_bounds = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
    a_all, b_all = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
    a_ends, b_ends = np.cumsum(a_lengths[a_all]), np.cumsum(b_lengths[b_all])
    total = int(a_ends[-1]) if len(a_ends) else 0

    # Each text is walked from its first pair, a long one also from the pairs that cover every stride-th byte.
    texts = np.append(0, a_ends)[a_bounds[:-1]]
    starts = np.union1d(texts[texts < total], np.arange(0, total, stride))
    a, b = (np.searchsorted(ends, starts, side="right") for ends in (a_ends, b_ends))
    new = np.ones(len(a), bool)
    new[1:] = (np.diff(a) > 0) | (np.diff(b) > 0)
    a, b = a[new], b[new]
    stop = np.append((a + b)[1:], len(a_all) + len(b_all))

    # Every step of a path raises a + b, so this sum is a link's place among all.
    linked = np.full(len(a_all) + len(b_all), -1)
    cut = np.zeros(len(a_all) + len(b_all), bool)
    while len(a):
        linked[a + b] = a
        a_end, b_end = a_ends[a], b_ends[b]
        cut[(a + b)[a_end == b_end]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a + b < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    places = np.flatnonzero(linked >= 0)
    link_a = linked[places]
    at_cut = cut[places]
    return Alignment(
        a_all, b_all, a_bounds, b_bounds, a_ends, link_a, places - link_a, link_a[at_cut], (places - link_a)[at_cut]
    )


class GroupTexts:
    """Groups of texts as ``a1,a2|b1;a3|b2``."""

    def __init__(self, ids: int):
        self.names = [f"{i}{mark}".encode() for i in range(ids) for mark in ",|;"]

    def __call__(self, found: Alignment) -> Iterator[bytes]:
        """The groups of each text, with a semicolon after the last."""
        groups = np.arange(len(found.cut_a))
        a_group, b_group = (np.repeat(groups, np.diff(cut, prepend=-1)) for cut in (found.cut_a, found.cut_b))
        a_marked, b_marked = 3 * found.a_ids, 3 * found.b_ids
        a_marked[found.cut_a] += 1
        b_marked[found.cut_b] += 2
        # An A token follows the B tokens of the groups before its own, a B token the A tokens up to its own.
        order = np.empty(len(found.a_ids) + len(found.b_ids), np.int64)
        order[np.arange(len(found.a_ids)) + np.append(0, found.cut_b + 1)[a_group]] = a_marked
        order[np.arange(len(found.b_ids)) + found.cut_a[b_group] + 1] = b_marked
        bounds = found.a_bounds + found.b_bounds
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield b"".join(map(self.names.__getitem__, order[first:last].tolist()))


@lru_cache(maxsize=1)
def group_texts(ids: int) -> GroupTexts:
    return GroupTexts(ids)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about BLOCK_CHARS bytes of text, or one longer text."""
    sizes = np.cumsum([len(t or "") for t in batch["text"].to_pylist()])
    first = 0
    while first < len(batch):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + BLOCK_CHARS, side="right")))
        yield batch.slice(first, last - first)
        first = last


def _paths(a_path: str | None, b_path: str | None) -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR", "")
    return a_path or os.path.join(folder, A_FILE), b_path or os.path.join(folder, B_FILE)


def _over_blocks(docs: DataFrame, paths: tuple[str, str], schema: str, make: Callable) -> DataFrame:
    """``make(tokenizers, doc ids, alignment)`` gives the record batch of each block of texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*paths)
        for batch in batches:
            for block in _blocks(batch):
                ids = pair.encode(block["text"].to_pylist())
                yield make(pair, block["doc_id"], align(*ids, pair.a_lengths, pair.b_lengths))

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(work, schema)


def aligned_groups(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """One row per group: doc_id, group (from 0), start and end byte in space + text, a_ids, b_ids.

    Texts that are null, empty or changed by a tokenizer have no groups.  The
    tokenizers' files default to those in the folder that TOKENIZER_DIR names.
    """

    def make(pair: TokenizerPair, doc_ids: pa.Array, found: Alignment) -> pa.RecordBatch:
        groups = found.groups_per_text()
        text = np.repeat(np.arange(len(groups)), groups)
        ends = found.a_ends[found.cut_a]
        starts = np.append(0, ends)[:-1]
        first_group = (np.cumsum(groups) - groups)[text]
        base = starts[first_group] if len(starts) else starts
        lists = [
            pa.ListArray.from_arrays(pa.array(np.append(0, cut + 1), pa.int32()), pa.array(ids, pa.int32()))
            for cut, ids in ((found.cut_a, found.a_ids), (found.cut_b, found.b_ids))
        ]
        columns = [doc_ids.take(pa.array(text)), np.arange(len(text)) - first_group, starts - base, ends - base, *lists]
        return pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
            ["doc_id", "group", "start", "end", "a_ids", "b_ids"],
        )

    schema = "doc_id long, group long, start long, end long, a_ids array<int>, b_ids array<int>"
    return _over_blocks(docs, _paths(a_path, b_path), schema, make)


def _linked_texts(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Per document: its counts, the hash of its groups, and its links' id pairs as 64-bit or 32-bit numbers."""

    def make(pair: TokenizerPair, doc_ids: pa.Array, found: Alignment) -> pa.RecordBatch:
        codes = found.a_ids[found.link_a] * len(pair.b_bytes) + found.b_ids[found.link_b]
        codes = codes.astype(_code_type(pair))
        links = found.links_per_text()
        bounds = np.append(0, np.cumsum(links)).tolist()
        texts = group_texts(max(len(pair.a_bytes), len(pair.b_bytes)))(found)
        return pa.RecordBatch.from_arrays(
            [
                doc_ids,
                pa.array(np.diff(found.a_bounds)),
                pa.array(np.diff(found.b_bounds)),
                pa.array(found.groups_per_text()),
                pa.array(links),
                pa.array([hashlib.sha256(t[:-1]).hexdigest() if t else "" for t in texts]),
                pa.array([codes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
            ],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"],
        )

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary"
    return _over_blocks(docs, paths, schema, make)


def _code_type(pair: TokenizerPair) -> type:
    return np.int32 if len(pair.a_bytes) * len(pair.b_bytes) <= 1 << 31 else np.int64


def _pair_counts(linked: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """(pair, count): how many links of all documents hold each pair; added up in the tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = _code_type(tokenizer_pair(*paths))

        def counted(held: list[np.ndarray]) -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch({"pair": pairs.astype(np.int64), "count": counts})

        held, links = [], 0
        for batch in batches:
            for pairs in batch["pairs"]:
                held.append(np.frombuffer(pairs.as_buffer(), kind))
                links += len(held[-1])
                if links >= CHUNK_LINKS:
                    yield counted(held)
                    held, links = [], 0
        if held:
            yield counted(held)

    partial = linked.select("pairs").mapInArrow(count, "pair long, count long")
    return partial.groupBy("pair").agg(F.sum("count").alias("count"))


def _sent_from(counts: DataFrame, most: int) -> int:
    """The least power of two at which no more than ``most`` pairs occur that often."""
    often = counts.agg(*[F.count_if(F.col("count") >= 1 << k) for k in range(63)]).first()
    return next(1 << k for k, n in enumerate([*often, 0]) if n <= most)


def alignment_statistics(
    docs: DataFrame, a_path: str | None = None, b_path: str | None = None, sent_pairs: int = SENT_PAIRS
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum.

    A pair of ids counts as often as links hold it in all documents.  ``count_sum`` adds
    this up over a document's links; ``n_best`` says how many of them pair a B id with
    the A id, or one of those, that it meets most.  Texts without tokens have zeros and
    no hash.  The most frequent pairs, up to ``sent_pairs``, are looked up in each task;
    the others' links are joined.
    """
    paths = _paths(a_path, b_path)
    spark = docs.sparkSession
    linked = stored(_linked_texts(docs, paths).withColumn("row_id", F.monotonically_increasing_id()), "linked-texts")
    counts = stored(_pair_counts(linked, paths), "pair-counts")
    width = len(tokenizer_pair(*paths).b_bytes)
    best = counts.groupBy((F.col("pair") % width).alias("b")).agg(F.max("count").alias("most"))
    rated = counts.join(F.broadcast(best), F.col("pair") % width == F.col("b"))  # one row per id of B
    rated = rated.select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    least = _sent_from(counts, sent_pairs)
    often = rated.where(F.col("count") >= least).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast(tuple(often[c].to_numpy() for c in ("pair", "count", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = _code_type(tokenizer_pair(*paths))
        known, count, is_best = table.value
        known = np.append(known, np.iinfo(np.int64).max).astype(np.int64)
        count, is_best = np.append(count, 0), np.append(is_best, False)
        for batch in batches:
            sums, bests, others = [], [], []
            for pairs in batch["pairs"]:
                pairs = np.frombuffer(pairs.as_buffer(), kind).astype(np.int64)
                at = np.searchsorted(known, pairs)
                found = known[at] == pairs
                sums.append(int(count[at[found]].sum()))
                bests.append(int(is_best[at[found]].sum()))
                others.append(pairs[~found])
            columns = {name: batch[name] for name in batch.schema.names if name != "pairs"}
            yield pa.record_batch(
                columns | {"n_best": pa.array(bests, pa.int64()), "count_sum": pa.array(sums, pa.int64()),
                           "others": pa.array(others, pa.list_(pa.int64()))}
            )

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in linked.schema.fields if f.name != "pairs")
    rows = linked.mapInArrow(look_up, f"{kept}, n_best long, count_sum long, others array<long>")
    if least > 1:
        rows = stored(rows, "frequent-pairs")
        rare = rows.select("row_id", F.explode("others").alias("pair")).groupBy("row_id", "pair").count()
        rare = rare.withColumnRenamed("count", "links").join(rated.where(F.col("count") < least), "pair")
        rare = rare.groupBy("row_id").agg(
            F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
            F.sum(F.col("links") * F.col("count")).alias("more"),
        )
        rows = rows.join(rare, "row_id", "left")
        rows = rows.withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
        rows = rows.withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0)))
    return rows.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
