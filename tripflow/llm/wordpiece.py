"""Count the greedy word pieces of texts without building the pieces.

Greedy longest-match splitting takes the longest vocabulary entry at each
position of a word.  The automaton here does it in one pass: the vocabulary is a
trie, and where a word leaves the trie, a failure link leads to the node for what
remains once the pieces found so far are taken off.  How many pieces that takes
off is worked out beforehand, so counting needs no piece and never goes back.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.words import text_blocks, word_spans

TOKENIZER_FILE = "word_bpe_49k.json"


def byte_signs() -> dict[str, int]:
    """The printable sign that byte-level vocabularies write for each byte, and its byte.

    Printable Latin-1 signs stand for themselves; the other bytes take the signs from 256 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> set[bytes]:
    """Vocabulary entries as bytes; whether an entry closes a word makes no difference here."""
    with open(path, encoding="utf-8") as file:
        entries = {entry.removesuffix("</w>") for entry in json.load(file)["model"]["vocab"]}
    signs = byte_signs()
    return {bytes(signs[c] for c in entry) for entry in entries if entry and all(c in signs for c in entry)}


class PieceCounter:
    """The automaton for a vocabulary of byte strings; single bytes are always entries."""

    def __init__(self, vocabulary: set[bytes]):
        children: list[dict[int, int]] = [{}]
        is_entry, parents = [False], [(0, 0)]
        for entry in sorted(vocabulary | {bytes([b]) for b in range(256)}):
            node = 0
            for symbol in entry:
                if symbol not in children[node]:
                    children[node][symbol] = len(children)
                    children.append({})
                    is_entry.append(False)
                    parents.append((node, symbol))
                node = children[node][symbol]
            is_entry[node] = True
        links, popped = [-1] * len(children), [0] * len(children)
        level = [0]
        while level:
            for node in level[1:] if level == [0] else level:
                parent, symbol = parents[node]
                if is_entry[node]:
                    links[node], popped[node] = 0, 1
                    continue
                at, pieces = links[parent], popped[parent]
                while at >= 0 and symbol not in children[at]:
                    pieces += popped[at]
                    at = links[at]
                if at >= 0:
                    links[node], popped[node] = children[at][symbol], pieces
            level = [child for node in level for child in children[node].values()]
        self.links, self.popped = np.array(links), np.array(popped)
        # The trie's edges as a table with open addressing: (node, symbol) to child.
        keys = np.array([n * 256 + s for n, edges in enumerate(children) for s in edges], np.int64)
        targets = np.array([child for edges in children for child in edges.values()], np.int64)
        self.mask = (1 << (int(len(keys) * 2).bit_length())) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.targets = np.full(self.mask + 1, -1, np.int64)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] < 0
            first = np.zeros(len(keys), bool)
            first[np.unique(slots, return_index=True)[1]] = True
            put = free & first
            self.keys[slots[put]], self.targets[slots[put]] = keys[put], targets[put]
            keys, targets, slots = keys[~put], targets[~put], (slots[~put] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * 0x9E3779B1) >> 7) & self.mask

    def _step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The child of each node for its symbol, or -1."""
        keys = nodes * 256 + symbols
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.targets[slots], -1)
        left = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0))
        while len(left):
            slots[left] = (slots[left] + 1) & self.mask
            hit = self.keys[slots[left]]
            found[left] = np.where(hit == keys[left], self.targets[slots[left]], -1)
            left = left[(hit != keys[left]) & (hit >= 0)]
        return found

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word data[start:end], all words moving one symbol at a time."""
        pieces, nodes, at = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), starts.copy()
        moving = np.arange(len(starts))
        moving = moving[starts < ends]
        while len(moving):
            next_nodes = self._step(nodes[moving], data[at[moving]].astype(np.int64))
            stuck = next_nodes < 0
            back, ahead = moving[stuck], moving[~stuck]
            pieces[back] += self.popped[nodes[back]]
            nodes[back] = self.links[nodes[back]]
            nodes[ahead] = next_nodes[~stuck]
            at[ahead] += 1
            moving = moving[at[moving] < ends[moving]]
        while (open_words := nodes > 0).any():  # what the last node still holds
            pieces[open_words] += self.popped[nodes[open_words]]
            nodes[open_words] = self.links[nodes[open_words]]
        return pieces


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """The worker's own automaton, kept from task to task."""
    return PieceCounter(read_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Word pieces of every whole text: doc_id, n_words, n_tokens.

    Words are what white space separates, with A-Z as a-z; a null or empty text
    has none.  Repeated rows are counted each.  The vocabulary defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(path)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                starts, ends, hashes, words = word_spans(block)
                # Each distinct word runs through the automaton once per block.
                _, first, where = np.unique(hashes, return_index=True, return_inverse=True)
                lower = block.data + np.where((block.data >= 65) & (block.data <= 90), np.uint8(32), np.uint8(0))
                pieces = counter.count(lower, starts[first], ends[first])[where]
                sums = np.concatenate([[0], np.cumsum(pieces)])
                last = np.cumsum(words)
                ids = batch["doc_id"].slice(block.first, block.n)
                yield pa.record_batch([ids, words, sums[last] - sums[last - words]], ["doc_id", "n_words", "n_tokens"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return chosen.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
