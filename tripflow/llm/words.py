"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow buffers.

A word is a maximal run of bytes other than the six ASCII white-space bytes;
A-Z count as a-z.  Texts are read in blocks of whole documents, so memory is
bounded by the block size or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next block."""
    if len(_powers.get(base, ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


@dataclass
class Block:
    """Consecutive documents: rows ``first`` to ``first + n - 1`` of their batch."""

    first: int
    data: np.ndarray  # the texts' bytes, one after another
    bounds: np.ndarray  # n + 1 offsets into data

    @property
    def n(self) -> int:
        return len(self.bounds) - 1


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts (null: empty) into blocks of about ``size`` bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash) of each word in order, and the number of words per document."""
    data, bounds = block.data, block.bounds
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, none.astype(np.uint64), np.zeros(block.n, np.int64)
    space = _SPACE[data]
    edge = np.empty(len(data) + 1, bool)  # whether a word must end before byte i
    edge[0] = edge[-1] = True
    edge[1:-1] = space[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(~space & edge[:-1])
    edge[:-1] |= space
    ends = np.flatnonzero(~space & edge[1:]) + 1
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data))[starts])
    return starts, ends, hashes, np.diff(np.searchsorted(starts, bounds))


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word in order, number of words per document)."""
    return word_spans(block)[2:]


def shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> list[np.ndarray]:
    """Per document, the sorted distinct hashes of its runs of ``width`` words.

    A shorter document has one shingle, its whole word sequence; one without
    words has none.
    """
    factor = np.uint64(0xD6E8FEB86659FD93)
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for j in range(width):
        runs = runs * factor + hashes[j : j + len(runs)]
    runs = mix(runs)
    found, at = [], 0
    for n in counts.tolist():
        if n >= width:
            found.append(np.unique(runs[at : at + n - width + 1]))
        else:
            whole = np.full(min(n, 1), n, np.uint64)
            for j in range(n):
                whole = whole * factor + hashes[at + j]
            found.append(mix(whole ^ factor))
        at += n
    return found
