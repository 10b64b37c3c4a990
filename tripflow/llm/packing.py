"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut into full sequences and one remainder.  Remainders are packed
by their length histogram, which has at most one row per length however many
documents there are: lengths are placed longest first, each into the sequences
with the most room, counting how often each combination of lengths occurs.
The combinations then name places by length and rank, and each piece finds its
place by its own rank among the pieces of its length.

Where whole remainders leave too much room unused, those in the emptiest sequences
are cut after the largest power of two in their length and placed again.  Powers of
two fill a sequence without a gap, so this ends with little padding for any lengths.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.tables import number_within, stored

SEQUENCE = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# The part of all tokens that padding may add, besides one sequence, before remainders are cut.
MOST_PADDING = 0.01

# The tokenizer never joins text across white space, nor letters with a following
# comma or full stop, so these parts can be tokenised once and remembered.
_PARTS = re.compile(r"[a-zà-öø-ÿ]+(?=[.,;:!?*#$%&]*(?:[ \t-\r]|$))|[^ \t-\r]+")
_LETTERS = re.compile(r"[a-zà-öø-ÿ]+")
_REMEMBERED = 700_000
_TOGETHER = 64
_LOT_CHARACTERS = 1_000_000


class PartTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, remembering repeated parts."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.ends = np.array([self.tokenizer.id_to_token(i).endswith("</w>") for i in range(size)])
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, parts: set[str]) -> None:
        """Tokenise new parts; plain words go many at a time, as each ends in one end-of-word token."""
        words = [p for p in parts if _LETTERS.fullmatch(p)]
        others = [p for p in parts if not _LETTERS.fullmatch(p)]
        lots = [words[i : i + _TOGETHER] for i in range(0, len(words), _TOGETHER)]
        for lot, ids in zip(lots, self._ids([" ".join(lot) for lot in lots]), strict=True):
            found = np.array(ids, "<u4")
            data, last = found.tobytes(), 0
            for word, end in zip(lot, (4 * (np.flatnonzero(self.ends[found]) + 1)).tolist(), strict=True):
                self.known[word], last = data[last:end], end
        for part, ids in zip(others, self._ids(others), strict=True):
            self.known[part] = np.array(ids, "<u4").tobytes()

    def parts(self, text: str | None) -> list[str]:
        text = text or ""
        try:  # outside Latin-1 the case is left to the tokenizer, whose rules differ in places
            text.encode("latin-1")
            text = text.lower()
        except UnicodeEncodeError:
            pass
        return _PARTS.findall(text)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text; the new parts of neighbouring texts are learned together."""
        lot, size = [], 0
        for text in texts:
            lot.append(self.parts(text))
            size += len(text or "")
            if size >= _LOT_CHARACTERS:
                yield from self._joined(lot)
                lot, size = [], 0
        yield from self._joined(lot)

    def _joined(self, lot: list[list[str]]) -> Iterator[bytes]:
        parts = set().union(*lot)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        self.learn(parts.difference(self.known))
        for text in lot:
            yield b"".join([self.known[p] for p in text])


@lru_cache(maxsize=1)
def part_tokenizer(path: str) -> PartTokenizer:
    """The worker's own tokenizer, kept from task to task."""
    return PartTokenizer(path)


def head_of(length: int) -> int:
    """The largest power of two in ``length``."""
    return 1 << (length.bit_length() - 1)


def cut_checksums(ids: bytes) -> bytes:
    """CRC-32s of a piece and of its head, then of what follows the head and of that one's head, and so on."""
    found, left = [], memoryview(ids)
    while left:
        head = left[: 4 * head_of(len(left) // 4)]
        found += [zlib.crc32(left), zlib.crc32(head)]
        left = left[len(head) :]
    return np.array(found, "<u4").tobytes()


_PIECES = "doc_id long, start long, length long, doc_tokens long, checksums binary"
_PLACED = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def cut_documents(docs: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE) -> DataFrame:
    """Token pieces of at most ``sequence`` ids: doc_id, start, length, doc_tokens and their ``cut_checksums``."""
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")] + [("checksums", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = part_tokenizer(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"].to_pylist()), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, sequence):
                    piece = ids[4 * start : 4 * (start + sequence)]
                    rows.append((doc, start, len(piece) // 4, total, cut_checksums(piece)))
            yield pa.record_batch(list(map(list, zip(*rows, strict=True))) or [[]] * 5, schema=schema)

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(cut, _PIECES)


@dataclass
class Pattern:
    """A combination of lengths that ``count`` sequences share."""

    count: int
    lengths: list[int] = field(default_factory=list)


def packing_patterns(
    histogram: dict[int, int], sequence: int = SEQUENCE, begun: Iterable[Pattern] = ()
) -> list[Pattern]:
    """Combine lengths into ``begun`` and new sequences, longest first, always where most room is left."""
    by_room: dict[int, list[Pattern]] = {}
    for pattern in begun:
        by_room.setdefault(sequence - sum(pattern.lengths), []).append(pattern)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, found in by_room.items() if found), default=0)
            if room < length:
                # New sequences take as many pieces of this length as fit, the last one what is left over.
                together = sequence // length
                for count, pieces in ((left // together, together), (1, left % together)):
                    if count and pieces:
                        by_room.setdefault(sequence - pieces * length, []).append(Pattern(count, [length] * pieces))
                break
            pattern = by_room[room].pop()
            if pattern.count > left:
                by_room[room].append(Pattern(pattern.count - left, list(pattern.lengths)))
                pattern.count = left
            left -= pattern.count
            pattern.lengths.append(length)
            by_room.setdefault(room - length, []).append(pattern)
    return [p for room in sorted(by_room) for p in by_room[room]]


def padding(pattern: Pattern, sequence: int = SEQUENCE) -> int:
    """Padding of all sequences of a pattern; one filled to a power of two needs none."""
    filled = sum(pattern.lengths)
    return 0 if filled == head_of(filled) else pattern.count * (sequence - filled)


def patterns_with_cuts(histogram: dict[int, int], sequence: int = SEQUENCE) -> tuple[list[Pattern], dict[int, int]]:
    """Patterns with little padding, and how many pieces of each length are cut after their head for it.

    The emptiest sequences are taken apart until the others' padding is within bounds.
    Each turn cuts pieces or finds only powers of two left, so it ends.
    """
    patterns, cuts = packing_patterns(histogram, sequence), Counter()
    most = MOST_PADDING * sum(length * n for length, n in histogram.items()) + sequence
    while (wasted := sum(padding(p, sequence) for p in patterns)) > most:
        patterns.sort(key=lambda p: padding(p, sequence) / p.count)
        pieces: Counter[int] = Counter()
        while wasted > most:
            emptiest = patterns.pop()
            wasted -= padding(emptiest, sequence)
            for length in emptiest.lengths:
                pieces[length] += emptiest.count
        again: Counter[int] = Counter()
        for length, n in pieces.items():
            head = head_of(length)
            again[head] += n
            if head < length:
                again[length - head] += n
                cuts[length] += n
        patterns = packing_patterns(again, sequence, patterns)
        if all(length == head_of(length) for length in pieces):
            break
    return patterns, cuts


@dataclass
class Cuts:
    """For each length: how many of its pieces stay whole, and the ranks that the first cut one's parts get."""

    whole: np.ndarray
    head_rank: np.ndarray
    tail_rank: np.ndarray

    @classmethod
    def of(cls, histogram: dict[int, int], cuts: dict[int, int], sequence: int) -> Cuts:
        whole, head_rank, tail_rank = np.zeros((3, sequence + 1), np.int64)
        for length, n in histogram.items():
            whole[length] = n
        # Parts are shorter than what they are cut from, so each length is complete when its turn comes.
        for length in sorted(cuts, reverse=True):
            head, n = head_of(length), cuts[length]
            whole[length] -= n
            for part, rank in ((head, head_rank), (length - head, tail_rank)):
                rank[length] = whole[part]
                whole[part] += n
        return cls(whole, head_rank, tail_rank)


def places(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces of a length go."""
    ranks: dict[int, int] = {}
    rows, first = [], 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            rank = ranks.get(length, 0)
            rows.append((length, rank, first, offset))
            ranks[length] = rank + pattern.count
            offset += length
        first += pattern.count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in one training sequence.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset.  A null or empty text is its end id alone; repeated
    rows are packed as separate documents.  The tokenizer's file defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = cut_documents(docs, path, sequence).withColumn("row_id", F.monotonically_increasing_id())
    pieces = stored(pieces, "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    patterns, cut = patterns_with_cuts(histogram, sequence)
    table, cuts = places(patterns), Cuts.of(histogram, cut, sequence)
    heads = np.array([0, *map(head_of, range(1, sequence + 1))])
    # One sortable key for (length, rank); a rank stays far below 2**48.
    firsts = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, start, length, tokens, rank = (
                batch[name].to_numpy(zero_copy_only=False) for name in ("doc_id", "start", "length", "doc_tokens", "rank")
            )
            checksums = batch["checksums"].to_pylist()
            # Where the checksums of what is left of each piece begin.
            at = np.cumsum([0, *map(len, checksums)])[:-1] // 4
            crc = np.frombuffer(b"".join(checksums), "<u4").astype(np.int64)
            while len(doc):
                parted = rank >= cuts.whole[length]
                nth = rank - cuts.whole[length]
                size = np.where(parted, heads[length], length)
                own = np.where(parted, cuts.head_rank[length] + nth, rank)
                row = np.searchsorted(firsts, (size << 48) + own, side="right") - 1
                columns = [doc, start, size, crc[at + parted], tokens, table[row, 2] + own - table[row, 1], table[row, 3]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _PLACED)
                rank = cuts.tail_rank[length] + nth
                doc, start, length, tokens, rank, at = (
                    column[parted] for column in (doc, start + size, length - size, tokens, rank, at + 2)
                )

    ranked = number_within(pieces, ["length"], "row_id", "rank").drop("row_id")
    return ranked.mapInArrow(place, ", ".join(f"{name} long" for name in _PLACED))
