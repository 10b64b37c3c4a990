"""Token alignment on texts made up for the test, against a walk over single tokens."""

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripflow.llm import alignment

TEXTS = [
    "The quick brown fox can't jump 1234 fences.",
    "Ünïcödé – mixed 漢字 text\n\twith   spaces  \n",
    "<|endoftext|> <s> <0x41> are plain text here",
    "a",
    "",
    None,
    "the ▁ sign is read as a space by one tokenizer",
    "x" * 5_000 + " " * 3_000 + "word " * 2_000,
]
DOCS = "doc_id long, text string, n_a string, pairs int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], rows[0]], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def walked():
    """Per text: its groups as (a ids, b ids) and its links, one token after another."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/{alignment.A_FILE}")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.B_FILE}")
    byte_of = alignment._characters_as_bytes()

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        byte = re.fullmatch("<0x(..)>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    found = []
    for text in TEXTS:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        owners_a = [i for i, t in enumerate(a) for _ in a_side.id_to_token(t)]
        owners_b = [i for i, t in enumerate(b) for _ in b_bytes(t)]
        if b"".join(bytes(byte_of[c] for c in a_side.id_to_token(t)) for t in a) != b"".join(map(b_bytes, b)):
            found.append(([], []))
            continue
        links = sorted(set(zip(owners_a, owners_b, strict=True)))
        groups = []
        for at, (i, j) in enumerate(zip(owners_a, owners_b, strict=True)):
            new = at == 0 or (owners_a[at - 1] != i and owners_b[at - 1] != j)
            if new:
                groups.append(([], []))
            if new or owners_a[at - 1] != i:
                groups[-1][0].append(a[i])
            if new or owners_b[at - 1] != j:
                groups[-1][1].append(b[j])
        found.append((groups, [(a[i], b[j]) for i, j in links]))
    return found


@pytest.mark.parametrize("sent_pairs", [alignment.SENT_PAIRS, 20])
def test_statistics_equal_a_walk_over_single_tokens(docs, walked, sent_pairs):
    copies = [walked[0], walked[0], *walked]
    counts = Counter(link for _, links in copies for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = Counter()
    for i, (groups, links) in [(0, walked[0]), (0, walked[0]), *enumerate(walked)]:
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want[
            i,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(counts[link] == most[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ] += 1
    got = alignment.alignment_statistics(docs, sent_pairs=sent_pairs).collect()
    assert Counter(map(tuple, got)) == want


def test_groups_divide_the_bytes_of_space_and_text(docs, walked):
    rows = alignment.aligned_groups(docs.where("doc_id > 0")).orderBy("doc_id", "group").collect()
    for i, text in enumerate(TEXTS[1:], 1):
        own = [r for r in rows if r["doc_id"] == i]
        assert [(r["a_ids"], r["b_ids"]) for r in own] == walked[i][0]
        if own:
            assert own[0]["start"] == 0
            assert own[-1]["end"] == len(f" {text}".encode())
            assert [r["end"] for r in own[:-1]] == [r["start"] for r in own[1:]]


def test_an_empty_table_has_no_rows(docs):
    assert alignment.alignment_statistics(docs.limit(0)).count() == 0
    assert alignment.aligned_groups(docs.where("text = ''")).count() == 0
