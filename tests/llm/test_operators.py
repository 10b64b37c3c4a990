"""Each operator on small rows made up for the test, against a plain version of itself."""

import json
import math
import os
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripflow.llm import (
    decontamination,
    language,
    lm,
    neighbours,
    ngram_join,
    packing,
    sharding,
    url_filter,
    wordpiece,
)
from tripflow.llm.tables import stored
from tripflow.session import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(400)]


def _words(text):
    return re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())


def _texts(seed=3, n=60):
    """Made-up texts with exact copies, near copies, odd and very long ones."""
    rng = np.random.default_rng(seed)
    texts = [" ".join(rng.choice(WORDS, rng.integers(1, 90))) for _ in range(n)]
    for i in range(0, n, 6):
        words = texts[i].split()
        words[len(words) // 2] = "changed"
        texts += [texts[i], " ".join(words)]
    return [*texts, None, "", " \n\t ", "ÀÉÎ it's 42!", "it's <|endoftext|>, Σας\u00a0x", "long " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[0]], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_places_every_token_once(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    pieces = packing.pack_documents(docs).collect()
    covered = Counter()
    for p in pieces:
        ids = np.array([*tokenizer.encode(text[p["doc_id"]] or "", add_special_tokens=False).ids, 1], "<u4")
        assert p["doc_tokens"] == len(ids)
        assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes())
        covered[p["doc_id"]] += p["length"]
        covered["all"] += len(ids) if p["start"] == 0 else 0
    assert sum(p["length"] for p in pieces) == covered["all"]
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= packing.SEQUENCE
    assert packing.pack_documents(nothing).count() == 0


def test_packing_patterns_hold_the_histogram():
    histogram = {5: 7, 4: 2, 3: 9, 1: 4, 10: 2}
    patterns = packing.packing_patterns(histogram, 10)
    assert sum((Counter({n: p.count * k for n, k in Counter(p.lengths).items()}) for p in patterns), Counter()) == histogram
    assert all(sum(p.lengths) <= 10 for p in patterns)

def test_packing_a_frequent_length_leaves_little_padding():
    assert sum(p.count for p in packing.packing_patterns({400: 1_000_001}, 2048)) == 200_001
    mixed = {400: 5_000} | {n: 3 for n in range(1, 2049)}
    patterns = packing.packing_patterns(mixed, 2048)
    assert sum((Counter({n: p.count * k for n, k in Counter(p.lengths).items()}) for p in patterns), Counter()) == mixed
    assert 2048 * sum(p.count for p in patterns) <= 1.01 * sum(n * k for n, k in mixed.items())


@pytest.mark.parametrize("length", [*range(1, 2049, 89), 1024, 1025, 1100, 1366, 2047, 2048])
def test_packing_any_single_length_leaves_little_padding(length):
    histogram = {length: 100_000}
    patterns, cut = packing.patterns_with_cuts(histogram)
    assert sum(p.count * sum(p.lengths) for p in patterns) == 100_000 * length
    assert sum(map(packing.padding, patterns)) <= 0.02 * 100_000 * length
    whole = packing.Cuts.of(histogram, cut, packing.SEQUENCE).whole
    placed = sum((Counter({n: p.count * k for n, k in Counter(p.lengths).items()}) for p in patterns), Counter())
    assert placed == {n: k for n, k in enumerate(whole.tolist()) if k}


def test_packing_cut_remainders_keeps_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts, most of them of a length that leaves sequences of 64 tokens nearly half empty.
    texts = {i: " ".join(["the"] * (37 if i % 10 else i % 64) + [str(i % 7)]) for i in range(600)}
    pieces = packing.pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), sequence=64)
    pieces = pieces.collect()
    reached, filled = Counter(), Counter()
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.array([*tokenizer.encode(texts[p["doc_id"]], add_special_tokens=False).ids, 1], "<u4")
        assert p["start"] == reached[p["doc_id"]]
        assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes())
        reached[p["doc_id"]] += p["length"]
        assert p["doc_tokens"] == len(ids)
    assert all(reached[p["doc_id"]] == p["doc_tokens"] for p in pieces) and len(reached) == 600
    assert len(pieces) > 650
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    padded = sum(64 - n for n in filled.values() if n & (n - 1))
    assert max(filled.values()) <= 64 and padded <= 0.01 * sum(filled.values()) + 64

def _rewritten(rng, n, share):
    """A made-up line of ``n`` words, and the same line with a share of its words replaced."""
    words = rng.integers(10**6, 10**7, n)
    changed = words.copy()
    changed[rng.choice(n, max(1, int(share * n)), replace=False)] = rng.integers(10**6, 10**7, max(1, int(share * n)))
    return [" ".join("".join(chr(97 + int(d)) for d in str(w)) for w in line) for line in (words, changed)]


def test_storing_a_table_leaves_no_shuffled_rows(spark):
    def shuffled():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    stored(spark.range(1000).repartition(3, "id"), "dealt-out")
    stop = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < stop:
        time.sleep(0.1)
    assert not shuffled() - before


def test_questions_are_found_with_other_values(spark, nothing):
    asked = "Today Tom has 3 apples and Tom eats 3 of them before 5 km of walking home again."
    benchmark = spark.createDataFrame([(1, asked), (2, None), (3, "")], "item_id long, text string")
    rows = [
        (1, "so " + asked.replace("Tom", "Ann").replace("3", "7")),
        (2, "so " + asked.replace("Tom has 3", "Ann has 7").replace("Tom eats 3", "Bob eats 8")),
        (3, "nothing of the kind is in this text, which has more than eight words"),
        (4, None),
        (5, ""),
    ]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r["doc_id"] for r in decontamination.find_leaks(made, benchmark).collect()] == [1]
    assert {r["doc_id"] for r in decontamination.without_leaks(made, benchmark).collect()} == {2, 3, 4, 5}
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.find_leaks(made, benchmark.limit(0)).count() == 0


def test_names_at_sentence_starts_may_change(spark):
    asked = "Tom has 3 apples. Tom eats 2 of them. How many apples does Tom have left?"
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    other = asked.replace("Tom", "Ann").replace("3", "9").replace("2", "5")
    rows = [
        (1, other),
        (2, "Now solve this. " + other),
        (3, other.replace("does Ann", "does Bob")),
        (4, asked),
        (5, "The shop has many apples. People eat most of them. How many apples does the shop have left?"),
    ]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {r["doc_id"] for r in found} == {1, 2, 4}


def test_short_questions_are_found_inside_longer_texts(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Who wrote it?")], "item_id long, text string")
    rows = [
        (1, "In the quiz they asked: What is the capital of France? Nobody in the room knew."),
        (2, "What is the capital of France?"),
        (3, "The capital of France is a large city on a river, as everybody knows."),
        (4, "who wrote it"),
        (5, "wrote it"),
    ]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 1), (4, 2)]

def test_questions_are_found_with_equal_new_values_and_added_words(spark):
    asked = (
        "On the way home Tom buys 3 apples and 5 pears at the market near the old bridge and then "
        "he gives 3 of the apples to a friend who lives there, so how many are left for him?"
    )
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    rows = [
        (1, asked.replace("3", "4").replace("5", "4")),
        (2, asked.replace("the old bridge", "the very old bridge")),
        (3, asked.replace("gives 3", "gives 2")),
    ]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 2]


def test_pieces_are_the_longest_matches(docs, nothing, tmp_path):
    vocabulary = {"w", "w1", "12", "2", "an", "ang", "hang", "change", "it"}
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps({"model": {"vocab": {v: i for i, v in enumerate(sorted(vocabulary))}}}))
    entries = {v.encode() for v in vocabulary} | {bytes([b]) for b in range(256)}

    def pieces(word):
        n = 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in entries) :]
            n += 1
        return n

    want = sorted((r["doc_id"], len(_words(r["text"])), sum(map(pieces, _words(r["text"])))) for r in docs.collect())
    assert sorted(map(tuple, wordpiece.count_tokens(docs, str(path)).collect())) == want
    assert wordpiece.count_tokens(nothing, str(path)).count() == 0


def test_languages_are_told_apart(spark, nothing):
    rng = np.random.default_rng(1)
    parts = {"aa": ["tion", "the", "ing", "ou"], "bb": ["eau", "ç", "ment", "lle"]}
    rows = []
    for i in range(300):
        lang = ("aa", "bb")[i % 2]
        rows.append((i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(20)), lang))
    rows += [(900, None, "aa"), (901, "12 !", "bb"), (902, "thetion ing", None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.predict_languages(made).collect()}
    assert all(found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i in found)
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows[:300]]) > 0.97
    assert (found[900]["lang_pred"], found[901]["lang_pred"], found[902]["lang_pred"]) == ("und", "und", "aa")
    assert language.predict_languages(nothing).count() == 0


def test_shards_keep_equal_texts_together(docs, nothing):
    rows = sharding.shard_documents(docs, 4).collect()
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert all(r["size"] == len(text[r["doc_id"]].encode()) + 1 for r in rows)
    shards = {}
    for r in rows:
        assert shards.setdefault(text[r["doc_id"]], r["shard"]) == r["shard"]
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(nothing).count() == 0


def test_best_fit_decreasing_takes_the_tightest_bin():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 60, 300).tolist()
    room, want = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fitting = [(r, b) for b, r in enumerate(room) if r >= sizes[i]]
        if not fitting:
            room.append(100)
            fitting = [(100, len(room) - 1)]
        want[i] = min(fitting)[1]
        room[want[i]] -= sizes[i]
    assert sharding.best_fit_decreasing(sizes, 100) == want


def test_similar_documents_share_a_component(docs, nothing):
    rows = [(r["doc_id"], _words(r["text"])) for r in docs.collect()]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    label = [d for d, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and label[i] < label[j] and 100 * len(a & b) >= 80 * len(a | b):
                    label[j], changed = label[i], True
    want = sorted((d, len(s), c) for (d, _), s, c in zip(rows, sets, label, strict=True))
    assert sorted(map(tuple, ngram_join.near_duplicates(docs).collect())) == want
    assert ngram_join.one_of_each_group(docs).count() == len(set(label))
    assert ngram_join.near_duplicates(nothing).count() == 0


def test_similar_documents_leave_no_large_tables_behind(docs, spark):
    def tables():
        root = Path(checkpoint_root(spark).removeprefix("file:"))
        return {p for p in root.rglob("*") if re.search("shared-ngrams|sets|likely-pairs|pairs-across", p.name)}

    before = tables()
    assert ngram_join.near_duplicates(docs).count() == docs.count()
    assert tables() == before


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(4000, None), (4020, [0.0] * 16), (4040, [math.nan] * 16), (4060, [None] * 16)]
    made = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(made).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(found) == set(range(0, 3000, 20)) and {len(v) for v in found.values()} == {20}
    hits = 0
    for query, got in found.items():
        scores = np.round((vectors * vectors[query]).sum(1), 9)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:20]) & set(got))
    assert hits >= 0.9 * 20 * len(found)
    assert len(neighbours.nearest_neighbours(made.limit(5).where("vec_id < 5")).collect()) == 4
    assert neighbours.nearest_neighbours(made.limit(0)).count() == 0

def test_neighbours_are_found_with_many_projections(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 5)
    n = 6000
    assert round(math.log(n / neighbours.BUCKET_ROWS, 3)) >= 6
    vectors = np.random.default_rng(8).normal(size=(n, 24))
    made = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_neighbours(made).collect()}
    scores = vectors[::20] @ vectors.T
    scores[np.arange(n // 20), np.arange(0, n, 20)] = -np.inf
    true = {(20 * q, int(v)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for v in row}
    assert len(found & true) >= 0.9 * len(true)


def test_addresses_are_judged_by_the_longest_rule(spark):
    urls = {
        1: ("http://WWW.Example.org/es/1?q", "www.example.org", "/es/1", "example.org/es/", "block"),
        2: ("http://a.example.org/en/2", "a.example.org", "/en/2", "org/", "allow"),
        3: ("x://b.com/de/#f", "b.com", "/de/", "com/de/", "block"),
        4: (None, "", "", None, None),
        5: ("no scheme", "", "", None, None),
        6: ("http://cheap-pills.net/buy", "cheap-pills.net", "/buy", None, "block"),
        7: ("http://blog.gardens.net/en/3", "blog.gardens.net", "/en/3", None, "allow"),
    }
    made = spark.createDataFrame([(k, v[0]) for k, v in urls.items()], "page_id long, url string")
    for r in url_filter.judge_urls(made).collect():
        want = urls[r["page_id"]]
        assert (r["host"], r["path"], r["rule"]) == want[1:4]
        assert r["verdict"] in ((want[4],) if want[4] else ("allow", "block"))
    assert url_filter.judge_urls(made.limit(0)).count() == 0


def test_scores_follow_exact_counts(docs, nothing):
    rows = [(r["doc_id"], [*_words(r["text"]), None]) for r in docs.collect()]
    counts = Counter(w for d, words in rows if zlib.crc32(str(d).encode()) % 10 for w in words)
    n, v = sum(counts.values()), len(counts)
    want = {}
    for d, words in rows:
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        want[d] = (len(words), sum(counts[w] > 0 for w in words), n, base)
    found = lm.score_documents(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == want[r["doc_id"]][:3]
        assert r["base_score"] == pytest.approx(want[r["doc_id"]][3])
        assert r["score"] < 0
    assert lm.score_documents(nothing).count() == 0

def test_pairs_of_rare_words_count_in_every_part_of_the_filter(spark, monkeypatch):
    rng = np.random.default_rng(9)
    texts = [" ".join(f"x{i}" for i in rng.integers(0, 3000, 3000)) for _ in range(30)]
    learnt, held_out = ([i for i in range(400) if (zlib.crc32(str(i).encode()) % 10 == 0) == out] for out in (False, True))
    rows = [(i, f"{t} rare pair" if n < 4 else t) for n, (i, t) in enumerate(zip(learnt, texts, strict=False))]
    rows += [(held_out[0], "rare pair"), (held_out[1], "pair rare")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r["doc_id"]: r["score"] for r in lm.score_documents(made).collect()}
    assert whole[held_out[0]] > whole[held_out[1]] + 1
    monkeypatch.setattr(lm, "SEGMENTS", 16)
    assert {r["doc_id"]: r["score"] for r in lm.score_documents(made).collect()} == pytest.approx(whole)


def test_texts_are_stored_once_however_many_parts_the_filter_has(spark, monkeypatch):
    made = spark.createDataFrame([(i, f"some text {i}" if i % 5 else None) for i in range(40)], "doc_id long, text string")
    whole = {r["doc_id"]: r["score"] for r in lm.score_documents(made).collect()}
    tables, store = [], lm.stored
    monkeypatch.setattr(lm, "stored", lambda df, name: tables.append(df.columns) or store(df, name))
    monkeypatch.setattr(lm, "SEGMENTS", 16)
    assert {r["doc_id"]: r["score"] for r in lm.score_documents(made).collect()} == pytest.approx(whole)
    assert sum("text" in columns for columns in tables) == 1
