"""Mixing sources on rows made up for the test."""

from collections import Counter, defaultdict

import pytest

from tripflow.llm import mixing

DOCS = "doc_id long, text string, source string, copies string, _row int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for source, documents, words in (("a", 300, 40), ("b", 900, 30), ("ä", 50, 20), (None, 200, 25), ("none", 3, 0)):
        for i in range(documents):
            rows.append((len(rows), "w\t\n" * (words + i % 7) if words else [None, "", " \n"][i], source, "own", 7))
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


def _targets(sizes, weights, most=3):
    """Share out by weight; whatever exceeds a ceiling is shared again."""
    target = dict.fromkeys(sizes, 0.0)
    left, open_ = float(sum(sizes.values())), set(sizes)
    while left > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        share = {s: left * weights[s] / total for s in open_}
        left = 0.0
        for s, more in share.items():
            target[s] += more
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                open_.discard(s)
    return target


def test_words_taken_come_near_targets_shared_out_by_weight(docs):
    plan = mixing.mixing_plan(docs).collect()
    assert len(plan) == docs.count()
    sizes, taken, given = Counter(), Counter(), {}
    for r in plan:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        given[r["source"]] = (r["source_size"], r["target"])
    want = _targets(sizes, {"a": 5, "b": 2, "none": 1, "ä": 5, None: 2})
    assert want["ä"] == 3 * sizes["ä"]  # this source is too small for its share
    for source, size in sizes.items():
        assert given[source] == (size, pytest.approx(want[source]))
        assert taken[source] == pytest.approx(want[source], rel=0.01)
    assert max(r["copies"] for r in plan) <= 3


def test_documents_are_taken_whole_and_alike_in_every_run(docs):
    copies = {r["doc_id"]: r["copies"] for r in mixing.mixing_plan(docs).collect()}
    mixed = mixing.mixed_documents(docs.repartition(7))
    assert mixed.columns == docs.columns
    taken = defaultdict(int)
    for r in mixed.collect():
        taken[r["doc_id"]] += 1
        assert r["copies"] == "own"
    assert dict(taken) == {d: n for d, n in copies.items() if n}


def test_repeated_rows_and_empty_tables(docs):
    twice = docs.unionByName(docs)
    per_row = {(r["doc_id"], r["copies"]) for r in mixing.mixing_plan(twice).collect()}
    assert len(per_row) == docs.count()
    assert mixing.mixing_plan(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
    assert mixing.mixing_plan(docs.where("source = 'none'")).count() == 3
