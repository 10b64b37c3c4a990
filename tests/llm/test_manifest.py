"""The hash tree on rows made up for the test, against one built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tripflow.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, steps string, received string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The last node, and per leaf the (left, right) siblings on its way there."""
    steps, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 3
            steps[leaf].append(("".join(level[first:i]), "".join(level[i + 1 : first + 3])))
            at[leaf] = i // 3
        level = [_hash(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], steps


def _rows():
    """Groups of 1, 2, 3, 4, 10 and 5,000 rows, one of them without a name."""
    sizes = {None: 4, "": 1, "Z": 2, "a": 3, "é": 10, "hot": 5_000}
    rows, doc = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            text = [None, "", "one\ntwo", "ein Wort", "漢字"][doc % 5]
            rows.append((doc * 7 % 6_007, text, "en" if doc % 3 else None, source, doc, "own", "changed"))
            doc += 1
    return rows


@pytest.fixture(scope="module")
def rows():
    return _rows()


def test_proofs_equal_a_tree_built_node_by_node(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    want, subroots, grown = {}, [], []
    for source in sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(r for r in rows if r[3] == source)
        leaves = [_leaf((r[0], r[3], r[2], r[4], r[1])) for r in own]
        subroot, steps = _tree(leaves)
        grown.append((own, leaves, steps))
        subroots.append(subroot)
    root, above = _tree(subroots)
    for (own, leaves, steps), subroot, rest in zip(grown, subroots, above, strict=True):
        for row, leaf, step in zip(own, leaves, steps, strict=True):
            want[row[0]] = (leaf, step + rest, subroot, root)
    got = manifest.dataset_manifest(docs).collect()
    assert {r["doc_id"]: (r["leaf"], [tuple(s) for s in r["steps"]], r["subroot"], r["root"]) for r in got} == want


def test_only_changed_rows_fail_verification(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    docs = docs.withColumn("received", F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    checked = manifest.dataset_manifest(docs, received={"text": "received"})
    failed = {r["doc_id"] for r in checked.where(~F.col("verified")).collect()}
    assert checked.count() == len(rows)
    assert failed == {r[0] for r in rows if r[0] % 5 == 0 and r[1] is not None}


def test_repeated_rows_null_keys_single_rows_and_empty_tables(spark):
    same = (1, "t", None, "s", 1, "", "")
    docs = spark.createDataFrame([same, same, (None, None, None, "s", None, "", "")], DOCS)
    got = manifest.dataset_manifest(docs).collect()
    first, leaf = _leaf((None, "s", None, None, None)), _leaf((1, "s", None, 1, "t"))
    assert sorted(r["leaf"] for r in got) == sorted([first, leaf, leaf])
    assert {r["root"] for r in got} == {_hash(first, leaf, leaf)}
    alone = manifest.dataset_manifest(docs.limit(1)).withColumn("proof", manifest.proof_digest(F.col("steps"))).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"]
    assert alone["proof"] == _hash("")
    assert manifest.dataset_manifest(docs.limit(0)).count() == 0
