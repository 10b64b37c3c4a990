"""Results over whole tables that single rows don't show; all texts and vectors are made up for the tests."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tripflow.llm import language, lm, neighbours, sharding
from tripflow.session import configure

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, n_removed string, lang_pred int"


def test_a_huge_group_leaves_the_other_shards_equal(spark):
    huge = spark.range(3_000).select("id", F.lit("x" * 99).alias("text"))
    others = spark.range(3_000, 10_000).select("id", F.rpad(F.col("id").cast("string"), 99, "y").alias("text"))
    docs = huge.unionByName(others).withColumnRenamed("id", "doc_id")
    loads = sharding.shard_documents(docs).groupBy("shard").agg(F.sum("size")).collect()
    sizes = sorted(r[1] for r in loads)
    assert len(sizes) == 16
    assert sizes[-1] == 300_000
    assert sizes[-2] <= 1.02 * sizes[0]


def test_one_longer_vector_does_not_displace_the_others(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=65 if i == 7 else 64).tolist()) for i in range(60)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r["query_id"] for r in found.collect()} == {0, 20, 40}
    assert 7 not in {r["vec_id"] for r in found.collect()}


@pytest.fixture(scope="module")
def model(spark):
    """A model of 400 texts over 300 words, and each word's followers in them."""
    rng = np.random.default_rng(4)
    words = [f"word{i}" for i in range(300)]
    often = 1 / np.arange(1, 301)
    texts = [" ".join(rng.choice(words, 40, p=often / often.sum())) for _ in range(400)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_invented_words_score_below_real_text(spark, model):
    made = spark.createDataFrame([(10_000 + i, " ".join(f"zq{i}x{j}" for j in range(40))) for i in range(40)], model.schema)
    rows = lm.score_documents(model.unionByName(made)).where("held_out").collect()
    rate = {r["doc_id"]: r["score"] / r["n_tokens"] for r in rows}
    assert max(s for d, s in rate.items() if d >= 10_000) < min(s for d, s in rate.items() if d < 10_000)


def test_probabilities_after_any_word_add_up_to_at_most_one(model):
    words = lm.stored(lm._counted(model, lambda tokens, counts: tokens), "word-counts")
    trained, grams, segments = lm.train(model.select("text"), words)
    held = lm.CountFilter.build(grams, 0, segments)
    known = words.toPandas()["gram"].to_numpy().view(np.uint64)
    for before in known[:20]:
        tokens = np.column_stack([np.full(len(known), before), known]).ravel()
        counts = np.full(len(known), 2)
        chances = 10 ** trained.score(tokens, counts, held.read(tokens, counts))[1::2]
        assert chances.sum() + trained.unseen * (1 - lm.PAIR_WEIGHT) <= 1.02  # the filter errs now and then


def test_without_labels_every_document_stays(spark):
    rows = [(i, t, None, "s", 1, "own", "own", 5) for i, t in enumerate(["some text", None, "", "другой текст"])]
    docs = spark.createDataFrame(rows, DOCS)
    assert language.in_known_language(docs).collect() == docs.collect()
    blank = spark.createDataFrame([(1, "", "en", "s", 1, "own", "own", 5)], DOCS)
    assert [r["lang_pred"] for r in language.predict_languages(blank.unionByName(docs)).collect()] == ["und"] * 5


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    texts = configure(spark).range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    assert texts.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 5 << 20


@pytest.fixture(scope="module")
def corpus(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def scratch_dir_of_module(tmp_path_factory):
    return os.fspath(tmp_path_factory.mktemp("corpus"))
