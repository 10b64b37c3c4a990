"""Identify the language of documents.

A text is the average of the embeddings of its hashed subwords (runs of three
and four bytes), classified by a linear softmax.  Embeddings and softmax are
trained together by stochastic gradient descent on a bounded sample of labelled
documents.  A temperature fitted on documents kept out of training turns the
softmax into probabilities that can be trusted as a threshold for rejection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import unwrapped, wrapped
from tripflow.llm.words import Block, text_blocks

UNKNOWN = "und"
SIZES = (3, 4)
BUCKETS = 1 << 15
DIMENSIONS = 16
# Documents per language that training reads, whatever the size of the table.
SAMPLE_PER_LANGUAGE = 600
# A document whose likeliest language has a smaller probability is rejected.
LEAST_SCORE = 0.5
EPOCHS = 6


def subwords(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each run of ``size`` bytes, runs per document); none crosses into another document."""
    data = block.data
    n = max(0, len(data) - size + 1)
    code = np.zeros(n, np.uint32)
    for j in range(size):
        code = (code << np.uint32(8)) | data[j : j + n]
    buckets = (code * np.uint32(0x9E3779B1) + np.uint32(size)) * np.uint32(0x85EBCA6B) >> np.uint32(17)
    if block.n > 1:
        inside = np.ones(n, bool)
        for j in range(1, size):  # runs that start fewer than ``size`` bytes before a document's end
            starts = block.bounds[1:] - j
            inside[starts[(starts >= 0) & (starts < n)]] = False
        buckets = buckets[inside]
    return buckets, np.maximum(np.diff(block.bounds) - size + 1, 0)


def _averages(weights: np.ndarray, block: Block) -> np.ndarray:
    """Mean row of ``weights`` over each document's subwords; zeros where it has none."""
    total, counted = np.zeros((block.n, weights.shape[1]), weights.dtype), np.zeros(block.n, np.int64)
    for size in SIZES:
        buckets, counts = subwords(block, size)
        full = counts > 0
        if full.any():
            firsts = (np.cumsum(counts) - counts)[full]
            for k, column in enumerate(np.ascontiguousarray(weights.T)):
                total[full, k] += np.add.reduceat(column[buckets], firsts)
        counted += counts
    return total / np.maximum(counted, 1)[:, None]


@dataclass
class LanguageModel:
    """``weights`` holds each subword's embedding already multiplied by the softmax layer."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """(index of the likeliest language, its probability) per document."""
        chances = softmax((_averages(self.weights, block) + self.bias) / self.temperature)
        return chances.argmax(1), chances.max(1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], seed: int = 7) -> LanguageModel:
    """Train on documents given as (buckets, their shares of the text, language index)."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(texts))
    kept_out, training = order[: len(order) // 5], order[len(order) // 5 :]
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        for i in rng.permutation(training):
            buckets, shares, language = texts[i]
            hidden = shares @ embeddings[buckets]
            error = softmax(hidden @ layer + bias)
            error[language] -= 1
            back = layer @ error
            layer -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            embeddings[buckets] -= rate * shares[:, None] * back
    weights = embeddings @ layer
    checked = kept_out if len(kept_out) else training
    scores = np.array([texts[i][1] @ weights[texts[i][0]] + bias for i in checked])
    truth = np.array([texts[i][2] for i in checked])

    def loss(temperature: float) -> float:
        return -np.log(softmax(scores / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = min(np.geomspace(0.2, 10, 40), key=loss)
    return LanguageModel(languages, weights.astype(np.float32), bias.astype(np.float32), float(temperature))


def _lowered(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from (doc_id, text, lang); rows with a null text or lang are left out.

    Reads about ``per_language`` documents of each language, chosen by a hash
    of their id and text, and never more than twice that in all.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    totals = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0)
    draw = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / totals[k])])
    sample = usable.where(draw < share[F.col("lang")]).limit(2 * per_language * len(languages))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(_lowered(batch["text"]), 1):
                buckets, times = np.unique(np.concatenate([subwords(block, n)[0] for n in SIZES]), return_counts=True)
                yield pa.record_batch(
                    [
                        pa.array([buckets.astype(np.int32)]),
                        pa.array([times.astype(np.int32)]),
                        batch["lang"][block.first : block.first + 1],
                    ],
                    ["buckets", "times", "lang"],
                )

    counted = sample.select("text", "lang").mapInArrow(count, "buckets array<int>, times array<int>, lang string").toArrow()
    rows = [
        (lang.as_py(), buckets.values.to_numpy(), times.values.to_numpy())
        for buckets, times, lang in zip(counted["buckets"], counted["times"], counted["lang"])
    ]
    found = [
        (buckets, times / times.sum(), languages.index(lang))
        for lang, buckets, times in sorted(rows, key=lambda r: (r[0], r[1].tobytes(), r[2].tobytes()))
        if len(buckets)
    ]
    if not found:  # labelled texts, but none with a subword
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0)
    return fit(found, languages)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) appended, from whole texts.

    A null text or one without a letter is ``und`` with score 0, as is every
    text when the model knows no language.  Columns of ``docs`` named like the
    new ones are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    spark_schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spoken = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False)
            languages, scores = [], []
            for block in text_blocks(_lowered(batch["text"])):
                if model.languages:
                    best, score = model.predict(block)
                    languages += [model.languages[i] for i in best]
                    scores += score.tolist()
                else:
                    languages += [UNKNOWN] * block.n
                    scores += [0.0] * block.n
            columns = [batch[c] for c in names]
            columns.append(pc.if_else(spoken, pa.array(languages, pa.string()), UNKNOWN))
            columns.append(pc.if_else(spoken, pa.array(scores, pa.float64()), 0.0))
            yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score"])

    return docs.select(*names).mapInArrow(predict, spark_schema)


def fold(doc_id: str, folds: int):
    """A document's fold, from the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)), F.lit(0))


def predict_languages(docs: DataFrame, folds: int = 5, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predict every document's language, learning only from folds other than 0.

    One row per document: doc_id, held_out, lang_pred, score.
    """
    model = train(docs.where(fold("doc_id", folds) != 0).select("doc_id", "text", "lang"), per_language)
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", folds) == 0).alias("held_out"), "lang_pred", "score"
    )


def in_known_language(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without those whose language cannot be told, learning from their own ``lang``.

    Where no labelled text teaches a language, all documents stay.  All columns keep their
    values, whatever their names.
    """
    model = train(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)
    return unwrapped(identify(wrapped(docs), model).where(known), docs.columns)
