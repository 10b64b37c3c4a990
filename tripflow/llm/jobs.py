"""Ready-to-run jobs over a folder of tables.

Each takes a session and the folder that holds ``documents.parquet``,
``benchmark.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    alignment,
    decontamination,
    language,
    line_dedup,
    lm,
    mixing,
    neighbours,
    ngram_join,
    packing,
    sharding,
    url_filter,
    wordpiece,
)
from tripflow.session import configure


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, with lines removed that an earlier one has."""
    return line_dedup.dedupe_lines(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question."""
    benchmark = _table(spark, tables_dir, "benchmark")
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), benchmark)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy word pieces of every document."""
    return wordpiece.count_tokens(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language."""
    return language.predict_languages(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of near-equal size."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under language models of the corpus."""
    return lm.score_documents(_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    plan = mixing.mixing_plan(_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken)


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.alignment_statistics(_table(spark, tables_dir, "documents"))
