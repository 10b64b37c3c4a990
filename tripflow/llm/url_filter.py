"""Allow or block web pages by their address.

Written rules decide first.  Any other address is judged by a logistic
regression on hashed character n-grams of host and path, trained from a small
table of labelled addresses.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 14


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled addresses that come with the library: (url, blocked)."""
    with (Path(__file__).parent / "labelled_urls.csv").open(encoding="utf-8") as lines:
        rows = [(r["url"], float(r["blocked"])) for r in csv.DictReader(lines)]
    return spark.createDataFrame(rows, "url string, blocked double")


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path) of an address; both empty without ``://`` or for null."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def _grams(text: Column, mark: str) -> Column:
    framed = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))))

    return F.flatten(F.array(*[of_size(n) for n in GRAM_SIZES]))


def _features(rows: DataFrame) -> DataFrame:
    """Hashed n-gram counts; digits count as one sign, so numbering carries no weight."""
    host, path = (F.regexp_replace(part, "[0-9]+", "0") for part in ("host", "path"))
    grams = F.concat(_grams(host, "h"), _grams(path, "p"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features").transform(
        rows.withColumn("_grams", grams)
    )


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on (url, blocked 0/1); rows with a null in either column are left out."""
    host, path = split_url(F.col("url"))
    rows = labelled.where(F.col("url").isNotNull() & F.col("blocked").isNotNull())
    rows = rows.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("blocked"))
    return LogisticRegression(
        featuresCol="_features", labelCol="blocked", regParam=0.0005, standardization=False
    ).fit(_features(rows))


def _fits(rule: Rule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    block_from: float = 0.5,
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, block_probability.

    The longest fitting rule decides; ``rule`` is null where none fits and the
    model decides, blocking from probability ``block_from``.  An address that
    is null or has no ``://`` has an empty host and path and is judged by the
    model like any other.
    """
    model = train(labelled if labelled is not None else labelled_urls(pages.sparkSession))
    host, path = split_url(F.col("url"))
    rows = _features(pages.select("page_id", host.alias("host"), path.alias("path")))
    scored = (
        model.setProbabilityCol("_probability")
        .transform(rows)
        .withColumn("block_probability", vector_to_array("_probability")[1])
    )
    by_length = sorted(rules, key=lambda r: -len(r.text))
    none = F.lit(None).cast("string")
    rule = F.coalesce(none, *[F.when(_fits(r), F.lit(r.text)) for r in by_length])
    ruled = F.coalesce(none, *[F.when(_fits(r), F.lit(r.verdict)) for r in by_length])
    judged = F.when(F.col("block_probability") >= block_from, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(ruled, judged).alias("verdict"), "block_probability"
    )
