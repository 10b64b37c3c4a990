"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed
placeholders.  Windows of template words are joined by hash.  Where a question has
placeholders, equal values of the question must be equal in the document too, so the
same question with new values is found and a chance likeness is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import sent_if_small, stored

# A power of two.
WINDOW = 8
# The part of a question's windows that must be in a document.
LEAST_SHARE = 0.5

NUMBER, NAME, UNIT = "#", "@", "%"
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degrees"
).split()
# Capitalised at the start of a sentence, these are words like any other.
OPENING_WORDS = (
    "The An This That These Those There Here What Which Who Whose When Where Why How If In On At For From To Of With "
    "And But Or So As By After Before During Each Every All Some Then Than While Is Are Was Were Do Does Did Can Could "
    "Will Would Should It Its He She They We You His Her Their Our Your My"
).split()
SIGNS = "[.,;:!?\"'()\\[\\]*_`]+"


def one_spaced(text: Column) -> Column:
    """The text with single spaces between words; null counts as empty."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\t-\\r][ \\t-\\r]*| [ \\t-\\r]+", " "))


def template(spaced: Column) -> Column:
    """Words with placeholders for numbers, units after numbers, and names; as many words as before.

    A name is a capitalised word that follows a word in lower case or a comma, or that
    starts a sentence and is none of ``OPENING_WORDS``.
    """
    # Each pattern starts with a plain character, which keeps the search fast.
    opening = "|".join(OPENING_WORDS)
    name = rf"\p{{Lu}}(?<=^.|[\p{{Ll}},.!?:;\"')] .)\p{{Ll}}++(?<!(?:^| )(?:{opening}))"
    named = F.regexp_replace(spaced, name, NAME)
    numbered = F.regexp_replace(named, "[0-9][0-9.,:/]*", NUMBER)
    measured = F.regexp_replace(numbered, rf"# (?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"{NUMBER} {UNIT}")
    return F.lower(F.regexp_replace(measured, SIGNS, ""))


def _windows(words: Column) -> Column:
    """A hash for each window of ``WINDOW`` words; a shorter text has none.

    Neighbours are hashed together, then neighbouring pairs, then fours.
    """
    hashes, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW:
        after = F.slice(hashes, width + 1, F.greatest(F.size(words), F.lit(1)))
        hashes, width = F.zip_with(hashes, after, lambda a, b: F.xxhash64(a, b)), 2 * width
    return F.slice(hashes, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))


def _short_windows(words: Column, width: int) -> Column:
    """A hash for each window of ``width`` words."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1))))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width))), F.array().cast("array<long>"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SHARE) -> DataFrame:
    """One row per document and question found in it: doc_id, text_id, item_id, share.

    ``text_id`` is the hash of the document's text, which tells apart rows that
    repeat a doc_id.  Empty and null texts and questions match nothing.  Repeated
    rows of either table are reported once.
    """
    items = benchmark.select("item_id", one_spaced(F.col("text")).alias("raw")).where(F.col("raw") != "").distinct()
    items = items.withColumn("words", F.split(template(F.col("raw")), " "))
    # A question shorter than a window is one window of its own length.
    whole = F.when(F.size("words") < WINDOW, F.array(F.xxhash64("words"))).otherwise(_windows(F.col("words")))
    asked = stored(items.select("item_id", F.posexplode(whole).alias("item_at", "window")), "benchmark-windows")
    short = items.select(F.size("words").alias("n")).where(F.col("n") < WINDOW).distinct().collect()
    windows = [_windows(F.col("words")), *[_short_windows(F.col("words"), r["n"]) for r in short]]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), one_spaced(F.col("text")).alias("raw"))
    read = texts.where(F.col("raw") != "").select("doc_id", "text_id", F.split(template(F.col("raw")), " ").alias("words"))
    met = (
        read.select("doc_id", "text_id", F.explode(F.array(*windows)).alias("windows"))
        .select("doc_id", "text_id", F.posexplode("windows").alias("at", "window"))
        .join(sent_if_small(asked), "window")
        .groupBy("doc_id", "text_id", "item_id")
        .agg(
            F.count_distinct("item_at").alias("n"),
            F.mode(F.col("at") - F.col("item_at")).alias("shift"),
            F.collect_set(F.struct("item_at", (F.col("at") - F.col("item_at")).alias("shift"))).alias("met"),
        )
    )
    sizes = asked.groupBy("item_id").agg(F.count_distinct("item_at").alias("windows"))
    found = met.join(F.broadcast(sizes), "item_id").where(F.col("n") >= least * F.col("windows"))
    found = stored(found.withColumn("share", F.col("n") / F.col("windows")).drop("n", "windows"), "benchmark-matches")
    return _consistent(found, items, texts)


def _consistent(found: DataFrame, items: DataFrame, texts: DataFrame) -> DataFrame:
    """Matches in which equal values of the question are equal in the document.

    A value's place in the document follows from the matching windows around it; one
    that no such window covers is not compared.
    """
    marks = F.array(*map(F.lit, (NUMBER, NAME, UNIT)))
    slots = (
        items.select(
            "item_id",
            F.posexplode("words").alias("item_at", "word"),
            F.split("raw", " ").alias("said"),
            (F.size(F.array_except("words", marks)) == 0).alias("bare"),
        )
        .where(F.array_contains(marks, F.col("word")))
        .select("item_id", "item_at", "bare", F.regexp_replace(F.get("said", F.col("item_at")), SIGNS, "").alias("asked"))
    )
    open_matches = stored(found.join(slots.select("item_id").distinct(), "item_id", "left_semi"), "matches-with-slots")
    plain = found.join(slots.select("item_id").distinct(), "item_id", "left_anti")
    keys = ["doc_id", "text_id", "item_id", "share"]

    def shift(slot: Column) -> Column:
        covering = F.filter("met", lambda w: (slot["item_at"] >= w["item_at"]) & (slot["item_at"] < w["item_at"] + WINDOW))
        # A window that occurs several times counts where most of the question is.
        nearest = F.transform(covering, lambda w: F.struct(F.abs(w["shift"] - F.col("shift")), w["shift"].alias("shift")))
        return F.array_min(nearest)["shift"]

    said = (
        texts.join(sent_if_small(open_matches), ["doc_id", "text_id"])
        .join(slots.groupBy("item_id").agg(F.collect_list(F.struct("item_at", "bare", "asked")).alias("slots")), "item_id")
        .withColumn("said", F.split("raw", " "))
        .select(
            *keys,
            F.explode(
                F.transform(
                    "slots",
                    lambda s: F.struct(
                        s["bare"].alias("bare"),
                        s["asked"].alias("asked"),
                        F.regexp_replace(F.get("said", (s["item_at"] + shift(s)).cast("int")), SIGNS, "").alias("given"),
                    ),
                )
            ).alias("slot"),
        )
        .select(*keys, "slot.*")
    )
    compared = F.when(F.col("given").isNotNull(), F.col("asked"))
    fits = F.count_distinct("asked", "given") == F.count_distinct(compared)
    # A question of nothing but values is only found with its own.
    other = F.bool_or(F.col("bare") & ~F.col("asked").eqNullSafe(F.col("given")))
    consistent = said.groupBy(*keys).agg((fits & ~other).alias("fits"))
    return plain.select(*keys).unionByName(consistent.where("fits").select(*keys))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a benchmark question is found."""
    leaks = stored(find_leaks(docs, benchmark).select("doc_id", "text_id").distinct(), "leaking-documents")
    leaks = leaks.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"))
    same = docs["doc_id"].eqNullSafe(F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_text"))
    return docs.join(sent_if_small(leaks), same, "left_anti")
