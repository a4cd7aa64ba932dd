"""How the filters of a cleaning run interact: what each one removes in every order of application.

A document is described by the set of filters it fails, a bit mask, so all
texts are read once.  Documents with equal masks are counted together in
*cells*, and every order of the filters is then followed over the cells alone:
a recursive query extends each prefix of filters by the unused ones, and every
prefix has the figures of its last step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import staged

WORD_BREAKS = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_filters(text: Column) -> dict[str, Column]:
    """True where a text is too short, repeats its words, shouts, or holds markup characters."""
    words = F.filter(F.split(text, WORD_BREAKS), lambda word: word != "")
    n_words = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n_words,
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_cells(documents: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Count documents by part and failed filters: part, mask, n, good and toxic.

    Bits 0 to 3 of the mask stand for ``text_filters``, bit 4 for a text that
    a smaller doc_id has too.  Equal texts are counted by digest before they
    meet, so a text with many copies is no heavier than any other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    read = documents.select("doc_id", part.alias("part"), text.alias("text"))
    failed = [F.when(fails, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(text_filters(F.col("text")).values())]
    rows = read.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), sum(failed[1:], failed[0]).alias("mask"))
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    kind = ["digest", "part", "mask", "good", "toxic"]
    flag = lambda name: F.coalesce(F.col(name), F.lit(False)).alias(name)
    by_id = (
        rows.join(known, "doc_id", "left")
        .select("doc_id", "digest", "part", "mask", flag("good"), flag("toxic"))
        .groupBy("doc_id", *kind)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_text = by_id.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first_id"),
        F.min_by("n", "doc_id").alias("n_first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("n_without_id"),
    )
    # At most one row for each part and label of a text meets here.
    is_first = F.col("first_id") == F.min("first_id").over(Window.partitionBy("digest"))
    unique = F.col("n_without_id") + F.when(is_first, F.col("n_first")).otherwise(0)
    split = by_text.select("part", "mask", "good", "toxic", "n", unique.alias("unique"))
    both = F.array(
        F.struct(F.col("mask").alias("mask"), F.col("unique").alias("n")),
        F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("unique")).alias("n")),
    )
    return (
        split.select("part", "good", "toxic", F.inline(both))
        .groupBy("part", "mask")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
        )
    )


def filter_orders(spark, letters: str) -> DataFrame:
    """Every prefix of every order of ``letters``: prefix, letter (its last one), bit and the bits applied before."""
    choices = ", ".join(f"('{letter}', {1 << bit})" for bit, letter in enumerate(letters))
    return spark.sql(f"""
        WITH RECURSIVE choice(letter, bit) AS (VALUES {choices}),
        prefixes(prefix, letter, bit, before) AS (
            SELECT letter, letter, bit, 0 FROM choice
            UNION ALL
            SELECT concat(p.prefix, c.letter), c.letter, c.bit, p.before | p.bit
            FROM prefixes p JOIN choice c ON ((p.before | p.bit) & c.bit) = 0
        )
        SELECT * FROM prefixes""")


def audit_filters(cells: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``cells`` has part, mask, n, good and toxic (see ``failed_cells``); bit i
    of a mask stands for the i-th letter.  Returns part, filter_order, step
    (from 1), the counts in ``MEASURES`` and shapley, the filter's removed
    documents summed over all orders.  An empty table gives no rows.
    """
    spark = cells.sparkSession
    prefixes = staged(filter_orders(spark, letters))
    fails, caught = F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    total = lambda column, condition: F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("bigint")
    # A few hundred prefixes with 2^letters masks each, whatever the corpus.
    masks = F.explode(F.sequence(F.lit(0), F.lit((1 << len(letters)) - 1)))
    steps = (
        cells.join(F.broadcast(prefixes.withColumn("mask", masks)), "mask")
        .groupBy("part", "prefix", "letter")
        .agg(
            total("n", ~fails & ~caught).alias("kept"),
            total("n", fails & ~caught).alias("removed"),
            total("n", fails & caught).alias("redundant"),
            total("n", F.col("mask") == F.col("bit")).alias("unique_fails"),
            total("good", fails & ~caught).alias("good_lost"),
            total("toxic", fails & ~caught).alias("toxic_lost"),
        )
    )
    orders = prefixes.where(F.length("prefix") == len(letters)).select(F.col("prefix").alias("filter_order"))
    begun = F.transform(F.sequence(F.lit(1), F.lit(len(letters))), lambda step: F.substring("filter_order", F.lit(1), step))
    # A prefix of k filters begins (letters - k)! orders.
    begins = F.element_at(F.array(*[F.lit(math.factorial(len(letters) - k)) for k in range(1, len(letters) + 1)]), F.length("prefix"))
    shapley = F.sum(F.col("removed") * begins).over(Window.partitionBy("part", "letter"))
    return (
        steps.withColumn("shapley", shapley)
        .join(F.broadcast(orders.withColumn("prefix", F.explode(begun))), "prefix")
        .select("part", "filter_order", F.length("prefix").alias("step"), *MEASURES, "shapley")
    )


def filter_interactions(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Audit the five filters over all ``documents`` (doc_id, text and the column ``part``).

    A: under 200 words.  B: fewer than half of the words are distinct.  C: more
    than 3% capitals.  D: markup characters.  E: a smaller doc_id has the same
    text.  ``labels`` gives doc_id, quality and toxic; documents without labels
    are neither good nor toxic, and several labels count as good or toxic if
    one of them does.  A null text is empty and a null part the empty string.
    A row without doc_id is no copy and has none.  Repeated rows each count.
    Other columns are ignored.
    """
    cells = failed_cells(documents, labels, F.coalesce(F.col(part).cast("string"), F.lit("")))
    return audit_filters(staged(cells))
