"""Benchmark decontamination by a prefix-filtered join of word shingles.

Every benchmark item is cut into windows of consecutive words.  A window occurs
in a document only if all its shingles do, so its rarest shingle in the corpus
is a sufficient prefix: windows are looked up by that one, placed by its
offset, bounded by the document's length, and then verified shingle by shingle.
All steps are DataFrame operations; only the benchmark's side is broadcast, and
only if it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.storage import if_small, staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3


def folded_words(text: str) -> Column:
    """Words of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _shingles(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    rest = "".join(f", {words}[i + {k}]" for k in range(1, size))
    return F.expr(f"transform(slice({words}, 1, greatest(size({words}) - {size - 1}, 0)), (w, i) -> xxhash64(w{rest}))")


def _windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Distinct windows of all items: window (a digest), its length, shingle size and shingles, and the items that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), folded_words("text").alias("words")).where("size(words) > 0")
    cut = items.select(
        "item_id", F.least(F.size("words"), F.lit(length)).alias("length"), "words"
    ).select("item_id", "length", F.explode(F.expr("transform(sequence(1, size(words) - length + 1), i -> slice(words, i, length))")).alias("words"))
    shingles = F.when(F.col("length") >= SHINGLE, _shingles("words", SHINGLE))
    for size in range(1, SHINGLE):
        shingles = shingles.when(F.col("length") == size, _shingles("words", size))
    return cut.select(
        F.xxhash64("words").alias("window"), "item_id", "length", F.least("length", F.lit(SHINGLE)).alias("size"), shingles.alias("shingles")
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Find windows of ``benchmark`` (item_id, text) in every text of ``documents`` (doc_id, text).

    A window is ``window_words`` consecutive words of an item; a shorter item
    is one window, and one without words has none.  Returns per row: doc_id,
    n_words, n_hit (words inside any occurrence), n_items and items (sorted
    item_ids with occurring windows).  Null or empty texts have no words and
    are clean; repeated rows are each reported; items with a null id count as
    hits but are not listed; extra columns are ignored; with an empty benchmark
    all documents are clean.
    """
    windows = staged(_windows(benchmark, window_words))
    shingled = staged(windows.dropDuplicates(["window"]).select("window", "length", "size", F.posexplode("shingles").alias("offset", "shingle")))
    wanted = if_small(staged(shingled.select("size", "shingle").distinct()))

    key = [F.xxhash64("doc_id", "text").alias("doc")]  # never null, and equal only for repeated rows
    texts = documents.select(*key, folded_words("text").alias("words"))
    counted = documents.select("doc_id", *key, F.size(folded_words("text")).cast("bigint").alias("n_words"))
    key = ["doc"]
    found = None
    for (size,) in shingled.select("size").distinct().collect():  # at most SHINGLE sizes
        runs = texts.select(*key, F.size("words").alias("n_words"), F.posexplode(_shingles("words", size)).alias("place", "shingle"))
        met = runs.join(wanted.where(F.col("size") == size).select("shingle"), "shingle", "left_semi").withColumn("size", F.lit(size))
        found = met if found is None else found.union(met)
    none = F.array().cast("array<string>")
    if found is None:
        return counted.select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_hit"), F.lit(0).cast("bigint").alias("n_items"), none.alias("items"))
    found = staged(found.select(*key, "n_words", "place", "size", "shingle").distinct())

    # The rarest shingle of each window that has all its shingles somewhere in the corpus.
    frequency = found.groupBy("size", "shingle").agg(F.count(F.lit(1)).alias("n"))
    prefix = (
        shingled.join(frequency, ["size", "shingle"], "left")
        .groupBy("window", "length", "size")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"))
        .where("rarest.n > 0")
        .select("window", "length", "size", "rarest.offset", "rarest.shingle")
    )
    likely = (
        found.join(if_small(staged(prefix)), ["size", "shingle"])
        .withColumn("start", F.col("place") - F.col("offset"))
        .where("start >= 0 and start + length <= n_words")
        .select(*key, "window", "length", "start")
    )
    due = likely.join(if_small(shingled.select("window", "size", "offset", "shingle")), "window").withColumn("place", F.col("start") + F.col("offset"))
    hits = staged(
        due.join(found.select(*key, "place", "size", "shingle"), [*key, "place", "size", "shingle"])
        .groupBy(*key, "window", "length", "start", "size")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n = length - size + 1")
        .select(*key, "window", "length", "start")
    )
    covered = (
        hits.select(*key, F.explode(F.expr("sequence(start, start + length - 1)")).alias("place")).distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n_hit"))
    )
    items = (
        hits.select(*key, "window").distinct()
        .join(if_small(staged(windows.select("window", "item_id").distinct())), "window")
        .groupBy(*key)
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return counted.join(covered.join(items, key), key, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("items", none).alias("items"),
    )
