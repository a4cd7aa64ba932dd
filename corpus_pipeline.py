"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one
before it kept; ``run`` writes every result as Parquet and reads it back for
the next stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.decontamination import contamination
from loanbook.llm.near_duplicates import near_duplicates
from loanbook.llm.packing import pack_documents
from loanbook.llm.secrets import find_secrets, redact
from loanbook.llm.storage import if_small, staged, stored
from loanbook.llm.toxicity import score_toxicity

TOXIC = 0.5


def _key(docs: DataFrame) -> Column:
    """Names a document by its id and text, so that null and repeated ids stay apart."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but those whose key is among ``rejected`` (doc_id)."""
    keys = if_small(staged(rejected.select(F.col("doc_id").alias("key")).distinct()))
    return docs.join(keys, _key(docs) == keys["key"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, judged from the labelled ones.

    Null and empty texts are kept, and so is everything if nothing is labelled toxic.
    """
    labelled = docs.select("doc_id", "text").join(spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic"), "doc_id")
    scored = score_toxicity(_keyed(docs), labelled)
    return _without(docs, scored.where(F.col("score") >= TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Null and empty texts are nobody's copies; of rows that repeat both id and text one stays.
    """
    found = staged(near_duplicates(_keyed(docs)))
    unique = _without(docs, found.where("not kept"))
    again = staged(found.where("kept").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"))
    if again.isEmpty():
        return unique
    # Rows that repeat both id and text count as one document.
    repeated = unique.join(again, _key(unique) == again["doc_id"], "left_semi")
    return _without(unique, again).union(repeated.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a ten-word passage of a benchmark item; null and empty texts stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = contamination(_keyed(docs), benchmark)
    return _without(docs, found.where("n_hit > 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark, with n_chars to match; every document stays, repeated rows included."""
    cleaned = redact(docs, find_secrets(docs), mark="[secret]")
    changed = F.col("text").contains("[secret]")
    return cleaned.withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens; a null text is packed as an empty one."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
