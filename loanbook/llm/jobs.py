"""The corpus queries: each reads its tables from a folder and runs one operator over all their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.decontamination import contamination
from loanbook.llm.exact_search import quantised, top_k
from loanbook.llm.filter_audit import filter_interactions
from loanbook.llm.hard_negatives import hard_negatives, labelled_weights
from loanbook.llm.language_model import score_documents
from loanbook.llm.licences import scan_licences
from loanbook.llm.near_duplicates import near_duplicates
from loanbook.llm.packing import pack_documents
from loanbook.llm.passages import repeated_passages
from loanbook.llm.personal_data import KINDS, find_personal_data
from loanbook.llm.secrets import find_secrets
from loanbook.llm.sharding import balanced_shards
from loanbook.llm.toxicity import score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by two-word shingles, and the one document that each keeps."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, notices and identifier expressions in every document."""
    return scan_licences(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return balanced_shards(_table(spark, folder, "documents"), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth vector."""
    vectors = quantised(_table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 1,024 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def _remainder(divisor: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a class-based model trained on six sevenths of them."""
    return score_documents(_table(spark, folder, "documents"), held_out=_remainder(7) == 2)


def toxicity_scores(spark: SparkSession, folder: str, documents: DataFrame | None = None) -> DataFrame:
    """Chance that each document is labelled toxic, learned from three quarters of the labelled ones."""
    labelled = _table(spark, folder, "documents").select("doc_id", "text").join(_table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id")
    held_out = _remainder(4) == 2
    scored = score_toxicity(documents if documents is not None else _table(spark, folder, "documents"), labelled.where(~held_out))
    rest = [name for name in scored.columns if name not in ("doc_id", "score")]
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), *rest)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window_words=10)
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that stand in more than one document."""
    return repeated_passages(_table(spark, folder, "documents"), least_words=50)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret candidate in the documents with its chance of being real; values are given as digests only."""
    found = find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("length"), "probability", "is_secret")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five cleaning filters remove per language, at every step of each of their 120 orders."""
    return filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def contrastive_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, once the labels of every seventh have moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(labelled_weights(_table(spark, folder, "embeddings").withColumn("label", moved)), anchors="vec_id % 100 = 0")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the strict ones."""
    found = find_personal_data(_table(spark, folder, "documents"))
    strict = F.filter("spans", lambda span: span["strict"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    kinds = F.transform(strict, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
