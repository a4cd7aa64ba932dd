"""Skew handling for row-level joins on a key that may hold a large share of rows.

Aggregating first is always preferred.  When a join must keep every row of
the large side (a control that lists rows, say), the keys holding at least
``min_share`` of the rows are found with one aggregation; there can be at most
``1 / min_share`` of them, so that list is broadcast with a proven bound.
Rows of those keys get a salt in ``0..fanout-1`` and the small side's matching
rows are replicated once per salt, so each hot key spreads over ``fanout``
tasks.  Rows without a key match nothing and are spread likewise.  All other
keys join as usual with salt 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_SHARE = 0.01
DEFAULT_FANOUT = 64


def hot_keys(df: DataFrame, key: str, min_share: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Keys of ``df`` holding at least ``min_share`` of its rows (at most 1/min_share keys)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    threshold = max(1, int(total * min_share))
    return counts.where(F.col("_n") >= threshold).select(key)


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    min_share: float = DEFAULT_MIN_SHARE,
    fanout: int = DEFAULT_FANOUT,
) -> DataFrame:
    """Join ``large`` to ``small`` on ``key`` (inner or left), spreading hot keys over ``fanout`` salts."""
    hot = F.broadcast(hot_keys(large, key, min_share).withColumn("_hot", F.lit(True)))
    big = (
        large.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(*large.columns), F.lit(fanout))).otherwise(F.lit(0)),
        )
        .drop("_hot")
    )
    salts = F.when(
        F.col("_hot"), F.sequence(F.lit(0), F.lit(fanout - 1))
    ).otherwise(F.array(F.lit(0)))
    side = (
        small.join(hot, key, "left")
        .withColumn("_salt", F.explode(salts))
        .drop("_hot")
    )
    return big.join(side, [key, "_salt"], how).drop("_salt")
