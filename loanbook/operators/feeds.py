"""Judging an incoming feed of repayments row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.money import fits_money, to_money
from loanbook.sources.schemas import RAW_SCHEMAS, REPAYMENT_BATCH_SCHEMA

FEED_COLUMNS = REPAYMENT_BATCH_SCHEMA.fieldNames()
ACCEPTED = "accepted"


def judge_postings(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Accept each new posting of ``feed`` once and give a reason for every other row.

    Of an id's valid rows the earliest one is accepted; if different rows
    share that time, none is.  Returns the feed's columns, copies (how often
    the row was delivered) and outcome: 'accepted', 'null_key',
    'existing_key' (in ``loaded``), 'amount_overflow' or 'conflict'.  The
    result depends on the rows alone, not on their order.
    """
    rows = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    # Only ids that the feed has are looked up, so the loaded ones are never gathered.
    known = loaded.select("repayment_id").join(feed.select("repayment_id"), "repayment_id", "left_semi").distinct().withColumn("known", F.lit(True))
    invalid = (
        F.when(F.col("repayment_id").isNull(), "null_key")
        .when(F.col("known"), "existing_key")
        .when(~fits_money(F.col("amount_paid")), "amount_overflow")
    )
    marked = rows.where("repayment_id is not null").join(known, "repayment_id", "left").withColumn("outcome", invalid).drop("known")
    # Rows without an id need no look-up and would all meet in one task.
    nameless = rows.where("repayment_id is null").withColumn("outcome", F.lit("null_key"))
    same_id = Window.partitionBy("repayment_id", F.col("outcome").isNull())
    first = F.col("received_at") == F.min("received_at").over(same_id)
    rivals = F.count(F.lit(1)).over(Window.partitionBy("repayment_id", F.col("outcome").isNull(), "received_at"))
    verdict = F.when(first & (rivals == 1), ACCEPTED).otherwise("conflict")
    judged = marked.withColumn("verdict", verdict).withColumn("outcome", F.coalesce("outcome", "verdict"))
    return judged.select(*rows.columns, "outcome").union(nameless.select(*rows.columns, "outcome"))


def as_repayments(accepted: DataFrame, *more) -> DataFrame:
    """Accepted postings with the columns and types of the raw repayments, and ``more`` columns."""
    return accepted.withColumn("amount_paid", to_money(F.col("amount_paid"))).select(*RAW_SCHEMAS["repayments"].fieldNames(), *more)
