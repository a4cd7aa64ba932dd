"""Customers as a versioned history: every correction to a known customer is kept with its date."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.batches import value_rules
from loanbook.sources.schemas import CUSTOMER_BATCH_SCHEMA, RAW_SCHEMAS

CUSTOMER = RAW_SCHEMAS["customers"].fieldNames()
REGISTRATION = CUSTOMER_BATCH_SCHEMA.fieldNames()


def judge_registrations(feed: DataFrame) -> DataFrame:
    """Every different row of ``feed`` with the reason why it cannot be applied, NULL if it can.

    Reasons: 'null_key', '<column>_too_long', or 'conflict' where different
    sound rows of one customer have the same received_at.
    """
    rows = feed.select(*REGISTRATION).distinct()
    broken = functools.reduce(lambda chain, rule: chain.when(rule[1], rule[0]), value_rules("customers").items(), F.when(F.col("customer_id").isNull(), "null_key"))
    marked = rows.withColumn("reason", broken)
    rivals = F.count(F.lit(1)).over(Window.partitionBy("customer_id", "received_at"))
    sound = marked.where("reason is null").withColumn("reason", F.when(rivals > 1, "conflict"))
    return marked.where("reason is not null").unionByName(sound)


def customer_versions(customers: DataFrame, registrations: DataFrame) -> DataFrame:
    """One row per version of each customer: the seven columns, valid_from, valid_to and is_current.

    ``customers`` are first versions, without valid_from.  A registration
    opens a version if it differs from the one before it in any column (NULL
    equals NULL); one that repeats the latest version changes nothing.
    """
    events = customers.select(*CUSTOMER, F.lit(None).cast("timestamp").alias("valid_from")).unionByName(
        registrations.select(*CUSTOMER, F.col("received_at").alias("valid_from"))
    )
    in_order = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    content = F.struct(*CUSTOMER)
    # The row before always equals the latest version: it opened that version or repeated it.
    opens = F.lag(F.lit(1)).over(in_order).isNull() | ~F.lag(content).over(in_order).eqNullSafe(content)
    versions = events.withColumn("opens", opens).where("opens").drop("opens")
    valid_to: Column = F.lead("valid_from").over(in_order)
    return versions.withColumn("valid_to", valid_to).withColumn("is_current", F.col("valid_to").isNull())
