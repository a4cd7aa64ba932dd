"""Which payment settled which instalment.

A loan's payments form a running total over time, its instalments another one
over weeks, and the two are merged rather than joined: both kinds of event of a
loan are put in one order and read once.  Instalment k is settled on the first
day from whose end on the running total stays at or above the amounts due up to
k.  "Stays" is decided from the end: at each day only the lowest total from
that day on counts, and these lowest totals never fall.  So instalments and
days can be sorted together by amount, and the first day at or behind an
instalment is the one that settled it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.money import MONEY, cents, exact_quotient, from_cents, round_cents
from loanbook.operators.marts import as_date


def daily_totals(repayments: DataFrame, as_of) -> DataFrame:
    """Per loan and day with payments up to ``as_of``: paid on it, in cents.

    Summing each day first keeps a loan with very many payments small.
    """
    dated = repayments.where(F.col("loan_id").isNotNull() & F.col("amount_paid").isNotNull() & (F.col("payment_date") <= F.lit(as_date(as_of))))
    return dated.groupBy("loan_id", "payment_date").agg(F.sum(cents(F.col("amount_paid"))).alias("paid"))


def allocate_payments(loans: DataFrame, repayments: DataFrame, as_of) -> DataFrame:
    """Apply each loan's payments to its weekly instalments due by ``as_of``, oldest first.

    One row per instalment: loan_id, week, due_date, amount_due,
    amount_covered, settled_date (NULL while any of it is open) and days_late
    (to ``as_of`` while open, 0 if settled early).  A refund takes cover away
    from the latest instalments, and an instalment it reopens is settled only
    when the total reaches it for good.
    """
    day = F.lit(as_date(as_of))
    due = (
        loans.where(F.col("disbursement_date").isNotNull() & (F.col("term_weeks") >= 1))
        .withColumn("amount_due", round_cents(exact_quotient(F.col("expected_total_payment"), F.col("term_weeks"))).cast(MONEY))
        .where((F.col("amount_due") > 0) & (F.col("disbursement_date") <= day))
        .withColumn("weeks", F.least("term_weeks", F.floor(F.datediff(day, "disbursement_date") / 7) + 1).cast("int"))
        .select("loan_id", "disbursement_date", "amount_due", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("week"))
    )
    by_day = Window.partitionBy("loan_id").orderBy("payment_date")
    from_the_end = Window.partitionBy("loan_id").orderBy(F.desc("payment_date"))
    totals = (
        daily_totals(repayments, as_of)
        .withColumn("total", F.sum("paid").over(by_day))
        .withColumn("reached", F.min("total").over(from_the_end))
        .withColumn("final", F.last("total").over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    instalments = due.select(
        "loan_id",
        (cents(F.col("amount_due")) * (F.col("week") + 1)).alias("reached"),
        F.lit(None).cast("date").alias("payment_date"),
        F.lit(None).cast("bigint").alias("final"),
        "week",
        F.date_add("disbursement_date", F.col("week") * 7).alias("due_date"),
        "amount_due",
    )
    days = totals.select("loan_id", "reached", "payment_date", "final", *(F.lit(None).cast(t).alias(c) for c, t in (("week", "int"), ("due_date", "date"), ("amount_due", MONEY))))
    # From the highest amount down, the latest day read so far is the earliest that reached the instalment for good;
    # days come before instalments of the same amount.
    downwards = Window.partitionBy("loan_id").orderBy(F.desc("reached"), F.col("week").isNotNull(), F.desc("payment_date"))
    merged = (
        instalments.unionByName(days)
        .withColumn("settled_date", F.last("payment_date", ignorenulls=True).over(downwards))
        .withColumn("final", F.max("final").over(Window.partitionBy("loan_id")))
        .where(F.col("week").isNotNull())
    )
    own = cents(F.col("amount_due"))
    covered = F.greatest(F.lit(0), F.least(own, F.coalesce("final", F.lit(0)) - own * F.col("week")))
    late = F.datediff(F.coalesce("settled_date", day), "due_date")
    return merged.select(
        "loan_id",
        "week",
        "due_date",
        "amount_due",
        from_cents(covered).cast(MONEY).alias("amount_covered"),
        "settled_date",
        F.greatest(late, F.lit(0)).cast("int").alias("days_late"),
    )
