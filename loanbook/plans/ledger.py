"""Closing the books month by month in a ledger whose closed months never change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.money import BALANCE, MONEY_SUM, cents, from_cents
from loanbook.operators.feeds import ACCEPTED, as_repayments, judge_postings
from loanbook.operators.history import month_ends
from loanbook.operators.marts import as_date
from loanbook.sources.warehouse import Warehouse

LAYER, LEDGER = "reconciliation", "monthly_ledger"
FLOWS = ("disbursed", "interest_earned", "collected")


def _earned(instalments: Column) -> Column:
    """Interest earned after a number of instalments, in cents, rounded half away from zero."""
    whole = F.col("interest") * instalments
    half = F.call_function("div", 2 * F.abs(whole) + F.col("term_weeks"), 2 * F.col("term_weeks"))
    return F.when(whole < 0, -half).otherwise(half)


def monthly_flows(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Disbursed, earned and collected cents per branch and month, from the loans whose terms are known.

    ``payments`` have loan_id, month (its first day) and amount_paid.
    """
    known = loans.where(
        F.col("disbursement_date").isNotNull() & F.col("loan_amount").isNotNull() & F.col("expected_total_payment").isNotNull() & (F.col("term_weeks") >= 1)
    ).select("loan_id", "branch_id", "disbursement_date", "term_weeks", cents(F.col("loan_amount")).alias("principal"), cents(F.col("expected_total_payment") - F.col("loan_amount")).alias("interest"))
    none = F.lit(0).cast("bigint")
    out = known.select("branch_id", F.trunc("disbursement_date", "month").alias("month_start"), F.col("principal").alias("disbursed"), none.alias("interest_earned"), none.alias("collected"))
    # A loan earns in the months in which its instalments fall due: a few rows each, not one for every week.
    last_due = F.date_add("disbursement_date", (F.col("term_weeks") - 1) * 7)
    months = F.explode(F.sequence(F.trunc("disbursement_date", "month"), F.trunc(last_due, "month"), F.expr("interval 1 month"))).alias("month_start")
    due_by = lambda day: F.greatest(F.lit(0), F.least(F.col("term_weeks"), F.floor(F.datediff(day, "disbursement_date") / 7) + 1))
    earning = known.select("*", months)
    earned = _earned(due_by(F.last_day("month_start"))) - _earned(due_by(F.date_sub("month_start", 1)))
    interest = earning.select("branch_id", "month_start", none.alias("disbursed"), earned.alias("interest_earned"), none.alias("collected"))
    # Joined row by row: the sums per branch and month are few, those per loan are nearly as many as the payments.
    rows = payments.where(F.col("loan_id").isNotNull() & F.col("amount_paid").isNotNull()).select("loan_id", "month", cents(F.col("amount_paid")).alias("collected"))
    paid = rows.join(known.select("loan_id", "branch_id"), "loan_id").select("branch_id", F.col("month").alias("month_start"), none.alias("disbursed"), none.alias("interest_earned"), "collected")
    return out.union(interest).union(paid).groupBy("branch_id", "month_start").agg(*[F.sum(name).alias(name) for name in FLOWS])


def _posted(flows: DataFrame, opening: DataFrame | None, first: dt.date, last: dt.date) -> DataFrame:
    """Ledger rows of the months ``first`` to ``last``, which continue from ``opening`` (branch_id and cents)."""
    flows = flows.where(F.col("month_start") <= last).select("branch_id", "month_start", *FLOWS, F.lit(0).cast("bigint").alias("carried"))
    if opening is not None:
        zero = [F.lit(0).cast("bigint").alias(name) for name in FLOWS]
        flows = flows.where(F.col("month_start") >= first).union(opening.select("branch_id", F.lit(first).alias("month_start"), *zero, "carried"))
    net = F.col("disbursed") + F.col("interest_earned") - F.col("collected")
    line = Window.partitionBy("branch_id").orderBy("month_start")
    sums = flows.groupBy("branch_id", "month_start").agg(*[F.sum(name).alias(name) for name in (*FLOWS, "carried")])
    # A month without postings repeats the balance of the one before.
    until = F.coalesce(F.add_months(F.lead("month_start").over(line), -1), F.lit(last))
    every = F.explode(F.sequence("month_start", "until", F.expr("interval 1 month"))).alias("month")
    closing = F.sum(net + F.col("carried")).over(line)
    rows = sums.withColumns({"closing": closing, "until": until}).select("*", every).withColumn("posts", F.col("month") == F.col("month_start"))
    flow = lambda name: F.when(F.col("posts"), F.col(name)).otherwise(0)
    return rows.select(
        "branch_id",
        F.col("month").alias("month_start"),
        from_cents(F.col("closing") - F.when(F.col("posts"), net).otherwise(0), BALANCE).alias("opening_balance"),
        *[from_cents(flow(name), MONEY_SUM).alias(name) for name in FLOWS],
        from_cents(F.col("closing"), BALANCE).alias("closing_balance"),
    )


def close_months(wh: Warehouse, loans: DataFrame, payments: DataFrame, last) -> DataFrame:
    """Close all open months up to the one of ``last`` and return the ledger.

    Months that are closed keep their rows: older payments that arrive later
    must be dated to an open month by the caller.  Each month is one partition
    and all months of a close appear together, so a stopped close leaves none.
    """
    last = as_date(last).replace(day=1)
    closed = [part.split("/")[0].split("=")[1] for part in wh.loads(LAYER, LEDGER)]
    newest = max(map(dt.date.fromisoformat, closed), default=None)
    if newest is None or newest < last:
        first = last if newest is None else (newest + dt.timedelta(32)).replace(day=1)
        opening = None
        if newest is not None:
            opening = wh.read(LAYER, LEDGER).where(F.col("month_start") == newest).select("branch_id", cents(F.col("closing_balance")).alias("carried"))
        rows = _posted(monthly_flows(loans, payments), opening, first, last)
        wh.add(rows.repartition("month_start"), LAYER, LEDGER, f"closed-{last}", by="month_start")
    return wh.read(LAYER, LEDGER).select("branch_id", "month_start", "opening_balance", *FLOWS, "closing_balance")


def month_end_close(wh: Warehouse, loans: DataFrame, repayments: DataFrame, feed: DataFrame, given_until, feed_month) -> DataFrame:
    """Close the months up to ``given_until`` on the given repayments, then ``feed_month`` with the feed's accepted rows.

    A given payment belongs to the month of its date; an accepted one to the
    month in which it arrived, however old its date.
    """
    dated = repayments.where(F.col("payment_date").isNotNull()).select("loan_id", F.trunc("payment_date", "month").alias("month"), "amount_paid")
    close_months(wh, loans, dated, given_until)
    accepted = as_repayments(judge_postings(feed, repayments).where(F.col("outcome") == ACCEPTED))
    arrived = accepted.select("loan_id", F.lit(as_date(feed_month).replace(day=1)).alias("month"), "amount_paid")
    return close_months(wh, loans, dated.union(arrived), month_ends(feed_month, feed_month)[0])
