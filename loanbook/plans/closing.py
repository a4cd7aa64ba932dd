"""The end-of-day run: load the day's postings, rebuild the warehouse, report how balances moved."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.measures import repayment_totals
from loanbook.functions.money import BALANCE, MONEY_SUM, cents, from_cents
from loanbook.operators.feeds import ACCEPTED, as_repayments, judge_postings
from loanbook.plans.loading import start_raw
from loanbook.plans.refresh import warehouse_refresh
from loanbook.sources.schemas import RAW_TABLES
from loanbook.sources.warehouse import Warehouse, signature

REPORT = "daily_close"


def branch_movement(loans: DataFrame, repayments: DataFrame, accepted: DataFrame) -> DataFrame:
    """Outstanding balance per branch before and after ``accepted``, which ``repayments`` already hold.

    Loans without an expected total are left out; a NULL or unknown branch is
    a group like any other.
    """
    owed = loans.where(F.col("expected_total_payment").isNotNull()).select("loan_id", "branch_id", cents(F.col("expected_total_payment")).alias("expected"))
    posted = repayment_totals(accepted).select("loan_id", F.col("total_paid").alias("posted"), F.col("number_of_payments").alias("postings"))
    per_loan = owed.join(repayment_totals(repayments).select("loan_id", "total_paid"), "loan_id", "left").join(posted, "loan_id", "left")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    sums = per_loan.groupBy("branch_id").agg(
        (F.sum("expected") - total(cents(F.col("total_paid")))).alias("closing"),
        total(cents(F.col("posted"))).alias("posted"),
        total(F.col("postings")).alias("postings"),
    )
    return sums.select(
        "branch_id",
        from_cents(F.col("closing") + F.col("posted"), BALANCE).alias("opening_balance"),
        "postings",
        from_cents(F.col("posted"), MONEY_SUM).alias("amount_posted"),
        from_cents(F.col("closing"), BALANCE).alias("closing_balance"),
    )


def daily_close(wh: Warehouse, given: dict[str, DataFrame], history: DataFrame, feed: DataFrame, as_of) -> DataFrame:
    """Close the day ``as_of`` on one lasting warehouse; one row per branch.

    On a new warehouse the raw tables and the snapshot history start as given.
    Each posting of ``feed`` is judged once and kept with its outcome in
    ``raw.repayment_outcomes``; accepted ones join the raw repayments, from
    which all layers are rebuilt.  Every step is one load or one replaced
    table and is skipped if it is done, so a stopped close, run again, ends
    like an uninterrupted one.  Once reported, the same feed accepts nothing.
    """
    for table in RAW_TABLES:
        start_raw(wh, table, given[table])
    load = f"close-{signature([feed]) or uuid.uuid4().hex}"
    reported = wh.has_load("reconciliation", REPORT, load)
    if not wh.has_load("raw", "repayment_outcomes", load):
        wh.add(judge_postings(feed, wh.read("raw", "repayments")), "raw", "repayment_outcomes", load)
    accepted = as_repayments(wh.read_load("raw", "repayment_outcomes", load).where(F.col("outcome") == ACCEPTED))
    wh.add(accepted, "raw", "repayments", load)
    raw = {table: wh.read("raw", table) for table in RAW_TABLES}
    warehouse_refresh(wh.spark, raw, history, wh.root, as_of, only_set=True)
    report = branch_movement(raw["loans"], raw["repayments"], accepted.limit(0) if reported else accepted)
    if reported:
        return report
    wh.add(report, "reconciliation", REPORT, load)
    return wh.read_load("reconciliation", REPORT, load)
