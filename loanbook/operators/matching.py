"""Finding the missed instalment that a payment without a known loan was meant for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.money import MONEY, exact_quotient, round_cents


def missed_instalments(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Instalments on whose due date the loan has an amount of 0 and none above it: loan_id, day, amount."""
    posted = repayments.where(F.col("loan_id").isNotNull()).groupBy("loan_id", F.col("payment_date").alias("day")).agg(F.max("amount_paid").alias("most"))
    plans = loans.where(F.col("disbursement_date").isNotNull() & F.col("expected_total_payment").isNotNull() & (F.col("term_weeks") >= 1))
    amount = round_cents(exact_quotient(F.col("expected_total_payment"), F.col("term_weeks"))).cast(MONEY)
    passed = F.datediff("day", "disbursement_date")
    due = (passed >= 0) & (passed % 7 == 0) & (passed < F.col("term_weeks") * 7)
    return posted.where("most = 0").join(plans, "loan_id").where(due).select("loan_id", "day", amount.alias("amount"))


def match_unidentified_payments(loans: DataFrame, repayments: DataFrame, window: int = 30) -> DataFrame:
    """One row per payment without a known loan, with the one missed instalment it can be credited to.

    An instalment is a candidate for payments of exactly its amount dated on
    its due date or up to ``window`` days later.  Columns: repayment_id,
    payment_date, amount_paid, candidates, matched_loan_id and
    matched_due_date, the last two only where payment and instalment have no
    other candidate.  Both sides are counted by amount and day first; what lies
    within the window is then a sum over days, and no pairs are formed.
    """
    unknown = repayments.where(F.col("amount_paid") > 0).join(loans.select("loan_id"), "loan_id", "left_anti")
    payments = unknown.select("repayment_id", "payment_date", "amount_paid")
    paid = payments.where(F.col("payment_date").isNotNull()).groupBy(F.col("amount_paid").alias("amount"), F.col("payment_date").alias("day")).agg(F.count(F.lit(1)).alias("payments"))
    missed = missed_instalments(loans, repayments).groupBy("amount", "day").agg(F.count(F.lit(1)).alias("missed"), F.min("loan_id").alias("loan_id"))
    days = paid.join(missed, ["amount", "day"], "full").withColumn("number", F.datediff("day", F.lit("1970-01-01").cast("date")))
    line = Window.partitionBy("amount").orderBy("number")
    before, after = line.rangeBetween(-window, 0), line.rangeBetween(0, window)
    found = (
        days.withColumn("rivals", F.when(F.col("missed").isNotNull(), F.sum("payments").over(after)))
        .withColumns({
            "candidates": F.sum("missed").over(before),
            # With one candidate in the window, the largest value is that candidate's.
            "only": F.max(F.when(F.col("missed").isNotNull(), F.struct("day", "loan_id", "rivals"))).over(before),
        })
        .where(F.col("payments").isNotNull())
        .select(F.col("amount").alias("amount_paid"), F.col("day").alias("payment_date"), "candidates", "only")
    )
    sure = (F.col("candidates") == 1) & (F.col("only.rivals") == 1)
    return payments.join(found, ["amount_paid", "payment_date"], "left").select(
        "repayment_id",
        "payment_date",
        "amount_paid",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(sure, F.col("only.loan_id")).alias("matched_loan_id"),
        F.when(sure, F.col("only.day")).alias("matched_due_date"),
    )
