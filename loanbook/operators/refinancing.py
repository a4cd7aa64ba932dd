"""Loans granted while the borrower still owed on earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.money import BALANCE, cents, from_cents


def refinancing_check(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """One row per loan whose borrower had earlier loans open on its disbursement date.

    Columns: loan_id, customer_id, disbursement_date, loan_amount,
    open_loans, open_balance and worst_days_past_due.  Each new loan asks each
    earlier loan of its borrower one question, "how much was owed on that
    day?".  The questions join the earlier loan's payments, summed by day, in
    one time-ordered pass, so repayments are never paired with loans.
    """
    dated = loans.where(F.col("customer_id").isNotNull() & F.col("disbursement_date").isNotNull())
    new = dated.select("customer_id", F.col("loan_id").alias("new_loan_id"), F.col("disbursement_date").alias("day"))
    # A loan without a total is never open, so it answers nothing.
    earlier = dated.where(F.col("expected_total_payment").isNotNull()).select("customer_id", "loan_id", "disbursement_date", "expected_total_payment")
    questions = (
        earlier.join(new, "customer_id")
        .where(F.col("disbursement_date") < F.col("day"))
        .select("loan_id", "day", "new_loan_id", "expected_total_payment", F.lit(None).cast("bigint").alias("paid"), F.lit(None).cast("int").alias("late"))
    )
    payments = (
        repayments.where(F.col("loan_id").isNotNull() & F.col("payment_date").isNotNull())
        .groupBy("loan_id", F.col("payment_date").alias("day"))
        .agg(F.sum(cents(F.col("amount_paid"))).alias("paid"), F.max("days_past_due").alias("late"))
        .withColumns({"new_loan_id": F.lit(None).cast("bigint"), "expected_total_payment": F.lit(None).cast("decimal(10,2)")})
    )
    # The frame takes in the whole day, so payments of the very day count.
    so_far = Window.partitionBy("loan_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    owed = cents(F.col("expected_total_payment")) - F.coalesce(F.sum("paid").over(so_far), F.lit(0))
    answers = (
        questions.unionByName(payments)
        .withColumns({"owed": owed, "worst": F.max("late").over(so_far)})
        .where(F.col("new_loan_id").isNotNull() & (F.col("owed") > 0))
    )
    found = answers.groupBy(F.col("new_loan_id").alias("loan_id")).agg(
        F.count(F.lit(1)).alias("open_loans"),
        from_cents(F.sum("owed"), BALANCE).alias("open_balance"),
        F.max("worst").alias("worst_days_past_due"),
    )
    return dated.select("loan_id", "customer_id", "disbursement_date", "loan_amount").join(found, "loan_id")
