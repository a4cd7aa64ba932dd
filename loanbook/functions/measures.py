"""Per-loan measures shared by the marts, controls and reports.

Every report that needs a loan's paid total or worst days past due reads it
from one aggregate of the repayments, computed *before* any join.  Because the
aggregate has one row per loan id, joining it to the loans is one-to-one and
the hot facility (a single loan holding a large share of all repayment rows)
never lands as one huge join partition: its rows are folded by the map-side
partial aggregate first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.money import balance, cents, from_cents, paid_or_zero


def repayment_totals(repayments: DataFrame) -> DataFrame:
    """One row per loan id in repayments (NULL id included).

    Columns: loan_id, total_paid (exact sum of non-NULL amounts, NULL if all
    are NULL), max_days_past_due (largest non-NULL value), number_of_payments
    (every row).  Payment dates play no part.
    """
    return repayments.groupBy("loan_id").agg(
        from_cents(F.sum(cents(F.col("amount_paid")))).alias("total_paid"),
        F.max("days_past_due").alias("max_days_past_due"),
        F.count(F.lit(1)).alias("number_of_payments"),
    )


def loans_with_totals(loans: DataFrame, totals: DataFrame) -> DataFrame:
    """Every loan with ``paid`` (0 if none), ``worst`` DPD (NULL if none), ``rows`` and ``outstanding``.

    Loans that come with these columns, from an earlier call, are returned as they are.
    """
    if {"paid", "worst", "rows", "outstanding"} <= set(loans.columns):
        return loans
    t = totals.select(
        "loan_id",
        F.col("total_paid").alias("_paid"),
        F.col("max_days_past_due").alias("worst"),
        F.col("number_of_payments").alias("rows"),
    )
    joined = loans.join(t, "loan_id", "left")
    paid = paid_or_zero(F.col("_paid"))
    return (
        joined.withColumn("paid", paid)
        .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)))
        .withColumn("outstanding", balance(F.col("expected_total_payment"), paid))
        .drop("_paid")
    )


def with_branch(loans: DataFrame, branches: DataFrame, *cols: str) -> DataFrame:
    """Left-join branch attributes (prefixed ``branch_``) on the loan's branch_id."""
    b = branches.select(
        F.col("branch_id"), *[F.col(c).alias(f"branch_{c}") for c in cols]
    )
    return loans.join(b, "branch_id", "left")


def known_branch(loans: DataFrame, branches: DataFrame, *cols: str) -> DataFrame:
    """Inner-join branch attributes, dropping loans whose branch is NULL or unknown."""
    b = branches.select(
        F.col("branch_id"), *[F.col(c).alias(f"branch_{c}") for c in cols]
    )
    return loans.join(b, "branch_id", "inner")


def sum_or_zero(col: Column, dtype) -> Column:
    """Exact sum that reads 0 rather than NULL for a group without values."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)
