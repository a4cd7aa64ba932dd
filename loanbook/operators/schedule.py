"""Loan pricing and the weekly instalment schedule.

Loans are priced by flat interest and repaid in equal weekly instalments, the
first on the disbursement day.  The schedule is generated with
``explode(sequence(...))`` per loan, bounded by the term, so its size is the
number of instalments due - never more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanbook.functions.money import MONEY, cents, exact_quotient, from_cents
from loanbook.operators.marts import as_date
from loanbook.session import checkpoint_dir


def collection_efficiency(loans: DataFrame, repayments: DataFrame, as_of) -> DataFrame:
    """Collected against due per lending branch and calendar month, up to ``as_of``.

    Collections count if their loan is known, with or without a schedule.
    They are summed per loan and month before they meet the loans, so a loan
    with very many postings joins as a few rows.
    """
    day = F.lit(as_date(as_of))
    month = F.trunc("payment_date", "month").alias("month_start")
    branch = loans.select("loan_id", "branch_id")
    due = (
        repayment_schedule(loans, as_of)
        .groupBy("loan_id", month)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("amount_due"))).alias("due"))
        .withColumn("paid", F.lit(None).cast("bigint"))
    )
    paid = (
        repayments.where(F.col("payment_date") <= day)
        .groupBy("loan_id", month)
        .agg(F.sum(cents(F.col("amount_paid"))).alias("paid"))
        .select("loan_id", "month_start", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("due"), "paid")
    )
    total = lambda name: from_cents(F.coalesce(F.sum(name), F.lit(0)))
    summed = due.unionByName(paid).join(branch, "loan_id").groupBy("branch_id", "month_start")
    return summed.agg(
        F.sum("n").alias("instalments_due"), total("due").alias("amount_due"), total("paid").alias("amount_collected")
    ).withColumn(
        "efficiency", F.when(F.col("amount_due") != 0, F.col("amount_collected").cast("double") / F.col("amount_due").cast("double"))
    )


def maturity_ladder(loans: DataFrame, repayments: DataFrame, as_of) -> DataFrame:
    """Unpaid parts of all instalments, overdue and upcoming, per lending branch and month they fall due.

    Payments up to ``as_of`` settle a loan's instalments in week order, so what
    is unpaid follows from the loan's paid total alone.
    """
    day = F.lit(as_date(as_of))
    paid = (
        repayments.where(F.col("payment_date") <= day).groupBy("loan_id").agg(F.sum(cents(F.col("amount_paid"))).alias("paid"))
    )
    instalment = cents(F.round(exact_quotient(F.col("expected_total_payment"), F.col("term_weeks")), 2).cast(MONEY))
    priced = loans.where("disbursement_date is not null and term_weeks >= 1").withColumn("instalment", instalment)
    owed = (
        priced.where("instalment > 0")
        .join(paid, "loan_id", "left")
        .select("branch_id", "disbursement_date", "instalment", F.coalesce("paid", F.lit(0)).alias("paid"), F.explode(F.expr("sequence(0, term_weeks - 1)")).alias("week"))
        .withColumn("due_date", F.date_add("disbursement_date", F.col("week") * 7))
        .withColumn("unpaid", F.least("instalment", (F.col("week") + 1) * F.col("instalment") - F.col("paid")))
        .where("unpaid > 0")
    )
    part = lambda when: from_cents(F.sum(F.when(when, F.col("unpaid")).otherwise(0)))
    return owed.groupBy("branch_id", F.trunc("due_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("unpaid_instalments"),
        part(F.col("due_date") <= day).alias("overdue_amount"),
        part(F.col("due_date") > day).alias("upcoming_amount"),
    )


def price_loans(loans: DataFrame) -> DataFrame:
    """Expected total = principal x (1 + flat rate), rounded half away from zero to the cent."""
    price = F.round(F.col("loan_amount") * (F.lit(1) + F.col("interest_rate")), 2).cast(MONEY)
    return loans.withColumn("expected_total_payment", price)


def _weeks_due(as_of) -> F.Column:
    """Number of instalments due by ``as_of``: weeks k in 0..T-1 with disbursement + 7k <= as_of."""
    day = as_date(as_of)
    elapsed = F.expr(f"datediff(DATE'{day.isoformat()}', disbursement_date) div 7") + 1
    return F.when(
        F.col("disbursement_date") <= F.lit(day), F.least(elapsed, F.col("term_weeks").cast("long"))
    ).otherwise(F.lit(0))


def repayment_schedule(loans: DataFrame, as_of) -> DataFrame:
    """One row per instalment due on or before ``as_of``: loan_id, week, payment_date, amount_due.

    The amount is total / term rounded to the cent, the same every week, with
    no final adjustment.
    """
    return instalments(instalment_plans(loans, as_of))


def instalment_plans(loans: DataFrame, as_of) -> DataFrame:
    """Loans with instalments due on or before ``as_of``: loan_id, disbursement_date, amount_due and weeks, their number."""
    eligible = loans.where(
        F.col("disbursement_date").isNotNull()
        & F.col("expected_total_payment").isNotNull()
        & (F.col("term_weeks") >= 1)
    )
    amount = F.round(exact_quotient(F.col("expected_total_payment"), F.col("term_weeks")), 2).cast(MONEY)
    plans = eligible.select("loan_id", "disbursement_date", amount.alias("amount_due"), _weeks_due(as_of).alias("weeks"))
    return plans.where(F.col("weeks") >= 1)


def instalments(plans: DataFrame, *more: str) -> DataFrame:
    """One row per instalment of ``plans``: loan_id, week, payment_date, amount_due and the columns ``more``."""
    weeks = F.explode(F.sequence(F.lit(0), (F.col("weeks") - 1).cast("int"))).alias("week")
    return plans.select("loan_id", weeks, "disbursement_date", "amount_due", *more).select(
        "loan_id", "week", F.date_add("disbursement_date", F.col("week") * 7).alias("payment_date"), "amount_due", *more
    )


def number_repayments(loans: DataFrame, as_of) -> DataFrame:
    """The schedule with gap-free repayment ids from 1 in (loan_id, week) order.

    Loans are cut into ranges of ids that hold about as many loans each,
    wherever the ids lie.  A range starts after the instalments of the ranges
    before it, and a loan after those of the loans before it in its range, so
    offsets are computed on one row per loan and no table is joined to it.
    """
    checkpoint_dir(loans.sparkSession)
    ranged = (
        instalment_plans(loans, as_of)
        .repartitionByRange("loan_id")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    # One row for each range, so a single ordered pass is short.
    so_far = lambda window: F.coalesce(F.sum("weeks").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = ranged.groupBy("range").agg(F.sum("weeks").alias("weeks"))
    offsets = totals.select("range", so_far(Window.orderBy("range")).alias("range_start"))
    started = ranged.join(F.broadcast(offsets), "range").withColumn("start", F.col("range_start") + so_far(Window.partitionBy("range").orderBy("loan_id")))
    return instalments(started, "start").select(
        (F.col("start") + F.col("week") + 1).cast("bigint").alias("repayment_id"), "loan_id", "week", "payment_date", "amount_due"
    )


def _solve_weekly_rate(amount: pd.Series, expected: pd.Series, term: pd.Series) -> pd.Series:
    """Root r > -1 of A = sum_{k=0}^{T-1} (E/T) (1+r)^-k, by bisection on u = log(1+r)."""
    a = amount.to_numpy(dtype="float64")
    c = expected.to_numpy(dtype="float64") / term.to_numpy(dtype="float64")
    t = term.to_numpy(dtype="float64")

    def present_value(u):
        # sum_{k<T} e^{-ku} = (1 - e^{-Tu}) / (1 - e^{-u}), evaluated stably near u = 0.
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            ratio = np.expm1(-t * u) / np.expm1(-u)
        return c * np.where(np.abs(u) < 1e-300, t, ratio)

    lo = np.full_like(a, -50.0)
    hi = np.full_like(a, 50.0)
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        too_much = present_value(mid) > a  # value falls as the rate rises
        lo = np.where(too_much, mid, lo)
        hi = np.where(too_much, hi, mid)
    u = 0.5 * (lo + hi)
    u = np.where(expected.to_numpy(dtype="float64") == a, 0.0, u)
    return pd.Series(np.expm1(u))


@F.pandas_udf(DoubleType())
def _weekly_rate_udf(amount: pd.Series, expected: pd.Series, term: pd.Series) -> pd.Series:
    return _solve_weekly_rate(amount, expected, term)


def effective_interest_rate(loans: DataFrame) -> DataFrame:
    """Effective weekly and annual rate implied by each flat-rate loan's instalment schedule.

    Only loans with T >= 2, E > 0 and A > E / T have a unique root.  The root
    is found in an Arrow-batched pandas UDF (vectorised bisection), since no
    built-in expression solves a polynomial equation.
    """
    a, e, t = F.col("loan_amount"), F.col("expected_total_payment"), F.col("term_weeks")
    eligible = loans.where(
        a.isNotNull() & e.isNotNull() & t.isNotNull() & (t >= 2) & (e > 0) & (a * t > e)
    )
    weekly = _weekly_rate_udf(a.cast("double"), e.cast("double"), t.cast("double"))
    return eligible.select("loan_id", weekly.alias("weekly_rate")).select(
        "loan_id",
        "weekly_rate",
        F.expm1(F.lit(52.0) * F.log1p(F.col("weekly_rate"))).alias("annual_rate"),
    )
