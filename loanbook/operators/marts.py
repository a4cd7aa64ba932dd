"""Mart layer: per-loan reporting tables and the collections summary.

Every per-loan mart aggregates repayments *before* joining, so the joins are
one-to-one on ``loan_id`` and no task receives the hot facility's rows as a
block.  How the branches are joined is left to the planner;
customers and agents grow with the book and are left to the planner (AQE may
still broadcast them at run time from their measured size).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanbook.functions.bands import aging_band, par_flag, schedule_band
from loanbook.functions.measures import (
    loans_with_totals,
    repayment_totals,
    with_branch,
)
from loanbook.functions.money import cents, exact_quotient, from_cents, round6


def as_date(value) -> dt.date:
    """Normalise a reporting date given as a date or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def loan_portfolio(
    loans: DataFrame, customers: DataFrame, branches: DataFrame, agents: DataFrame
) -> DataFrame:
    """Every loan with its customer's risk segment, its branch's region and its agent's active flag."""
    seg = customers.select("customer_id", "risk_segment")
    act = agents.select("agent_id", "active_flag")
    reg = branches.select("branch_id", "region")
    out = (
        loans.join(seg, "customer_id", "left")
        .join(act, "agent_id", "left")
        .join(reg, "branch_id", "left")
    )
    return out.select(
        "loan_id", "customer_id", "agent_id", "branch_id", "region",
        "disbursement_date", "loan_amount", "term_weeks", "interest_rate",
        "expected_total_payment", "risk_segment", "active_flag",
    )


def repayment_performance(repayments: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Total paid and worst-ever DPD per loan id found in repayments (unknown and NULL ids included)."""
    t = totals if totals is not None else repayment_totals(repayments)
    return t.select("loan_id", "total_paid", "max_days_past_due")


def loan_status(loans: DataFrame, repayments: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Balance of every loan; a loan without repayments has paid 0 and NULL worst DPD."""
    t = totals if totals is not None else repayment_totals(repayments)
    return loans_with_totals(loans, t).select(
        "loan_id",
        "loan_amount",
        F.col("paid").alias("total_paid"),
        "expected_total_payment",
        F.col("outstanding").alias("remaining_balance"),
        F.col("worst").alias("max_days_past_due"),
    )


def near_in_time(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of one month (``_month``) and one value of ``keys`` in one partition.

    What a loan pays in a month stays together, which compresses well, and a
    busy loan or a missing key still spreads over the months.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, "_month", *keys)


def collections_by_term(repayments: DataFrame, loans: DataFrame, period: F.Column, keys: list[str]) -> DataFrame:
    """Collections in cents per repayment period, loan attributes and term, for ``total_collections``.

    A busy loan's rows are spread over tasks by adaptive execution's handling
    of skewed joins.
    """
    terms = loans.select("loan_id", *keys, "term_weeks", cents(F.col("expected_total_payment")).alias("_expected"))
    rows = repayments.where(F.col("loan_id").isNotNull()).select(
        "loan_id", period.alias("_period"), cents(F.col("amount_paid")).alias("_amount")
    )
    paired = rows.join(terms, "loan_id").withColumn("_month", F.trunc("_period", "month"))
    return near_in_time(paired, keys).groupBy("_month", "_period", *keys, "term_weeks").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_amount").alias("_amount"), F.sum("_expected").alias("_expected")
    )


def total_collections(by_term: DataFrame, keys: list[str]) -> DataFrame:
    """Collections per period and loan attributes.

    The expected instalment sum is exact: each term's total is divided once.
    """
    return by_term.groupBy("_month", "_period", *keys).agg(
        F.sum("_rows").alias("number_of_payments"),
        from_cents(F.sum("_amount")).alias("amount_paid"),
        round6(
            F.sum(exact_quotient(from_cents(F.col("_expected"), DecimalType(38, 2)), F.col("term_weeks")))
        ).alias("expected_payment"),
    )


def collections(repayments: DataFrame, loans: DataFrame, period: F.Column, keys: list[str]) -> DataFrame:
    """Collections grouped by a repayment period column and loan attributes."""
    return total_collections(collections_by_term(repayments, loans, period, keys), keys)


def repayment_summary(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Collections per payment day, agent and branch of the paired loan."""
    out = collections(repayments, loans, F.col("payment_date"), ["agent_id", "branch_id"])
    return out.select(
        F.col("_period").alias("payment_date"), "agent_id", "branch_id",
        "number_of_payments", "amount_paid", "expected_payment",
    )


def portfolio_aging(
    loans: DataFrame,
    repayments: DataFrame,
    branches: DataFrame,
    agents: DataFrame,
    null_dpd_as_current: bool = False,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Six-band aging on the worst recorded DPD, with a portfolio-at-risk flag above 30 days.

    By default a loan without any recorded DPD is '90+' (with par_flag 0);
    ``null_dpd_as_current`` reads it as 'Current' instead.
    """
    t = totals if totals is not None else repayment_totals(repayments)
    base = with_branch(loans_with_totals(loans, t), branches, "region")
    act = agents.select("agent_id", "active_flag")
    worst = F.col("worst")
    return base.join(act, "agent_id", "left").select(
        "loan_id", "customer_id", "branch_id", "agent_id",
        F.col("branch_region").alias("region"),
        "loan_amount",
        F.col("outstanding").alias("remaining_balance"),
        worst.alias("max_days_past_due"),
        aging_band(worst, null_dpd_as_current).alias("delinquency_bucket"),
        par_flag(worst).alias("par_flag"),
        "active_flag",
    )


def portfolio_overview(
    loans: DataFrame, repayments: DataFrame, branches: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Loan terms with branch and region from the branch dimension (an unknown branch shows NULL)."""
    t = totals if totals is not None else repayment_totals(repayments)
    b = branches.select(F.col("branch_id").alias("_bid"), F.col("branch_id").alias("dim_branch_id"), "region")
    base = loans_with_totals(loans, t)
    joined = base.join(b, base["branch_id"] == F.col("_bid"), "left")
    return joined.select(
        "loan_id", "loan_amount", "interest_rate", "expected_total_payment", "term_weeks",
        F.col("dim_branch_id").alias("branch_id"),
        "region",
        F.col("paid").alias("total_paid"),
        F.col("outstanding").alias("outstanding_balance"),
    )


def mart_delinquency(
    loans: DataFrame,
    repayments: DataFrame,
    branches: DataFrame | None,
    as_of,
    cap_at_term: bool = False,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Arrears of every loan against a straight-line weekly schedule on ``as_of``.

    W = whole weeks since disbursement (truncated toward zero, not capped);
    the amount due is W * E / T, or min(W, T) * E / T with ``cap_at_term``.
    All quotients are exact and rounded half away from zero to 6 places; the
    band is decided on exact values without dividing.  Recorded days past due
    play no part and repayments are not filtered by date.  Without
    ``branches`` the region and state columns are NULL.
    """
    day = as_date(as_of)
    t = totals if totals is not None else repayment_totals(repayments)
    base = loans_with_totals(loans, t)
    if branches is not None:
        base = with_branch(base, branches, "region", "state")
    else:
        base = base.withColumn("branch_region", F.lit(None).cast("string")).withColumn(
            "branch_state", F.lit(None).cast("string")
        )
    e, term, paid = F.col("expected_total_payment"), F.col("term_weeks"), F.col("paid")
    weeks = F.expr(f"datediff(DATE'{day.isoformat()}', disbursement_date) div 7").cast("int")
    due_weeks = F.least(F.col("weeks_elapsed"), term) if cap_at_term else F.col("weeks_elapsed")
    numerator = due_weeks.cast("decimal(20,0)") * e - paid * term.cast("decimal(10,0)")
    gap = exact_quotient(F.col("_n"), term)
    return (
        base.withColumn("weeks_elapsed", weeks)
        .withColumn("_n", numerator)
        .select(
            "loan_id", "branch_id",
            F.col("branch_region").alias("region"),
            F.col("branch_state").alias("state"),
            "disbursement_date", "term_weeks", "expected_total_payment", "interest_rate",
            F.col("paid").alias("total_paid"),
            F.col("outstanding").alias("outstanding_balance"),
            "weeks_elapsed",
            round6(exact_quotient(e, term)).alias("weekly_payment"),
            round6(exact_quotient(due_weeks.cast("decimal(20,0)") * e, term)).alias("expected_paid_to_date"),
            round6(gap).alias("payment_gap"),
            schedule_band(gap, F.col("_n"), e).alias("delinquency_bucket"),
        )
    )


def point_in_time_delinquency(
    loans: DataFrame, repayments: DataFrame, branches: DataFrame, as_of
) -> DataFrame:
    """The delinquency mart as the book stood on ``as_of``: only loans and repayments dated on or before it."""
    day = F.lit(as_date(as_of))
    return mart_delinquency(
        loans.where(F.col("disbursement_date") <= day),
        repayments.where(F.col("payment_date") <= day),
        branches,
        as_of,
    )


def executive_overview(
    loans: DataFrame, repayments: DataFrame, branches: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Loan terms, geography, paid, outstanding and a flag for loans still owing."""
    t = totals if totals is not None else repayment_totals(repayments)
    base = with_branch(loans_with_totals(loans, t), branches, "region", "state")
    return base.select(
        "loan_id", "branch_id",
        F.col("branch_region").alias("region"),
        F.col("branch_state").alias("state"),
        "loan_amount", "expected_total_payment", "term_weeks", "interest_rate", "disbursement_date",
        F.col("paid").alias("total_paid"),
        F.col("outstanding").alias("outstanding_balance"),
        F.when(F.col("outstanding") > 0, 1).otherwise(0).alias("active_loan_flag"),
    )
