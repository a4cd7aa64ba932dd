"""Reconciliation layer: loan-level controls and portfolio risk totals.

These tables read the core tables only (never the marts), so a broken mart
cannot hide a broken control.  Risk amounts are original principal, closed
loans included, and a loan's band uses its worst days past due over all
time: a loan never cures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.bands import risk_band
from loanbook.functions.measures import (
    known_branch,
    loans_with_totals,
    repayment_totals,
)
from loanbook.functions.money import MONEY_SUM, BALANCE
from loanbook.operators.marts import as_date


def loan_balance_check(loans: DataFrame, repayments: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Classify every loan as Overpaid, Closed, Open or Error (expected total unknown); no tolerance."""
    t = totals if totals is not None else repayment_totals(repayments)
    base = loans_with_totals(loans, t)
    e, paid = F.col("expected_total_payment"), F.col("paid")
    status = (
        F.when(e.isNull(), "Error")
        .when(paid > e, "Overpaid")
        .when(paid == e, "Closed")
        .otherwise("Open")
    )
    return base.select(
        "loan_id", "loan_amount", "expected_total_payment",
        F.col("paid").alias("total_paid"),
        F.col("outstanding").alias("remaining_balance"),
        status.alias("loan_status"),
    )


def missing_payments(loans: DataFrame, repayments: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Loans with no repayment row at all (a zero or NULL amount still counts as a row).

    The loans are joined to the per-loan aggregate, one row per id, so the
    hot facility's rows never meet in one task.
    """
    t = totals if totals is not None else repayment_totals(repayments)
    return loans_with_totals(loans, t).where("rows = 0").select(
        "loan_id", "customer_id", "loan_amount", "disbursement_date"
    )


def delinquency_check(repayments: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Worst DPD and number of rows per loan id in repayments; no lateness filter."""
    t = totals if totals is not None else repayment_totals(repayments)
    return t.select("loan_id", "max_days_past_due", "number_of_payments")


def branch_portfolio(loans: DataFrame, branches: DataFrame) -> DataFrame:
    """Loan count and principal per branch that has loans; unknown branches drop out."""
    return (
        known_branch(loans, branches, "region")
        .groupBy("branch_id", F.col("branch_region").alias("region"))
        .agg(
            F.count(F.lit(1)).alias("total_loans"),
            F.sum("loan_amount").cast(MONEY_SUM).alias("total_disbursed"),
        )
    )


def recon_portfolio_aging(loans: DataFrame, repayments: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Five-band aging where a loan without recorded DPD counts as 0 ('Current')."""
    t = totals if totals is not None else repayment_totals(repayments)
    worst = F.coalesce(F.col("worst"), F.lit(0))
    return loans_with_totals(loans, t).select(
        "loan_id", "branch_id", "loan_amount",
        worst.alias("max_days_past_due"),
        risk_band(worst).alias("delinquency_bucket"),
    )


def portfolio_risk_summary(aging: DataFrame) -> DataFrame:
    """Loan count and principal per band of the five-band aging; every loan counts."""
    return aging.groupBy("delinquency_bucket").agg(
        F.count(F.lit(1)).alias("number_of_loans"),
        F.sum("loan_amount").cast(MONEY_SUM).alias("portfolio_amount"),
    )


def portfolio_risk_by_region(aging: DataFrame, branches: DataFrame) -> DataFrame:
    """Principal and loan count per region and band, for loans of a known branch."""
    return (
        known_branch(aging, branches, "region")
        .groupBy(F.col("branch_region").alias("region"), "delinquency_bucket")
        .agg(
            F.sum("loan_amount").cast(MONEY_SUM).alias("portfolio_amount"),
            F.count(F.lit(1)).alias("number_of_loans"),
        )
    )


def risk_snapshot_rows(aging: DataFrame, branches: DataFrame, as_of) -> DataFrame:
    """The regional risk table stamped with the reporting date, in the history's column order."""
    return portfolio_risk_by_region(aging, branches).select(
        F.lit(as_date(as_of)).alias("snapshot_date"),
        "region", "delinquency_bucket", "portfolio_amount", "number_of_loans",
    )


def overpayment_check(balance_check: DataFrame) -> DataFrame:
    """Loans paid beyond a known expected total, with the excess."""
    return balance_check.where(F.col("total_paid") > F.col("expected_total_payment")).select(
        "loan_id", "loan_amount", "expected_total_payment", "total_paid",
        (F.col("total_paid") - F.col("expected_total_payment")).cast(BALANCE).alias("overpayment_amount"),
    )
