"""Dashboard measures: headline figures, breakdowns, exposure and collections.

All measures are grouped aggregates over the per-loan balances (one row per
loan), so they shuffle small partial aggregates rather than repayment rows.
Ranked reports keep only their top rows, which is the feature: Spark's
take-ordered plan keeps a bounded top list per task and merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.bands import PAR_DAYS, aging_band, par_flag
from loanbook.functions.measures import (
    loans_with_totals,
    repayment_totals,
    sum_or_zero,
    with_branch,
)
from loanbook.functions.money import BALANCE, MONEY_SUM, exact_quotient, round6
from loanbook.operators.marts import as_date, collections, mart_delinquency


def _balances(loans: DataFrame, repayments: DataFrame, totals: DataFrame | None) -> DataFrame:
    t = totals if totals is not None else repayment_totals(repayments)
    return loans_with_totals(loans, t)


def _int_flag(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0)


def executive_kpis(loans: DataFrame, repayments: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """One row: loans, active loans, principal, expected, paid and outstanding across the book."""
    b = _balances(loans, repayments, totals)
    return b.agg(
        F.count(F.lit(1)).alias("number_of_loans"),
        F.sum(_int_flag(F.col("outstanding") > 0)).cast("bigint").alias("active_loans"),
        F.sum("loan_amount").cast(MONEY_SUM).alias("total_disbursed"),
        F.sum("expected_total_payment").cast(MONEY_SUM).alias("total_expected"),
        F.sum("paid").cast(MONEY_SUM).alias("total_paid"),
        F.sum("outstanding").cast(BALANCE).alias("total_outstanding"),
    )


def portfolio_breakdown(
    loans: DataFrame, repayments: DataFrame, branches: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Loans, principal and outstanding by region of the lending branch (NULL for unknown)."""
    b = with_branch(_balances(loans, repayments, totals), branches, "region")
    return b.groupBy(F.col("branch_region").alias("region")).agg(
        F.count(F.lit(1)).alias("number_of_loans"),
        F.sum("loan_amount").cast(MONEY_SUM).alias("total_disbursed"),
        F.sum("outstanding").cast(BALANCE).alias("total_outstanding"),
    )


def portfolio_by_term(loans: DataFrame, repayments: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Loans, principal, outstanding and mean flat rate per loan term."""
    b = _balances(loans, repayments, totals)
    return b.groupBy("term_weeks").agg(
        F.count(F.lit(1)).alias("number_of_loans"),
        F.sum("loan_amount").cast(MONEY_SUM).alias("total_disbursed"),
        F.sum("outstanding").cast(BALANCE).alias("total_outstanding"),
        (F.sum("interest_rate").cast("double") / F.count("interest_rate")).alias("average_rate"),
    )


def delinquency_kpis(loans: DataFrame, repayments: DataFrame, as_of, totals: DataFrame | None = None) -> DataFrame:
    """Loans, outstanding and positive arrears per schedule-based band.

    Arrears are summed exactly: the gap numerators are totalled per (band,
    term) and divided once per term, then rounded at the end.
    """
    mart = mart_delinquency(loans, repayments, None, as_of, totals=totals)
    numer = (
        F.col("weeks_elapsed").cast("decimal(20,0)") * F.col("expected_total_payment")
        - F.col("total_paid") * F.col("term_weeks").cast("decimal(10,0)")
    )
    per_term = (
        mart.withColumn("_n", numer)
        .withColumn("_pos", exact_quotient(F.col("_n"), F.col("term_weeks")) > 0)
        .groupBy("delinquency_bucket", "term_weeks")
        .agg(
            F.count(F.lit(1)).alias("_loans"),
            F.sum("outstanding_balance").alias("_out"),
            F.sum(F.when(F.col("_pos"), F.col("_n"))).alias("_arrears_n"),
        )
    )
    return per_term.groupBy("delinquency_bucket").agg(
        F.sum("_loans").cast("bigint").alias("number_of_loans"),
        F.sum("_out").cast(BALANCE).alias("total_outstanding"),
        round6(
            F.coalesce(F.sum(exact_quotient(F.col("_arrears_n"), F.col("term_weeks"))), F.lit(0))
        ).alias("total_arrears"),
    )


def _par_columns(group: DataFrame, balance_col: str = "outstanding") -> list:
    at_risk = F.col("worst") > PAR_DAYS
    return [
        F.count(F.lit(1)).alias("number_of_loans"),
        F.sum(_int_flag(at_risk)).cast("bigint").alias("loans_at_risk"),
        F.sum(balance_col).cast(BALANCE).alias("_total_balance"),
        sum_or_zero(F.when(at_risk, F.col(balance_col)), BALANCE).alias("balance_at_risk"),
    ]


def _par_ratio(total: str) -> F.Column:
    return F.when(F.col(total) != 0, F.col("balance_at_risk").cast("double") / F.col(total).cast("double"))


def par_by_region(
    loans: DataFrame, repayments: DataFrame, branches: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Portfolio at risk over 30 days by region: balance of loans ever more than 30 days late."""
    b = with_branch(_balances(loans, repayments, totals), branches, "region")
    g = b.groupBy(F.col("branch_region").alias("region")).agg(*_par_columns(b))
    return g.select(
        "region", "number_of_loans", "loans_at_risk",
        F.col("_total_balance").alias("total_balance"),
        "balance_at_risk",
        _par_ratio("_total_balance").alias("par_ratio"),
    )


def agent_performance(
    loans: DataFrame, repayments: DataFrame, agents: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Each agent's book: loans, principal, outstanding and portfolio at risk over 30 days."""
    b = _balances(loans, repayments, totals)
    g = b.groupBy("agent_id").agg(
        F.sum("loan_amount").cast(MONEY_SUM).alias("total_disbursed"), *_par_columns(b)
    )
    act = agents.select("agent_id", "active_flag")
    return g.join(act, "agent_id", "left").select(
        "agent_id", "active_flag", "number_of_loans", "total_disbursed",
        F.col("_total_balance").alias("total_outstanding"),
        "loans_at_risk", "balance_at_risk",
        _par_ratio("_total_balance").alias("par_ratio"),
    )


def customer_exposure(
    loans: DataFrame, repayments: DataFrame, customers: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Each borrower's loans, principal, outstanding and open loans, with their risk segment."""
    b = _balances(loans.where(F.col("customer_id").isNotNull()), repayments, totals)
    g = b.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("number_of_loans"),
        F.sum("loan_amount").cast(MONEY_SUM).alias("total_disbursed"),
        F.sum("outstanding").cast(BALANCE).alias("total_outstanding"),
        F.sum(_int_flag(F.col("outstanding") > 0)).cast("bigint").alias("open_loans"),
    )
    seg = customers.select("customer_id", "risk_segment")
    return g.join(seg, "customer_id", "left").select(
        "customer_id", "risk_segment", "number_of_loans", "total_disbursed", "total_outstanding", "open_loans"
    )


def top_customer_exposure(
    loans: DataFrame, repayments: DataFrame, top: int = 20, totals: DataFrame | None = None
) -> DataFrame:
    """The ``top`` borrowers by outstanding balance, ties broken by smaller customer id."""
    b = _balances(loans.where(F.col("customer_id").isNotNull()), repayments, totals)
    g = (
        b.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("number_of_loans"),
            F.sum("outstanding").cast(BALANCE).alias("total_outstanding"),
        )
        .where(F.col("total_outstanding").isNotNull())
    )
    order = [F.col("total_outstanding").desc(), F.col("customer_id").asc()]
    ranked = g.orderBy(*order).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("exposure_rank"),
        "customer_id", "number_of_loans", "total_outstanding",
    )


def busiest_loans(repayments: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` loan ids with the most repayment rows and their share of all rows (NULL ids included)."""
    total_rows = repayments.count()
    counts = (
        repayments.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("number_of_rows"))
    )
    order = [F.col("number_of_rows").desc(), F.col("loan_id").asc()]
    ranked = counts.orderBy(*order).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("load_rank"),
        "loan_id",
        "number_of_rows",
        (F.col("number_of_rows").cast("double") / F.lit(float(max(total_rows, 1)))).alias("share"),
    )


def agent_monthly_collections(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Collections per agent and calendar month of the payment date."""
    dated = repayments.where(F.col("payment_date").isNotNull())
    out = collections(dated, loans, F.trunc("payment_date", "month"), ["agent_id"])
    return out.select(
        "agent_id", F.col("_period").alias("month_start"),
        "number_of_payments", "amount_paid", "expected_payment",
    )


def disbursement_trend(loans: DataFrame, branches: DataFrame) -> DataFrame:
    """New loans and principal per calendar month of disbursement and region."""
    b = with_branch(loans.where(F.col("disbursement_date").isNotNull()), branches, "region")
    return b.groupBy(
        F.year("disbursement_date").alias("year"),
        F.month("disbursement_date").alias("month"),
        F.col("branch_region").alias("region"),
    ).agg(
        F.count(F.lit(1)).alias("number_of_loans"),
        F.sum("loan_amount").cast(MONEY_SUM).alias("total_disbursed"),
    )


def instalment_adherence(loans: DataFrame, repayments: DataFrame, as_of) -> DataFrame:
    """Instalments fallen due by ``as_of`` against rows recorded, paid and missed, per loan."""
    day = as_date(as_of)
    open_loans = loans.where(
        F.col("disbursement_date").isNotNull()
        & (F.col("disbursement_date") <= F.lit(day))
        & (F.col("term_weeks") >= 1)
    )
    weeks = F.expr(f"datediff(DATE'{day.isoformat()}', disbursement_date) div 7") + 1
    amt = F.col("amount_paid")
    rows = (
        repayments.where(F.col("payment_date") <= F.lit(day))
        .groupBy("loan_id")
        .agg(
            F.count(F.lit(1)).alias("rows_recorded"),
            F.count(F.when(amt > 0, 1)).alias("paid_rows"),
            F.count(F.when(amt == 0, 1)).alias("missed_rows"),
        )
    )
    return open_loans.join(rows, "loan_id", "left").select(
        "loan_id",
        F.least(weeks, F.col("term_weeks").cast("long")).cast("int").alias("instalments_due"),
        F.coalesce("rows_recorded", F.lit(0)).alias("rows_recorded"),
        F.coalesce("paid_rows", F.lit(0)).alias("paid_rows"),
        F.coalesce("missed_rows", F.lit(0)).alias("missed_rows"),
    )


def aging_by_segment(
    loans: DataFrame, repayments: DataFrame, customers: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Six-band aging per customer risk segment (as stored), with loans at risk over 30 days."""
    b = _balances(loans, repayments, totals)
    seg = customers.select("customer_id", "risk_segment")
    worst = F.col("worst")
    return (
        b.join(seg, "customer_id", "left")
        .groupBy("risk_segment", aging_band(worst).alias("delinquency_bucket"))
        .agg(
            F.count(F.lit(1)).alias("number_of_loans"),
            F.sum("loan_amount").cast(MONEY_SUM).alias("portfolio_amount"),
            F.sum(par_flag(worst)).cast("bigint").alias("par_loans"),
        )
    )
