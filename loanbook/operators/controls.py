"""Data-quality controls over the raw tables.

Each control lists exceptions for a person to act on: orphan ids, re-posted
duplicates, repayments dated before their loan, future-dated loans, and a
column profile.  All of them aggregate before joining, or join through the
skew-safe helper, so a single hot loan id cannot serialise the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.measures import repayment_totals
from loanbook.functions.money import MONEY_SUM
from loanbook.functions.skew import salted_join
from loanbook.operators.marts import as_date
from loanbook.sources.schemas import RAW_SCHEMAS


def raw_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, NULL count and exact distinct count of every column of the given raw tables.

    Strings compare as stored (case, white space and Unicode form all count),
    decimals by value and dates by day.  One aggregation pass per table.
    """
    frames = []
    for name, df in tables.items():
        cols = [f.name for f in RAW_SCHEMAS[name].fields] if name in RAW_SCHEMAS else df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count(F.col(c)).alias(f"_n{i}"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
        stats = df.agg(*aggs)
        stack = ", ".join(f"'{c}', _n{i}, _d{i}" for i, c in enumerate(cols))
        frames.append(
            stats.selectExpr(
                f"'{name}' AS table_name",
                "_rows AS row_count",
                f"stack({len(cols)}, {stack}) AS (column_name, non_null, distinct_count)",
            ).select(
                "table_name",
                "column_name",
                "row_count",
                (F.col("row_count") - F.col("non_null")).alias("null_count"),
                F.col("distinct_count").cast("bigint"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _orphans(source: DataFrame, source_table: str, column: str, target: DataFrame, key: str) -> DataFrame:
    counted = (
        source.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_id"))
        .agg(F.count(F.lit(1)).alias("referencing_rows"))
    )
    keys = target.select(F.col(key).alias("missing_id"))
    return counted.join(keys, "missing_id", "left_anti").select(
        F.lit(source_table).alias("source_table"),
        F.lit(column).alias("source_column"),
        "missing_id",
        "referencing_rows",
    )


def orphan_references(
    loans: DataFrame,
    customers: DataFrame,
    agents: DataFrame,
    branches: DataFrame,
    repayments: DataFrame,
) -> DataFrame:
    """Every non-NULL id that points at a missing row, for the six references of the star schema."""
    parts = [
        _orphans(loans, "loans", "customer_id", customers, "customer_id"),
        _orphans(loans, "loans", "agent_id", agents, "agent_id"),
        _orphans(loans, "loans", "branch_id", branches, "branch_id"),
        _orphans(agents, "agents", "branch_id", branches, "branch_id"),
        _orphans(customers, "customers", "branch_id", branches, "branch_id"),
        _orphans(repayments, "repayments", "loan_id", loans, "loan_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_postings(repayments: DataFrame) -> DataFrame:
    """Groups of repayments with the same loan, date, amount and DPD (NULL equal to NULL) under two or more ids."""
    return (
        repayments.groupBy("loan_id", "payment_date", "amount_paid", "days_past_due")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.min("repayment_id").alias("first_repayment_id"),
            F.max("repayment_id").alias("last_repayment_id"),
        )
        .where(F.col("postings") >= 2)
    )


def early_payments(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Repayments dated before their loan's disbursement, with the number of days early.

    This is a row-level join of repayments to loans; hot loan ids are salted so
    their rows spread over many tasks instead of one.
    """
    reps = repayments.where(F.col("payment_date").isNotNull() & F.col("loan_id").isNotNull()).select(
        "repayment_id", "loan_id", "payment_date"
    )
    lns = loans.where(F.col("disbursement_date").isNotNull()).select("loan_id", "disbursement_date")
    joined = salted_join(reps, lns, "loan_id")
    return joined.where(F.col("payment_date") < F.col("disbursement_date")).select(
        "repayment_id",
        "loan_id",
        "payment_date",
        "disbursement_date",
        F.datediff("disbursement_date", "payment_date").alias("days_early"),
    )


def future_loans(loans: DataFrame, repayments: DataFrame, as_of, totals: DataFrame | None = None) -> DataFrame:
    """Loans disbursed after ``as_of`` with any repayments already posted to them."""
    t = totals if totals is not None else repayment_totals(repayments)
    future = loans.where(F.col("disbursement_date") > F.lit(as_date(as_of)))
    return future.join(t.select("loan_id", "total_paid", "number_of_payments"), "loan_id", "left").select(
        "loan_id",
        "branch_id",
        "disbursement_date",
        "loan_amount",
        F.coalesce(F.col("number_of_payments"), F.lit(0)).alias("repayment_rows"),
        F.coalesce(F.col("total_paid"), F.lit(0)).cast(MONEY_SUM).alias("total_paid"),
    )
