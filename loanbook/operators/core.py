"""Core layer: the star schema's dimensions and facts.

The copies keep every raw row and value exactly as stored - no trimming, case
change, Unicode normalisation or orphan removal - so the controls downstream
see the data as it arrived.  ``dim_date`` is a generated calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.sources.schemas import RAW_SCHEMAS

CALENDAR_START = "2022-01-01"
CALENDAR_END = "2026-12-31"


def _copy(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[table].fields])


def dim_branch(branches: DataFrame) -> DataFrame:
    """All branches with branch_id, state and region unchanged."""
    return _copy(branches, "branches")


def dim_agent(agents: DataFrame) -> DataFrame:
    """All agents, inactive ones included."""
    return _copy(agents, "agents")


def dim_customer(customers: DataFrame) -> DataFrame:
    """All customers; no history or surrogate key."""
    return _copy(customers, "customers")


def fact_loan(loans: DataFrame) -> DataFrame:
    """All loans with their nine columns."""
    return _copy(loans, "loans")


def fact_repayment(repayments: DataFrame) -> DataFrame:
    """All repayment rows with their five columns."""
    return _copy(repayments, "repayments")


def dim_date(
    spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    ``week`` is the ISO week number while ``year`` is the calendar year, so
    2022-01-01 is week 52 of 2022.  The days are generated from ``spark.range``
    so the calendar is split across tasks like any other table.
    """
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    full_date = F.date_add(F.lit(first), F.col("id").cast("int"))
    return (
        spark.range(0, max(days, 0))
        .select(full_date.alias("full_date"))
        .select(
            "full_date",
            F.weekofyear("full_date").alias("week"),
            F.month("full_date").alias("month"),
            F.year("full_date").alias("year"),
        )
    )


DIM_DATE_SQL = """
SELECT d::DATE AS full_date, weekofyear(d)::INTEGER AS week, month(d)::INTEGER AS month,
       year(d)::INTEGER AS year
FROM range(DATE '2022-01-01', DATE '2026-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
"""
