"""Expected loss on outstanding balances, from the book's own month-to-month moves between buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.bands import RISK_LABELS, risk_band
from loanbook.functions.money import BALANCE, cents, from_cents
from loanbook.operators.marts import as_date


def monthly_states(loans: DataFrame, repayments: DataFrame, as_of) -> DataFrame:
    """One row per loan for each month end at which its state may have changed, up to ``as_of``.

    Columns: loan_id, branch_id, month_end, bucket, balance (in cents, NULL
    without an expected total), months (month ends until the next row or
    ``as_of``) and next_bucket (NULL in the last row).  A month without
    repayments changes nothing and has no row.
    """
    day = F.lit(as_date(as_of))
    monthly = (
        repayments.where(F.col("loan_id").isNotNull() & (F.col("payment_date") <= day))
        .groupBy("loan_id", F.last_day("payment_date").alias("month_end"))
        .agg(F.coalesce(F.sum(cents(F.col("amount_paid"))), F.lit(0)).alias("paid"), F.max("days_past_due").alias("late"))
    )
    entry = loans.where(F.col("disbursement_date") <= day).select("loan_id", "branch_id", cents(F.col("expected_total_payment")).alias("expected"), F.last_day("disbursement_date").alias("entered"))
    first = entry.withColumns({"month_end": F.col("entered"), "paid": F.lit(0).cast("bigint"), "late": F.lit(None).cast("int")})
    # Payments made before the loan was disbursed count from its first month end on.
    later = entry.join(monthly, "loan_id").withColumn("month_end", F.greatest("month_end", "entered"))
    states = first.unionByName(later).groupBy("loan_id", "branch_id", "expected", "month_end").agg(F.sum("paid").alias("paid"), F.max("late").alias("late"))
    line = Window.partitionBy("loan_id").orderBy("month_end")
    until = F.coalesce(F.lead("month_end").over(line), day)
    return states.select(
        "loan_id",
        "branch_id",
        "month_end",
        risk_band(F.coalesce(F.max("late").over(line), F.lit(0))).alias("bucket"),
        (F.col("expected") - F.sum("paid").over(line)).alias("balance"),
        F.round(F.months_between(until, "month_end")).cast("int").alias("months"),
    ).withColumn("next_bucket", F.lead("bucket").over(line))


def move_rates(states: DataFrame) -> np.ndarray:
    """The share of owing loans in each bucket that are in each bucket a month later; rows and columns as in ``RISK_LABELS``."""
    stays = F.col("months") - F.when(F.col("next_bucket").isNotNull(), 1).otherwise(0)
    moves = F.array(
        F.struct(F.col("bucket").alias("to"), stays.cast("bigint").alias("n")),
        F.struct(F.col("next_bucket").alias("to"), F.lit(1).cast("bigint").alias("n")),
    )
    counted = states.where("balance > 0").select("bucket", F.inline(moves)).where("`to` is not null").groupBy("bucket", "to").agg(F.sum("n"))
    table = np.zeros((len(RISK_LABELS), len(RISK_LABELS)))
    for bucket, to, n in counted.collect():
        table[RISK_LABELS.index(bucket), RISK_LABELS.index(to)] = n
    idle = table.sum(axis=1) == 0
    table[idle, idle] = 1
    return table / table.sum(axis=1, keepdims=True)


def expected_credit_loss(loans: DataFrame, repayments: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Per branch and bucket, the balance owed at month end ``as_of`` and what of it is likely to be lost.

    Columns: branch_id, delinquency_bucket, number_of_loans, balance,
    default_probability (the chance of being more than 90 days late after
    ``months`` moves at the book's own rates) and expected_loss.
    """
    states = monthly_states(loans, repayments, as_of)
    default = np.linalg.matrix_power(move_rates(states), months)[:, -1]
    chance = F.element_at(F.create_map(*[F.lit(x) for pair in zip(RISK_LABELS, default.tolist()) for x in pair]), F.col("delinquency_bucket"))
    owing = states.where(F.col("next_bucket").isNull() & (F.col("balance") > 0))
    sums = owing.groupBy("branch_id", F.col("bucket").alias("delinquency_bucket")).agg(F.count(F.lit(1)).alias("number_of_loans"), from_cents(F.sum("balance"), BALANCE).alias("balance"))
    return sums.withColumn("default_probability", chance).withColumn("expected_loss", F.col("balance").cast("double") * F.col("default_probability"))
