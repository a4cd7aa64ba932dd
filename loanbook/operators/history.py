"""Dated history of delinquency: month-end bands, snapshot backfill, vintages, trends and roll rates.

A loan's five-band risk band on a date uses only its repayments dated by then.
Few loans change band more than a few times, so history is kept as *changes*:
one row when a loan enters the book and one whenever its band moves.  How many
loans stand in a band on each date is then a running sum of changes, over
groups as few as regions or vintages, and no loan is repeated for every date.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.bands import risk_band
from loanbook.functions.measures import known_branch
from loanbook.functions.money import BALANCE, MONEY_SUM, cents, from_cents
from loanbook.operators.marts import as_date
from loanbook.session import checkpoint_dir


def month_ends(first, last) -> list[dt.date]:
    """Every month end from the month of ``first`` to the month of ``last``, inclusive."""
    start, stop = as_date(first), as_date(last)
    out, y, m = [], start.year, start.month
    while (y, m) <= (stop.year, stop.month):
        out.append(dt.date(y, m, calendar.monthrange(y, m)[1]))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def bucket_changes(loans: DataFrame, repayments: DataFrame, dates: list) -> DataFrame:
    """One row per loan for the first of ``dates`` it is in the book, and for each at which its bucket has changed.

    Columns: loan_id, branch_id, loan_amount, disbursement_date, snapshot_date,
    delinquency_bucket and previous_bucket (NULL in a loan's first row).  The
    bucket follows the largest non-NULL days past due so far, 0 if none.
    """
    days = F.array(*[F.lit(d) for d in sorted(as_date(d) for d in dates)])
    first_from = lambda day: F.array_min(F.filter(days, lambda d: d >= day))
    late = (
        repayments.where(F.col("payment_date").isNotNull() & F.col("loan_id").isNotNull() & F.col("days_past_due").isNotNull())
        .groupBy("loan_id", first_from(F.col("payment_date")).alias("snapshot_date"))
        .agg(F.max("days_past_due").alias("late"))
        .where(F.col("snapshot_date").isNotNull())
    )
    entry = loans.select(
        "loan_id",
        first_from(F.col("disbursement_date")).alias("snapshot_date"),
        F.struct("branch_id", "loan_amount", "disbursement_date", first_from(F.col("disbursement_date")).alias("entered")).alias("loan"),
    ).where(F.col("snapshot_date").isNotNull())
    whole = Window.partitionBy("loan_id")
    rows = entry.unionByName(late, allowMissingColumns=True).withColumn("loan", F.max("loan").over(whole)).where(F.col("loan").isNotNull())
    # What was late before the loan entered the book counts from its first date on.
    placed = rows.withColumn("snapshot_date", F.greatest("snapshot_date", "loan.entered"))
    by_date = whole.orderBy("snapshot_date")
    worst = F.max("late").over(by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        placed.withColumn("delinquency_bucket", risk_band(F.coalesce(worst, F.lit(0))))
        .withColumns({"previous_bucket": F.lag("delinquency_bucket").over(by_date)})
        .where(F.col("previous_bucket").isNull() | (F.col("previous_bucket") != F.col("delinquency_bucket")))
        .select("loan_id", "loan.branch_id", "loan.loan_amount", "loan.disbursement_date", "snapshot_date", "delinquency_bucket", "previous_bucket")
    )


def standing(changes: DataFrame, dates: list, *group: str) -> DataFrame:
    """Loans and principal in each bucket of each ``group`` on every one of ``dates``.

    Columns: the group's, delinquency_bucket, snapshot_date, number_of_loans,
    portfolio_amount (NULL if no loan has an amount); empty buckets are left out.
    """
    days = F.array(*[F.lit(d) for d in sorted(as_date(d) for d in dates)])
    entering = F.struct(F.col("delinquency_bucket").alias("bucket"), F.lit(1).alias("sign"))
    leaving = F.struct(F.col("previous_bucket").alias("bucket"), F.lit(-1).alias("sign"))
    moves = changes.select(*group, "snapshot_date", "loan_amount", F.inline(F.array(entering, leaving))).where(F.col("bucket").isNotNull())
    amount = cents(F.col("loan_amount"))
    net = moves.groupBy(*group, "bucket", "snapshot_date").agg(
        F.sum("sign").alias("loans"),
        F.coalesce(F.sum(F.col("sign") * amount), F.lit(0)).alias("cents"),
        F.coalesce(F.sum(F.when(amount.isNotNull(), F.col("sign"))), F.lit(0)).alias("amounts"),
    )
    line = Window.partitionBy(*group, "bucket").orderBy("snapshot_date")
    until = F.lead("snapshot_date").over(line)
    holds = F.filter(days, lambda d: (d >= F.col("snapshot_date")) & (F.col("until").isNull() | (d < F.col("until"))))
    return (
        net.withColumns({**{name: F.sum(name).over(line) for name in ("loans", "cents", "amounts")}, "until": until})
        .where(F.col("loans") > 0)
        .select(
            *group,
            F.col("bucket").alias("delinquency_bucket"),
            F.explode(holds).alias("snapshot_date"),
            F.col("loans").alias("number_of_loans"),
            F.when(F.col("amounts") > 0, from_cents(F.col("cents"), MONEY_SUM)).alias("portfolio_amount"),
        )
    )


def snapshot_backfill(loans: DataFrame, repayments: DataFrame, branches: DataFrame, dates: list) -> DataFrame:
    """The regional risk snapshot restated for each date, as the book stood then (known branches only)."""
    changes = known_branch(bucket_changes(loans, repayments, dates), branches, "region").withColumnRenamed("branch_region", "region")
    return standing(changes, dates, "region").select("snapshot_date", "region", "delinquency_bucket", "portfolio_amount", "number_of_loans")


def vintage_curves(loans: DataFrame, repayments: DataFrame, as_of) -> DataFrame:
    """Share of principal per bucket and month since disbursement, for each disbursement month up to ``as_of``."""
    first = loans.agg(F.min("disbursement_date")).first()[0] or as_date(as_of)
    dates = [d for d in month_ends(first, as_of) if d <= as_date(as_of)]
    if not dates:
        dates = month_ends(as_of, as_of)
        loans = loans.limit(0)
    changes = bucket_changes(loans, repayments, dates).withColumn("vintage_month", F.trunc("disbursement_date", "month"))
    amount = F.coalesce("portfolio_amount", F.lit(0)).cast(MONEY_SUM)
    whole = F.sum("portfolio_amount").over(Window.partitionBy("vintage_month", "snapshot_date"))
    return standing(changes, dates, "vintage_month").select(
        "vintage_month",
        F.round(F.months_between("snapshot_date", F.last_day("vintage_month"))).cast("int").alias("months_since"),
        "delinquency_bucket",
        "number_of_loans",
        amount.alias("portfolio_amount"),
        F.when(whole != 0, amount.cast("double") / whole.cast("double")).alias("principal_share"),
    )


def roll_rate_matrix(loans: DataFrame, repayments: DataFrame, dates: list) -> DataFrame:
    """Loan counts and principal moving from each band at one date to each band at the next.

    Movers are the changes themselves; those who stay are what stood in the
    band less what moved out of it.
    """
    days = sorted(as_date(d) for d in dates)
    changes = bucket_changes(loans, repayments, days)
    checkpoint_dir(loans.sparkSession)
    changes = changes.checkpoint()
    step = F.array(*[F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for a, b in zip(days, days[1:])])
    steps = loans.sparkSession.range(1).select(F.inline(step))
    amount = cents(F.col("loan_amount"))
    moved = changes.where(F.col("previous_bucket").isNotNull()).groupBy("snapshot_date", "previous_bucket", "delinquency_bucket").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(amount).alias("cents")
    )
    movers = moved.join(F.broadcast(steps), F.col("snapshot_date") == F.col("to_date")).select(
        "from_date", "to_date", F.col("previous_bucket").alias("from_bucket"), F.col("delinquency_bucket").alias("to_bucket"), "loans", "cents"
    )
    stood = standing(changes, days).join(F.broadcast(steps), F.col("snapshot_date") == F.col("from_date")).select(
        "from_date", "to_date", F.col("delinquency_bucket").alias("from_bucket"), F.col("delinquency_bucket").alias("to_bucket"),
        F.col("number_of_loans").alias("loans"), cents(F.col("portfolio_amount")).alias("cents"),
    )
    left = movers.select("from_date", "to_date", "from_bucket", F.col("from_bucket").alias("to_bucket"), (-F.col("loans")).alias("loans"), (-F.col("cents")).alias("cents"))
    return (
        movers.union(stood).union(left)
        .groupBy("from_date", "to_date", "from_bucket", "to_bucket")
        .agg(F.sum("loans").alias("number_of_loans"), from_cents(F.sum("cents"), MONEY_SUM).alias("portfolio_amount"))
        .where(F.col("number_of_loans") > 0)
    )


def risk_snapshot_trend(history: DataFrame) -> DataFrame:
    """Change per region and band against its latest earlier appearance in the snapshot history.

    Exact repeated rows (a day run twice) count once; distinct rows of one
    date, region and band are summed.  The window is per (region, band), so
    each task sees one series of dates.
    """
    per_day = (
        history.dropDuplicates()
        .groupBy("snapshot_date", "region", "delinquency_bucket")
        .agg(
            F.sum("portfolio_amount").cast(MONEY_SUM).alias("portfolio_amount"),
            F.sum("number_of_loans").cast("bigint").alias("number_of_loans"),
        )
    )
    series = Window.partitionBy("region", "delinquency_bucket").orderBy("snapshot_date")
    prev_amount = F.lag("portfolio_amount").over(series)
    prev_loans = F.lag("number_of_loans").over(series)
    return per_day.select(
        "snapshot_date", "region", "delinquency_bucket", "portfolio_amount", "number_of_loans",
        F.lag("snapshot_date").over(series).alias("previous_date"),
        (F.col("portfolio_amount") - prev_amount).cast(BALANCE).alias("amount_change"),
        (F.col("number_of_loans") - prev_loans).alias("loans_change"),
    )
