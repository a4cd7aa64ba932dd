"""The three delinquency band rules of the warehouse.

Three different rules fill a column named ``delinquency_bucket``; they are kept
apart on purpose because the reports that use them disagree:

* ``aging_band`` - six bands on the worst recorded days past due, used by the
  portfolio-aging mart.  NULL and negative values land in '90+'.
* ``risk_band`` - five bands on the worst recorded days past due, NULL read
  as 0 by the caller, used by the reconciliation and risk tables.
* ``schedule_band`` - five bands on arrears against a straight-line weekly
  schedule, used by the delinquency mart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.money import ratio_at_most

# Labels of the six-band aging rule, from best to worst.
AGING_LABELS = ("Current", "1-7", "8-30", "31-60", "61-90", "90+")
# Labels of the five-band risk rule, from best to worst.
RISK_LABELS = ("Current", "1-7 days", "8-30 days", "31-90 days", "90+ days")
# Labels of the schedule-based rule, from best to worst.
SCHEDULE_LABELS = ("Current", "1-30 days", "31-60 days", "61-90 days", "90+ days")

PAR_DAYS = 30


def aging_band(worst: Column, null_as_current: bool = False) -> Column:
    """Six-band aging; NULL, negative and over-90 worst DPD give '90+'."""
    band = F.when(worst == 0, "Current")
    if null_as_current:
        band = F.when(worst.isNull(), "Current").when(worst == 0, "Current")
    return (
        band.when(worst.between(1, 7), "1-7")
        .when(worst.between(8, 30), "8-30")
        .when(worst.between(31, 60), "31-60")
        .when(worst.between(61, 90), "61-90")
        .otherwise("90+")
    )


def par_flag(worst: Column) -> Column:
    """1 when the worst days past due exceed 30, else 0 (NULL gives 0)."""
    return F.when(worst > PAR_DAYS, 1).otherwise(0)


def risk_band(worst: Column) -> Column:
    """Five-band risk rule; negative values give '90+ days'."""
    return (
        F.when(worst == 0, "Current")
        .when(worst.between(1, 7), "1-7 days")
        .when(worst.between(8, 30), "8-30 days")
        .when(worst.between(31, 90), "31-90 days")
        .otherwise("90+ days")
    )


def schedule_band(gap: Column, arrears_numerator: Column, expected: Column) -> Column:
    """Band on days behind schedule, d = 7 * gap / (E / T) = 7 * N / E.

    ``gap`` is the exact payment gap N / T and ``arrears_numerator`` is
    N = W*E - P*T, exact in cents.  Any NULL lands in '90+ days'.
    """
    days7 = arrears_numerator * 7
    return (
        F.when(gap <= 0, "Current")
        .when(ratio_at_most(days7, expected, 30), "1-30 days")
        .when(ratio_at_most(days7, expected, 60), "31-60 days")
        .when(ratio_at_most(days7, expected, 90), "61-90 days")
        .otherwise("90+ days")
    )
