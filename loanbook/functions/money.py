"""Exact money arithmetic on Spark decimals.

Money is ``decimal(10,2)`` in the raw tables and every sum stays a decimal, so
balances are exact to the cent.  Quotients (an instalment is a total divided by
a term) are carried to 16 places, which is enough to round them correctly to
6 places for any integer divisor below 10**8, and only then rounded half away
from zero (Java's HALF_UP on decimals).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)
BALANCE = DecimalType(21, 2)
RATE = DecimalType(5, 2)
QUOTIENT = DecimalType(38, 6)
_WIDE = DecimalType(38, 16)

# Largest absolute amount a decimal(10,2) column holds is 99,999,999.99.
MONEY_LIMIT = 100_000_000


def cents(amount: Column) -> Column:
    """A decimal(10,2) amount as whole cents in a bigint.

    Sums of bigints stay in fast fixed-width arithmetic (an overflow is an
    error under ANSI mode), whereas a sum of decimal(10,2) widens to
    decimal(20,2), which Spark can only add with arbitrary-precision numbers.
    """
    return (amount * 100).cast("bigint")


def from_cents(total_cents: Column, dtype: DecimalType = DecimalType(20, 2)) -> Column:
    """A sum of cents back as an exact money decimal."""
    return (total_cents.cast(DecimalType(dtype.precision, 0)) * F.lit(0.01).cast(DecimalType(2, 2))).cast(dtype)


def exact_quotient(numerator: Column, divisor: Column) -> Column:
    """numerator / divisor with 16 decimal places; a zero divisor is an error under ANSI mode."""
    return numerator.cast(_WIDE) / divisor.cast(DecimalType(18, 0))


def round6(value: Column) -> Column:
    """Round half away from zero to 6 places, typed decimal(38,6)."""
    return F.round(value, 6).cast(QUOTIENT)


def round_cents(value: Column) -> Column:
    """Round a number (decimal or double) half away from zero to the cent."""
    return F.round(value, 2)


def fits_money(value: Column) -> Column:
    """True when the value, rounded to cents, fits decimal(10,2); NULL stays NULL."""
    return F.abs(round_cents(value)) < F.lit(MONEY_LIMIT)


def to_money(value: Column) -> Column:
    """Conform a numeric value to decimal(10,2) after rounding to the cent."""
    return round_cents(value).cast(MONEY)


def paid_or_zero(total_paid: Column) -> Column:
    """A loan's paid total, 0 when it has no repayment rows."""
    return F.coalesce(total_paid, F.lit(0)).cast(MONEY_SUM)


def balance(expected: Column, paid: Column) -> Column:
    """Expected total less paid, exact; NULL when the expected total is NULL."""
    return (expected - paid).cast(BALANCE)


def ratio_at_most(numerator: Column, denominator: Column, bound: int) -> Column:
    """numerator / denominator <= bound, decided without dividing.

    NULL when the denominator is zero or NULL, so callers fall through to
    their catch-all band.
    """
    return (
        F.when(denominator > 0, numerator <= denominator * bound)
        .when(denominator < 0, numerator >= denominator * bound)
    )
