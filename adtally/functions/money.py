"""Money arithmetic on exact decimals.

Ledger amounts are cents with 10 decimals; delta revenue is dollars with 6.
Reports cut to whole cents at their own points, always with these helpers so
the rounding rule lives in one place.  Sums stay decimal so results do not
depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output types of money sums.
CENTS_SUM = "decimal(38,10)"
DOLLAR_SUM = "decimal(38,6)"
# Accumulator types for arithmetic on sums.  Adding or subtracting two
# decimal(38, s) values makes Spark cut the scale, so intermediate sums are
# held at these narrower precisions (10^20 cents, 10^22 dollars) and widened
# only when a report is written.
CENTS_ACC = "decimal(30,10)"
DOLLARS_ACC = "decimal(28,6)"


def trunc_cents(c: Column) -> Column:
    """Whole cents, rounded toward zero (a decimal-to-long cast truncates)."""
    return c.cast("long")


def floor_long(c: Column) -> Column:
    """Floor of a decimal or double as a long."""
    return F.floor(c).cast("long")


def whole_dollars(cents: Column) -> Column:
    """Floor of integer cents divided by 100, computed exactly."""
    return F.floor(cents.cast("decimal(38,0)") / F.lit(100)).cast("long")


def signed_amount(side: Column, amount: Column) -> Column:
    """Credits count positive and debits negative: a balance is credits minus debits."""
    return F.when(side == "credit", amount).when(side == "debit", -amount)


def cents_sum(c: Column) -> Column:
    """Exact sum of cent amounts, held at the accumulator precision."""
    return F.sum(c).cast(CENTS_ACC)


def dollars_sum(c: Column) -> Column:
    """Exact sum of dollar amounts, held at the accumulator precision."""
    return F.sum(c).cast(DOLLARS_ACC)


def dollars_to_cents(dollars: Column) -> Column:
    """100 times a dollar sum, keeping fractional cents."""
    return dollars.cast(DOLLARS_ACC) * F.lit(100).cast("decimal(3,0)")


def round_up_to(c: Column, multiple: int) -> Column:
    """Round a long up to the next multiple (ceil for positives and negatives)."""
    m = F.lit(multiple)
    return (F.ceil(c.cast("decimal(38,0)") / m) * m).cast("long")


def floor_div(x: Column, y: Column) -> Column:
    """Exact floor division of longs (y > 0): the remainder is removed first, so
    the decimal division that follows has an integer result."""
    r = F.pmod(x, y)
    return ((x - r).cast("decimal(38,0)") / y.cast("decimal(38,0)")).cast("long")


def half_up_share(part: Column, total: Column) -> Column:
    """part / total rounded half up to 2 decimals, exactly, as decimal(10,2); NULL for a 0 total.

    Integer arithmetic avoids rounding twice: hundredths = (200*part + total) div (2*total).
    """
    p = part.cast("long")
    t = total.cast("long")
    hundredths = F.when(t > 0, floor_div(p * 200 + t, t * 2))
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")
