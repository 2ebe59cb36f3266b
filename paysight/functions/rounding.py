"""Exact half-up rounding of ratios of whole numbers.

Rates are ratios of counts (and money changes are ratios of whole cents). Rounding
the exact rational value, instead of a double or a 6-place decimal quotient, keeps
results identical on every engine and avoids double rounding at half-way values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half away from zero to `places` decimals, as a double.

    num and den must be whole numbers. Null when den is 0 or null, or num is null.
    """
    scale = 10**places
    a = F.abs(num).cast(_WHOLE) * F.lit(2 * scale) + den.cast(_WHOLE)
    b = den.cast(_WHOLE) * F.lit(2)
    quotient = (a - F.pmod(a, b)) / b
    value = F.signum(num) * quotient.cast("double") / F.lit(float(scale))
    return F.when(den != 0, value)


def percent_half_up(num: Column, den: Column, places: int) -> Column:
    """100 x num / den, rounded half up to `places` decimals; null on a zero denominator."""
    return ratio_half_up(num.cast(_WHOLE) * F.lit(100), den, places)


def cents(money: Column) -> Column:
    """A decimal(p,2) amount as a whole number of cents."""
    return (money * F.lit(100)).cast(_WHOLE)


def round_half_up(x: Column, places: int) -> Column:
    """Half-up rounding of a double or decimal through its decimal text, as a double."""
    return F.round(x.cast("decimal(38,10)"), places).cast("double")
