"""Exact decimal arithmetic for temperature statistics.

Temperatures arrive as short decimal texts (``23.4``) and are stored as
doubles.  Floating-point sums depend on partitioning and summation order, and
a one-decimal rounding of a float mean can flip at ties.  The helpers below
lift each double to a decimal through its shortest text form (Spark's
double-to-decimal cast goes through ``Double.toString``), sum in decimal
arithmetic, and round the exact quotient once, halves away from zero.  Results
are therefore independent of partitioning.  Groups that hold a value of 100,000
and more, which has no room beside 17 decimals, fall back on doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE_SCALE = 9
VALUE_TYPE = T.DecimalType(22, VALUE_SCALE)
#: Holds every digit of a stored temperature.
STORED_TYPE = T.DecimalType(22, 17)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """The value as a decimal with ``VALUE_SCALE`` digits."""
    return _col(c).cast(VALUE_TYPE)


def stored(c: Column | str) -> Column:
    """The value with all its digits as a decimal; null where it is too large for one."""
    return _col(c).try_cast(STORED_TYPE)


def difference(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """``a - b`` as an exact decimal, null where a value is too large, and as a double."""
    return stored(a) - stored(b), _col(a) - _col(b)


def round_half_up(c: Column | str, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Spark rounds the double's shortest text form, so no digit is lost before.
    """
    return F.round(_col(c), digits)


def rounded_difference(a: Column | str, b: Column | str, digits: int = 1) -> Column:
    exactly, plain = difference(a, b)
    return F.coalesce(round_decimal(exactly, digits), F.round(plain, digits))


def round_decimal(c: Column, digits: int = 1) -> Column:
    """Round an already-decimal expression, halves away from zero, as a double."""
    return F.round(c, digits).cast("double")


def exact_sum(c: Column | str) -> Column:
    return F.sum(exact(c))


def _quotient(total: Column, n: Column, digits: int) -> Column:
    """``total / n`` rounded half away from zero.

    The quotient is never rounded on the way: ``floor(|total| / n + half)`` is
    taken in whole units of the last digit.
    """
    twice = F.abs(total).cast("decimal(32,17)") * (2 * 10**digits) + n.cast("decimal(15,0)")
    units = F.call_function("div", twice, (2 * n).cast("decimal(16,0)"))
    return F.when(total < 0, -units).otherwise(units) / F.lit(float(10**digits))


def mean_of(exactly: Column, plain: Column, digits: int = 1, window: WindowSpec | None = None) -> Column:
    """Mean of the non-null values, given both as decimals and as doubles, rounded half away from zero."""

    def over(c: Column) -> Column:
        return c if window is None else c.over(window)

    n = over(F.count(plain))
    exact_result = F.when(over(F.count(exactly)) == n, _quotient(over(F.sum(exactly)), n, digits))
    return F.when(n > 0, F.coalesce(exact_result, F.round(over(F.avg(plain)), digits)))


def weighted_mean(value: Column, n: Column, digits: int = 1) -> Column:
    """Aggregate: mean of values that occur ``n`` times each, as :func:`exact_mean` of all of them."""
    exactly = stored(value)
    total = F.sum(exactly * n.cast("decimal(9,0)"))
    plain = F.round(F.sum(value * n) / F.sum(n), digits)
    return F.when(F.count(exactly) == F.count(value), _quotient(total, F.sum(n), digits)).otherwise(plain)


def exact_mean(c: Column | str, digits: int = 1) -> Column:
    """Aggregate: exact mean of the non-null values, rounded half away from zero."""
    return mean_of(stored(c), _col(c), digits)


def exact_mean_over(c: Column | str, window: WindowSpec, digits: int = 1) -> Column:
    """Window version of :func:`exact_mean`."""
    return mean_of(stored(c), _col(c), digits, window)
