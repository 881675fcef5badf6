"""Percentages, means and trends of monetary amounts. A zero or null divisor always yields null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

UP, DOWN, FLAT = "UP", "DOWN", "FLAT"

_AMOUNT_TYPE = "decimal(30,6)"
_ROUNDED_TYPE = "decimal(30,2)"


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as an unrounded double."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))


def mean_of(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double; ``avg`` on a decimal would keep only six places."""
    return F.try_divide(total.cast("double"), count)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded exactly to two places, half away from zero."""
    return rounded_quotient(part, total, factor=100)


def rounded_quotient(dividend: Column, divisor: Column, factor: int = 1) -> Column:
    """Return ``factor * dividend / divisor`` rounded exactly to two places, half away from zero.

    Doubles round ties such as 1.005 incorrectly, while decimal division is slow and causes double
    rounding when followed by ``round``. Quotients that are not near a tie therefore take a
    floating-point fast path, and the rest use exact division. The result is a decimal.
    """
    hundredths = F.try_divide(
        dividend.cast("double") * (100 * factor), divisor.cast("double")
    )
    rounded = F.rint(hundredths)
    use_fast_path = (F.abs(hundredths) < 1e9) & (F.abs(hundredths - rounded) < 0.4999)
    fast = rounded.cast("bigint").cast("decimal(12,0)") * F.lit(Decimal("0.01"))

    # Truncating to three decimal places never changes the result of rounding to two.
    scaled = dividend.cast(_AMOUNT_TYPE) * F.lit(Decimal(1000 * factor))
    exact_divisor = divisor.cast(_AMOUNT_TYPE)
    thousandths = F.try_divide(scaled - F.try_mod(scaled, exact_divisor), exact_divisor)
    exact = F.round(thousandths / 1000, 2)
    return F.when(use_fast_path, fast.cast(_ROUNDED_TYPE)).otherwise(
        exact.cast(_ROUNDED_TYPE)
    )


def trend(current: Column, previous: Column) -> Column:
    """Return UP, DOWN or FLAT; null if ``previous`` is null, FLAT if only ``current`` is null."""
    return (
        F.when(current > previous, UP)
        .when(current < previous, DOWN)
        .when(previous.isNotNull(), FLAT)
    )
