"""Exact arithmetic helpers.

Daily metrics are rounded *down* to a fixed number of places.  Doing that
in binary floating point turns tiny representation errors into visible
off-by-one-unit results (4.35 becomes 4.34), so every floor here works on
exact integers: sums stay decimal, are scaled to whole numbers and divided
with integral division.  Only the final, already floored value is turned
into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any daily or monthly sum of the source decimals.
EXACT = "decimal(38,0)"


def clamp_negative(value: Column) -> Column:
    """Negative values count as 0; NULL stays NULL (unlike ``greatest``)."""
    return F.when(value < 0, F.lit(0)).otherwise(value)


def nan_to_null(value: Column) -> Column:
    """NaN readings carry no value; show them as NULL."""
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact floor division of whole numbers (denominator > 0)."""
    return F.call_function("div", numerator - F.pmod(numerator, denominator), denominator)


def floor_quotient(numerator: Column, denominator: Column, places: int, scale: int) -> Column:
    """``floor(numerator / denominator, places)`` computed exactly, as a double.

    ``scale`` is a number of decimal places that makes both operands whole
    numbers (2 for tonnage, 1 for grades, 6 for fuel).  NULL or zero
    denominators give NULL.
    """
    unit = 10 ** scale
    n = (numerator * F.lit(unit)).cast(EXACT)
    m = (denominator * F.lit(unit)).cast(EXACT)
    q = floor_div(n * F.lit(10 ** places).cast(EXACT), m)
    return F.when(m > 0, q.cast("double") / F.lit(float(10 ** places)))


def floor_share_percent(part: Column, total: Column) -> Column:
    """``floor(1000 * part / total) / 10``: a percent rounded down to one place.

    Integral division keeps it exact (2 of 3 gives 66.6, never
    66.60000000000001); a zero or NULL total gives NULL.
    """
    return F.when(
        total > 0, floor_div(part.cast("long") * F.lit(1000), total.cast("long")).cast("double") / F.lit(10.0)
    )


# Fuel is summed exactly, in millionths of a litre.  A sum has two parts: ``high`` counts units of 2**24 millionths
# as a double, which takes any value and infinity, and ``low`` holds what remains as a 64-bit integer.  Both stay exact
# until a total passes 1.5e17 litres, and neither can overflow; this is several times faster than wide decimals.
MICRO = 1_000_000
HIGH = float(1 << 24)


def exact_sum(value: Column) -> Column:
    """Aggregate: the sum of all values that are neither NULL nor NaN, in two parts; see :func:`sum_value`."""
    scaled = F.rint(nan_to_null(value) * F.lit(float(MICRO)))
    high = F.rint(scaled / F.lit(HIGH))
    low = F.when(F.abs(high) < F.lit(float("inf")), scaled - high * F.lit(HIGH)).cast("long")
    return F.struct(F.sum(high).alias("high"), F.sum(low).alias("low"))


def merged_sum(total: str) -> Column:
    """Aggregate: the sum of sums made by :func:`exact_sum`."""
    return F.struct(F.sum(f"{total}.high").alias("high"), F.sum(f"{total}.low").alias("low"))


def sum_value(total: str) -> Column:
    """A sum as a double; NULL if it has no values, infinite or NaN if infinite values make it so.

    It is the nearest double up to 9e9 litres, and off by a unit in the last place at most beyond.
    """
    high = F.col(f"{total}.high")
    return (high * F.lit(HIGH) + F.coalesce(F.col(f"{total}.low"), F.lit(0))) / F.lit(float(MICRO))


def _whole(total: str) -> Column:
    """A sum in millionths as an exact decimal; NULL where it is infinite or has over 30 digits."""
    high = F.col(f"{total}.high").try_cast("decimal(24,0)")
    return high * F.lit(1 << 24).cast("decimal(8,0)") + F.col(f"{total}.low").cast("decimal(20,0)")


def sum_floor(total: str) -> Column:
    """A sum rounded down to a whole number, as a double."""
    millionths, unit = _whole(total), F.lit(MICRO).cast("decimal(7,0)")
    floor = ((millionths - F.pmod(millionths, unit)) / unit).cast("double")
    return F.coalesce(floor, sum_value(total))


def largest_sum_first(total: str) -> list[Column]:
    """Sort keys that order sums exactly, the largest first."""
    return [sum_value(total).desc(), _whole(total).desc()]
