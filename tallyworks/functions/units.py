"""Unit conversions for weather metrics, and a check for finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def celsius(fahrenheit: Column) -> Column:
    """Convert to whole degrees Celsius, rounding half to even: 36.5 °F gives 2."""
    return rounded_celsius(fahrenheit).try_cast("long")


def rounded_celsius(fahrenheit: Column) -> Column:
    """Convert like `celsius`, but return a double so that large values don't overflow."""
    return F.rint((fahrenheit - 32) * (5 / 9)) + 0.0


def percent(fraction: Column) -> Column:
    return fraction * 100


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))
