"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression for `withColumn` so Catalyst won't inline it into later filters. The value is unchanged."""
    return F.explode(F.array(expr))
