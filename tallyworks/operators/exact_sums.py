"""Deterministic sums of products of doubles, independent of summation order and partitioning.

Each product is rounded to 53 bits, as in standard floating-point arithmetic, but with an unbounded exponent. It is
then decomposed into fixed-point digits in base 2**26. Digits at the same position are summed as integers, which is
exact in any order and allows partial aggregation before the shuffle. The total is rounded once, to the nearest double.

For example, 1e16 + 1 - 1e16 is 1, and 1e200 * 1e200 - 1e200 * 1e200 is 0. Totals beyond the largest double overflow to
infinity. Totals below the smallest normal double are rounded a second time and may underflow to 0. Infinite and NaN
factors propagate as usual. A sum supports up to 2**35 terms.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.evaluation import evaluate_once
from tallyworks.functions.units import is_finite

DIGIT_BITS = 26

_BASE = 2**DIGIT_BITS
# Number of positions that a bin's three digit sums, including carries, can extend above the bin's own position.
_CARRY_DIGITS = 4

# Sum the digits at each position across all bins that overlap it.
_PLACE_SUMS_SQL = f"""
transform(sequence(_low._bin, _high._bin + {_CARRY_DIGITS}), place -> struct(
    place AS place, aggregate(_bins, 0L, (sum, bin) -> sum + coalesce(get(bin.digits, place - bin._bin), 0)) AS sum
))"""

# One carry propagation step, producing balanced digits from -2**25 to 2**25 - 1. The leading digit determines the
# sign, so negative totals need no special handling. `recent` holds the last four digits and the nearest non-zero
# digit below them. `leading` is a snapshot of `recent` at the highest non-zero digit, whose position is `place`.
_DIGIT_SQL = f"pmod(so_far.carry + next.sum + {_BASE // 2}, {_BASE}) - {_BASE // 2}"
_RECENT_DIGITS_SQL = f"""array(
    {_DIGIT_SQL}, so_far.recent[0], so_far.recent[1], so_far.recent[2], so_far.recent[if(so_far.recent[3] = 0, 4, 3)]
)"""
_CARRY_SQL = f"""
(so_far, next) -> struct(
    shiftright(so_far.carry + next.sum + {_BASE // 2}, {DIGIT_BITS}) AS carry,
    {_RECENT_DIGITS_SQL} AS recent,
    if({_DIGIT_SQL} = 0, so_far.leading, {_RECENT_DIGITS_SQL}) AS leading,
    if({_DIGIT_SQL} = 0, so_far.place, next.place) AS place
)"""
_INITIAL_STATE_SQL = "struct(0L AS carry, array_repeat(0L, 5) AS recent, array_repeat(0L, 5) AS leading, 0 AS place)"

# Two digits fit exactly in a double, so adding two pairs is the only rounding step; lower digits only break ties.
# The power of two is applied as two equal factors, because it can overflow or underflow even when the total does not.
_ROUND_SQL = f"""
total -> (
    double(total.leading[0] * {_BASE} + total.leading[1])
    + (total.leading[2] * {_BASE} + total.leading[3] + signum(total.leading[4]) / 2) / {_BASE**2}
) * pow(2, {DIGIT_BITS // 2} * (total.place - 3)) * pow(2, {DIGIT_BITS // 2} * (total.place - 3))"""


def split(value: Column) -> Column:
    """Decompose a double into `mantissa` * 2 ** `exponent`, with 1 <= |mantissa| < 2. Cheapest when applied before a join."""
    magnitude = F.abs(value)
    nearest_exponent = F.when(
        is_finite(value) & (magnitude > 0), F.rint(F.log2(magnitude))
    ).otherwise(0.0)
    exponent = nearest_exponent - (magnitude < F.pow(2.0, nearest_exponent)).cast(
        "double"
    )
    return F.struct(
        (value / F.pow(2.0, exponent)).alias("mantissa"),
        exponent.cast("int").alias("exponent"),
    )


def sum_products(
    df: DataFrame, keys: Sequence[str], left: Column, right: Column, output_col: str
) -> DataFrame:
    """Sum `left` * `right` per key as `output_col`. Both operands must be non-null results of `split`."""
    exponent = left["exponent"] + right["exponent"]
    scaled = F.col("_scaled")
    scale_factor = F.call_function(
        "shiftleft", F.lit(1), F.pmod(exponent, F.lit(DIGIT_BITS))
    )
    terms = df.select(
        *keys,
        F.floor(exponent / DIGIT_BITS).cast("int").alias("_bin"),
        (left["mantissa"] * right["mantissa"] * scale_factor).alias("_scaled"),
    )
    # A scaled term has at most 27 integer bits and 52 fractional bits.
    finite = F.when(is_finite(scaled), scaled).otherwise(0.0)
    integer_part = finite.cast("long")
    fraction = ((finite - integer_part) * float(_BASE**2)).cast("long")
    digits = (
        fraction.bitwiseAND(_BASE - 1),
        F.shiftright(fraction, DIGIT_BITS),
        integer_part,
    )
    binned = terms.groupBy(*keys, "_bin").agg(
        F.array(*map(F.sum, digits)).alias("digits"),
        F.sum(scaled - finite).alias("_not_finite"),
    )
    # Exponents are bounded, so at most 163 bins are collected per key, regardless of the number of terms.
    bins = F.collect_list(F.struct("_bin", "digits"))
    totals = binned.groupBy(*keys).agg(
        bins.alias("_bins"), F.sum("_not_finite").alias("_not_finite")
    )
    totals = totals.withColumns(
        {"_low": F.array_min("_bins"), "_high": F.array_max("_bins")}
    )
    rounded = F.coalesce(
        _fast_path_total(),
        F.expr(
            f"aggregate({_PLACE_SUMS_SQL}, {_INITIAL_STATE_SQL}, {_CARRY_SQL}, {_ROUND_SQL})"
        ),
    )
    total = F.when(F.col("_not_finite") == 0, rounded).otherwise(F.col("_not_finite"))
    return totals.select(*keys, total.alias(output_col)).withColumn(
        output_col, evaluate_once(F.col(output_col))
    )


def _fast_path_total() -> Column:
    """Return the total if its digits fit exactly in two doubles, otherwise null. Much faster than full carry propagation.

    It gives the same result and covers nearly every sum whose terms are within a factor of 2**26 of each other.
    """
    bin_span = F.col("_high._bin") - F.col("_low._bin")
    low_digits = [F.col("_low.digits")[i] for i in range(3)]
    high_digits = [
        F.when(bin_span == 1, F.col("_high.digits")[i]).otherwise(0) for i in range(3)
    ]
    second_sum = (
        low_digits[1] + high_digits[0] + F.shiftright(low_digits[0], DIGIT_BITS)
    )
    third_sum = low_digits[2] + high_digits[1] + F.shiftright(second_sum, DIGIT_BITS)
    fraction = (
        second_sum.bitwiseAND(_BASE - 1) * _BASE + low_digits[0].bitwiseAND(_BASE - 1)
    ) / _BASE**2
    sqrt_scale = F.pow(2.0, F.col("_low._bin") * (DIGIT_BITS // 2))
    fits_exactly = (
        (bin_span <= 1)
        & (F.abs(high_digits[2]) < _BASE)
        & (F.abs(third_sum) < _BASE**2)
    )
    return F.when(
        fits_exactly,
        (high_digits[2] * _BASE + third_sum + fraction) * sqrt_scale * sqrt_scale,
    )
