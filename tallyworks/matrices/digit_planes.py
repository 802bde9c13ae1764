"""Error-free tile multiplication using BLAS (based on Ozaki, Ogita, Oishi and Rump, 2012).

Each tile is split into planes of integer digits at fixed binary positions. The digits are small enough for BLAS to
multiply two planes exactly, and the results are summed as integers, so order does not matter. Only the final cell is
rounded, to the nearest double. Results that overflow become infinite, and subnormal results are rounded twice.

Values of similar magnitude need about four planes, or 16 ordinary products. The double range spans at most 96 planes.
"""

import math

import numpy as np

# The product of two digits, summed over a tile cell's 256 terms, fits in a double's 53-bit significand.
DIGIT_BITS = 22

_BASE = 2**DIGIT_BITS
# Number of higher digit positions that a 64-bit sum can carry into.
_CARRY_DIGITS = 3

# Same-shape arrays keyed by digit position, representing the sum of `array * _BASE**position`.
DigitPlanes = dict[int, np.ndarray]


def to_digit_planes(cells: np.ndarray) -> DigitPlanes:
    if not np.isfinite(cells).all():
        raise ValueError("only finite values have digits")
    planes, remainder = {}, cells
    while max_abs := np.abs(remainder).max():
        position = (math.frexp(max_abs)[1] - 1) // DIGIT_BITS
        planes[position] = np.trunc(np.ldexp(remainder, -DIGIT_BITS * position))
        remainder = remainder - np.ldexp(planes[position], DIGIT_BITS * position)
    return planes or {0: cells}


def add_product(total: DigitPlanes, left: np.ndarray, right: np.ndarray) -> DigitPlanes:
    """Add the product of two tiles to the total, in place."""
    right_planes = to_digit_planes(right)
    for left_position, left_digits in to_digit_planes(left).items():
        for right_position, right_digits in right_planes.items():
            product = (left_digits @ right_digits).astype(np.int64)
            position = left_position + right_position
            add(
                total,
                {position: product & (_BASE - 1), position + 1: product >> DIGIT_BITS},
            )
    return total


def add(total: DigitPlanes, more: DigitPlanes) -> DigitPlanes:
    for position, digits in more.items():
        total[position] = total.get(position, 0) + digits
    return total


def round_to_float(total: DigitPlanes) -> np.ndarray:
    """Propagate carries into signed digits and round each cell to a double.

    The four most significant digits determine the value; lower digits only break ties.
    """
    carry = tail_sign = np.zeros_like(total[min(total)])
    top_digits = [carry] * 4
    cells = np.zeros(carry.shape)
    for position in range(min(total), max(total) + _CARRY_DIGITS + 1):
        carry, digit = np.divmod(carry + total.get(position, 0) + _BASE // 2, _BASE)
        tail_sign = np.where(top_digits[3] == 0, tail_sign, np.sign(top_digits[3]))
        top_digits = [digit - _BASE // 2, *top_digits[:3]]
        value = (top_digits[0] * _BASE + top_digits[1]) + (
            top_digits[2] * _BASE + top_digits[3] + tail_sign / 2
        ) / _BASE**2
        with np.errstate(over="ignore"):
            cells = np.where(
                top_digits[0] == 0, cells, np.ldexp(value, DIGIT_BITS * (position - 1))
            )
    return cells
