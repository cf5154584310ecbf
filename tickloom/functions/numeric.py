"""Arithmetic that returns null instead of raising, and comparisons that tolerate float error."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    expr,
    isnan,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
)

from tickloom.conventions import TIE_TOLERANCE

# Fixed-point prices are split into multiples of this power of two and a remainder in millionths.
COARSE_UNIT = 1024

# Doubles lose integer precision beyond this, so fixed-point arithmetic clamps prices to it.
MAX_PRICE = 1e16


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning any other value unchanged."""
    return col(value) if isinstance(value, str) else value


def split_fixed_point(price: str) -> tuple[str, str]:
    """Build SQL that splits a price, at six decimal places, into coarse and fine integer parts.

    Sums of the parts are as exact as decimal sums but as cheap as integer sums, and no finite price
    overflows them. A mean of doubles can fall just below a constant price and signal a false rise.
    """
    clamped = (
        f"IF(abs({price}) > {MAX_PRICE}D, signum({price}) * {MAX_PRICE}D, {price})"
    )
    coarse = f"CAST({clamped} / {COARSE_UNIT} AS BIGINT)"
    remainder = f"({clamped} - {coarse} * {COARSE_UNIT})"
    return coarse, f"CAST({remainder} * 1e6 + signum({price}) * 5e-1 AS BIGINT)"


def combine_fixed_point(parts: Sequence[str]) -> str:
    """Build SQL that combines fixed-point parts into a double whose sign is always exact."""
    coarse, fine = parts
    return f"(({coarse}) * {COARSE_UNIT}e6 + ({fine}))"


def exact_difference(
    left: Sequence[str], left_factor: int, right: Sequence[str], right_factor: int
) -> str:
    """Build SQL for `left_factor * left - right_factor * right`, in millionths.

    Both operands are `split_fixed_point` parts or sums of them.
    """
    return combine_fixed_point(
        [f"{a} * {left_factor} - {b} * {right_factor}" for a, b in zip(left, right)]
    )


def compare_percent_change(price: str, base: str, percent: float) -> Column:
    """Return a value with the exact sign of the change from `base` to `price`, minus `percent`."""
    ratio = 1 + Fraction(percent).limit_denominator(1000) / 100
    price_parts = split_fixed_point(price)
    base_parts = split_fixed_point(base)
    return expr(
        exact_difference(price_parts, ratio.denominator, base_parts, ratio.numerator)
    )


def round_six_decimals(value: Column | str) -> Column:
    """Round to six decimal places so rankings and thresholds treat float error as a tie."""
    return rint(to_column(value) * 1e6) / 1e6


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = to_column(value)
    return when(value > 0, value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null.

    Providers use NaN for missing prices, and Spark sorts NaN above every other number.
    """
    return when(~isnan(value), to_column(value))


def percent_of(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator`, or null if the denominator is zero."""
    return try_divide(to_column(numerator) * 100.0, denominator)


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Return `100 * (value / base - 1)`, or null if the base is zero."""
    return (try_divide(value, base) - 1) * 100


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def exceeds(value: Column | str | float, threshold: Column | str | float) -> Column:
    """Check `value > threshold` by more than `TIE_TOLERANCE`; false if either is null."""
    return is_true(to_column(value) - to_column(threshold) > TIE_TOLERANCE)


def is_at_least(value: Column | str | float, threshold: Column | str | float) -> Column:
    """Check `value >= threshold` within `TIE_TOLERANCE`; false if either is null."""
    return is_true(to_column(value) - to_column(threshold) >= -TIE_TOLERANCE)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate: sum the rows matching `where`, returning 0 if there are no non-null values."""
    value = value if where is None else when(where, to_column(value))
    return coalesce(F.sum(value), lit(0))


def has_variation(value: Column | str) -> Column:
    """Aggregate: check whether any values differ, which a float variance cannot reliably show."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_variation(x) & has_variation(y), try_divide(covar_pop(x, y), stddev_product)
    )
