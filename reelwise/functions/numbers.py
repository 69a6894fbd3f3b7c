"""Numeric expressions that are exact for 64-bit values and well-defined for empty groups."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def power_of_two_floor(value: Column) -> Column:
    """Round a count down to the nearest power of two, or return 0 for 0."""
    highest_bit = F.length(F.bin(value)) - 1
    return F.when(
        value > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), highest_bit)
    ).otherwise(0)


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(position, 64).cast("int")
    )


def rounded_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Return the mean rounded half up. Pre-rounding prevents floating-point summation error from flipping a tie."""
    return F.round(F.round(F.try_divide(total, count), 12), places)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def rmse(prediction: Column | str = "prediction", actual: str = "rating") -> Column:
    """Aggregate function: return the root mean squared error over rows with a non-null prediction."""
    prediction_col = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.sqrt(F.avg(F.pow(F.col(actual) - prediction_col, 2)))
