"""Validation and arithmetic for numeric arrays, evaluated in the JVM."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_width(vector: Column | str, width: Column | int) -> Column:
    """Check whether the vector has exactly `width` elements. Returns false for null."""
    return F.array_size(vector).eqNullSafe(width)


def is_complete(vector: Column | str, width: int) -> Column:
    """Check whether the vector has exactly `width` elements and contains no nulls."""
    # `array_contains` returns null if the value is absent and the array contains a null. Unlike `forall`,
    # these functions support codegen.
    return (
        has_width(vector, width)
        & F.array_contains(F.array_remove(vector, _nan()), _nan()).isNotNull()
    )


def is_finite(vector: Column | str, width: Column | int) -> Column:
    """Check whether the vector has exactly `width` elements and none is null, NaN or infinite."""
    has_no_nan_or_null = F.array_contains(vector, _nan()).eqNullSafe(False)
    has_no_inf = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return has_width(vector, width) & has_no_nan_or_null & has_no_inf


def is_zero(vector: Column | str) -> Column:
    return (F.array_min(vector) == 0) & (F.array_max(vector) == 0)


def sum_over(
    items: Column | str, value_fn: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Sum the integer results of `value_fn` over an array's elements. Returns 0 for an empty array."""
    return F.aggregate(items, F.lit(0).cast("long"), lambda acc, x: acc + value_fn(x))


def _nan() -> Column:
    return F.lit(math.nan).cast("float")
