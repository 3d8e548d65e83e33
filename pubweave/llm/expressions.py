"""Helpers for column expressions that work on arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, over an array of non-null integers.

    The stride doubles in each of log n passes (Hillis and Steele, 1986). Appending one element at
    a time would copy the array on every append and take quadratic time on long texts.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(levels, array.cast("array<int>"), scan_step)

    return let(values, scan)
