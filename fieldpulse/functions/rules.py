"""Per-reading-type rules as JVM-side CASE expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldpulse.config import CALIBRATION, RANGES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calibrated(
    value: Column | str = "value",
    reading_type: Column | str = "reading_type",
    rules: Mapping[str, tuple[float, float]] = CALIBRATION,
) -> Column:
    """value * multiplier + offset, choosing the rule by exact type match.

    Unlisted types (and a null type) keep their value.
    """
    value, reading_type = _col(value), _col(reading_type)
    expr = None
    for name, (multiplier, offset) in rules.items():
        branch = value * F.lit(float(multiplier)) + F.lit(float(offset))
        cond = reading_type == F.lit(name)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return value if expr is None else expr.otherwise(value)


def range_bounds(
    reading_type: Column | str = "reading_type",
    ranges: Mapping[str, tuple[float, float]] = RANGES,
) -> tuple[Column, Column]:
    """(min, max) columns for the type; both null for a type without limits."""
    reading_type = _col(reading_type)
    lo = hi = None
    for name, (mn, mx) in ranges.items():
        cond = reading_type == F.lit(name)
        lo = F.when(cond, F.lit(float(mn))) if lo is None else lo.when(cond, F.lit(float(mn)))
        hi = F.when(cond, F.lit(float(mx))) if hi is None else hi.when(cond, F.lit(float(mx)))
    null = F.lit(None).cast("double")
    return (null, null) if lo is None else (lo, hi)


def out_of_range(
    value: Column | str = "value_calibrated",
    reading_type: Column | str = "reading_type",
    ranges: Mapping[str, tuple[float, float]] = RANGES,
) -> Column:
    """True when the value lies strictly outside its type's range.

    False on the bounds, for types without a range and for a null value; never
    null. Callers turn NaN into null first.
    """
    value = _col(value)
    lo, hi = range_bounds(reading_type, ranges)
    return F.coalesce((value < lo) | (value > hi), F.lit(False))


def below_min(value, reading_type="reading_type", ranges=RANGES) -> Column:
    lo, _ = range_bounds(reading_type, ranges)
    return F.coalesce(_col(value) < lo, F.lit(False))


def above_max(value, reading_type="reading_type", ranges=RANGES) -> Column:
    _, hi = range_bounds(reading_type, ranges)
    return F.coalesce(_col(value) > hi, F.lit(False))
