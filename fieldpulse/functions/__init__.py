"""Column expressions shared by the operators: parsing, rules, null handling."""

from fieldpulse.functions.nulls import nan_to_null
from fieldpulse.functions.rules import calibrated, out_of_range, range_bounds
from fieldpulse.functions.timeparse import (
    local_fields,
    parse_instant,
    utc_hour,
)

__all__ = [
    "calibrated",
    "local_fields",
    "nan_to_null",
    "out_of_range",
    "parse_instant",
    "range_bounds",
    "utc_hour",
]
