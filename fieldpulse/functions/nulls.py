"""NaN handling: readings treat a NaN measurement as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """The double column with NaN replaced by null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True when the double is null or NaN; never null itself."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)
