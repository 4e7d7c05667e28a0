"""Rounding rules.

Two rules are in use and must not be mixed up:

* half away from zero on the decimal value (2.675 -> 2.68, -1.005 -> -1.01), the
  rule of SQL ``round(numeric, n)``; used for every reported mean and cell key;
* half to even (2.5 -> 2, 0.25 -> 0.2), used for speed buckets, display labels and
  a few percentages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for degrees, km/h, scores and means of them.
_EXACT = "decimal(24,10)"


def round_half_up(col: Column | str, scale: int) -> Column:
    """Round half away from zero at ``scale`` decimals on the exact decimal value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast(_EXACT), scale).cast("double")


def round_half_even(col: Column | str, scale: int) -> Column:
    """Round half to even at ``scale`` decimals (banker's rounding)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c.cast(_EXACT), scale).cast("double")
