"""Page sizing of a paged segment export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.text import col

# Page size tiers by member count n: 50 below 200, 100 for 201-599, 150 for 601-799,
# 200 for 801-999 and 500 otherwise, so exactly 200, 600 and 800 get 500.
_TIERS = ((None, 200, 50), (200, 600, 100), (600, 800, 150), (800, 1000, 200))
_DEFAULT_PAGE = 500


def page_size(n: str | Column) -> Column:
    """Rows per page for a segment of ``n`` members."""
    n = col(n)
    expr = None
    for low, high, size in _TIERS:
        cond = n < high if low is None else (n > low) & (n < high)
        expr = F.when(cond, F.lit(size)) if expr is None else expr.when(cond, F.lit(size))
    return expr.otherwise(F.lit(_DEFAULT_PAGE)).cast("bigint")


def ceil_div(n: str | Column, size: str | Column) -> Column:
    """Number of pages of ``size`` rows holding ``n`` rows (0 for 0 rows)."""
    n, size = col(n), col(size)
    return F.floor((n + size - 1) / size).cast("bigint")
