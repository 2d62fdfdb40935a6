"""Exact shares of counts, rounded half to even.

Rounding a binary double sends some decimal ties the wrong way (0.545 is
stored below the tie). Shares of counts are rounded here in integer
arithmetic, so an exact tie such as 1/8 = 0.125 goes to the even digit (0.12).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_share(n: Column | str, total: Column | str, digits: int = 2) -> Column:
    """``n / total`` rounded to ``digits`` places, ties to even; null when total is 0 or null.

    Both inputs are non-negative integer counts.
    """
    n = F.col(n) if isinstance(n, str) else n
    total = F.col(total) if isinstance(total, str) else total
    scaled = n.cast("long") * F.lit(10 ** digits)
    t = total.cast("long")
    rem = scaled % t
    quotient = ((scaled - rem) / t).cast("long")
    up = (rem * 2 > t) | ((rem * 2 == t) & (quotient % 2 == 1))
    rounded = quotient + F.when(up, 1).otherwise(0)
    return F.when(t > 0, rounded / F.lit(float(10 ** digits)))
