"""Day counts and ratios with the reporting rules of the sales metrics.

* ``elapsed_days``: whole calendar days between two UTC dates, negatives
  kept, where a zero gap counts as one day (same day and next day both
  give 1).
* ``elapsed_days_exact``: whole days between two instants truncated toward
  zero (5 hours gives 0, -36 hours gives -1), where an exactly zero gap
  counts as one day.
* ``clamped_days``: calendar days between two dates, never below 0.
* ``ratio2``: a ratio rounded half up to two decimals in doubles, 0 when
  the denominator is 0.  This is not ``round``: 29/200 gives 0.14.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Calendar-day gap between two dates or timestamps (UTC dates), 0 becomes 1."""
    gap = F.datediff(F.to_date(_c(end)), F.to_date(_c(start))).cast("bigint")
    return F.when(gap == 0, F.lit(1).cast("bigint")).otherwise(gap)


def truncated_div(num: Column, den: int) -> Column:
    """Integral division truncating toward zero (``%`` keeps the dividend's sign)."""
    return ((num - num % F.lit(den)) / F.lit(den)).cast("bigint")


def elapsed_days_exact(start: Column | str, end: Column | str) -> Column:
    """Whole days between two instants, truncated toward zero; an exact 0 becomes 1."""
    micros = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return F.when(micros == 0, F.lit(1).cast("bigint")).otherwise(truncated_div(micros, MICROS_PER_DAY))


def clamped_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days from start date to end date, never below 0."""
    return F.greatest(F.datediff(F.to_date(_c(end)), F.to_date(_c(start))), F.lit(0)).cast("bigint")


def ratio2(n: Column | str, d: Column | str) -> Column:
    """``floor(n / d * 100 + 0.5) / 100`` in doubles; 0 when ``d`` is 0."""
    num = _c(n).cast("double")
    den = _c(d).cast("double")
    return F.when(den == 0, F.lit(0.0)).otherwise(F.floor(num / den * 100.0 + 0.5) / 100.0)
