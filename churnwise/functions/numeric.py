"""Exact decimal arithmetic for rates, means and money.

Counts are cast to ``decimal(20,0)`` before dividing so the quotient keeps at
least 14 decimal places; a single ``round`` (half away from zero) then gives
the published precision.  Integer or double division would misround ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNT_DECIMAL = T.DecimalType(20, 0)
SUM_DECIMAL = T.DecimalType(20, 2)  # of money or whole numbers; a wider type would cost the quotient its places


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_dec(c: Column, scale: int, precision: int = 20) -> Column:
    """Round half away from zero to ``scale`` places and type as decimal(precision, scale)."""
    return F.round(c, scale).cast(T.DecimalType(precision, scale))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Exact decimal quotient, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def pct(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """100 x part / whole for counts, rounded; NULL when whole is 0 or either is NULL."""
    p = _col(part).cast(COUNT_DECIMAL) * F.lit(100)
    return round_dec(ratio(p, _col(whole).cast(COUNT_DECIMAL)), scale)


def money_pct(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """100 x part / whole for decimal amounts, rounded; NULL when whole is 0 or NULL."""
    return round_dec(ratio(_col(part) * F.lit(100), _col(whole)), scale)


def mean_of(total: Column | str, count: Column | str, scale: int) -> Column:
    """Decimal mean from a sum and a count of non-NULL values, rounded once."""
    return round_dec(ratio(_col(total).cast(SUM_DECIMAL), _col(count).cast(COUNT_DECIMAL)), scale)
