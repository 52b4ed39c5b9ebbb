"""Text normalization used when typing raw labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, then optionally a point and digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Leading and trailing U+0020 spaces removed, then lower-cased.

    Spark's ``trim`` strips only the space character, so tabs and no-break spaces
    survive and make the label fail later checks, as intended.
    """
    return F.lower(F.trim(_col(c)))


def yes_flag(c: Column | str) -> Column:
    """True only when the normalized text is ``yes``; NULL and anything else is false."""
    return norm(c).eqNullSafe(F.lit("yes"))


def is_plain_decimal(c: Column | str) -> Column:
    """Whether the space-trimmed text is a plain decimal number (NULL for NULL input)."""
    return F.trim(_col(c)).rlike(PLAIN_DECIMAL_PATTERN)


def is_malformed_number(c: Column | str) -> Column:
    """True when the space-trimmed text is non-empty and not a plain decimal number.

    NULL and blank text are not malformed: they stage as a NULL amount.
    """
    t = F.trim(_col(c))
    return F.coalesce((t != F.lit("")) & ~t.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))
