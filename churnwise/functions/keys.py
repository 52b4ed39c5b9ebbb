"""Surrogate keys: lower-case hex MD5 of the key fields joined by '-'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.config import NULL_KEY_PLACEHOLDER


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of the fields as text, joined by '-', with NULL fields replaced by a placeholder.

    Replacing NULLs before joining keeps different keys apart, because
    ``concat_ws`` alone would skip NULL fields.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PLACEHOLDER))
        for c in cols
    ]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(text)
