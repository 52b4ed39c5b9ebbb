"""Column expressions shared by the operators; all are built-in Spark expressions."""

from churnwise.functions.keys import surrogate_key
from churnwise.functions.numeric import mean_of, pct, round_dec, ratio
from churnwise.functions.text import is_plain_decimal, norm, yes_flag
from churnwise.functions.time import utc_day, utc_micros, utc_month

__all__ = [
    "surrogate_key",
    "mean_of",
    "pct",
    "round_dec",
    "ratio",
    "is_plain_decimal",
    "norm",
    "yes_flag",
    "utc_day",
    "utc_micros",
    "utc_month",
]
