"""Readers for the raw subscriber extract, the change feed and the quality rules."""

from churnwise.sources.files import (
    read_changes,
    read_mart,
    read_quality_rules,
    read_subscribers,
    read_subscribers_csv,
    read_subscribers_jdbc,
    table_path,
)

__all__ = [
    "read_changes",
    "read_mart",
    "read_quality_rules",
    "read_subscribers",
    "read_subscribers_csv",
    "read_subscribers_jdbc",
    "table_path",
]
