"""churnwise: subscriber churn and revenue analytics as Spark DataFrame jobs.

The package turns raw subscriber records and a subscriber change feed into
typed staging relations, a customer dimension, a churn fact, churn / service /
revenue reports and data-quality results.  Every operator is a function from
DataFrames to a DataFrame built from Spark's built-in expressions, so Catalyst
plans, prunes and pushes down the whole job.
"""

from churnwise.config import ChurnConfig, DEFAULT_CONFIG

__all__ = ["ChurnConfig", "DEFAULT_CONFIG"]
