"""Text-corpus operators: scanning, deduplicating, filtering, scoring and tokenizing documents.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables.  Nothing else in the library depends on this package.
"""
