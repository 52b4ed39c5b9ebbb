"""End-to-end jobs: read the inputs, run the operators, publish the results.

Every job takes a SparkSession and the folder holding the input tables and
returns the DataFrame it produced (read back from storage when it publishes).
"""
