"""kontora: finance-warehouse data work on Spark.

Ledger and dimension exports to a planning service, exact and chunked CSV,
raw loads, staged tables with data tests, type-2 history, hot-period
refreshes, freshness and test reporting, job-log analytics and streaming
variants of the batch jobs. Every job is a function from DataFrames to a
DataFrame, or a thin job wrapper that reads the named tables from a folder.
"""

__version__ = "0.1.0"
