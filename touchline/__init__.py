"""Football analytics on Spark.

Shot search and shot maps, cross-source player directories, career
statistics, a market-value regression with its reports, data-quality
checks, streaming ingestion and profile extraction from stored web pages.
Every job is a function from DataFrames to DataFrames (or from a folder of
tables to a DataFrame), so the same code runs on a laptop or a cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
