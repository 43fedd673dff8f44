"""shelfprice: retail price data jobs on Spark.

Feed ingestion and validation, price queries on a dated Parquet lake, text
search, extraction of prices from stored web pages, the observation log,
best-seller rankings, the publication catalog and incremental (streaming)
loads, all written as DataFrame jobs.
"""

__version__ = "0.1.0"

