"""farelens: airfare quote analytics on Apache Spark.

The library turns raw airfare quotes (ticket offers seen on a search day)
into curated, partitioned Parquet; summarises fares by leg, airline and
aircraft; profiles fares with exact and approximate quantiles, correlations
and outlier fences; trains and scores a random-forest fare model; and keeps
the same results current from CSV drop files and quote event streams.

Every operator takes and returns Spark DataFrames or Columns and runs on the
caller's SparkSession, so Catalyst sees one declarative plan per job.
"""

__version__ = "0.2.0"
