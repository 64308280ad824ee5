"""Runnable queries: each takes (spark, folder of input tables) and returns
a DataFrame. They compose the operators over the quote tables in that
folder; the SQL constants beside them state the same results for DuckDB."""
