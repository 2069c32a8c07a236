"""Entry points for every job and report. Each takes a SparkSession and the folder containing the source tables.

Queries that write do so under `spark.checkpoint.dir`, then read the output back and return it. Where a query
can be expressed in SQL, an adjacent constant holds the DuckDB equivalent, and the tests compare the results.
"""
