"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory follows the layout of ``tallyard.sources.tables.DataFolder``. Queries that write data
also take an ``output`` directory, which defaults to a new scratch directory. A ``.sql`` file next
to a query is an independent DuckDB reference implementation; the tests compare the two results.
"""
