"""Runnable jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that write tables also take ``output_dir``, the warehouse directory, which defaults to the
cluster's scratch space. Each module has a ``*_sql`` counterpart with equivalent DuckDB queries,
which the tests use as the reference implementation.
"""
