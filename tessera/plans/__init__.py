"""Named jobs. Each function takes (spark, folder) and returns the result DataFrame of one job.

``folder`` holds the input tables as ``<name>.parquet``. The ``*_SQL`` constants beside the
functions state the same results in plain SQL over views named after the tables; the tests
run them in DuckDB and compare.
"""
