"""Built-in queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. The dates in these modules target the
second half of 2024; for other periods, call the underlying operators and plans directly.
Queries that write output use a new directory under ``spark.checkpoint.dir``.

If a query can be expressed in SQL, the ``<NAME>_SQL`` constant holds its DuckDB equivalent.
"""
