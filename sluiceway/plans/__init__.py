"""Runnable jobs: each reads archive tables, applies operators and returns its result.

Every job takes a Spark session and ``data_dir``, the archive directory. Jobs that persist output
also take ``output_dir`` and write named tables under it, defaulting to a new directory under
``spark.checkpoint.dir``. Reruns into the same directory are idempotent.

Each job module has a companion ``<name>_sql`` module with DuckDB reference queries that compute
the same results independently. The tests compare the two.
"""
