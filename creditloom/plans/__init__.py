"""Batch jobs. Each takes ``(spark, data_dir)``, reads the bank's tables and returns its result.

Jobs that write files also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference queries used to test the matching jobs.
"""
