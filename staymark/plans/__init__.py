"""Batch jobs: functions that take ``(spark, data_dir, ...)`` and return their main result.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference queries that the tests
compare with the corresponding job module's results.
"""
