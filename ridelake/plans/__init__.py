"""Preconfigured jobs and reports that run against a dataset directory.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. It runs an operator or job on the
dataset's tables with fixed arguments. Any output is written to a new directory under
``spark.checkpoint.dir``. Streaming plans replay recorded messages and restart partway through.
"""
