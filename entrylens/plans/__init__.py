"""Batch jobs. Each takes a SparkSession and the archive directory, and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module defines the expected results of the corresponding jobs in plain DuckDB SQL.
"""
