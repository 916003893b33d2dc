"""Predefined queries over a directory of input tables stored as ``NAME.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job create a new
output directory under ``spark.checkpoint.dir`` and wait for the job to process all input. Where
possible, a query is paired with equivalent DuckDB SQL that the tests use as a reference.
"""
