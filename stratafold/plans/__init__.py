"""Predefined jobs and queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write their result
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules implement the same queries in DuckDB SQL as an independent test reference.
"""
