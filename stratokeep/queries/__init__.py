"""Predefined queries that run each job with its standard settings, as ``f(spark, data_dir)``.

Queries that write files use a new folder under ``spark.checkpoint.dir``. Each module has a
companion ``*_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
