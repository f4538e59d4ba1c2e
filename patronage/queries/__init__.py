"""Predefined queries with fixed parameters; each takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables declared in :mod:`patronage.sources.tables`. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
